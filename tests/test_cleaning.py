"""Tests for imputation, type conversion and cleaning, using data small enough to verify by hand."""

from datetime import datetime

import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators.cleaning import (
    Cleaner,
    CleaningRules,
    add_date_parts,
    drop_incomplete,
)
from riskloom.operators.conversion import convert_types
from riskloom.operators.imputation import Imputer, fit_imputer
from tests.support import assert_same_rows, physical_plan

RULES = CleaningRules(
    junk=["margin", "absent"],
    fills={"code": "most_frequent"},
    time="at",
    codes=["code"],
    categories=["kind"],
)


@pytest.fixture
def sheet(spark):
    rows = [
        (904.0, "tv", "2024-01-01", "note"),
        (None, "tv", "2024-01-01", None),
        (float("nan"), "tv", "2024-01-01", None),
        (904.0, " TV", "2024-01-01T00:00:00Z", None),
        (931.0, None, "yesterday", None),
        (978.0, "DATA", "2024-01-02 03:00:00+03:00", None),
    ]
    return create_local_dataframe(
        spark, rows, "code double, kind string, at string, margin string"
    )


def test_reloaded_imputer_fills_nulls_for_each_strategy(spark, tmp_path):
    observed_values = [
        (1.0, "b", "x"),
        (2.0, "a", ""),
        (3.0, "b", "y"),
        (10.0, "a", "z"),
    ]
    rows = [
        (number, number, category, None, word)
        for number, category, word in observed_values
    ]
    df = create_local_dataframe(
        spark,
        [*rows, (None,) * 5],
        "m double, n double, top string, none double, word string",
    )
    strategies = {
        "m": "mean",
        "n": "median",
        "top": "most_frequent",
        "none": "median",
        "word": "constant",
    }
    fit_imputer(df, strategies | {"absent": "mean"}).save(
        spark, str(tmp_path / "fills.json")
    )
    imputed_df = Imputer.load(spark, str(tmp_path / "fills.json")).transform(df)
    assert_same_rows(imputed_df, [*rows, (4.0, 2.5, "a", None, "missing_value")])


def test_numeric_imputation_skips_string_columns(sheet):
    assert fit_imputer(sheet, {"kind": "mean"}).values == {}


def test_unknown_imputation_strategy_raises(sheet):
    with pytest.raises(ValueError, match="Unknown fill strategy"):
        fit_imputer(sheet, {"kind": "guess"})


def test_deduplicates_after_imputation_and_before_normalization(sheet):
    jan_1 = datetime(2024, 1, 1)
    jan_2 = datetime(2024, 1, 2)
    cleaned_df = Cleaner.fit(sheet, RULES).transform(sheet)
    assert_same_rows(
        cleaned_df, [("904", "TV", jan_1), ("904", "TV", jan_1), ("978", "DATA", jan_2)]
    )


def test_audit_reports_counts_for_each_stage(sheet):
    expected = [
        (1, "fill", 6, 6, 2),
        (2, "deduplicate", 6, 4, 2),
        (3, "parse_time", 4, 3, 1),
        (4, "standardize", 3, 3, 2),
    ]
    assert_same_rows(Cleaner.fit(sheet, RULES).audit(sheet), expected)


def test_missing_timestamp_column_raises(sheet):
    with pytest.raises(ValueError, match="lacks required columns: at"):
        Cleaner.fit(sheet.drop("at"), RULES)


def test_column_is_unchanged_if_any_value_fails_to_cast(spark):
    df = create_local_dataframe(
        spark,
        [("1", " 2", 1.9), ("x", None, -2.9)],
        "mixed string, digits string, number double",
    )
    converted_df, report_df = convert_types(
        df, dict.fromkeys([*df.columns, "absent"], "bigint")
    )
    assert_same_rows(converted_df, [("1", 2, 1), ("x", None, -2)])
    successful_casts = [
        ("digits", 0, True, "bigint", 2.0),
        ("number", 0, True, "bigint", -1.0),
    ]
    assert_same_rows(
        report_df, [("mixed", 1, False, "string", None), *successful_casts]
    )


def test_date_parts_use_local_time_and_are_null_for_invalid_timestamps(spark):
    df = create_local_dataframe(
        spark, [("2024-12-31T22:30:00Z",), ("soon",)], "at string"
    )
    assert_same_rows(
        add_date_parts(df, "at").drop("at"), [(1, 1, 1, 2025), (None,) * 4]
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    df = create_local_dataframe(
        spark, [(datetime(2024, 7, 1, 23),)], "at timestamp_ntz"
    )
    assert_same_rows(
        add_date_parts(df, "at", "Europe/Berlin").drop("at"), [(1, 2, 7, 2024)]
    )


def test_drop_incomplete_uses_predicate_pushdown(raw):
    assert "PushedFilters: [IsNotNull(amount)]" in physical_plan(
        drop_incomplete(raw, ["amount"])
    )
