"""Tests for the SQL expression builders."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from riskloom.functions import numbers, text, times
from riskloom.functions.frames import (
    collect_bounded,
    unpivot_columns,
    project,
    create_local_dataframe,
)
from riskloom.functions.sql import literal
from tests.support import assert_same_rows, column, collect_rows


def assert_expression_results(spark, input_type, expression, expected: dict):
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"x {input_type}"
    )
    assert (
        dict(
            zip(
                expected,
                column(project(input_df, [], {"y": expression}), "y"),
                strict=True,
            )
        )
        == expected
    )


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a\nb\x00",
        "--",
        "😀",
        -5,
        -(2**63),
        0.1 + 0.2,
        -1e-320,
    ]
    values += [
        float("inf"),
        True,
        None,
        Decimal("-1.50"),
        date(2024, 2, 29),
        (1.5, -2.0),
    ]
    literals = {f"c{index}": literal(value) for index, value in enumerate(values)}
    assert collect_rows(project(spark.range(1), [], literals)) == [tuple(values)]


def test_timestamp_literal_respects_time_zone(spark):
    timestamp_literal = literal(datetime(2024, 1, 2, 3, tzinfo=UTC))
    assert collect_rows(project(spark.range(1), [], {"at": timestamp_literal})) == [
        (datetime(2024, 1, 2, 3),)
    ]


def test_column_names_with_special_characters_are_quoted(spark):
    df = create_local_dataframe(
        spark, [(1, 2, 3)], "`a.b` int, `Unnamed: 16` int, `tick``` int"
    )
    unpivoted_df = unpivot_columns(df, ["a.b", "tick`"], "int", keep=["Unnamed: 16"])
    assert_same_rows(unpivoted_df, [(2, "a.b", 1), (2, "tick`", 3)])


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_normalize_category_trims_and_uppercases(spark):
    expected = {
        "\xa0 café\t": "CAFÉ",
        "a b": "A B",
        "straße": "STRASSE",
        " \n": "",
        "": "",
        "x\x85": "X",
        None: None,
    }
    assert_expression_results(
        spark,
        "string",
        text.normalize_category("x"),
        expected | {f"{text.WHITE_SPACE}é{text.WHITE_SPACE}": "É"},
    )


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid_cases = {
        "2024-12-31T22:30:00Z": datetime(2024, 12, 31, 22, 30),
        "2025-01-01 01:30:00+03:00": datetime(2024, 12, 31, 22, 30),
        "2024-12-31T22:00:00-00:30": datetime(2024, 12, 31, 22, 30),
        "\t2024-03-10T02:30:00.25 ": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00",
        "2024-1-1",
        "2024-01-01Z",
        "2024",
        "now",
        "",
        None,
    ]
    invalid_inputs += [
        "2024-01-01T10:00:00.1234567",
        "2024-01-01T10:00:00+0300",
        "2024-01-01T10:00:60Z",
        "0000-01-01",
    ]
    assert_expression_results(
        spark,
        "string",
        times.parse_timestamp("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_integer_truncation_formatting_and_parsing(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.truncate_to_bigint("x"),
        {-1.9: -1, 2.0**63: None, -(2.0**63): -(2**63), None: None},
    )
    assert_expression_results(
        spark,
        "double",
        numbers.format_integer_part("x"),
        {904.7: "904", 1e7: "10000000", 1e20: "1" + "0" * 20, None: None},
    )
    assert_expression_results(
        spark,
        "string",
        numbers.integer_from_text("x"),
        {" +7\xa0": 7, "1.0": None, "٣": None, "9" * 20: None},
    )


def test_decimal_from_text_accepts_only_plain_notation(spark):
    assert_expression_results(
        spark,
        "string",
        numbers.decimal_from_text("x"),
        {"-1.5": -1.5, "1e3": None, "1\n": None, ".5": None},
    )


def test_last_equal_width_bin_includes_upper_bound(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.equal_width_bin("x", 0.0, 10.0, 5),
        {0.0: 0, 1.99: 0, 2.0: 1, 10.0: 4, None: None},
    )


def test_uppercasing_ignores_turkish_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        (actual,) = spark.sql(
            f"SELECT {text.normalize_category(literal(' crédit'))}"
        ).first()
    finally:
        locale_class.setDefault(original_locale)
    assert actual == "CRÉDIT"
