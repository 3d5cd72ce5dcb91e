"""Tests for customer aggregates, scalers and categorical encoders."""

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import customers
from riskloom.operators.cleaning import parse_timestamp_column
from riskloom.operators.encoding import LabelEncoder, OneHotEncoder
from riskloom.operators.scaling import (
    Scaler,
    fit_clipped_scaler,
    fit_scaler,
    fit_winsorizer,
)
from riskloom.schema import Roles
from tests.support import assert_same_rows, column, physical_plan

ROLES = Roles(
    customer="who", time="at", amount="sum", value="size", numbers=("sum", "size")
)


@pytest.fixture
def ledger(spark):
    rows = [
        ("u1", 1000.0, 1000.0, "2018-12-30T10:00:00Z"),
        ("u1", -200.0, 200.0, "2018-12-31T22:30:00Z"),
        ("u1", 400.0, None, "2019-01-01T20:00:00Z"),
        ("u2", 5000.0, 5000.0, "2018-12-01T00:00:00Z"),
        ("u3", None, None, "2019-01-01T01:00:00Z"),
        (None, 300.0, 300.0, "2019-01-02T01:00:00Z"),
    ]
    return parse_timestamp_column(
        create_local_dataframe(
            spark, rows, "who string, sum double, size double, at string"
        ),
        "at",
    )


def numbers(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def words(spark, values):
    return create_local_dataframe(spark, enumerate(values), "id int, c string")


def test_customer_aggregates(ledger):
    expected = [
        ("u1", 1200.0, 400.0, 3, 600.0, 3),
        ("u2", 5000.0, 5000.0, 1, 0.0, 1),
        ("u3", 0.0, None, 0, 0.0, 1),
    ]
    assert_same_rows(customers.compute_customer_aggregates(ledger, ROLES), expected)


def test_recency_counts_whole_days_to_global_latest_payment(ledger):
    expected = [
        ("u1", 0, 3, 1200.0, 600.0, 3),
        ("u2", 32, 1, 5000.0, 5000.0, 1),
        ("u3", 1, 1, 0.0, None, 1),
    ]
    assert_same_rows(customers.compute_customer_rfms(ledger, ROLES), expected)


def test_customer_aggregates_use_column_pruning_and_partial_aggregation(payments):
    plan = physical_plan(customers.compute_customer_aggregates(payments))
    assert "ReadSchema: struct<customer_id:string,amount:double>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_winsorizing_interpolates_and_keeps_nulls(spark):
    df = numbers(spark, [1.0, 2.0, 3.0, 10.0, None])
    assert_same_rows(
        fit_winsorizer(df, ["x"]).transform(df),
        [(1.03,), (2.0,), (3.0,), (9.79,), (None,)],
    )


@pytest.mark.parametrize("mode", ["standard", "minmax"])
def test_constant_column_scales_to_zero(spark, mode):
    df = numbers(spark, [0.1] * 21 + [None])
    assert column(fit_scaler(df, ["x"], mode).transform(df), "x") == [0.0] * 21 + [None]


def test_unknown_scaling_mode_raises(spark):
    with pytest.raises(ValueError, match="Unknown scaling mode"):
        fit_scaler(numbers(spark, [1.0]), ["x"], "robust")


def test_reloaded_scaler_transforms_new_data_without_refitting(spark, tmp_path):
    fit_scaler(numbers(spark, [1.0, 3.0]), ["x"]).save(
        spark, str(tmp_path / "scaler.json")
    )
    assert column(
        Scaler.load(spark, str(tmp_path / "scaler.json")).transform(
            numbers(spark, [12.0])
        ),
        "x",
    ) == [10.0]


@pytest.mark.parametrize("mode", ["standard", "minmax"])
def test_clipped_scaler_matches_sequential_clip_scale_clip(spark, mode):
    values = np.random.default_rng(2).lognormal(0, 2, 57)
    clipped = values.clip(*np.quantile(values, [0.01, 0.99]))
    scaled = (
        (clipped - clipped.mean()) / clipped.std()
        if mode == "standard"
        else (clipped - clipped.min()) / np.ptp(clipped)
    )
    df = numbers(spark, values)
    actual = column(fit_clipped_scaler(df, ["x"], mode).transform(df), "x")
    assert actual == pytest.approx(scaled.clip(*np.quantile(scaled, [0.01, 0.99])))


def test_reloaded_label_encoder_assigns_codes_in_lexicographic_order(spark, tmp_path):
    LabelEncoder.fit(words(spark, ["2", "10", None, "z", "2"]), ["c"]).save(
        str(tmp_path)
    )
    encoded_df = LabelEncoder.load(spark, str(tmp_path)).transform(
        words(spark, ["10", "2", None, "nan", "z", "new"])
    )
    assert column(encoded_df, "c") == [0, 1, 2, 2, 3, None]


@pytest.mark.parametrize("large", [False, True])
def test_one_hot_encodes_null_last_and_unseen_categories_as_zeros(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    encoded_df = OneHotEncoder.fit(words(spark, ["z", None, "a"]), ["c"]).add_flags(
        words(spark, ["z", None, "new"])
    )
    expected = [
        (0, "z", [0.0, 1.0, 0.0], "c_z"),
        (1, None, [0.0, 0.0, 1.0], "c_nan"),
        (2, "new", [0.0] * 3, None),
    ]
    assert_same_rows(encoded_df, expected)


def test_categories_differing_only_in_case_get_distinct_columns(spark):
    df = words(spark, ["tv", "TV", None])
    encoded_df = OneHotEncoder.fit(df, ["c"]).transform(df)
    assert encoded_df.columns == ["id", "c_TV", "c_tv_", "c_nan"]
    assert_same_rows(
        encoded_df, [(0, 0.0, 1.0, 0.0), (1, 1.0, 0.0, 0.0), (2, 0.0, 0.0, 1.0)]
    )
