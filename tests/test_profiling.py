"""Edge-case tests for profiling, distributions, reconciliation and metrics."""

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import (
    boxplots,
    distributions,
    metrics,
    profiling,
    reconciliation,
)
from riskloom.queries.features import approx_winsorize
from riskloom.queries.profiling import approx_summary
from riskloom.sources.tables import load_table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def degenerate(spark):
    rows = [(0.1, float(i), None, None) for i in range(30)]
    return create_local_dataframe(
        spark, rows, "constant double, rising double, nothing double, silent string"
    )


def assert_is_near_quantile(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_summary_is_within_error_bounds(spark, tables):
    raw = load_table(spark, tables, "raw_transactions").toPandas()
    summary_rows = approx_summary(spark, tables).collect()
    assert [row.column_name for row in summary_rows] == list(raw.columns)
    for row in summary_rows:
        values = raw[row.column_name].dropna()
        assert row.non_null_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.dtype == object:
            assert row[3:] == (None,) * 5
        else:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for probability, estimate in (
                (0.25, row.q25),
                (0.5, row.q50),
                (0.75, row.q75),
            ):
                assert_is_near_quantile(estimate, values, probability)


def test_approx_winsorize_clips_to_reported_bounds(spark, tables):
    payments = (
        load_table(spark, tables, "payments")
        .toPandas()
        .set_index("transaction_id")
        .sort_index()
    )
    clipped = (
        approx_winsorize(spark, tables)
        .toPandas()
        .set_index("transaction_id")
        .sort_index()
    )
    for name in ("amount", "txn_value"):
        (low,), (high,) = (
            clipped[f"{name}_low"].unique(),
            clipped[f"{name}_high"].unique(),
        )
        assert_is_near_quantile(low, payments[name].dropna(), 0.01)
        assert_is_near_quantile(high, payments[name].dropna(), 0.99)
        np.testing.assert_array_equal(clipped[name], payments[name].clip(low, high))


def test_summary_includes_null_only_columns(degenerate):
    summary_df = profiling.compute_summary_statistics(
        degenerate.select("nothing", "silent")
    )
    assert_same_rows(
        summary_df, [("nothing", 0, *[None] * 10), ("silent", 0, 0, *[None] * 9)]
    )


def test_overview_counts_signed_zeros_as_one_distinct_value(spark):
    df = create_local_dataframe(
        spark, [(0.0, ""), (-0.0, None)], "x double, note string"
    )
    expected = [
        ("x", 1, "double", True, 2, 0, 1, 1),
        ("note", 2, "string", False, 1, 1, 1, 1),
    ]
    assert_same_rows(profiling.build_table_overview(df), expected)


def test_correlation_is_null_for_constant_and_null_only_columns(degenerate):
    matrix = {
        (a, b): (count, value)
        for a, b, count, value in collect_rows(
            profiling.compute_correlation_matrix(degenerate)
        )
    }
    assert len(matrix) == 9
    assert matrix["rising", "rising"] == (30, pytest.approx(1))
    assert (
        matrix["constant", "rising"]
        == matrix["rising", "constant"]
        == matrix["constant", "constant"]
        == (30, None)
    )
    assert matrix["nothing", "rising"] == (0, None)


def test_histogram_of_constant_column_has_unit_range(degenerate):
    bins_df = distributions.compute_histogram(
        degenerate, ["constant", "nothing"], bins=2
    )
    assert_same_rows(
        bins_df, [("constant", 0, -0.4, 0.1, 0), ("constant", 1, 0.1, 0.6, 30)]
    )


def test_kernel_density_skips_constant_and_null_only_columns(degenerate):
    values = np.arange(30)
    bandwidth = np.arange(30).std(ddof=1) * 30**-0.2

    def compute_density(x):
        return float(
            np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean()
            / (bandwidth * np.sqrt(2 * np.pi))
        )

    density_df = distributions.estimate_kernel_density(
        degenerate, ["constant", "rising", "nothing"], points=3
    )
    assert_same_rows(
        density_df,
        [("rising", i, x, compute_density(x)) for i, x in enumerate((0.0, 14.5, 29.0))],
    )


def test_boxplot_whiskers_do_not_end_inside_iqr(spark):
    df = create_local_dataframe(
        spark, [("g", x) for x in (1.0, 1.0, 1.0, 101.0)], "g string, x double"
    )
    expected = ("x", 4, 1.0, 1.0, 26.0, 1.0, 26.0, 1)
    assert_same_rows(boxplots.compute_box_statistics(df, ["x"]), [expected])
    assert_same_rows(
        boxplots.compute_grouped_box_statistics(df, ["x"], "g"), [("g", *expected)]
    )


def test_reconcile_rows_reports_each_mismatch_type(spark):
    old_rows = [
        ("same", 1.0),
        ("gone", 1.0),
        ("twice", 1.0),
        ("twice", 1.0),
        ("off", 1.0),
        ("blank", None),
        (None, 1.0),
    ]
    new_rows = [
        ("same", 1.004),
        ("added", 1.0),
        ("twice", 2.0),
        ("off", 1.01),
        ("blank", 0.0),
    ]
    sources = {
        name: create_local_dataframe(spark, rows, "id string, x double")
        for name, rows in (("old", old_rows), ("new", new_rows))
    }
    mismatches_df = reconciliation.reconcile_rows(sources, "id", {"x": "x"})
    assert dict(collect_rows(mismatches_df.select("id", "status"))) == {
        "gone": "only_old",
        "added": "only_new",
        "twice": "count_differs",
        "off": "value_differs",
        "blank": "value_differs",
    }


def test_auc_counts_ties_as_half_and_undefined_rates_are_zero(spark):
    rows = [
        ("tied", 0.1, 0),
        ("tied", 0.4, 0),
        ("tied", 0.4, 1),
        ("tied", 0.8, 1),
        ("tied", 0.9, None),
        ("pure", 0.5, 0),
    ]
    metrics_df = metrics.evaluate(
        create_local_dataframe(spark, rows, "g string, p double, y int"),
        "p",
        "y",
        ["g"],
    )
    assert_same_rows(
        metrics_df,
        [
            ("tied", 1, 0, 1, 2, 0.75, 1.0, 0.5, 2 / 3, 0.875),
            ("pure", 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None),
        ],
    )
