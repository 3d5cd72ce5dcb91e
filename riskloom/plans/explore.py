"""Exploratory analysis of raw data: profiling, chart data and reconciliation of totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.concurrency import job_pool
from riskloom.operators import boxplots, distributions, profiling, reconciliation
from riskloom.schema import ROLES
from riskloom.sources.sinks import publish_table, write_report, write_table

CHARTED_CATEGORIES = ("currency_code", "product_category", "channel_id", "provider_id")


def explore_raw(
    raw_df: DataFrame,
    export_df: DataFrame,
    output_dir: str,
    numeric_columns: Sequence[str] = ROLES.numbers,
    categorical_columns: Sequence[str] = CHARTED_CATEGORIES,
    target: str = ROLES.target,
) -> DataFrame:
    """Write all reports for ``raw_df``, overwriting existing ones, and return the column overview.

    ``export_df`` is a second load of the same transactions, used to reconcile totals. The reports
    are independent and run concurrently, each reading only the columns it needs.
    """
    report_builders = {
        "missing_values.csv": lambda: profiling.count_missing_values(raw_df),
        "histogram.parquet": lambda: distributions.compute_histogram(
            raw_df, numeric_columns
        ),
        "kernel_density.parquet": lambda: distributions.estimate_kernel_density(
            raw_df, numeric_columns
        ),
        "value_counts.parquet": lambda: profiling.compute_value_counts(
            raw_df, categorical_columns
        ),
        "correlation_matrix.parquet": lambda: profiling.compute_correlation_matrix(
            raw_df
        ),
        "box_statistics.parquet": lambda: boxplots.compute_box_statistics(
            raw_df, numeric_columns
        ),
        "reconcile_totals.parquet": lambda: reconciliation.reconcile_totals(
            {"sheet": raw_df, "csv": export_df}, [*numeric_columns, target]
        ),
    }

    def write(name: str, build_report: Callable[[], DataFrame]) -> None:
        write_table(build_report(), storage.join(output_dir, name))

    with job_pool(raw_df.sparkSession) as submit:
        pending_writes = [
            submit(write, name, build_report)
            for name, build_report in report_builders.items()
        ]
        summary_df = publish_table(
            profiling.compute_summary_statistics(raw_df),
            storage.join(output_dir, "summary_statistics.parquet"),
        )
        overview_df = profiling.build_table_overview(raw_df, summary_df)
        write_report(overview_df, storage.join(output_dir, "overview.parquet"))
        for write in pending_writes:
            write.result()
    return overview_df
