"""Queries that profile raw transactions and payments, and reconcile the raw data with its CSV export."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import boxplots, distributions, profiling, reconciliation
from riskloom.plans.explore import CHARTED_CATEGORIES, explore_raw
from riskloom.schema import ROLES
from riskloom.sources.csv_files import read_csv
from riskloom.sources.sinks import publish_table
from riskloom.sources.tables import load_table
from riskloom.storage import join, new_folder


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_transactions")


def _load_reconciliation_sources(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    csv_df = read_csv(
        load_table(spark, data_dir, "csv_files").select("file_id", "body")
    ).rows
    return {"sheet": _load_raw(spark, data_dir), "csv": csv_df}


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every raw column with counts, string modes and numeric distribution statistics."""
    return profiling.compute_summary_statistics(_load_raw(spark, data_dir))


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw transactions in a single scan, with approximate distinct counts and quartiles."""
    return profiling.compute_approximate_summary(_load_raw(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns that contain nulls by null count and write the result as CSV."""
    output_path = join(new_folder(spark, "profile"), "missing_values.csv")
    return publish_table(
        profiling.count_missing_values(_load_raw(spark, data_dir)), output_path
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of four raw categorical columns, ranked by descending frequency."""
    return profiling.compute_value_counts(
        _load_raw(spark, data_dir), CHARTED_CATEGORIES
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each raw numeric column."""
    return distributions.compute_histogram(_load_raw(spark, data_dir), ROLES.numbers)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each raw numeric column."""
    return distributions.estimate_kernel_density(
        _load_raw(spark, data_dir), ROLES.numbers
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all raw numeric columns."""
    return profiling.compute_correlation_matrix(_load_raw(spark, data_dir))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the raw numeric columns."""
    return boxplots.compute_box_statistics(_load_raw(spark, data_dir), ROLES.numbers)


def grouped_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for the numeric payment columns by product category."""
    return boxplots.compute_grouped_box_statistics(
        load_table(spark, data_dir, "payments"), ROLES.numbers, "product_category"
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions with numeric values outside the IQR fences."""
    return boxplots.find_outliers(_load_raw(spark, data_dir), ROLES.numbers, ROLES.key)


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric payment columns by product category."""
    return distributions.compute_pairwise_density(
        load_table(spark, data_dir, "payments"), ROLES.numbers, "product_category"
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that differ between the spreadsheet load and the CSV export."""
    sum_columns = {"amount": ROLES.amount, "value": ROLES.value}
    return reconciliation.reconcile_rows(
        _load_reconciliation_sources(spark, data_dir), ROLES.key, sum_columns
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and column totals between the spreadsheet load and the CSV export."""
    return reconciliation.reconcile_totals(
        _load_reconciliation_sources(spark, data_dir), [*ROLES.numbers, ROLES.target]
    )


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric distributions in the spreadsheet load and CSV export, as totals can hide differences."""
    return reconciliation.reconcile_summaries(
        _load_reconciliation_sources(spark, data_dir), ROLES.numbers
    )


def explore_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory reports for the raw transactions and return the column overview."""
    sources = _load_reconciliation_sources(spark, data_dir)
    return explore_raw(
        sources["sheet"], sources["csv"], new_folder(spark, "explore")
    ).drop("data_type")
