"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.csv_files import explode_data_lines
from riskloom.sources.tables import load_table, stream_table
from riskloom.storage import new_folder
from riskloom.streaming import cleaning, ingest, monitors, scoring


def ingest_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return each file's control totals."""
    output_dir = new_folder(spark, "stream")
    files_df = stream_table(spark, data_dir, "csv_files").drop("landed_at")
    ingest.start_ingest(explode_data_lines(files_df), output_dir).awaitTermination()
    return ingest.compute_control_totals(spark, output_dir)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw transactions as a stream, using precomputed imputation values."""
    output_dir = new_folder(spark, "stream")
    cleaner = cleaning.load_or_fit_cleaner(
        load_table(spark, data_dir, "raw_transactions"), output_dir
    )
    cleaning.start_cleaning(
        stream_table(spark, data_dir, "raw_transactions"), cleaner, output_dir
    ).awaitTermination()
    return cleaning.read_clean(spark, output_dir)


def stream_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute per-customer amount aggregates from the payments stream."""
    output_dir = new_folder(spark, "stream")
    monitors.start_customer_aggregates(
        stream_table(spark, data_dir, "payments"), output_dir
    ).awaitTermination()
    return monitors.customer_table(spark, output_dir).read()


def stream_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the default rate per local date from the payments stream."""
    output_dir = new_folder(spark, "stream")
    monitors.start_default_rate(
        stream_table(spark, data_dir, "payments"), output_dir
    ).awaitTermination()
    return monitors.daily_table(spark, output_dir).read()


def stream_woe_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each category's weight of evidence from the payments stream."""
    output_dir = new_folder(spark, "stream")
    monitors.start_woe(
        stream_table(spark, data_dir, "payments"), output_dir
    ).awaitTermination()
    return monitors.woe_table(spark, output_dir).read()


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream with the deployed model."""
    output_dir = new_folder(spark, "stream")
    scoring.start_scoring(
        stream_table(spark, data_dir, "scoring_requests"), data_dir, output_dir
    ).awaitTermination()
    return scoring.read_scores(spark, output_dir)
