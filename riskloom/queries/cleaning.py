"""Queries that clean raw transactions, as individual steps and as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import assign
from riskloom.functions.times import to_local_timestamp
from riskloom.operators import cleaning, conversion
from riskloom.operators.cleaning import DEFAULT_IMPUTE_STRATEGIES, RULES, Cleaner
from riskloom.operators.imputation import fit_imputer
from riskloom.plans.preprocess import preprocess, preprocess_workbooks
from riskloom.queries.files import load_landed_files
from riskloom.schema import UNNAMED_COLUMNS, ROLES
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import load_table
from riskloom.storage import join, new_folder

REQUIRED_MODELLING_COLUMNS = (
    "customer_id",
    "amount",
    "transaction_start_time",
    "fraud_result",
)
INTEGER_CANDIDATE_COLUMNS = (
    "account_id",
    "country_code",
    "amount",
    "pricing_strategy",
    "unnamed_17",
)


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_transactions")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unnamed columns and any raw rows missing a field required for modelling."""
    return cleaning.drop_incomplete(
        _load_raw(spark, data_dir).drop(*UNNAMED_COLUMNS), REQUIRED_MODELLING_COLUMNS
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in seven columns with the mean, median, mode or a constant."""
    strategies = DEFAULT_IMPUTE_STRATEGIES | {
        "product_category": "constant",
        "amount": "constant",
    }
    raw_df = _load_raw(spark, data_dir)
    to_impute = raw_df.select(
        ROLES.key, *(name for name in raw_df.columns if name in strategies)
    )
    return fit_imputer(to_impute, strategies).transform(to_impute)


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows and add each row's occurrence count."""
    return cleaning.deduplicate_with_counts(_load_raw(spark, data_dir))


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast candidate columns to bigint where all values convert, write the table and return the conversion report."""
    converted, report = conversion.convert_types(
        _load_raw(spark, data_dir), dict.fromkeys(INTEGER_CANDIDATE_COLUMNS, "bigint")
    )
    write_table(converted, join(new_folder(spark, "conversion"), "converted.parquet"))
    return report


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original string, UTC time and local time for each row with a parseable timestamp."""
    parsed = cleaning.parse_timestamp_column(
        _load_raw(spark, data_dir).select(ROLES.key, ROLES.time), ROLES.time, "utc_time"
    )
    with_local_time = assign(
        parsed, {"local_time": to_local_timestamp("utc_time", ROLES.zone)}
    )
    return with_local_time.withColumnRenamed(ROLES.time, "time_text")


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually entered category values to a canonical form."""
    categories_df = _load_raw(spark, data_dir).select(ROLES.key, *RULES.categories)
    return cleaning.standardize_categories(categories_df, RULES.categories)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning stage changes or removes."""
    raw_df = _load_raw(spark, data_dir)
    return Cleaner.fit(raw_df).audit(raw_df)


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw transactions, publish them as CSV and JSON Lines, and return the cleaned table."""
    return preprocess(_load_raw(spark, data_dir), new_folder(spark, "preprocess")).table


def preprocess_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all uploaded workbooks as one table, publish it and return it."""
    return preprocess_workbooks(
        load_landed_files(spark, data_dir, "workbook_files"),
        new_folder(spark, "preprocess"),
    ).table
