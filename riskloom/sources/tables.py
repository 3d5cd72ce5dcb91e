"""Read the platform's Parquet tables with explicit schemas.

The tables store UTC timestamps without a time zone. Declaring them as ``timestamp`` yields the same
instants in every session time zone, and avoids a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.schema import (
    CLEAN_TRANSACTION_SCHEMA,
    RFMS_COLUMNS,
    SHEET_TRANSACTION_SCHEMA,
    to_ddl,
)

_LANDED_FILE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
}

TABLE_SCHEMAS = {
    "payments": CLEAN_TRANSACTION_SCHEMA | {"recorded_at": "timestamp"},
    "raw_transactions": SHEET_TRANSACTION_SCHEMA,
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "csv_files": _LANDED_FILE_SCHEMA | {"body": "string"},
    "json_files": _LANDED_FILE_SCHEMA | {"body": "string"},
    "workbook_files": _LANDED_FILE_SCHEMA | {"body": "binary"},
    "conll_files": _LANDED_FILE_SCHEMA | {"body": "string"},
    "tagged_notes": {
        "note_id": "bigint",
        "tokens": "array<string>",
        "token_labels": "array<string>",
    },
    "model_features": {
        "feature": "string",
        "feature_no": "int",
        "clip_low": "double",
        "clip_high": "double",
        "centre": "double",
        "spread": "double",
        "weight": "double",
    },
    "model_bins": {
        "bin_id": "bigint",
        "feature": "string",
        "category": "string",
        "lower_bound": "double",
        "upper_bound": "double",
        "woe": "double",
    },
    "model_centres": {"cluster_no": "bigint"} | dict.fromkeys(RFMS_COLUMNS, "double"),
}

FILES_PER_BATCH = 256


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to ``<table_name>.parquet``, which may be a single file or a directory."""
    return storage.join(data_dir, f"{table_name}.parquet")


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table using its schema from :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table listed in :data:`TABLE_SCHEMAS`, picking up part files as they are added."""
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    return stream_folder(spark, table_path(data_dir, f"{{{table_name}}}"), table_name)
