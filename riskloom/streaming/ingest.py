"""Ingest CSV exports as they land, processing each file exactly once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.frames import aggregate
from riskloom.schema import TRANSACTION_SCHEMA, to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.csv_files import parse_lines
from riskloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    cached,
    ensure_parallelism,
    start,
)

_FILE_SCHEMA = "file_id bigint, file_name string"


def start_ingest(
    lines_df: DataFrame,
    output_dir: str,
    delimiter: str = ",",
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append valid rows to ``transactions/`` and rejected lines, with their source file, to ``quarantine/``.

    ``lines_df`` comes from ``stream_folder_lines`` for a directory of CSV files, or from
    ``explode_data_lines`` for a streamed table of landed files.
    """
    transactions, quarantine = (
        BatchTable(lines_df.sparkSession, output_dir, name)
        for name in ("transactions", "quarantine")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(ensure_parallelism(batch_df), delimiter=delimiter)
        with cached(parsed.frame):
            transactions.append(parsed.rows, batch_id)
            quarantine.append(parsed.rejects, batch_id)

    return start(
        lines_df.sparkSession,
        lines_df.writeStream.foreachBatch(ingest_batch),
        output_dir,
        trigger,
    )


def read_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid transactions ingested so far."""
    return BatchTable(spark, output_dir, "transactions").read(
        f"{_FILE_SCHEMA}, {to_ddl(TRANSACTION_SCHEMA)}"
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined lines, with their raw text and rejection reason."""
    return BatchTable(spark, output_dir, "quarantine").read(
        f"{_FILE_SCHEMA}, line string, reason string"
    )


def compute_control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute valid and rejected row counts and the total amount per file from the two output tables."""
    valid_df = read_transactions(spark, output_dir).selectExpr(
        "file_id", "true AS is_good", "amount"
    )
    rejected_df = read_quarantine(spark, output_dir).selectExpr(
        "file_id", "false", "NULL"
    )
    agg_exprs = {
        "good_rows": "count_if(is_good)",
        "bad_rows": "count_if(NOT is_good)",
        "amount_sum": "coalesce(sum(amount), 0D)",
    }
    return aggregate(valid_df.union(rejected_df), ["file_id"], agg_exprs)
