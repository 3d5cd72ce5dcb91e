"""Queries that ingest landed files and export tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.partitioning import spread
from riskloom.plans.ingest import load_landing_area, quarantine
from riskloom.sources import conll, csv_files, json_files, workbooks
from riskloom.sources.files import Parsed
from riskloom.sources.sinks import publish_table, write_table
from riskloom.sources.tables import load_table, table_path
from riskloom.storage import join, new_folder

LANDING_TABLES = ("csv_files", "json_files", "workbook_files", "conll_files")


def load_landed_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the ID, name and body of each file in a landing table."""
    return load_table(spark, data_dir, table_name).select(
        "file_id", "file_name", "body"
    )


def _quarantine_rejects(spark: SparkSession, parsed: Parsed) -> DataFrame:
    return quarantine(parsed, new_folder(spark, "ingest")).rows.drop("file_name")


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed transactions, quarantining malformed lines."""
    return _quarantine_rejects(
        spark, csv_files.read_csv(load_landed_files(spark, data_dir, "csv_files"))
    )


def bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines with their source file, raw text and first error."""
    return csv_files.read_csv(load_landed_files(spark, data_dir, "csv_files")).rejects


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per CSV export and across all exports to expose schema drift."""
    return csv_files.infer_types(
        load_landed_files(spark, data_dir, "csv_files").drop("file_name")
    )


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from the JSON feeds in any supported layout, quarantining rejected files."""
    return _quarantine_rejects(
        spark, json_files.read_json(load_landed_files(spark, data_dir, "json_files"))
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each uploaded workbook's 'data' sheet into one raw table, quarantining rejected files."""
    return _quarantine_rejects(
        spark,
        workbooks.read_sheet(load_landed_files(spark, data_dir, "workbook_files")),
    )


def read_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of every sheet in the uploaded workbooks, quarantining corrupt files."""
    return _quarantine_rejects(
        spark,
        workbooks.read_cells(load_landed_files(spark, data_dir, "workbook_files")),
    )


def read_conll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CoNLL note files into tagged sentences, quarantining rejected files."""
    return _quarantine_rejects(
        spark, conll.read_conll(load_landed_files(spark, data_dir, "conll_files"))
    )


def load_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed file according to its extension and return its load status."""
    paths = [table_path(data_dir, table_name) for table_name in LANDING_TABLES]
    return load_landing_area(spark, paths, new_folder(spark, "landing")).drop(
        "file_name", "reason"
    )


def _export(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    raw_df = load_table(spark, data_dir, "raw_transactions")
    return publish_table(spread(raw_df), join(new_folder(spark, "export"), file_name))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw transactions as CSV and return the written data."""
    return _export(spark, data_dir, "transactions.csv")


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw transactions as JSON Lines and return the written data."""
    return _export(spark, data_dir, "transactions.json")


def export_conll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tagged notes in CoNLL format and return each note's text block."""
    notes_df = load_table(spark, data_dir, "tagged_notes")
    write_table(notes_df, join(new_folder(spark, "export"), "notes.conll"))
    return conll.add_conll_blocks(notes_df).select("note_id", "line_count", "block")
