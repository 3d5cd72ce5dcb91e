"""Clean raw data, uploaded workbooks or files with any schema, and publish them as CSV and JSON Lines."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.operators.cleaning import RULES, Cleaner, CleaningRules, drop_incomplete
from riskloom.plans.ingest import OPTIONS, ReaderOptions, load_any_table, quarantine
from riskloom.schema import SHEET_TRANSACTION_SCHEMA
from riskloom.sources.files import read_folder
from riskloom.sources.sinks import write_table
from riskloom.sources.workbooks import DEFAULT_SHEET, read_sheet


class PreprocessResult(NamedTuple):
    """The clean table, the fitted cleaner, and the run's report as written to ``cleaning.json``."""

    table: DataFrame
    cleaner: Cleaner
    report: dict


def clean(raw_df: DataFrame, cleaner: Cleaner, output_dir: str) -> PreprocessResult:
    """Apply a cleaner, stage the result and write a report. Deduplication is the only shuffle."""
    deduplicated, input_count = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: storage.stage_parquet(
                cleaner.convert(cleaner.fill(raw_df).distinct()), "clean"
            ),
            raw_df.count,
        ],
    )
    report = {
        "rows_loaded": input_count,
        "repeated_rows_removed": input_count - deduplicated.count(),
        "fill_values": dict(cleaner.imputer.values),
        "converted": dict(cleaner.types),
    }
    storage.save_json(
        raw_df.sparkSession, storage.join(output_dir, "cleaning.json"), report
    )
    return PreprocessResult(
        drop_incomplete(deduplicated, cleaner.rules.times), cleaner, report
    )


def preprocess(
    raw_df: DataFrame,
    output_dir: str,
    rules: CleaningRules = RULES,
    compress: bool = True,
) -> PreprocessResult:
    """Clean ``raw_df`` using ``rules`` and write ``clean.csv`` and ``clean.json``, overwriting existing output.

    Part files are gzipped unless ``compress`` is false.
    """
    result = clean(raw_df, Cleaner.fit(raw_df, rules), output_dir)
    paths = [storage.join(output_dir, name) for name in ("clean.csv", "clean.json")]
    run_concurrently(
        raw_df.sparkSession,
        [partial(write_table, result.table, path, compress=compress) for path in paths],
    )
    return result


def preprocess_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    rules: CleaningRules,
    options: ReaderOptions = OPTIONS,
    compress: bool = True,
) -> PreprocessResult:
    """Run :func:`preprocess` on files with any schema, staging them to avoid reparsing on each cleaning scan."""
    staged = storage.stage_parquet(
        load_any_table(spark, paths, output_dir, options), "loaded"
    )
    return preprocess(staged, output_dir, rules, compress)


def preprocess_workbooks(
    files: DataFrame,
    output_dir: str,
    sheet: str = DEFAULT_SHEET,
    rules: CleaningRules = RULES,
) -> PreprocessResult:
    """Clean the named sheet of all workbooks as one table, quarantining rejected files with a reason."""
    valid_rows = quarantine(read_sheet(files, sheet), output_dir).rows
    return preprocess(valid_rows.select(*SHEET_TRANSACTION_SCHEMA), output_dir, rules)


def preprocess_workbook_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sheet: str = DEFAULT_SHEET,
    rules: CleaningRules = RULES,
) -> PreprocessResult:
    """Run :func:`preprocess_workbooks` on all files under ``input_dir``."""
    return preprocess_workbooks(read_folder(spark, input_dir), output_dir, sheet, rules)
