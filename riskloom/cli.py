"""Run the batch and streaming jobs from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import storage
from riskloom.functions.frames import assign
from riskloom.modeling.tuning import GRIDS, FitLimits
from riskloom.operators.cleaning import (
    CleaningRules,
    cast_codes_to_string,
    timestamp_expr,
    nan_to_null,
)
from riskloom.plans import (
    end_to_end,
    explore,
    features,
    ingest,
    monitoring,
    preprocess,
    refresh,
    segmentation,
    serving,
    training,
)
from riskloom.schema import ARRIVAL_TIME_COLUMN, SHEET_TRANSACTION_SCHEMA, Roles
from riskloom.session import start_session
from riskloom.sources import csv_files
from riskloom.sources.sinks import read_table
from riskloom.sources.tables import stream_folder
from riskloom.streaming import cleaning as stream_cleaning
from riskloom.streaming import ingest as stream_ingest
from riskloom.streaming import monitors
from riskloom.streaming import scoring as stream_scoring

_CONFIG_SECTIONS = ("roles", "reader", "cleaning", "grids", "limits")
_OPTIONS = {
    "segments": {
        "type": int,
        "help": "number of customer segments; by default the best from 2 to 10",
    },
    "export": {
        "required": True,
        "help": "folder of CSV exports of the same transactions",
    },
    "history": {
        "required": True,
        "help": "raw table to fit the fill values on at the first start",
    },
    "model": {
        "required": True,
        "help": "folder of a saved model, or of the deployed model's tables",
    },
    "sheet": {"default": "data", "help": "name of the sheet to read"},
    "delimiter": {"default": ",", "help": "field delimiter of the CSV files"},
    "every": {
        "help": "keep running with this pause between batches, such as '1 minute'"
    },
}


class JobContext:
    """Job inputs and configuration, resolved from the command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.arguments = args
        self.output = args.output
        settings = storage.load_json(spark, args.settings) if args.settings else {}
        if unknown_sections := settings.keys() - _CONFIG_SECTIONS:
            raise ValueError(
                f"Unknown sections in {args.settings}: {', '.join(sorted(unknown_sections))}"
            )
        self.roles = Roles(**settings.get("roles", {}))
        self.rules = CleaningRules(**settings.get("cleaning", {}))
        self.grids = settings.get("grids", GRIDS)
        self.reader = ingest.ReaderOptions(**settings.get("reader", {}))
        self.limits = FitLimits(**settings.get("limits", {}))

    def read(self, path: str) -> DataFrame:
        """Read a transaction table. CSV id columns are read as strings even if they look numeric."""
        id_cols = [
            self.roles.key,
            self.roles.customer,
            *(c for c in SHEET_TRANSACTION_SCHEMA if c.endswith("_id")),
        ]
        options = {
            "text_columns": [*id_cols, *self.reader.text_columns],
            "multi_line": self.reader.multi_line,
        }
        return read_table(self.spark, path, delimiter=self.reader.delimiter, **options)

    @cached_property
    def table(self) -> DataFrame:
        return self.read(self.arguments.input)

    @property
    def training(self) -> tuple:
        return self.roles, self.grids, self.limits, self.arguments.segments

    def ledger(self, *extra_time_cols: str) -> DataFrame:
        """Return the input, restoring types lost in CSV, JSON and timezone-naive Parquet timestamps."""
        time_exprs = {
            name: timestamp_expr(self.table, name)
            for name in (self.roles.time, *extra_time_cols)
        }
        return cast_codes_to_string(
            assign(nan_to_null(self.table), time_exprs), self.roles.categories
        )

    def stream(self, table_name: str) -> DataFrame:
        return stream_folder(self.spark, self.arguments.input, table_name)

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.arguments.every}
            if self.arguments.every
            else {"availableNow": True}
        )


def _load(run: JobContext) -> dict:
    """Load a folder of CSV, JSON, xlsx and CoNLL files, detecting each format by file extension."""
    load_log_df = ingest.load_landing_area(
        run.spark, [run.arguments.input], run.output, run.reader
    )
    return dict(load_log_df.groupBy("status").count().collect())


def _explore(run: JobContext) -> None:
    """Profile a raw table and compare its totals with a CSV export."""
    lines_df = csv_files.read_folder_lines(run.spark, run.arguments.export)
    export_df = csv_files.parse_lines(lines_df, delimiter=run.arguments.delimiter).rows
    explore.explore_raw(run.table, export_df, run.output)


def _preprocess(run: JobContext) -> dict:
    """Clean a raw table and publish it as CSV and JSON Lines."""
    return preprocess.preprocess(run.table, run.output, run.rules).report


def _preprocess_workbooks(run: JobContext) -> dict:
    """Clean a folder of workbooks as one table and publish it."""
    input_dir = run.arguments.input
    sheet = run.arguments.sheet
    return preprocess.preprocess_workbook_folder(
        run.spark, input_dir, run.output, sheet, run.rules
    ).report


def _clean_files(run: JobContext) -> dict:
    """Load files with any schema based on their extension, apply the configured cleaning rules and publish them."""
    return preprocess.preprocess_files(
        run.spark, [run.arguments.input], run.output, run.rules, run.reader
    ).report


def _segment(run: JobContext) -> dict:
    """Fit customer segments on a ledger and publish them with their reports."""
    customers_df = segmentation.segment_customers(
        run.ledger(), run.output, run.arguments.segments, run.roles
    )
    return dict(customers_df.groupBy("rfms_label").count().collect())


def _features(run: JobContext) -> dict:
    """Build the feature table from a ledger."""
    return features.build_features(
        run.ledger(), run.output, run.roles, run.arguments.segments
    ).report


def _train(run: JobContext) -> dict:
    """Train and tune the classifiers on a ledger and save the best model."""
    return training.train(run.ledger(), run.output, *run.training).report()


def _raw_to_model(run: JobContext) -> dict:
    """Run the end-to-end pipeline on a raw table and save the best model, resuming any interrupted run."""
    return end_to_end.raw_to_model(
        run.table, run.output, run.rules, *run.training
    ).report()


def _score(run: JobContext) -> None:
    """Score every payment in a ledger."""
    serving.score_ledger(run.ledger(), run.arguments.model, run.output)


def _score_raw(run: JobContext) -> dict:
    """Clean a raw table using the model's saved imputation values, then score it."""
    serving.score_raw(run.table, run.arguments.model, run.output, rules=run.rules)
    return storage.load_json(run.spark, storage.join(run.output, "cleaning.json"))


def _backtest(run: JobContext) -> None:
    """Score each payment using the data available at its arrival time, and report monthly model performance."""
    monitoring.backtest(
        run.ledger(ARRIVAL_TIME_COLUMN), run.arguments.model, run.output
    )


def _drift(run: JobContext) -> None:
    """Report monthly feature drift for a ledger using the model's bins."""
    monitoring.write_drift_report(run.ledger(), run.arguments.model, run.output)


def _serve(run: JobContext) -> dict:
    """Process a table of scoring requests."""
    responses_df = serving.serve_requests(run.table, run.arguments.model, run.output)
    return dict(responses_df.groupBy("status").count().collect())


def _refresh(run: JobContext) -> None:
    """Merge newly recorded payments into a stored customer table."""
    store = refresh.RfmsStore(run.spark, run.output, run.roles)
    store.merge(run.ledger(store.arrival))


def _stream_csv(run: JobContext) -> StreamingQuery:
    """Load CSV exports from a folder as they land."""
    lines_df = csv_files.stream_folder_lines(run.spark, run.arguments.input)
    return stream_ingest.start_ingest(
        lines_df, run.output, run.arguments.delimiter, run.trigger
    )


def _stream_clean(run: JobContext) -> StreamingQuery:
    """Clean raw transactions as their Parquet files arrive."""
    cleaner = stream_cleaning.load_or_fit_cleaner(
        run.read(run.arguments.history), run.output, run.rules
    )
    return stream_cleaning.start_cleaning(
        run.stream("raw_transactions"), cleaner, run.output, run.trigger
    )


def _stream_customers(run: JobContext) -> StreamingQuery:
    """Incrementally update per-customer amount aggregates."""
    return monitors.start_customer_aggregates(
        run.stream("payments"), run.output, run.roles, run.trigger
    )


def _stream_default_rate(run: JobContext) -> StreamingQuery:
    """Incrementally update the daily default rate."""
    return monitors.start_default_rate(
        run.stream("payments"), run.output, run.roles, run.trigger
    )


def _stream_woe(run: JobContext) -> StreamingQuery:
    """Incrementally update the weight of evidence (WoE) for each category."""
    return monitors.start_woe(
        run.stream("payments"), run.output, run.roles, run.trigger
    )


def _stream_scores(run: JobContext) -> StreamingQuery:
    """Score requests as their Parquet files arrive."""
    return stream_scoring.start_scoring(
        run.stream("scoring_requests"), run.arguments.model, run.output, run.trigger
    )


JOBS: dict[str, tuple[Callable[[JobContext], object], Sequence[str]]] = {
    "load": (_load, []),
    "explore": (_explore, ["export", "delimiter"]),
    "preprocess": (_preprocess, []),
    "preprocess-workbooks": (_preprocess_workbooks, ["sheet"]),
    "clean-files": (_clean_files, []),
    "segment": (_segment, ["segments"]),
    "features": (_features, ["segments"]),
    "train": (_train, ["segments"]),
    "raw-to-model": (_raw_to_model, ["segments"]),
    "score": (_score, ["model"]),
    "score-raw": (_score_raw, ["model"]),
    "backtest": (_backtest, ["model"]),
    "drift": (_drift, ["model"]),
    "serve": (_serve, ["model"]),
    "refresh": (_refresh, []),
    "stream-csv": (_stream_csv, ["delimiter", "every"]),
    "stream-clean": (_stream_clean, ["history", "every"]),
    "stream-customers": (_stream_customers, ["every"]),
    "stream-default-rate": (_stream_default_rate, ["every"]),
    "stream-woe": (_stream_woe, ["every"]),
    "stream-scores": (_stream_scores, ["model", "every"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its report, if any."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "input", help="a folder, or a table ending in .parquet, .csv or .json"
        )
        subparser.add_argument("output", help="folder for the job's results")
        subparser.add_argument(
            "--settings",
            help=f"JSON file with any of the sections {', '.join(_CONFIG_SECTIONS)}",
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job, _ = JOBS[args.job]
    spark = SparkSession.getActiveSession() or start_session(f"riskloom {args.job}")
    result = job(JobContext(spark, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))
