"""Shared utilities for the file readers.

A reader takes a DataFrame with one row per file: its ``body`` and any identifying columns, which
are carried through to every output row. The input can come from a table of landed files or a folder.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import (
    aggregate,
    assign,
    collect_bounded,
    project,
    create_local_dataframe,
)
from riskloom.schema import ANY_TEXT

UNREADABLE_FILE_REASON = "the file was lost or cannot be opened"
HIDDEN_FILE_REASON = (
    "Spark opens no file or folder whose name begins with _ or . or ends in ._COPYING_"
)
FILE_PATH_COLUMN = "_metadata.file_path"

_MAX_COLUMNS = 20_000
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^=/]*(/|$))|\._COPYING_(/|$)")


@dataclass(frozen=True)
class Parsed:
    """A reader's result. Rows of ``frame`` with a non-null ``reason`` are rejected; the rest are valid."""

    frame: DataFrame
    row_columns: Sequence[str]
    reject_columns: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return project(self.frame.filter("reason IS NULL"), self.row_columns)

    @property
    def rejects(self) -> DataFrame:
        return project(
            self.frame.filter("reason IS NOT NULL"), [*self.reject_columns, "reason"]
        )

    def staged(self) -> "Parsed":
        """Return a copy staged as Parquet, so parsing runs only once and later reads can prune columns."""
        return replace(self, frame=storage.stage_parquet(self.frame, "parsed"))


def read_folder(
    spark: SparkSession,
    path: str,
    extension: str | None = None,
    mark_hidden: bool = False,
) -> DataFrame:
    """Recursively read files as ``file_id, file_name, body``, optionally filtering by extension.

    Spark's scan skips empty and hidden files (see :data:`HIDDEN_FILE_REASON`), so they are added from
    a directory listing. Hidden files get a null body; ``mark_hidden`` flags them in a ``hidden`` column.
    """
    reader = spark.read.format("binaryFile").options(**folder_options(extension))
    scanned_df = project(
        reader.load(str(path)),
        [],
        {"file_name": FILE_PATH_COLUMN, "body": "content", "hidden": "false"},
    )
    skipped_files = [
        (
            uri.replace(":///", ":/"),
            None if _HIDDEN_PATH_PATTERN.search(relative_path) else b"",
        )
        for uri, relative_path, size in storage.walk_files(spark, path)
        if (not size or _HIDDEN_PATH_PATTERN.search(relative_path))
        and (not extension or uri.lower().endswith(f".{extension}"))
    ]
    skipped_df = assign(
        create_local_dataframe(spark, skipped_files, "file_name string, body binary"),
        {"hidden": "body IS NULL"},
    )
    files_df = add_file_id(scanned_df.union(skipped_df))
    return files_df if mark_hidden else files_df.drop("hidden")


def folder_options(extension: str | None = None) -> dict:
    """Return reader options for a recursive scan with an optional case-insensitive extension filter."""
    extension_glob = "".join(
        f"[{char.lower()}{char.upper()}]" for char in extension or ""
    )
    return {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{extension_glob}" if extension else "*",
    }


def add_file_id(df: DataFrame) -> DataFrame:
    """URL-decode ``file_name`` and add its hash as a leading ``file_id`` column."""
    decoded_df = assign(df, {"file_name": "url_decode(replace(file_name, '+', '%2B'))"})
    return decoded_df.selectExpr("xxhash64(file_name) AS file_id", "*")


def file_columns(files_df: DataFrame) -> list[str]:
    """Return the columns that identify a file."""
    return [name for name in files_df.columns if name != "body"]


def infer_widest_types(cells_df: DataFrame) -> dict[str, str]:
    """Infer each column's common type from ``(name, place, kind)`` cells, in column order.

    ``kind`` is ``bigint``, ``double`` or null for an empty cell. Any other value is treated as text.
    """
    agg_exprs = {
        "place": "min(place)",
        "kinds": "collect_set(if(kind NOT IN ('bigint', 'double'), 'text', kind))",
    }
    column_stats = collect_bounded(
        aggregate(cells_df, ["name"], agg_exprs).orderBy("place", "name"),
        _MAX_COLUMNS,
        "columns",
    )
    return {
        name: max(dtypes) if dtypes and "text" not in dtypes else ANY_TEXT
        for name, _, dtypes in column_stats
    }


def body_text_expr(files_df: DataFrame) -> str:
    """Build an expression for ``body`` as a string, decoding binary as UTF-8 and stripping its BOM."""
    if dict(files_df.dtypes)["body"] == "string":
        return "body"
    return "make_valid_utf8(string(if(startswith(body, X'EFBBBF'), substring(body, 4), body)))"
