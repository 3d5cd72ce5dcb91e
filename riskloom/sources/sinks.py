"""Read and write tables, choosing the format from the path's extension.

A table is a directory of part files that executors write in parallel.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import storage
from riskloom.schema import to_ddl
from riskloom.sources.conll import TOKEN_COLUMNS, add_conll_blocks

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Use RFC 4180 instead of Spark's dialect: quotes are doubled, backslashes are literal, whitespace is preserved.
_CSV_OPTIONS = _TIMESTAMP_OPTIONS | {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_LINES_OPTIONS = _TIMESTAMP_OPTIONS | {"ignoreNullFields": False}
_FORMATS = {
    "csv": ("csv", _CSV_OPTIONS),
    "json": ("json", _JSON_LINES_OPTIONS),
    "jsonl": ("json", _JSON_LINES_OPTIONS),
    "parquet": ("parquet", {}),
    "conll": ("text", {}),
}
# Nearly every CSV and JSON Lines reader decompresses gzip natively.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
_INFERRED_NUMERIC_TYPES = {"int": "bigint", "bigint": "bigint", "double": "double"}
_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def write_table(
    frame: DataFrame,
    path: str,
    delimiter: str = ",",
    conll_columns: Sequence[str] = TOKEN_COLUMNS,
    compress: bool = False,
) -> None:
    """Write a DataFrame as CSV, JSON Lines, Parquet or CoNLL, replacing any existing table.

    The existing table is backed up as described in :func:`storage.write_folder`. A path containing
    anything other than table output is rejected, so a mistyped path cannot replace unrelated files.
    ``compress`` gzips the part files of text formats; Parquet is already compressed.
    """
    extension = table_extension(path, _FORMATS)
    if not _is_empty_or_table_dir(frame.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not the parts of an earlier table"
        )
    if extension == "conll":
        # Strip the block's trailing newline because the text writer appends its own.
        frame = add_conll_blocks(frame, conll_columns).selectExpr(
            "left(block, length(block) - 1)"
        )
    file_format, options = _FORMATS[extension]
    if compress and file_format != "parquet":
        options = options | _GZIP_OPTIONS
    writer = frame.write.format(file_format).options(
        sep=delimiter, lineSep="\n", **options
    )
    storage.write_folder(frame.sparkSession, path, writer.save)


def write_report(lines: DataFrame, path: str) -> None:
    """Write a report (one row per column or model) as a single file to preserve row order."""
    write_table(lines.coalesce(1), path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    delimiter: str = ",",
    **csv_options,
) -> DataFrame:
    """Read JSON Lines, Parquet or CSV (via :func:`read_csv_table`), inferring the schema if none is given."""
    file_format, options = _FORMATS[table_extension(path, _FORMATS.keys() - {"conll"})]
    if file_format == "csv":
        return read_csv_table(spark, [path], schema, delimiter, **csv_options)
    return spark.read.load(str(path), format=file_format, schema=schema, **options)


def read_csv_table(
    spark: SparkSession,
    paths: Collection[str],
    schema: StructType | str | None = None,
    delimiter: str = ",",
    text_columns: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header and LF or CRLF line endings. Empty fields are null.

    Without a schema, each column is inferred as bigint, double or string from all its values. The
    ``text_columns``, such as IDs with leading zeros, are always strings. Disable ``multi_line`` when
    no field contains a line break, so Spark can split large files across tasks.
    """
    options = _CSV_OPTIONS | {"sep": delimiter, "multiLine": multi_line}
    paths = list(map(str, paths))
    if schema is None:
        dtypes = spark.read.load(
            paths, format="csv", inferSchema=True, **options
        ).dtypes
        numeric_types = {
            name: _INFERRED_NUMERIC_TYPES.get(dtype)
            for name, dtype in dtypes
            if name not in text_columns
        }
        schema = to_ddl(
            {name: numeric_types.get(name) or "string" for name, _ in dtypes}
        )
    return spark.read.load(paths, format="csv", schema=schema, **options)


def publish_table(frame: DataFrame, path: str, delimiter: str = ",") -> DataFrame:
    """Write a table and read it back with the input DataFrame's schema."""
    write_table(frame, path, delimiter)
    return read_table(frame.sparkSession, path, frame.schema, delimiter)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a ``_SUCCESS`` marker."""
    return storage.exists(spark, storage.join(path, "_SUCCESS"))


def table_extension(path: str, supported: Collection[str]) -> str:
    """Return the path's lowercase extension, raising ``ValueError`` if it is unsupported."""
    _, dot, extension = str(path).rstrip("/").lower().rpartition(".")
    if not dot or extension not in supported:
        raise ValueError(
            f"Unsupported extension in {path}; use one of {', '.join(sorted(supported))}"
        )
    return extension


def _is_empty_or_table_dir(spark: SparkSession, path: str) -> bool:
    return all(
        name.startswith(_OUTPUT_PREFIXES) for name in storage.children(spark, path)
    )
