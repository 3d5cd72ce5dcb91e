"""Ingest landing area files, loading valid records and tracking rejected ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import aggregate, assign, project, create_local_dataframe
from riskloom.functions.sql import case, literal
from riskloom.functions.text import matches
from riskloom.schema import (
    ANY_TEXT,
    SHEET_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
    to_ddl,
)
from riskloom.sources import json_files, workbooks
from riskloom.sources.conll import TOKEN_COLUMNS, read_conll
from riskloom.sources.csv_files import (
    explode_data_lines,
    read_folder_lines,
    parse_lines,
)
from riskloom.sources.files import (
    HIDDEN_FILE_REASON,
    UNREADABLE_FILE_REASON,
    Parsed,
    read_folder,
)
from riskloom.sources.sinks import (
    publish_table,
    read_csv_table,
    table_extension,
    write_table,
)

FORMATS = ("csv", "json", "xlsx", "conll")

_FILE_KEY = ("source_table", "file_id")
_TABLE_SUFFIX = ".parquet"
_FORMAT_EXPR = case(
    (matches("file_name", f"(?is).*[.]{name}"), literal(name)) for name in FORMATS
)


@dataclass(frozen=True)
class ReaderOptions:
    """File reader options. Each format uses only the options that apply to it.

    ``schema`` maps column names to ``string``, ``double``, ``int`` or ``bigint``. ``text_columns``
    remain strings during schema inference, and ``multi_line`` allows line breaks in quoted CSV fields.
    """

    delimiter: str = ","
    sheet: str = workbooks.DEFAULT_SHEET
    schema: Mapping[str, str] | None = None
    text_columns: Sequence[str] = ()
    conll_columns: Sequence[str] = TOKEN_COLUMNS
    multi_line: bool = True

    def parse(self, files_df: DataFrame, file_format: str) -> Parsed:
        """Parse a DataFrame of JSON, Excel or CoNLL files. JSON and Excel default to their transaction schemas."""
        match file_format:
            case "json":
                return json_files.read_json(files_df, self.schema or TRANSACTION_SCHEMA)
            case "xlsx":
                return workbooks.read_sheet(
                    files_df, self.sheet, self.schema or SHEET_TRANSACTION_SCHEMA
                )
        return read_conll(files_df, self.conll_columns)


OPTIONS = ReaderOptions()


def quarantine(parsed: Parsed, output_dir: str, name: str = "rejected") -> Parsed:
    """Write rejected records with their reasons, and return the staged result to avoid reparsing."""
    staged = parsed.staged()
    write_table(staged.rejects, storage.join(output_dir, f"{name}.parquet"))
    return staged


def load_any_table(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    options: ReaderOptions = OPTIONS,
) -> DataFrame:
    """Load files or folders that share an extension into a single DataFrame with arbitrary columns.

    If no schema is given, it is inferred from all the files. Unreadable JSON, Excel and CoNLL
    files are listed in ``rejected.parquet``.
    """
    extensions = {table_extension(path, (*FORMATS, "parquet")) for path in paths}
    if len(extensions) != 1:
        raise ValueError(
            f"One table needs files of one format, not {sorted(extensions)}"
        )
    (extension,) = extensions
    if extension == "parquet":
        return spark.read.parquet(*map(str, paths))
    if extension == "csv":
        schema = options.schema and to_ddl(options.schema)
        return read_csv_table(
            spark,
            paths,
            schema,
            options.delimiter,
            options.text_columns,
            options.multi_line,
        )

    files_df = reduce(DataFrame.union, (read_folder(spark, path) for path in paths))
    files_df = files_df.filter("NOT endswith(file_name, '/_SUCCESS')")
    files_df = files_df.withColumnsRenamed(
        {"file_id": "_file_id", "file_name": "_file_name"}
    )
    if extension != "conll" and not options.schema:
        inferred = (
            json_files.infer_schema(files_df)
            if extension == "json"
            else workbooks.infer_schema(files_df, options.sheet)
        )
        options = replace(
            options,
            schema=inferred
            | dict.fromkeys(inferred.keys() & options.text_columns, ANY_TEXT),
        )
    valid_df = quarantine(options.parse(files_df, extension), output_dir).rows
    return project(
        valid_df, options.conll_columns if extension == "conll" else options.schema
    )


def load_landing_area(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    options: ReaderOptions = OPTIONS,
) -> DataFrame:
    """Load each file with the reader for its extension, and return a manifest of all files.

    Each path is a file, a folder, or a ``.parquet`` table of landed files. Rows are written to one
    table per format, and files that were not loaded are listed in ``refused_files`` with the reason.
    A file's status is ``unsupported``, ``missing``, ``unreadable`` or ``loaded``.
    """
    paths = [str(path).rstrip("/") for path in paths]
    listing_df = storage.materialize(
        reduce(DataFrame.union, (_list_files(spark, path) for path in paths))
    )
    path_formats = {
        tuple(row)
        for row in listing_df.select("path", "file_format").distinct().collect()
    }

    def load_format(file_format: str) -> DataFrame:
        parsed = _parse_files(
            spark,
            [path for path in paths if (path, file_format) in path_formats],
            file_format,
            options,
        )
        return _write_parsed(parsed, file_format, output_dir)

    manifest_df = _build_manifest(
        listing_df.drop("path"),
        run_concurrently(spark, [partial(load_format, name) for name in FORMATS]),
    )
    published_df = publish_table(manifest_df, storage.join(output_dir, "files.parquet"))
    write_table(
        published_df.filter("status != 'loaded'"),
        storage.join(output_dir, "refused_files.parquet"),
    )
    return published_df


def _read_files(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read the files at ``path``, add their source name and format, and optionally filter by format."""
    if path.endswith(_TABLE_SUFFIX):
        files_df = spark.read.parquet(path)
        source_name = path.rpartition("/")[2].removesuffix(_TABLE_SUFFIX)
    else:
        files_df = read_folder(spark, path, file_format, mark_hidden=True)
        source_name = path
    tagged_df = assign(
        files_df, {"source_table": literal(source_name), "file_format": _FORMAT_EXPR}
    )
    return (
        tagged_df.filter(f"file_format = {literal(file_format)}")
        if file_format
        else tagged_df
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    # Files listed from a folder cannot be missing, so avoid reading their content just to check.
    is_missing, is_hidden = (
        ("body IS NULL", "false")
        if path.endswith(_TABLE_SUFFIX)
        else ("false", "hidden")
    )
    metadata_exprs = {"lost": is_missing, "hidden": is_hidden, "path": literal(path)}
    return project(
        _read_files(spark, path),
        [*_FILE_KEY, "file_name", "file_format"],
        metadata_exprs,
    )


def _parse_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, options: ReaderOptions
) -> Parsed:
    """Parse the files of one format from all paths. Large CSV files in folders are split across tasks."""

    def read_path(path: str) -> DataFrame:
        if file_format == "csv" and not path.endswith(_TABLE_SUFFIX):
            lines_df = assign(
                read_folder_lines(spark, path, file_format),
                {"source_table": literal(path)},
            )
            return project(lines_df, [*_FILE_KEY, "line"])
        files_df = project(
            _read_files(spark, path, file_format), _FILE_KEY, {"body": "binary(body)"}
        )
        return explode_data_lines(files_df) if file_format == "csv" else files_df

    content_ddl = "line string" if file_format == "csv" else "body binary"
    source_dfs = list(map(read_path, paths)) or [
        create_local_dataframe(
            spark, [], f"source_table string, file_id bigint, {content_ddl}"
        )
    ]
    if file_format == "csv":
        return parse_lines(
            reduce(DataFrame.union, source_dfs),
            options.schema or TRANSACTION_SCHEMA,
            options.delimiter,
        )
    return options.parse(reduce(DataFrame.union, source_dfs), file_format)


def _write_parsed(parsed: Parsed, file_format: str, output_dir: str) -> DataFrame:
    """Write one format's rows, and return each file's record count and rejection reason, if any."""
    has_line_level_rejects = "line" in parsed.reject_columns
    parsed = (
        quarantine(parsed, output_dir, f"{file_format}_bad_lines")
        if has_line_level_rejects
        else parsed.staged()
    )
    write_table(parsed.rows, storage.join(output_dir, f"{file_format}_rows.parquet"))
    aggregations = {"record_count": "count_if(reason IS NULL)"} | (
        {} if has_line_level_rejects else {"reason": "max(reason)"}
    )
    return aggregate(parsed.frame, _FILE_KEY, aggregations)


def _build_manifest(
    listing_df: DataFrame, load_results: Sequence[DataFrame]
) -> DataFrame:
    """Merge the file listing with the load results into one status row per file."""
    combined_df = assign(
        listing_df,
        {
            "record_count": "0L",
            "reason": f"if(lost OR hidden, {literal(UNREADABLE_FILE_REASON)}, NULL)",
        },
    )
    for result_df in load_results:
        combined_df = combined_df.unionByName(result_df, allowMissingColumns=True)
    aggregations = {
        name: f"max({name})"
        for name in (
            "file_name",
            "file_format",
            "lost",
            "hidden",
            "reason",
            "record_count",
        )
    }
    status_expr = case(
        [
            ("file_format IS NULL", "'unsupported'"),
            ("lost", "'missing'"),
            ("reason IS NOT NULL", "'unreadable'"),
        ],
        "'loaded'",
    )
    rejection_cases = [
        ("file_format IS NULL", "'no reader for this extension'"),
        ("hidden", literal(HIDDEN_FILE_REASON)),
    ]
    return project(
        aggregate(combined_df, _FILE_KEY, aggregations),
        [*_FILE_KEY, "file_name", "file_format"],
        {
            "status": status_expr,
            "record_count": f"if({status_expr} = 'loaded', record_count, NULL)",
            "reason": case(rejection_cases, "reason"),
        },
    )
