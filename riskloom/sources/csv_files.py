"""Read CSV exports with one record per line. Malformed lines are rejected individually, not by file."""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate, assign, measure, project
from riskloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from riskloom.functions.sql import case, ident, literal, rows
from riskloom.functions.text import matches
from riskloom.operators.partitioning import spread
from riskloom.schema import TRANSACTION_SCHEMA, to_ddl
from riskloom.sources.files import (
    FILE_PATH_COLUMN,
    Parsed,
    add_file_id,
    body_text_expr,
    file_columns,
    folder_options,
)
from riskloom.sources.tables import FILES_PER_BATCH
from riskloom.storage import materialize

# Inferred types, from the narrowest to the widest.
INFERRED_TYPES = ("empty", "bigint", "double", "string")

_NUMERIC_PATTERNS = {
    "double": DECIMAL_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
}
_PARSER_FIELD_LIMIT = 20_000
_CR = literal("\r")
_CRLF = literal("\r\n")
_LF = literal("\n")


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per data ``line``, keeping the columns that identify the file."""
    return (
        _explode_numbered_lines(files_df)
        .filter("line_no > 0 AND line != ''")
        .drop("line_no")
    )


def read_folder_lines(
    spark: SparkSession, path: str, extension: str | None = None
) -> DataFrame:
    """Read every data line under a path as ``file_id, file_name, line``. Files can be of any size."""
    return _filter_data_lines(
        spark.read.text(str(path), lineSep="\n", **folder_options(extension))
    )


def stream_folder_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the same rows as :func:`read_folder_lines`, limiting the number of files per micro-batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _filter_data_lines(reader.text(str(path), lineSep="\n", **folder_options()))


def parse_lines(
    lines_df: DataFrame,
    schema: Mapping[str, str] = TRANSACTION_SCHEMA,
    delimiter: str = ",",
) -> Parsed:
    """Parse CSV lines and cast their fields to the schema by position.

    Empty fields become null; strings keep their case and whitespace. A line is rejected, with its
    raw text, if its field count differs from the schema or a numeric field is not a plain number.
    """
    file_keys = [name for name in lines_df.columns if name != "line"]
    numeric_types = {name: dtype for name, dtype in schema.items() if dtype != "string"}
    cast_exprs = {
        name: f"try_cast({ident(name)} AS {dtype})"
        for name, dtype in numeric_types.items()
    }
    reject_rules = [
        ("_misfit IS NOT NULL", literal(f"the line does not have {len(schema)} fields"))
    ]
    for name, dtype in numeric_types.items():
        is_valid = f"{matches(ident(name), _NUMERIC_PATTERNS.get(dtype, '.*'))} AND isnotnull({cast_exprs[name]})"
        reject_rules.append(
            (
                f"isnotnull({ident(name)}) AND NOT ({is_valid})",
                literal(f"{name} is not a valid {dtype}"),
            )
        )
    validated_df = assign(
        _split_fields(lines_df, list(schema), delimiter),
        cast_exprs | {"reason": case(reject_rules)},
    )
    parsed_df = project(
        validated_df,
        [*file_keys, *schema, "reason"],
        {"line": "if(reason IS NULL, NULL, line)"},
    )
    return Parsed(parsed_df, [*file_keys, *schema], [*file_keys, "line"])


def read_csv(
    files_df: DataFrame,
    schema: Mapping[str, str] = TRANSACTION_SCHEMA,
    delimiter: str = ",",
) -> Parsed:
    """Parse a DataFrame of CSV files into valid rows and rejected lines."""
    return parse_lines(explode_data_lines(files_df), schema, delimiter)


def infer_types(
    files_df: DataFrame,
    columns: Sequence[str] = tuple(TRANSACTION_SCHEMA),
    delimiter: str = ",",
) -> DataFrame:
    """Infer each column's narrowest type, per file and across all files, without sampling."""
    file_keys = file_columns(files_df)
    # Keep the header as a null line so that header-only files still appear in the result.
    lines_df = assign(
        _explode_numbered_lines(files_df), {"line": "if(line_no > 0, line, NULL)"}
    )

    def build_type_rank_expr(name: str) -> str:
        field = ident(name)
        return case(
            [
                (f"_misfit IS NOT NULL OR {field} IS NULL", "0"),
                (f"NOT {matches(field, DECIMAL_PATTERN)}", "3"),
                (f"contains({field}, '.')", "2"),
            ],
            "1",
        )

    type_ranks_df = project(
        _split_fields(lines_df, columns, delimiter),
        file_keys,
        {name: build_type_rank_expr(name) for name in columns},
    )
    agg_exprs = {
        name: f"struct(max({ident(name)}) AS width, count_if({ident(name)} > 0) AS filled)"
        for name in columns
    }
    file_stats_df = materialize(aggregate(type_ranks_df, file_keys, agg_exprs))
    max_type_ranks = measure(
        file_stats_df,
        {name: f"coalesce(max({ident(name)}.width), 0)" for name in columns},
    )
    return file_stats_df.selectExpr(
        *map(ident, file_keys),
        rows(
            {
                "column_name": literal(name),
                "value_count": f"{ident(name)}.filled",
                "file_type": f"{literal(INFERRED_TYPES)}[{ident(name)}.width]",
                "table_type": literal(INFERRED_TYPES[max_type_ranks[name]]),
            }
            for name in columns
        ),
    )


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into numbered lines, repartitioning before parsing to avoid skew from large files."""
    file_keys = file_columns(files_df)
    lines_expr = f"split(replace({body_text_expr(files_df)}, {_CRLF}, {_LF}), {_LF})"
    lines_df = files_df.selectExpr(
        *map(ident, file_keys), f"posexplode({lines_expr}) AS (line_no, line)"
    )
    return spread(lines_df, [*file_keys, "line_no"], files_df)


def _filter_data_lines(text_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines from a text scan, matching the output of :func:`explode_data_lines`.

    Spark's CSV source would also split on a bare CR and drop whitespace-only lines. The text source
    has no line numbers, so the header is detected as the first line a task reads from a file's start.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file_name = pa.array([""])
        for batch in batches:
            file_names = batch["file_name"]
            is_same_file = pc.equal(
                file_names,
                pa.concat_arrays(
                    [previous_file_name.cast(file_names.type), file_names[:-1]]
                ),
            )
            yield batch.filter(pc.or_(is_same_file, batch["continues"])).drop_columns(
                "continues"
            )
            previous_file_name = file_names[-1:]

    line_expr = f"make_valid_utf8(if(endswith(value, {_CR}), left(value, length(value) - 1), value))"
    lines_df = project(
        text_df,
        [],
        {
            "file_name": FILE_PATH_COLUMN,
            "line": line_expr,
            "continues": "_metadata.file_block_start > 0",
        },
    )
    return add_file_id(
        lines_df.mapInArrow(drop_headers, "file_name string, line string").filter(
            "line != ''"
        )
    )


def _split_fields(
    lines_df: DataFrame, columns: Sequence[str], delimiter: str
) -> DataFrame:
    """Split lines into string columns, setting ``_misfit`` for lines with the wrong field count.

    The ``inline`` generator stops predicate pushdown from duplicating ``from_csv`` in each later filter.
    """
    schema_ddl = to_ddl(dict.fromkeys([*columns, "_misfit"], "string"))
    options = {"sep": delimiter, "escape": '"', "columnNameOfCorruptRecord": "_misfit"}
    options_sql = ", ".join(
        literal(part) for option in options.items() for part in option
    )
    line_expr = _cap_field_count("line", len(columns), delimiter)
    return lines_df.selectExpr(
        "*",
        f"inline(array(from_csv({line_expr}, {literal(schema_ddl)}, map({options_sql}))))",
    )


def _cap_field_count(line_expr: str, num_columns: int, delimiter: str) -> str:
    """Build an expression that replaces lines that could exceed the parser's field limit.

    The placeholder has one extra field, so the line is rejected instead of failing the job.
    """
    delimiter_pattern = re.escape(delimiter)
    quoted_field_pattern = literal(f'(?<=^|{delimiter_pattern})(?:"[^"]*+")++')
    field_count = f"regexp_count(regexp_replace({line_expr}, {quoted_field_pattern}, ''), {literal(delimiter_pattern)}) + 1"
    may_exceed_limit = f"octet_length({line_expr}) >= {_PARSER_FIELD_LIMIT} AND {field_count} > {num_columns}"
    return f"if({may_exceed_limit}, {literal(delimiter * num_columns)}, {line_expr})"
