"""Parse Excel workbooks in parallel across files and cast their values in Spark."""

from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.frames import project
from riskloom.functions.numbers import truncate_to_bigint
from riskloom.functions.sql import case, ident, literal
from riskloom.functions.times import to_local_timestamp
from riskloom.operators.partitioning import spread
from riskloom.schema import ANY_TEXT, ROLES, SHEET_TRANSACTION_SCHEMA
from riskloom.shipping import ship_package
from riskloom.sources.files import (
    UNREADABLE_FILE_REASON,
    Parsed,
    file_columns,
    infer_widest_types,
)
from riskloom.sources.xlsx import iter_sheet_rows

DEFAULT_SHEET = "data"
CELL_COLUMNS = (
    "sheet_name",
    "row_no",
    "column_no",
    "column_name",
    "text_value",
    "number_value",
    "time_value",
)

_ROW_SCHEMA = (
    "reason string, sheet_name string, row_no int, cells array<struct<"
    "column_no: int, column_name: string, text_value: string, number_value: double, seconds: bigint, truth: boolean>>"
)
_ROWS_PER_BATCH = 10_000


def read_sheet(
    files_df: DataFrame,
    sheet_name: str = DEFAULT_SHEET,
    schema: Mapping[str, str] = SHEET_TRANSACTION_SCHEMA,
    time_column: str = ROLES.time,
) -> Parsed:
    """Read the named sheet's non-empty rows as typed records, using the first row as the header.

    A cell that does not match its column's type becomes null, except that date cells in ``time_column``
    are converted to UTC strings. A workbook that is corrupt or lacks the sheet is rejected entirely.
    """
    keys = file_columns(files_df)

    def cast_cell(name: str, dtype: str) -> str:
        cell = ident(name)
        text = f"coalesce({cell}.text_value, string({to_local_timestamp(f'timestamp_seconds({cell}.seconds)', 'UTC')}))"
        if dtype == ANY_TEXT:
            number = f"{cell}.number_value"
            integer = truncate_to_bigint(f"{cell}.number_value")
            return f"coalesce({text}, string({cell}.truth), if({number} = {integer}, string({integer}), string({number})))"
        if name == time_column:
            return text
        if dtype == "string":
            return f"{cell}.text_value"
        number = f"try_cast({cell}.number_value AS {dtype})"
        return f"if({number} = {cell}.number_value, {number}, NULL)"

    metadata = [*keys, "reason", "row_no"]
    rows_df = project(
        _parse_workbooks(files_df, sheet_name),
        [*metadata, "cells"],
        {"names": "cells.column_name"},
    )
    cell_exprs = {
        name: f"get(cells, int(array_position(names, {literal(name)})) - 1)"
        for name in schema
    }
    parsed_df = project(
        project(rows_df, metadata, cell_exprs),
        metadata,
        {name: cast_cell(name, dtype) for name, dtype in schema.items()},
    )
    return Parsed(parsed_df, [*keys, "row_no", *schema], keys)


def read_cells(files_df: DataFrame) -> Parsed:
    """Return one row per non-empty cell below each sheet's header. Booleans are converted to 0 or 1."""
    keys = file_columns(files_df)
    cells_df = _parse_workbooks(files_df, None).selectExpr("*", "inline_outer(cells)")
    value_exprs = {
        "number_value": "coalesce(number_value, double(truth))",
        "time_value": "timestamp_seconds(seconds)",
    }
    return Parsed(
        project(cells_df, [*keys, "reason", *CELL_COLUMNS[:-2]], value_exprs),
        [*keys, *CELL_COLUMNS],
        keys,
    )


def infer_schema(
    files_df: DataFrame, sheet_name: str = DEFAULT_SHEET
) -> dict[str, str]:
    """Infer an integer, double or text type for each column populated in the named sheet of any workbook."""
    type_cases = [
        ("number_value IS NULL", "'text'"),
        (f"number_value = {truncate_to_bigint('number_value')}", "'bigint'"),
    ]
    columns = {
        "name": "column_name",
        "place": "column_no",
        "kind": case(type_cases, "'double'"),
    }
    return infer_widest_types(
        project(
            _parse_workbooks(files_df, sheet_name).selectExpr("inline(cells)"),
            [],
            columns,
        )
    )


def _parse_workbooks(files_df: DataFrame, sheet_name: str | None) -> DataFrame:
    """Return each sheet row with its cells, or a single row with a ``reason`` for a rejected file."""
    keys = file_columns(files_df)
    row_schema = StructType.fromDDL(_ROW_SCHEMA)
    row_type = pa.struct(to_arrow_schema(row_schema))

    def parse_workbook(body: bytes | None) -> pa.StructArray:
        # Corruption may only show in the last row, so buffer all rows, as Arrow arrays rather than Python objects.
        try:
            rows = (
                [(UNREADABLE_FILE_REASON, None, None, None)]
                if body is None
                else ((None, *row) for row in iter_sheet_rows(body, sheet_name))
            )
            chunks = [
                pa.array(row_batch, row_type)
                for row_batch in batched(rows, _ROWS_PER_BATCH)
            ]
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt files raise many different zip, XML and value errors; none should fail the job.
            chunks = [
                pa.array(
                    [(f"{type(error).__name__}: {error}", None, None, None)], row_type
                )
            ]
        return pa.chunked_array(chunks, row_type).combine_chunks()

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, body in enumerate(batch.column("body")):
                if len(rows := parse_workbook(body.as_py())):
                    columns = [
                        pa.repeat(batch[key][index], len(rows)) for key in keys
                    ] + rows.flatten()
                    yield pa.record_batch(columns, names=[*keys, *row_type.names])

    ship_package(files_df.sparkSession)
    binary_df = project(spread(files_df, keys), keys, {"body": "binary(body)"})
    return binary_df.mapInArrow(
        parse_batches, StructType([*binary_df.drop("body").schema, *row_schema])
    )
