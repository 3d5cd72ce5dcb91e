"""Read JSON feeds in three layouts: an array of records, an object of column arrays, or JSON Lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions import variants
from riskloom.functions.frames import assign, project
from riskloom.functions.sql import case, literal, evaluate_once
from riskloom.functions.text import strip
from riskloom.operators.partitioning import spread
from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.sources.files import (
    UNREADABLE_FILE_REASON,
    Parsed,
    body_text_expr,
    file_columns,
    infer_widest_types,
)

UNSUPPORTED_LAYOUT_REASON = (
    "not an array of records, an object of equally long columns or JSON Lines"
)

_NEWLINE = literal("\n")


def read_json(
    files_df: DataFrame, schema: Mapping[str, str] = TRANSACTION_SCHEMA
) -> Parsed:
    """Parse JSON files into one typed row per record, rejecting files that do not fully match a layout."""
    file_keys = file_columns(files_df)
    typed_df = variants.explode_records(
        _parse_records(files_df), [*file_keys, "reason"], schema
    )
    return Parsed(
        typed_df.filter("record_no > 0 OR reason IS NOT NULL"),
        [*file_keys, "record_no", *schema],
        file_keys,
    )


def infer_schema(files_df: DataFrame) -> dict[str, str]:
    """Infer each field's type from all records: bigint, double or, failing those, text."""
    records_df = _parse_records(files_df).selectExpr("inline(records)")
    fields_df = records_df.selectExpr(
        "posexplode(arrays_zip(names, cells)) AS (place, field)"
    )
    json_type_expr = "schema_of_variant(field.cells)"
    dtype_expr = f"nullif(if(startswith({json_type_expr}, 'DECIMAL'), 'double', lower(replace({json_type_expr}, 'I', 'i'))), 'void')"
    return infer_widest_types(
        project(fields_df, ["place"], {"name": "field.names", "kind": dtype_expr})
    )


def _parse_records(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``records`` array, or set a rejection ``reason`` if parsing fails."""
    variants.allow_duplicate_json_keys(files_df)
    file_keys = file_columns(files_df)
    text_df = project(
        spread(files_df, file_keys), file_keys, {"text": body_text_expr(files_df)}
    )
    fields_df = assign(
        text_df, {"fields": evaluate_once(variants.parse_fields("text"))}
    )
    columns_df = assign(
        fields_df,
        {
            "columns": evaluate_once(
                f"transform(fields.value, cells -> {variants.as_array('cells')})"
            )
        },
    )

    first_column = "get(columns, 0)"
    is_columnar = f"size(columns) > 0 AND forall(columns, cells -> array_size(cells) = array_size({first_column}))"
    transposed_record = variants.build_record(
        "fields.key", "transform(columns, cells -> cells[at])"
    )
    non_blank_lines = f"filter(split(text, {_NEWLINE}), line -> {strip('line')} != '')"
    parsed_lines = (
        f"transform({non_blank_lines}, line -> {variants.parse_document('line')})"
    )
    json_values = f"coalesce({variants.parse_elements('text')}, {parsed_lines})"
    row_oriented_records = variants.objects_to_records(
        f"transform({json_values}, value -> {variants.as_object('value')})"
    )
    records_expr = f"if({is_columnar}, transform({first_column}, (cell, at) -> {transposed_record}), {row_oriented_records})"
    reason_expr = case(
        [
            ("text IS NULL", literal(UNREADABLE_FILE_REASON)),
            ("records IS NULL", literal(UNSUPPORTED_LAYOUT_REASON)),
        ]
    )
    return project(
        assign(columns_df, {"records": evaluate_once(records_expr)}),
        [*file_keys, "records"],
        {"reason": reason_expr},
    )
