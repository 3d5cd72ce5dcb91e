"""Parse and validate scoring requests: JSON payloads containing one or more unlabelled transactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions import variants
from riskloom.functions.frames import assign, project
from riskloom.functions.sql import case, ident, literal, evaluate_once
from riskloom.functions.times import parse_timestamp
from riskloom.operators.partitioning import spread
from riskloom.schema import REQUEST_RECORD_SCHEMA, ROLES
from riskloom.sources.files import Parsed

RECORD_KEY = ("request_id", "record_no")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates are combined map-side, before the shuffle."""
    payloads_df = requests_df.select("request_id", "payload")
    return spread(
        payloads_df.dropDuplicates(["request_id"]), ["request_id"], payloads_df
    )


def parse_requests(
    requests_df: DataFrame, schema: Mapping[str, str] = REQUEST_RECORD_SCHEMA
) -> DataFrame:
    """Parse each ``payload`` (an object, an array of objects or ``{columns, data}``) into typed records.

    A request without records produces one row, with ``record_no`` 0 and its ``unread_payload``.
    """
    variants.allow_duplicate_json_keys(requests_df)
    documents_df = assign(
        requests_df, {"document": evaluate_once(variants.parse_document("payload"))}
    )
    extracted_df = project(
        documents_df,
        ["request_id", "payload"],
        {
            "names": "transform(try_variant_get(document, '$.columns', 'array<variant>'), "
            f"name -> {variants.as_text('name')})",
            "data": "try_variant_get(document, '$.data', 'array<array<variant>>')",
            "objects": "coalesce(try_cast(document AS array<map<string, variant>>), "
            f"array({variants.as_object('document')}))",
        },
    )
    # Truncate names and cells to the shorter array. Reverse both so the last duplicate name takes precedence.
    pair_count = "least(size(names), coalesce(array_size(cells), 0))"
    row_expr = variants.build_record(
        f"reverse(slice(names, 1, {pair_count}))",
        f"reverse(slice(cells, 1, {pair_count}))",
    )
    records_expr = case(
        [
            (
                "names IS NOT NULL AND data IS NOT NULL",
                f"transform(data, cells -> {row_expr})",
            )
        ],
        variants.objects_to_records("objects"),
    )
    records_df = assign(extracted_df, {"records": evaluate_once(records_expr)})
    flagged_df = assign(
        records_df, {"unread_payload": "if(array_size(records) > 0, NULL, payload)"}
    )
    return variants.explode_records(
        flagged_df, ["request_id", "unread_payload"], schema
    )


def validate_requests(
    requests_df: DataFrame,
    schema: Mapping[str, str] = REQUEST_RECORD_SCHEMA,
    time_column: str = ROLES.time,
) -> Parsed:
    """Validate that every record has all required fields, correct types and a parseable timestamp.

    The result's ``frame`` lists each record's ``bad_fields``; its ``rows`` are the valid records.
    """
    field_exprs = {
        name: parse_timestamp(ident(name)) if name == time_column else ident(name)
        for name in schema
    }
    null_checks = ", ".join(
        f"if({expr} IS NULL, {literal(name)}, NULL)"
        for name, expr in field_exprs.items()
    )
    bad_fields_expr = (
        f"if(record_no = 0, array('payload'), array_compact(array({null_checks})))"
    )
    validated_df = assign(
        parse_requests(requests_df, schema),
        {"bad_fields": evaluate_once(bad_fields_expr)},
    )
    reason_expr = case(
        [
            ("record_no = 0", "'the payload is unreadable or holds no records'"),
            (
                "size(bad_fields) > 0",
                "concat('missing or invalid: ', array_join(bad_fields, ', '))",
            ),
        ]
    )
    columns = [*RECORD_KEY, *schema]
    return Parsed(
        assign(validated_df, {"reason": reason_expr}),
        columns,
        [*columns, "unread_payload", "bad_fields"],
    )
