"""Tests for the file and request readers. All test data, including malformed input, is synthetic."""

import json

import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.plans.ingest import ReaderOptions, load_landing_area
from riskloom.queries import files as queries
from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.sources import csv_files
from riskloom.sources.conll import read_conll
from riskloom.sources.json_files import read_json
from riskloom.sources.requests import (
    deduplicate_requests,
    parse_requests,
    validate_requests,
)
from riskloom.sources.tables import load_table
from riskloom.sources.workbooks import read_cells, read_sheet
from tests.support import assert_same_rows, column, physical_plan

FIELDS = {"id": "string", "amount": "double", "label": "int"}
GOOD_LINES = {
    '"a,""b""",-1.50,1': ('a,"b"', -1.5, 1),
    " é\\ ,,": (" é\\ ", None, None),
    '"","2",0': (None, 2.0, 0),
}
GOOD_LINES["lone\rreturn,3,1"] = ("lone\rreturn", 3.0, 1)
BAD_LINES = [
    "short,1",
    "long,1,1,",
    "a,1e3,1",
    "a, 1,1",
    "a,1,1.0",
    "a,1,9999999999",
    '"cut,1,1',
    "," * 30_000,
    " ",
]
CSV_BODY = (
    "id,amount,label\r\n" + "\r\n".join(GOOD_LINES) + "\n\n" + "\n".join(BAD_LINES)
)


def make_landed_files(spark, bodies, body_type="string"):
    return create_local_dataframe(
        spark, enumerate(bodies), f"file_id bigint, body {body_type}"
    )


def make_requests(spark, payloads):
    return create_local_dataframe(
        spark, enumerate(payloads), "request_id bigint, payload string"
    )


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark):
    parsed = csv_files.read_csv(
        make_landed_files(spark, [CSV_BODY, "header only", "", None]), FIELDS
    )
    assert_same_rows(parsed.rows, [(0, *row) for row in GOOD_LINES.values()])
    assert sorted(column(parsed.rejects, "line")) == sorted(BAD_LINES)


def test_csv_lines_are_parsed_only_once(spark, small_tables):
    df = csv_files.read_csv(load_table(spark, small_tables, "csv_files")).rows
    assert physical_plan(df).count("from_csv") == 1


def test_csv_directory_read_matches_in_memory_parsing(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv").write_bytes(CSV_BODY.replace(",", "|").encode())
    parsed = csv_files.parse_lines(
        csv_files.read_folder_lines(spark, tmp_path), FIELDS, delimiter="|"
    )
    expected = [
        (name and name.replace(",", "|"), *rest) for name, *rest in GOOD_LINES.values()
    ]
    assert_same_rows(parsed.rows.select(*FIELDS), expected)
    assert [name.endswith("a.csv") for name in column(parsed.rejects, "file_name")] == [
        True
    ] * len(BAD_LINES)


def test_types_are_inferred_per_file_and_across_files(spark):
    types_df = csv_files.infer_types(
        make_landed_files(spark, ["a,b\n1,\n-2,\nx", "a,b\n1.5, 1", "a,b", None]),
        ["a", "b"],
    )
    expected_a = [
        (0, "a", 2, "bigint", "double"),
        (1, "a", 1, "double", "double"),
        (2, "a", 0, "empty", "double"),
    ]
    expected_b = [
        (0, "b", 0, "empty", "string"),
        (1, "b", 1, "string", "string"),
        (2, "b", 0, "empty", "string"),
    ]
    assert_same_rows(types_df, expected_a + expected_b)


def test_transactions_round_trip_through_each_json_layout(spark, raw):
    records = [
        row.asDict()
        for row in raw.withColumn("country_code", raw.currency_code)
        .select(*TRANSACTION_SCHEMA)
        .take(50)
    ]
    columns = {
        name: [record[name] for record in records] for name in TRANSACTION_SCHEMA
    }
    bodies = [
        json.dumps(records, indent=2),
        json.dumps(columns),
        "\r\n \n".join(map(json.dumps, records)),
    ]
    expected = [
        (file_id, record_no, *record.values())
        for file_id in range(3)
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(read_json(make_landed_files(spark, bodies)).rows, expected)
