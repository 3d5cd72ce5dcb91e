"""Shared test helpers."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.tables import TABLE_SCHEMAS


def data_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_duckdb_sql(sql: str, tables_dir: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, *extra_tables):
            path = Path(tables_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats approximately."""
    assert actual.column_names == expected.column_names
    has_float32 = any(
        pa.types.is_float32(data_type) for data_type in actual.schema.types
    )
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows, 2e-7 if has_float32 else 1e-9)


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring row order and comparing floats within a relative tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, collect_rows(source)), key=_sort_key)
        for source in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def collect_rows(source: DataFrame | list) -> list[tuple]:
    """Collect DataFrame rows as tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(source, DataFrame):
        return [
            _normalize_value(tuple(row.values()))
            for row in source.toArrow().to_pylist()
        ]
    return list(source)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, preserving the DataFrame's row order."""
    return [row[0] for row in collect_rows(df.select(name))]


def brute_force_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        # Relative tolerance is meaningless when either value is exactly zero, so use an absolute tolerance.
        return math.isclose(
            actual,
            expected,
            rel_tol=tolerance,
            abs_tol=0 if actual and expected else 1e-9,
        )
    return type(actual) is type(expected) and actual == expected
