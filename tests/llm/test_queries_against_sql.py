"""Test the reports against their DuckDB reference queries."""

import pytest

from riskloom.llm import queries, queries_sql
from tests.support import assert_same_table, run_duckdb_sql


@pytest.mark.parametrize("name", ["near_duplicate_groups", "nearest_vectors"])
def test_report_matches_reference_sql(spark, tables, name):
    expected = run_duckdb_sql(
        getattr(queries_sql, name.upper()), tables, "documents", "embeddings"
    )
    assert_same_table(getattr(queries, name)(spark, tables).toArrow(), expected)
