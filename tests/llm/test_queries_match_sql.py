"""Tests that corpus queries with a plain SQL equivalent return the same results as DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.sources.parquet import table_path
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicate_groups,
        queries.url_verdicts,
        queries.infilling_examples,
    ],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(larger_sample_dir, name)).create_view(
                name
            )
        expected = pa.table(
            connection.sql(getattr(queries_sql, query.__name__.upper()))
        )
    assert_same_table(query(spark, larger_sample_dir), expected)
