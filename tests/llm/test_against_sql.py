"""Check that each corpus query with a DuckDB equivalent returns exactly the same rows."""

import duckdb
import pytest

from snapflow.llm import queries, queries_sql
from snapflow.llm.tables import CORPUS_SCHEMAS
from snapflow.sources.recordings import table_path
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "name",
    ["exact_duplicate_groups", "repeated_passages", "license_mentions", "url_verdicts"],
)
def test_query_matches_duckdb(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{table_path(corpus, table)}'")
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert (
        assert_same_table(getattr(queries, name)(spark, corpus).toArrow(), expected) > 0
    )
