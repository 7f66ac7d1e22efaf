"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from snapflow.sources.recordings import TABLE_SCHEMAS, table_path
from tests.builders import in_order


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sorted_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as sorted tuples."""
    return in_order(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> int:
    """Assert that two DataFrames contain the same rows and return the row count."""
    return assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that schemas and rows match, allowing floating-point error from summation order."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time zones, nested field names and nullability."""
    ignore_pattern = re.compile(r"tz=.*|\w+: | not null")
    return [
        (field.name, ignore_pattern.sub("", str(field.type))) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
