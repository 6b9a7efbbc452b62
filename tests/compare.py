"""Helpers for comparing a job's result with its equivalent DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.equivalents import build_equivalent_sql, with_shared_ctes


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(query))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, with_shared_ctes(query)))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in an order that is robust to small floating-point differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    rows = to_sorted_rows(actual)
    for row, expected_row in zip(rows, sorted(expected, key=_row_sort_key)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, job_name: str) -> None:
    """Assert that column names, types and rows match the job's equivalent SQL query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, build_equivalent_sql(job_name))
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual, to_sorted_rows(expected))
