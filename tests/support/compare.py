"""Helpers for collecting and comparing Spark and DuckDB results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.plans import sql
from tests.support.rows import TABLE_COLUMNS


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def query_table(folder, statement: str) -> pa.Table:
    """Run DuckDB SQL on the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def query_rows(folder, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows as tuples."""
    return _to_tuples(query_table(folder, sql.with_shared_ctes(query)))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-11)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, applying a tolerance only to floats."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, folder) -> None:
    expected = query_table(folder, sql.statement(query_name))
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), _to_tuples(expected))
