"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.building import INPUT_TABLES


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the query's schema and rows, ignoring row order and comparing doubles with a tolerance."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (df.toArrow(), expected)
        )
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row!r:.500} is not {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    )
