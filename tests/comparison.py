"""Comparing results with DuckDB's, and with rows worked out by hand."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from waferline.sources.tables import TABLES

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def open_duckdb(data_dir: str):
    """A connection with a view of every table in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(result: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in result.toArrow().columns]
    return list(zip(*columns, strict=True))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """The same columns, types and rows, in any order of rows."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [DUCKDB_TYPES[str(kind)] for kind in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """The same rows in any order, allowing for rounding in floating-point values."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    """The small offset keeps values with few decimals away from the edges of the rounding."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    inexact = [f"{value + 1.37e-7:.5f}" for value in row if isinstance(value, float)]
    return exact, inexact


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
