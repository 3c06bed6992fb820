"""Check every query with a SQL equivalent against DuckDB, on realistic and edge-case tables."""

from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql
from waferline.cli import named_queries


def get_reference_sql(query) -> str | None:
    package = query.__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.duckdb_sql"), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )
