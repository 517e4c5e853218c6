"""Compare each query's columns, types and rows with its DuckDB SQL equivalent, if one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from pagejury.plans import get_named_queries
from tests.helpers import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_tables):
    """Run the selected comparisons concurrently, since each is mostly idle on small tables."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, any_tables), any_tables, STATEMENTS[name]
        )

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
