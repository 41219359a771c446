"""Check that every query with a reference SQL statement matches the DuckDB result, including column types."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.queries import drift, files, insights, positions
from tallyhouse.queries.sql import load_statement, list_statement_names
from tests.support.compare import assert_matches_sql

QUERIES = [
    query
    for module in (positions, drift, files, insights)
    for name in list_statement_names()
    if (query := getattr(module, name, None))
]


@pytest.fixture(scope="module")
def started(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Run the selected queries concurrently, which is faster and verifies that they can share a SparkSession."""
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(query, spark, data_dir)
            for query in dict.fromkeys(selected)
        }


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(started, data_dir, query):
    assert_matches_sql(
        started[query].result(), load_statement(query.__name__), data_dir
    )
