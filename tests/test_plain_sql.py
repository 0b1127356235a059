"""Test that every exact query returns the same rows as its plain SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import assert_matches_sql
from tillbook.plain_sql import get_standalone_sql
from tillbook.running import discover_queries

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_standalone_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, mixed_folder):
    """Yield a future for each selected query.

    Queries run concurrently because a single query leaves most cores idle.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    selected_queries = [test.callspec.params["query"] for test in tests]

    def run_query(query):
        return query(spark, mixed_folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_plain_sql(results, mixed_folder, query):
    result = results[query].result()

    assert result.num_rows > 0
    assert_matches_sql(result, get_standalone_sql(query), mixed_folder)
