"""Test that each query with a plain SQL equivalent matches it on both the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spend_ledger.plans.catalogue import get_queries_by_name
from spend_ledger.plans.plain_sql import has_plain_sql, load_plain_sql
from tests.support import assert_same_rows, records, run_sql

QUERIES = {
    name: query for name, query in get_queries_by_name().items() if has_plain_sql(name)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because no single query saturates the machine."""

    def run_query(name, input_dir):
        return records(QUERIES[name](spark, input_dir))

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(results, request, name, tables):
    expected = run_sql(load_plain_sql(name), request.getfixturevalue(tables))
    assert expected, "the tables give this query nothing to find"
    assert_same_rows(results[name, tables].result(), expected)
