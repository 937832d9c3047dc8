"""Tests that every query either succeeds or reports missing input on a new installation's empty tables."""

import pytest

from spend_ledger.errors import IncompleteListing
from spend_ledger.parallel import map_concurrently
from spend_ledger.plans.catalogue import get_queries_by_name
from spend_ledger.sources.schemas import INPUT_TABLES

QUERIES_REQUIRING_LISTING = [
    "daily_link_sync",
    "daily_sync_first_run",
    "daily_sync_incremental",
    "daily_sync_preview",
    "link_reconcile",
    "multi_parent_reconcile",
]
FIXED_ROW_COUNTS = {
    "cost_coverage_guard": 1,
    "data_freshness": 2,
    "scan_budget_audit": 3,
    "self_monitoring_job": 2,
}


@pytest.fixture
def empty_dir(landing):
    for table in INPUT_TABLES:
        landing.add(table)
    return str(landing.folder)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_LISTING)
def test_merge_queries_require_complete_listing(spark, empty_dir, name):
    with pytest.raises(IncompleteListing):
        get_queries_by_name()[name](spark, empty_dir)


def test_other_queries_return_empty_results_or_fixed_row_counts(spark, empty_dir):
    queries = {
        name: query
        for name, query in get_queries_by_name().items()
        if name not in QUERIES_REQUIRING_LISTING
    }
    row_counts = map_concurrently(
        spark, lambda query: len(query(spark, empty_dir).collect()), queries.values()
    )
    assert {
        name: count for name, count in zip(queries, row_counts, strict=True) if count
    } == FIXED_ROW_COUNTS
