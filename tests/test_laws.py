"""Test result invariants against the edge-case tables."""

import math
from datetime import date
from itertools import pairwise

import pytest

from spend_ledger.operators import costs
from spend_ledger.operators.ledger import apply_monthly_cost, apply_daily_merge
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.plans.catalogue import get_queries_by_name
from spend_ledger.plans.history.queries import link_status_history
from spend_ledger.plans.ledger.queries import scheduled_batch_cycle
from spend_ledger.sources.tables import Tables
from tests.support import PARENT_ACCOUNT_ID, assert_same_rows, at, records


def index_by_link(rows):
    links = {
        (row["parent_account_id"], row["sub_account_id"], row["project_id"]): row
        for row in rows
    }
    assert len(links) == len(rows)
    return links


def test_batch_cycle_preserves_ledger_history(spark, awkward_dir):
    before = index_by_link(records(Tables(spark, awkward_dir).ledger()))
    after = index_by_link(records(scheduled_batch_cycle(spark, awkward_dir)))
    assert before.keys() < after.keys()
    for key, old_row in before.items():
        assert after[key]["link_count"] >= old_row["link_count"]
        assert after[key]["ever_billed"] >= old_row["ever_billed"]
        if old_row["ever_billed"] and old_row["first_billed_month"]:
            assert after[key]["first_billed_month"] <= old_row["first_billed_month"]
    for key in after.keys() - before.keys():
        assert (after[key]["status"] == "UNLINKED") == (
            after[key]["unlinked_at"] is not None
        )


def test_daily_merge_is_idempotent(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    last_run = RunCalendar.completed(tables.listings().runs)[-1:]
    snapshot_df = build_snapshot(tables.listings(), last_run, PARENT_ACCOUNT_ID)

    def run_daily_merge(ledger_df):
        return apply_daily_merge(
            ledger_df, snapshot_df, tables.cost_lines(), last_run.latest, "Asia/Tokyo"
        ).drop("change_type")

    merged_df = run_daily_merge(tables.ledger())
    assert_same_rows(records(run_daily_merge(merged_df)), records(merged_df))


def test_monthly_cost_update_is_idempotent_across_run_times(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    monthly_cost_df = costs.compute_monthly_cost(
        costs.filter_by_invoice_months(tables.cost_lines(), "202601")
    )
    updated_df = apply_monthly_cost(tables.ledger(), monthly_cost_df, at("2026-02-05"))
    assert_same_rows(
        records(apply_monthly_cost(updated_df, monthly_cost_df, at("2026-02-06"))),
        records(updated_df),
    )


def test_adjacent_status_intervals_are_contiguous_and_differ_in_status(
    spark, awkward_dir
):
    intervals = records(
        link_status_history(spark, awkward_dir).orderBy(
            "sub_account_id", "project_id", "valid_from"
        )
    )
    for earlier, later in pairwise(intervals):
        same_link = all(
            earlier[name] == later[name] for name in ("sub_account_id", "project_id")
        )
        assert earlier["valid_to"] == (later["valid_from"] if same_link else None)
        assert not same_link or earlier["status"] != later["status"]


@pytest.mark.parametrize(
    ("name", "column", "in_place_of_null"),
    [
        ("cost_by_currency", "month_cost", -math.inf),
        ("lifetime_cost", "total_cost", -math.inf),
        ("export_daily_volume", "usage_date", date.min),
    ],
)
def test_ranked_reports_are_sorted_descending(
    spark, awkward_dir, name, column, in_place_of_null
):
    rows = get_queries_by_name()[name](spark, awkward_dir).collect()
    values = [in_place_of_null if row[column] is None else row[column] for row in rows]
    assert values == sorted(values, reverse=True)
