"""Test how each merge updates a ledger row, using table-driven cases."""

import pytest

from spend_ledger.operators import costs, ledger
from spend_ledger.sources.schemas import LEDGER, SNAPSHOT
from tests.support import (
    LAST_RUN_AT,
    at,
    by,
    charge,
    cost_lines,
    make_dataframe,
    make_ledger_row,
    listed,
)

NOW = at("2026-01-10 17:00")
FETCHED_FIELDS = {"last_fetched_at": NOW}
UPDATED_FIELDS = {"updated_at": NOW}
ALREADY_UNLINKED = {"status": "UNLINKED", "unlinked_at": LAST_RUN_AT}
RELINK_CHANGES = (
    FETCHED_FIELDS
    | UPDATED_FIELDS
    | {"unlinked_at": None, "relinked_at": NOW, "link_count": 2}
)
UNLINK_CHANGES = UPDATED_FIELDS | {"status": "UNLINKED", "unlinked_at": NOW}
BILLING_DISABLED_FIELDS = {"billing_enabled": False}
ACCOUNT_CLOSED_FIELDS = {"sub_account_open": False}
NULL_NAME_FIELDS = {"sub_account_name": None}

# Case name -> (ledger row, snapshot row, expected change type, expected changes beyond the snapshot fields).
LISTING_CASES = {
    "new link": (
        None,
        {},
        "inserted",
        FETCHED_FIELDS | UPDATED_FIELDS | {"linked_at": NOW},
    ),
    "same as before": ({}, {}, "unchanged", FETCHED_FIELDS),
    "billing switched off": (
        {},
        BILLING_DISABLED_FIELDS,
        "updated",
        FETCHED_FIELDS | UPDATED_FIELDS | {"status": "BILLING_DISABLED"},
    ),
    "account closed": (
        {},
        ACCOUNT_CLOSED_FIELDS,
        "updated",
        FETCHED_FIELDS | UPDATED_FIELDS | {"status": "SUB_CLOSED"},
    ),
    "both at once": (
        {},
        BILLING_DISABLED_FIELDS | ACCOUNT_CLOSED_FIELDS,
        "updated",
        FETCHED_FIELDS | UPDATED_FIELDS | {"status": "BILLING_DISABLED"},
    ),
    "billing back on": (
        BILLING_DISABLED_FIELDS | {"status": "BILLING_DISABLED"},
        {},
        "updated",
        FETCHED_FIELDS | UPDATED_FIELDS | {"status": "ACTIVE"},
    ),
    "renamed": (
        {},
        {"sub_account_name": "acme"},
        "updated",
        FETCHED_FIELDS | UPDATED_FIELDS,
    ),
    "name lost": ({}, NULL_NAME_FIELDS, "updated", FETCHED_FIELDS | UPDATED_FIELDS),
    "name gained": (NULL_NAME_FIELDS, {}, "updated", FETCHED_FIELDS | UPDATED_FIELDS),
    "still nameless": (NULL_NAME_FIELDS, NULL_NAME_FIELDS, "unchanged", FETCHED_FIELDS),
    "hand-edited status": (
        {"status": "SUB_CLOSED"},
        {},
        "unchanged",
        FETCHED_FIELDS | {"status": "ACTIVE"},
    ),
    "missing": ({}, None, "unlinked", UNLINK_CHANGES),
    "missing with its flag up": (
        {"billing_newly_started": True, "link_count": 2},
        None,
        "unlinked",
        UNLINK_CHANGES,
    ),
    "missing but seen by this run": (FETCHED_FIELDS, None, "unchanged", {}),
    "still missing": (ALREADY_UNLINKED, None, "unchanged", {}),
    "back": (
        ALREADY_UNLINKED | {"ever_billed": True},
        {},
        "relinked",
        RELINK_CHANGES | {"status": "ACTIVE"},
    ),
    "back switched off": (
        ALREADY_UNLINKED,
        BILLING_DISABLED_FIELDS,
        "relinked",
        RELINK_CHANGES | {"status": "BILLING_DISABLED"},
    ),
}

ALREADY_BILLED = {"ever_billed": True, "first_billed_month": "202511"}
BILLING_STARTED_CHANGES = UPDATED_FIELDS | {
    "ever_billed": True,
    "billing_newly_started": True,
}

# Case name -> (ledger row, its cost lines as (cost, month) pairs, expected changes).
BILLING_CASES = {
    "first charge": (
        {},
        [(5, "202601")],
        BILLING_STARTED_CHANGES | {"first_billed_month": "202601"},
    ),
    "free month counts": (
        {},
        [(0, "202510"), (5, "202601")],
        BILLING_STARTED_CHANGES | {"first_billed_month": "202510"},
    ),
    "charge without month": ({}, [(5, None)], BILLING_STARTED_CHANGES),
    "refunded in parts": ({}, [(0.1, "202601"), (0.2, "202601"), (-0.3, "202601")], {}),
    "no lines": ({}, [], {}),
    "unlinked": (
        ALREADY_UNLINKED,
        [(5, "202601")],
        BILLING_STARTED_CHANGES
        | {"first_billed_month": "202601", "billing_newly_started": False},
    ),
    "known payer": (ALREADY_BILLED, [(5, "202601")], {}),
    "known payer refunded": (ALREADY_BILLED, [(5, "202501"), (-5, "202601")], {}),
    "late line": (
        ALREADY_BILLED,
        [(5, "202509")],
        UPDATED_FIELDS | {"first_billed_month": "202509"},
    ),
    "payer without month": (
        ALREADY_BILLED | {"first_billed_month": None},
        [(5, "202509")],
        {},
    ),
}


@pytest.fixture(scope="module")
def reconciled(spark):
    ledger_rows = [
        make_ledger_row(case, **row)
        for case, (row, *_) in LISTING_CASES.items()
        if row is not None
    ]
    snapshot_rows = [
        listed(case, **row)
        for case, (_, row, *_) in LISTING_CASES.items()
        if row is not None
    ]
    return by(
        "project_id",
        ledger.reconcile_links(
            make_dataframe(spark, ledger_rows, LEDGER),
            make_dataframe(spark, snapshot_rows, SNAPSHOT),
            NOW,
        ),
    )


@pytest.fixture(scope="module")
def latched(spark):
    ledger_rows = [
        make_ledger_row(case, **row) for case, (row, *_) in BILLING_CASES.items()
    ]
    lines = [
        charge(cost, month, case)
        for case, (_, charges, _) in BILLING_CASES.items()
        for cost, month in charges
    ]
    billed_df = costs.find_billed_projects(
        cost_lines(spark, [*lines, charge(9, project="not in the ledger")])
    )
    merged_df = ledger.merge_first_billing(
        make_dataframe(spark, ledger_rows, LEDGER), billed_df, NOW
    )
    return by("project_id", merged_df.drop("billing_change"))


@pytest.mark.parametrize("case", LISTING_CASES)
def test_reconcile_links_applies_expected_changes(reconciled, case):
    ledger_fields, snapshot_fields, change_type, expected_changes = LISTING_CASES[case]
    expected = (
        make_ledger_row(case, **(ledger_fields or {}))
        | ({} if snapshot_fields is None else listed(case, **snapshot_fields))
        | expected_changes
    )
    assert reconciled[case] == expected | {"change_type": change_type}


@pytest.mark.parametrize("case", BILLING_CASES)
def test_merge_first_billing_applies_expected_changes(latched, case):
    ledger_fields, _, expected_changes = BILLING_CASES[case]
    assert latched[case] == make_ledger_row(case, **ledger_fields) | expected_changes


def test_unmatched_costs_do_not_insert_ledger_rows(latched):
    assert latched.keys() == BILLING_CASES.keys()


@pytest.mark.parametrize(
    ("run_at", "kept"), [("2025-12-29 14:59:59", True), ("2025-12-29 15:00", False)]
)
def test_start_flag_resets_at_local_midnight(spark, run_at, kept):
    flagged_df = make_dataframe(
        spark, [make_ledger_row(billing_newly_started=True)], LEDGER
    )
    actual = by(
        "project_id", ledger.reset_start_flags(flagged_df, at(run_at), "Asia/Tokyo")
    )
    assert actual == {"p1": make_ledger_row(billing_newly_started=kept)}


def test_reconcile_links_skips_out_of_scope_parent_accounts(spark):
    ledger_df = make_dataframe(
        spark,
        [make_ledger_row("ours"), make_ledger_row("theirs", parent_account_id="OTHER")],
        LEDGER,
    )
    scope_df = make_dataframe(spark, [listed()] * 2, SNAPSHOT)
    merged_df = ledger.reconcile_links(
        ledger_df, make_dataframe(spark, [], SNAPSHOT), NOW, scope_df
    )
    assert by("project_id", merged_df, "status") == {
        "ours": "UNLINKED",
        "theirs": "ACTIVE",
    }


def test_monthly_cost_applies_to_all_links_and_sets_updated_at_only_on_change(spark):
    cost_fields = {"prev_month_cost": 100.0, "cost_currency": "USD"}
    ledger_rows = [
        make_ledger_row("same", **cost_fields),
        make_ledger_row("idle", **cost_fields),
        make_ledger_row("gone", **ALREADY_UNLINKED),
        make_ledger_row("mixed"),
    ]
    lines = [
        charge(60, project="same"),
        charge(40, project="same"),
        charge(-1, project="gone"),
    ]
    lines += [charge(1, project="mixed"), charge(2, project="mixed", currency="JPY")]
    updated_df = ledger.apply_monthly_cost(
        make_dataframe(spark, ledger_rows, LEDGER),
        costs.compute_monthly_cost(cost_lines(spark, lines)),
        NOW,
    )
    assert by("project_id", updated_df) == {
        "same": ledger_rows[0],
        "idle": ledger_rows[1]
        | UPDATED_FIELDS
        | {"prev_month_cost": 0.0, "cost_currency": None},
        "gone": ledger_rows[2]
        | UPDATED_FIELDS
        | {"prev_month_cost": -1.0, "cost_currency": "USD"},
        "mixed": ledger_rows[3]
        | UPDATED_FIELDS
        | {"prev_month_cost": 3.0, "cost_currency": "JPY"},
    }
