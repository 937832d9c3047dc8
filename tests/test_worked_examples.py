"""Test reports on small datasets against hand-calculated results. All names are fictional."""

import json
from datetime import date, timedelta

import pytest

from spend_ledger.plans.catalogue import get_queries_by_name
from tests.support import (
    PARENT_ACCOUNT_ID,
    at,
    charge,
    make_ledger_row,
    make_log_line,
    receipt,
    records,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (
    at("2026-01-10 00:00") + timedelta(days=days) for days in range(4)
)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def expect(spark, landing):
    def assert_query_rows(query_name, *expected_rows):
        actual_rows = [
            tuple(row.values())
            for row in records(
                get_queries_by_name()[query_name](spark, str(landing.folder))
            )
        ]
        assert len(actual_rows) == len(expected_rows)
        assert set(actual_rows) == set(expected_rows)

    return assert_query_rows


def add_listing_run(
    landing,
    run_at,
    projects_by_account,
    closed=(),
    disabled=(),
    unlisted=(),
    completed=True,
):
    """Write the account, project and run rows for one listing run to the landing directory."""
    for account, project_ids in projects_by_account.items():
        key_fields = {"account_name": f"billingAccounts/{account}", "run_at": run_at}
        account_fields = {
            "is_open": account not in closed,
            "master_billing_account": f"billingAccounts/{PARENT_ACCOUNT_ID}",
        }
        landing.add(
            "account_listings",
            [] if account in unlisted else [key_fields | account_fields],
        )
        project_rows = (
            key_fields
            | {"project_id": project_id, "billing_enabled": project_id not in disabled}
            for project_id in project_ids
        )
        landing.add("project_listings", project_rows)
    landing.add("listing_runs", [{"run_at": run_at, "completed": completed}])


def test_cost_by_link_status(landing, expect):
    add_listing_run(landing, DAY_1, {"A1": ["p1"]})
    add_listing_run(landing, DAY_2, {"A1": []}, completed=False)
    add_listing_run(
        landing, DAY_3, {"A1": ["p1", "p2"]}, closed=["A1"], disabled=["p1"]
    )
    add_listing_run(landing, DAY_4, {"A1": []})
    usage_time_by_cost = {
        1: None,
        2: DAY_1 - MICROSECOND,
        4: DAY_1,
        8: DAY_3 - MICROSECOND,
        16: DAY_3,
        32: DAY_4 + timedelta(days=90),
    }
    lines = [
        charge(cost, usage_start_time=time) for cost, time in usage_time_by_cost.items()
    ]
    landing.add(
        "cost_export",
        [
            *lines,
            charge(None, project="p2", usage_start_time=DAY_3),
            charge(9, project=""),
        ],
    )
    expect(
        "cost_by_link_status",
        ("A1", "UNKNOWN", "USD", 2, 3.0),
        ("A1", "ACTIVE", "USD", 2, 12.0),
        ("A1", "BILLING_DISABLED", "USD", 1, 16.0),
        ("A1", "SUB_CLOSED", "USD", 1, 0.0),
        ("A1", "NOT_LISTED", "USD", 1, 32.0),
    )


def test_project_moves(landing, expect):
    add_listing_run(landing, DAY_1, {"A1": ["moves", "shared", "returns", ""]})
    add_listing_run(landing, DAY_2, {"A1": ["shared"], "A2": ["shared", ""]})
    add_listing_run(landing, DAY_3, {"A1": ["returns"], "A2": ["moves", "shared"]})
    expect(
        "project_moves",
        ("shared", DAY_2, "A2", "A1", DAY_1, True),
        ("moves", DAY_3, "A2", "A1", DAY_1, False),
    )


def test_listing_quality_report(landing, expect):
    add_listing_run(
        landing,
        DAY_1,
        {"A1": ["p1", "p1", "p2", ""], "A2": ["p2", ""]},
        unlisted=["A2"],
    )
    add_listing_run(landing, DAY_2, {"A1": ["p1"]}, completed=False)
    add_listing_run(landing, DAY_3, {"A1": ["p2", "p3"], "A2": ["p2"]})
    expect(
        "listing_quality_report",
        (DAY_1, True, 1, 5, 1, 2, 2, 1, None),
        (DAY_2, False, 1, 1, 0, 0, 0, 0, 4),
        (DAY_3, True, 2, 3, 0, 0, 0, 1, 3),
    )


def test_closed_account_exposure(landing, expect):
    accounts = dict.fromkeys(["A1", "idle", "reopened"], [])
    add_listing_run(landing, DAY_1, accounts, closed=["A1", "idle", "reopened"])
    add_listing_run(landing, DAY_2, accounts, closed=["idle", "reopened"])
    add_listing_run(landing, DAY_3, accounts, closed=["A1", "idle"])
    lines = [
        charge(1, usage_start_time=DAY_3 - MICROSECOND),
        charge(2, "202512", usage_start_time=DAY_3),
        charge(4),
    ]
    landing.add(
        "cost_export",
        [*lines, charge(8, None, currency="JPY"), charge(16, account="reopened")],
    )
    expect(
        "closed_account_exposure",
        ("A1", "USD", DAY_3, 5.0, 2.0),
        ("A1", "JPY", DAY_3, 0.0, 0.0),
        ("idle", None, DAY_1, 0.0, 0.0),
    )


def test_billing_cohorts(landing, expect):
    reactivated_charges = [charge(1, "202511", "pauses"), charge(1, "202601", "pauses")]
    churned_charges = [
        charge(1, "202511", "leaves"),
        charge(5, "202512", "leaves"),
        charge(-5, "202512", "leaves"),
    ]
    landing.add(
        "cost_export",
        [
            *reactivated_charges,
            *churned_charges,
            charge(0, "202511", "late"),
            charge(1, "202601", "late"),
        ],
    )
    expect(
        "billing_cohorts",
        ("202511", 0, 2, 2, 1.0),
        ("202511", 1, 2, 0, 0.0),
        ("202511", 2, 2, 1, 0.5),
        ("202601", 0, 1, 1, 1.0),
    )


def test_link_survival_curve(spark, landing):
    unlink_times = {"a": DAY_2, "b": DAY_3 - MICROSECOND, "c": DAY_4}
    unlinked_rows = [
        make_ledger_row(
            project_id, linked_at=DAY_1, status="UNLINKED", unlinked_at=time
        )
        for project_id, time in unlink_times.items()
    ]
    landing.add(
        "link_ledger",
        [
            *unlinked_rows,
            make_ledger_row("d", linked_at=DAY_1, last_fetched_at=DAY_3),
            make_ledger_row("e", ever_billed=True),
        ],
    )
    curve = sorted(
        map(
            tuple,
            get_queries_by_name()["link_survival_curve"](
                spark, str(landing.folder)
            ).collect(),
        )
    )
    assert curve == [(False, 1, 4, 2, pytest.approx(0.5)), (False, 3, 1, 1, 0.0)]


def test_step_durations(landing, expect):
    step_fields = {
        "message": "step finished",
        "json_fields": json.dumps({"operation": "merge"}),
    }
    end_times = [DAY_1 + timedelta(milliseconds=ms) for ms in (10.9, 40.9, 60.9, 160.9)]
    lines = [
        make_log_line(n + 1, time, **step_fields) for n, time in enumerate(end_times)
    ]
    landing.add(
        "job_logs",
        [
            make_log_line(0, DAY_1, "run started"),
            *lines * 2,
            make_log_line(9, DAY_1, run_id="alone", **step_fields),
        ],
    )
    expect("step_durations", (date(2026, 1, 10), "merge", 4, 20, 100, 100))


def test_missed_daily_runs(landing, expect):
    run_events = [
        (DAY_1, "run aborted"),
        (DAY_1, "run finished"),
        (DAY_2, "run aborted"),
        (DAY_3, "run started"),
    ]
    lines = [
        make_log_line(n, time, message) for n, (time, message) in enumerate(run_events)
    ]
    # 15:00 UTC is already the next day in Tokyo.
    landing.add(
        "job_logs",
        [
            *lines,
            make_log_line(
                9, DAY_3 + timedelta(hours=15), "run finished", deployment_id=2
            ),
        ],
    )
    expect(
        "missed_daily_runs",
        (1, date(2026, 1, 11), "aborted"),
        (1, date(2026, 1, 12), "unfinished"),
        (1, date(2026, 1, 13), "silent"),
    )


def test_failing_channels(landing, expect):
    failing_receipts = [
        receipt(1, DAY_1, status_code=500),
        receipt(2, DAY_2),
        receipt(3, DAY_3, body="{}"),
    ]
    failing_receipts.append(receipt(4, DAY_4, status_code=None))
    recovered_receipts = [
        receipt(5, DAY_1, channel="#mended", status_code=500),
        receipt(6, DAY_2, channel="#mended"),
    ]
    landing.add(
        "delivery_receipts",
        [
            *failing_receipts * 2,
            *recovered_receipts,
            receipt(7, DAY_1, channel="#never", status_code=404),
        ],
    )
    expect(
        "failing_channels",
        (1, "#room", DAY_2, DAY_3, 2, "no_answer"),
        (1, "#never", None, DAY_1, 1, "http_error"),
    )


def test_customer_lost_revenue(landing, expect):
    costs = {"stays": 1.0, "leaves": 2.0, "leaves unpriced": None, "moves": 4.0}
    links = [
        make_ledger_row(project_id, prev_month_cost=cost, cost_currency="USD")
        for project_id, cost in costs.items()
    ]
    landing.add(
        "link_ledger",
        [
            *links,
            make_ledger_row("left long ago", status="UNLINKED", prev_month_cost=8.0),
        ],
    )
    add_listing_run(landing, DAY_1, {"A1": ["stays"], "A2": ["moves"]})
    expect("customer_lost_revenue", ("A1", "USD", 2, 2.0, 1, 4.0))
