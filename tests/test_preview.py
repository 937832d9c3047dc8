"""Test the dry-run preview of the daily batch."""

from pathlib import Path

from spend_ledger.plans.ledger.queries import daily_sync_preview
from tests.support import at, charge, make_ledger_row


def test_preview_reports_pending_changes_with_single_ledger_scan(spark, landing):
    landing.add(
        "link_ledger",
        [make_ledger_row("same"), make_ledger_row("gone"), make_ledger_row("billed")],
    )
    landing.add("cost_export", [charge(1, project="billed")])
    landing.add_listing(at("2026-01-10 17:00"), ["same", "billed"])
    preview_df = daily_sync_preview(spark, landing.folder, landing.settings)

    scans = (
        line
        for line in preview_df._jdf.queryExecution().sparkPlan().toString().splitlines()
        if "FileScan" in line
    )
    assert sum("link_count" in scan for scan in scans) == 1
    assert sorted(tuple(row[2:]) for row in preview_df.collect()) == [
        (
            "billed",
            "ACTIVE",
            "ACTIVE",
            "ever_billed,first_billed_month,billing_newly_started",
        ),
        ("gone", "ACTIVE", "UNLINKED", "status,unlinked_at"),
    ]
    assert not Path(landing.out).exists()
