"""Tests for the daily and monthly batch jobs: validation, crash recovery, reruns and logging."""

from datetime import timedelta

import pytest

from spend_ledger.errors import (
    ConfigurationError,
    IncompleteListing,
    InvalidRowsError,
    NoCostCoverageError,
    StaleBatchError,
)
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import MONTHLY, Batch, get_pending_batches
from spend_ledger.plans.audits.queries import ledger_cost_drift
from spend_ledger.plans.history.queries import link_change_feed
from spend_ledger.plans.ledger.queries import (
    daily_link_sync,
    ledger_column_backfill,
    link_reconcile,
    monthly_cost_update,
    multi_parent_reconcile,
    scheduled_batch_cycle,
)
from spend_ledger.plans.streams.queries import link_sync_stream
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources import files
from spend_ledger.sources.schemas import LEDGER
from tests.support import (
    PARENT_ACCOUNT_ID,
    assert_same_rows,
    at,
    by,
    charge,
    make_ledger_row,
    records,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (
    at("2026-02-03 17:00") + timedelta(days=days) for days in range(4)
)
MONTHLY_CLOSE_BATCH = Batch(at("2026-02-04 18:00"), MONTHLY)


def open_installation(landing, **options):
    return Installation.open(landing.tables, landing.settings, **options)


def links(installation, value_column=None):
    return by("project_id", installation.store.scan_ledger(), value_column)


def assert_batch_rejected(installation, batch, error_type):
    version_before = installation.store.table.current()
    [result] = run_batches(installation, batch)
    assert isinstance(result.error, error_type)
    assert installation.store.table.current() == version_before


def test_daily_batch_logs_under_one_run_id_and_is_idempotent(landing, job_log):
    landing.add("link_ledger", [make_ledger_row("stays"), make_ledger_row("leaves")])
    landing.add("cost_export", [charge(5, project="stays")])
    landing.add_listing(DAY_1, ["stays", "stays", "joins"])
    installation = open_installation(landing)

    [result] = run_batches(installation, Batch(DAY_1))
    steps = [
        line.get("operation", line["message"])
        for line in job_log.lines(run_id=result.run_id)
    ]
    assert steps == [
        "run started",
        "stage_snapshot",
        "merge_links",
        "scan_export",
        "run finished",
    ]
    assert job_log.lines(inserted=1, unchanged=1, unlinked=1, relinked=0, updated=0)
    assert links(installation, "billing_newly_started") == {
        "stays": True,
        "leaves": False,
        "joins": False,
    }

    published_version = installation.store.table.current()
    assert run_batches(installation, Batch(DAY_1))[0].succeeded
    assert installation.store.table.current() == published_version
    assert_batch_rejected(
        installation, Batch(DAY_1 - timedelta(days=1)), StaleBatchError
    )


def test_incomplete_listing_fails_and_preserves_billing_started_flags(landing, job_log):
    landing.add("link_ledger", [make_ledger_row(billing_newly_started=True)])
    landing.add_listing(DAY_1, [], completed=False)
    installation = open_installation(landing)
    assert_batch_rejected(installation, Batch(DAY_1), IncompleteListing)
    assert links(installation) == {"p1": make_ledger_row(billing_newly_started=True)}
    assert (
        len(
            job_log.lines(
                message="run aborted", severity="ERROR", error_type="IncompleteListing"
            )
        )
        == 1
    )


@pytest.mark.parametrize("backlog", [[], [Batch(DAY_2)]], ids=["alone", "in a backlog"])
@pytest.mark.parametrize(
    "faulty",
    [{"project_id": None}, {"project_id": "p1", "billing_enabled": False}],
    ids=["null id", "conflict"],
)
def test_invalid_snapshot_aborts_run(landing, faulty, backlog):
    landing.add_listing(DAY_1, ["p1", faulty])
    landing.add_listing(DAY_2, ["p1"])
    installation = open_installation(landing)
    assert all(
        isinstance(result.error, InvalidRowsError)
        for result in run_batches(installation, Batch(DAY_1), *backlog)
    )
    assert links(installation) == {}


def test_empty_listing_unlinks_all_projects_unless_guard_is_enabled(landing, job_log):
    landing.add("link_ledger", [make_ledger_row()])
    landing.add_listing(DAY_1, [])
    landing.add_listing(DAY_2, ["p1"])
    guarded_installation = open_installation(landing, refuse_empty_snapshot=True)
    assert_batch_rejected(guarded_installation, Batch(DAY_1), IncompleteListing)
    assert not any(
        result.succeeded
        for result in run_batches(guarded_installation, Batch(DAY_1), Batch(DAY_2))
    )

    installation = open_installation(landing)
    run_batches(installation, Batch(DAY_1))
    assert links(installation, "status") == {"p1": "UNLINKED"}
    assert job_log.lines(
        severity="WARNING", message="step skipped", operation="scan_export"
    )


@pytest.mark.parametrize("quiet", [True, False])
def test_first_run_creates_ledger(landing, quiet):
    landing.add("cost_export", [charge(5)])
    landing.add_listing(DAY_1, ["p1"])
    installation = open_installation(landing, quiet_bootstrap=quiet)
    run_batches(installation, Batch(DAY_1))
    assert (
        links(installation)["p1"]["ever_billed"],
        links(installation)["p1"]["billing_newly_started"],
    ) == (True, not quiet)


def test_unknown_batch_type_is_rejected(landing):
    assert_batch_rejected(
        open_installation(landing), Batch(DAY_1, "weekly"), ConfigurationError
    )


def test_crash_before_commit_leaves_ledger_unchanged(landing, monkeypatch, job_log):
    landing.add("link_ledger", [make_ledger_row(status="UNLINKED")])
    landing.add_listing(DAY_1, ["p1"])
    installation = open_installation(landing)
    original_create_text = files.create_text

    def fail_ledger_commit(spark, path, text):
        if "/ledger/" in path:
            raise OSError("storage went away")
        return original_create_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(files, "create_text", fail_ledger_commit)
        run_batches(installation, Batch(DAY_1))
    assert job_log.lines(message="run aborted", error_type="OSError")
    assert links(installation, "link_count") == {"p1": 1}

    run_batches(open_installation(landing), Batch(DAY_1))
    assert links(installation, "link_count") == {"p1": 2}


@pytest.mark.parametrize(
    ("lines", "error_type"),
    [
        ([], NoCostCoverageError),
        ([charge(5, "202512")], NoCostCoverageError),
        ([charge(5, account="someone else")], NoCostCoverageError),
        ([charge(5), charge(None, project="p2")], InvalidRowsError),
    ],
    ids=["empty export", "month missing", "wrong export", "null total"],
)
def test_monthly_batch_rejects_missing_or_invalid_costs(landing, lines, error_type):
    landing.add("link_ledger", [make_ledger_row(prev_month_cost=7.0)])
    landing.add("cost_export", lines)
    assert_batch_rejected(open_installation(landing), MONTHLY_CLOSE_BATCH, error_type)


def test_monthly_batch_requires_cost_export(spark, landing):
    landing.add("link_ledger", [make_ledger_row()])
    with pytest.raises(ConfigurationError):
        monthly_cost_update(spark, str(landing.folder))


def test_monthly_batch_accepts_empty_ledger_and_warns_on_mixed_currencies(
    landing, job_log
):
    landing.add(
        "cost_export", [charge(1), charge(2, currency="JPY"), charge(3, project="p2")]
    )
    assert run_batches(open_installation(landing), MONTHLY_CLOSE_BATCH)[0].succeeded
    assert job_log.lines(severity="WARNING", affected_count=1)
    assert job_log.lines(
        operation="check_coverage", link_count=0, cost_count=2, matched_count=0
    )


def test_backlog_matches_sequential_batches_and_is_resumable(landing, job_log):
    landing.add(
        "link_ledger",
        [make_ledger_row("old", billing_newly_started=True, ever_billed=True)],
    )
    landing.add(
        "cost_export",
        [
            charge(5, export_time=DAY_2),
            charge(-5, export_time=DAY_4),
            charge(1, project="late"),
        ],
    )
    landing.add_listing(DAY_1, ["p1"])
    landing.add_listing(DAY_2, ["p1", "old"])
    landing.add_listing(DAY_3, [], completed=False)
    landing.add_listing(DAY_4, ["old", "late"])
    schedule = sorted(
        [MONTHLY_CLOSE_BATCH, *(Batch(day) for day in (DAY_1, DAY_2, DAY_3, DAY_4))]
    )

    backlog_installation = open_installation(landing)
    results = run_batches(backlog_installation, *schedule)
    assert [result.succeeded for result in results] == [True, True, True, False, True]
    assert len({line["run_id"] for line in job_log.lines(message="run finished")}) == 4
    assert links(backlog_installation, "prev_month_cost") == {
        "old": 0.0,
        "p1": 5.0,
        "late": None,
    }
    assert links(backlog_installation)["p1"]["ever_billed"]

    sequential_installation = Installation.open(
        landing.tables, DEFAULTS, point_in_time=True
    )
    for batch in schedule[:3]:
        run_batches(sequential_installation, batch)
    pending_batches = get_pending_batches(
        schedule, sequential_installation.store.table.current()
    )
    assert pending_batches == schedule[3:]
    run_batches(sequential_installation, *pending_batches)
    assert links(sequential_installation) == links(backlog_installation)


def test_reconcile_result_matches_published_ledger(spark, landing):
    landing.add("link_ledger", [make_ledger_row("leaves")])
    landing.add_listing(DAY_1, ["joins"])
    result_df = link_reconcile(spark, str(landing.folder), landing.settings)
    assert_same_rows(
        records(open_installation(landing).store.scan_ledger()),
        records(result_df.select(LEDGER.names)),
    )


def test_reports_remain_correct_after_batches_update_ledger(spark, landing):
    landing.add("link_ledger", [make_ledger_row("leaves")])
    landing.add("cost_export", [charge(5, project="joins")])
    landing.add_listing(DAY_1, ["joins"])
    data_dir = str(landing.folder)
    run_batches(
        Installation.open(
            landing.tables, Settings(PARENT_ACCOUNT_ID, output_dir=data_dir)
        ),
        Batch(DAY_1),
        MONTHLY_CLOSE_BATCH,
    )
    landing.add("cost_export", [charge(2, project="joins")])
    assert by("project_id", ledger_cost_drift(spark, data_dir), "drift") == {
        "joins": 2.0
    }
    change_feed_df = link_change_feed(spark, data_dir)
    assert by("project_id", change_feed_df, "change_type") == {
        "leaves": "unlinked",
        "joins": "inserted",
    }


def test_later_batches_preserve_backfilled_columns(spark, landing):
    landing.add("link_ledger", [make_ledger_row()])
    landing.add("cost_export", [charge(5)])
    landing.add_listing(DAY_1, ["p1", "p2"])
    ledger_column_backfill(spark, str(landing.folder), landing.settings)
    installation = open_installation(landing)
    run_batches(installation, Batch(DAY_1), MONTHLY_CLOSE_BATCH)
    assert links(installation, "lifetime_cost") == {"p1": 5.0, "p2": None}


@pytest.fixture
def three_days(landing):
    """Set up a project that is missing from the second of three listings and is billed in both open months."""
    landing.add("link_ledger", [make_ledger_row()])
    landing.add("cost_export", [charge(4, "202512"), charge(5, "202601")])
    for day, projects in ((DAY_1, ["p1"]), (DAY_2, []), (DAY_3, ["p1"])):
        landing.add_listing(day, projects)
    return str(landing.folder)


def test_stream_processes_earlier_listings_after_monthly_close(
    spark, landing, three_days, job_log
):
    monthly_cost_update(spark, three_days, landing.settings)
    assert by(
        "project_id",
        link_sync_stream(spark, three_days, landing.settings),
        "link_count",
    ) == {"p1": 2}
    assert len(job_log.lines(batch_name="daily", message="run finished")) == 3
    assert (
        len(
            job_log.lines(
                severity="WARNING", later_batch=MONTHLY_CLOSE_BATCH.run_at.isoformat()
            )
        )
        == 2
    )


def test_cycle_processes_earlier_monthly_closes_after_daily_batch(
    spark, landing, three_days, job_log
):
    daily_link_sync(spark, three_days, landing.settings)
    assert by(
        "project_id",
        scheduled_batch_cycle(spark, three_days, landing.settings),
        "prev_month_cost",
    ) == {"p1": 5}
    assert len(job_log.lines(batch_name="monthly", message="run finished")) == 2
    assert job_log.lines(severity="WARNING", batch_name="schedule", affected_count=3)


@pytest.mark.parametrize("reconcile", [link_reconcile, multi_parent_reconcile])
def test_stale_listing_is_rejected_after_reconcile(
    spark, landing, three_days, reconcile
):
    reconcile(spark, three_days, landing.settings)
    installation = open_installation(landing)
    assert_batch_rejected(installation, Batch(DAY_2), StaleBatchError)
    assert run_batches(installation, Batch(DAY_3))[0].succeeded
    assert links(installation, "ever_billed") == {"p1": True}


@pytest.mark.parametrize(
    "query", [daily_link_sync, link_reconcile, scheduled_batch_cycle]
)
def test_listing_merge_requires_parent_account(spark, landing, three_days, query):
    with pytest.raises(ConfigurationError, match="parent account"):
        query(spark, three_days, Settings(output_dir=landing.out))
    assert open_installation(landing).store.table.current().number == 0


def test_daily_batch_runs_after_years_of_hourly_listings(spark, landing, three_days):
    landing.add(
        "listing_runs",
        (
            {"run_at": DAY_1 - timedelta(hours=n), "completed": True}
            for n in range(1, 25_000)
        ),
    )
    assert by("project_id", daily_link_sync(spark, three_days), "last_fetched_at") == {
        "p1": DAY_3
    }
