"""Daily batch: stage a complete listing, merge it into the ledger, and record each link's first billing."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation

from spend_ledger.errors import IncompleteListing
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import DAILY, Batch
from spend_ledger.operators.ledger import build_change_count_aggs, apply_daily_merge
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.runlog import RunLog
from spend_ledger.sources.plan_inspection import estimate_scan_bytes
from spend_ledger.sources.published import Version


def run_daily(site: Installation, base: Version, run_at: datetime, log: RunLog) -> None:
    """Merge the listing for `run_at` into ledger version `base` and publish all changes atomically."""
    snapshot = stage_listing(site, run_at, log)
    ledger = site.store.scan_ledger(base)
    cost_lines = site.lines_for(run_at)
    announce_billing = not site.starts_quietly(base)
    merged = apply_daily_merge(
        ledger, snapshot, cost_lines, run_at, site.settings.time_zone, announce_billing
    )

    change_metrics = Observation()
    observed_df = merged.observe(change_metrics, *build_change_count_aggs()).drop(
        "change_type"
    )
    site.store.publish(observed_df, base, Batch(run_at, DAILY).bookmark)
    log.step("merge_links", **change_metrics.get)
    log_billing_stage(site, log)


def stage_listing(site: Installation, run_at: datetime, log: RunLog) -> DataFrame:
    """Validate and stage the snapshot for one run. A failure at this step leaves the ledger unchanged."""
    run = RunCalendar([run_at])
    parent_id = site.settings.parent
    require_complete(run_at, site.completed_runs(among=run))
    snapshot = site.store.stage_snapshot(
        build_snapshot(site.tables.listings(), run, parent_id)
    )
    link_count = snapshot.count()
    if site.refuse_empty_snapshot and not link_count:
        raise IncompleteListing(
            f"the listing of {run_at.isoformat()} holds no link under {parent_id}"
        )
    log.step("stage_snapshot", project_count=link_count)
    return snapshot


def require_complete(run_at: datetime, completed_runs: RunCalendar) -> None:
    """Raise if the listing did not complete, since every link missing from it would be marked as unlinked."""
    if run_at not in completed_runs.times:
        raise IncompleteListing(
            f"there is no completed listing at {run_at.isoformat()}"
        )


def log_billing_stage(site: Installation, log: RunLog) -> None:
    """Log the estimated scan size of the cost export, or warn if no export is configured."""
    if site.cost_lines is None:
        log.skipped("scan_export", "no cost export is configured")
    else:
        log.step("scan_export", scanned_bytes=estimate_scan_bytes(site.cost_lines))
