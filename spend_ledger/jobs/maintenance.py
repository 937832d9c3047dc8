"""Ad hoc ledger maintenance: individual daily batch steps, backfills, rebuilds and a recovery simulation."""

from datetime import datetime

from pyspark.sql import DataFrame

from spend_ledger.functions.links import COST_KEY
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.daily import stage_listing
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import (
    LISTING,
    Batch,
    require_current,
    get_pending_batches,
)
from spend_ledger.operators.costs import find_billed_projects, compute_lifetime_stats
from spend_ledger.operators.ledger import merge_first_billing, reconcile_links
from spend_ledger.operators.replay import replay_batches
from spend_ledger.operators.snapshots import (
    build_snapshot,
    build_link_intervals,
    scan_sub_accounts,
)
from spend_ledger.runlog import RunLog
from spend_ledger.sources.ledger_store import extend_schema
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.schemas import DOUBLE, LEDGER, STRING, optional
from spend_ledger.sources.workspace import create_empty_df

LIFETIME_COLUMNS = [
    optional("lifetime_cost", DOUBLE),
    optional("last_billed_month", STRING),
]

_EXPORT_DERIVED_COLUMNS = [
    "prev_month_cost",
    "cost_currency",
    "ever_billed",
    "first_billed_month",
    "billing_newly_started",
]


def reconcile_latest(site: Installation, all_parents: bool = False) -> DataFrame:
    """Merge only the latest completed listing and return the ledger with each link's `change_type`.

    With `all_parents`, every parent in the listing is merged, and links of unlisted parents are left unchanged.
    """
    with RunLog("reconcile", all_parents=all_parents):
        base = site.store.table.current()
        run = site.last_completed_run()
        listings = site.tables.listings()
        require_current(Batch(run.latest), base)
        parent = None if all_parents else site.settings.parent
        scope = (
            scan_sub_accounts(listings.accounts, run, parent) if all_parents else None
        )
        merged = reconcile_links(
            site.store.scan_ledger(base),
            build_snapshot(listings, run, parent),
            run.latest,
            scope,
        )
        return site.store.publish_changes(
            merged, base, {LISTING: run.latest.isoformat()}
        )


def latch_billing(site: Installation, run_at: datetime) -> DataFrame:
    """Set or backdate only the first-billing state and return the ledger with each link's `change_type`."""
    with RunLog("latch_billing", run_at=run_at.isoformat()):
        site.require_export()
        base = site.store.table.current()
        merged = merge_first_billing(
            site.store.scan_ledger(base),
            find_billed_projects(site.lines_for(run_at)),
            run_at,
        )
        return site.store.publish_changes(
            merged.withColumnRenamed("billing_change", "change_type"), base
        )


def backfill_lifetime_columns(site: Installation) -> DataFrame:
    """Add or refresh `LIFETIME_COLUMNS` in the ledger. Later batches pass them through unchanged."""
    with RunLog("backfill_columns"):
        site.require_export()
        base = site.store.table.current()
        extended_ledger = site.store.scan_ledger(
            base, extend_schema(site.store.scan_ledger(base).schema, *LIFETIME_COLUMNS)
        )
        stats = compute_lifetime_stats(site.cost_lines).selectExpr(
            *COST_KEY,
            "double(net_cost) AS lifetime_cost",
            "last_positive_month AS last_billed_month",
        )
        backfilled = extended_ledger.drop(
            *(column.name for column in LIFETIME_COLUMNS)
        ).join(stats, COST_KEY, "left")
        return site.store.publish(backfilled.select(extended_ledger.columns), base)


def rebuild_links(site: Installation) -> DataFrame:
    """Replay all completed listings into the `rebuilt_links` table, a ledger without the cost columns."""
    spark = site.tables.spark
    with RunLog("rebuild_links"):
        runs = site.completed_runs()
        link_intervals = build_link_intervals(
            site.tables.listings(), runs, site.settings.parent
        )
        rebuilt = replay_batches(
            create_empty_df(spark, LEDGER),
            link_intervals,
            runs,
            site.settings.time_zone,
        )
        return PublishedTable(spark, f"{site.store.folder}/rebuilt_links").replace(
            rebuilt.drop(*_EXPORT_DERIVED_COLUMNS)
        )


def simulate_recovery(site: Installation, num_listings: int = 3) -> DataFrame:
    """Attempt the daily batch on the last `num_listings` listings, complete or not, and return the ledger.

    The batch for the first completed listing is interrupted after staging and restarted, and the batch for
    the last is run twice. The resulting ledger must match merging each completed listing exactly once.
    """
    recent_runs = site.last_attempts(num_listings)
    pending_batches = get_pending_batches(
        [Batch(run_at) for run_at in recent_runs.times], site.store.table.current()
    )
    completed_runs = site.completed_runs(among=recent_runs)
    valid_batches = [
        batch for batch in pending_batches if batch.run_at in completed_runs.times
    ]
    interrupted_batches = valid_batches[:1]
    repeated_batches = valid_batches[-1:]
    for batch in sorted(pending_batches + repeated_batches):
        if batch in interrupted_batches:
            stage_listing(site, batch.run_at, batch.new_log().start())
        [result] = run_batches(site, batch)
        if batch in valid_batches:
            result.raise_if_failed()
    return site.store.scan_ledger()
