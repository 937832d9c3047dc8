"""Daily and monthly batches, their individual steps, and ledger repair jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.functions.dates import monthly_run_time, next_daily_run_time
from spend_ledger.jobs import maintenance
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import (
    MONTHLY,
    Batch,
    build_batch_schedule,
    get_pending_batches,
)
from spend_ledger.operators.ledger import (
    find_changed_links,
    build_change_count_aggs,
    apply_daily_merge,
)
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.tables import Tables
from spend_ledger.streaming.costs import CostSummaryStream


def daily_link_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily batch on the latest complete listing and return the published ledger."""
    installation = Installation.open(Tables(spark, data_dir), settings)
    return _run_batches_and_read_ledger(
        installation, Batch(installation.last_completed_run().latest)
    )


def daily_sync_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily batch on an incremental cost summary, reading only new export files.

    The result matches `daily_link_sync` as long as the export is append-only.
    """
    installation = Installation.open(
        Tables(spark, data_dir), settings, use_export=False
    )
    cost_lines = installation.tables.cost_line_stream(settings.micro_batch_bytes)
    summary = CostSummaryStream(
        cost_lines, f"{installation.store.folder}/cost_summary"
    ).drain()
    return _run_batches_and_read_ledger(
        replace(installation, cost_lines=summary),
        Batch(installation.last_completed_run().latest),
    )


def daily_sync_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the daily batch: return the links and columns it would change, without publishing."""
    installation = Installation.open(Tables(spark, data_dir), settings)
    ledger = installation.store.scan_ledger()
    run = installation.last_completed_run()
    snapshot = build_snapshot(installation.tables.listings(), run, settings.parent)
    cost_lines = installation.cost_lines
    time_zone = settings.time_zone
    return find_changed_links(
        ledger,
        lambda links: apply_daily_merge(
            links, snapshot, cost_lines, run.latest, time_zone
        ),
    )


def daily_sync_first_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a ledger from the earliest complete listing, without reporting historical billing as new."""
    installation = Installation.open(
        Tables(spark, data_dir),
        settings,
        use_ledger=False,
        point_in_time=True,
        quiet_bootstrap=True,
    )
    return _run_batches_and_read_ledger(
        installation,
        Batch(
            RunCalendar.completed_ends(
                installation.tables.read("listing_runs")
            ).earliest
        ),
    )


def daily_sync_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate recovery on the last three listings: a failure after staging, a manual rerun and an invalid listing."""
    return maintenance.simulate_recovery(
        Installation.open(Tables(spark, data_dir), settings, point_in_time=True)
    )


def monthly_cost_update(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the monthly batch for last month. A rejected batch is logged and leaves the ledger unchanged."""
    installation = Installation.open(Tables(spark, data_dir), settings)
    return _run_batches_and_read_ledger(
        installation,
        Batch(monthly_run_time(settings.last_month, settings.time_zone), MONTHLY),
    )


def scheduled_batch_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all pending batches: a daily batch per complete listing and a monthly batch per newly closed month."""
    installation = Installation.open(
        Tables(spark, data_dir), settings, point_in_time=True
    )
    return _run_batches_and_read_ledger(
        installation,
        *get_pending_batches(
            build_batch_schedule(installation.completed_runs(), settings),
            installation.store.table.current(),
        ),
    )


def link_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the latest snapshot into the ledger and return the outcome for each link."""
    return maintenance.reconcile_latest(
        Installation.open(Tables(spark, data_dir), settings, use_export=False)
    )


def multi_parent_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the latest listing for all parent accounts at once and count the changes per parent."""
    installation = Installation.open(
        Tables(spark, data_dir), settings, use_export=False
    )
    return (
        maintenance.reconcile_latest(installation, all_parents=True)
        .groupBy("parent_account_id")
        .agg(*build_change_count_aggs())
    )


def first_billing_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record and backdate first billing as the next daily batch would, and return the outcome for each link."""
    installation = Installation.open(Tables(spark, data_dir), settings)
    return maintenance.latch_billing(
        installation, next_daily_run_time(settings.as_of, settings.time_zone)
    )


def ledger_column_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill each link's lifetime cost and last billed month in the ledger, so rules need not scan the export."""
    return maintenance.backfill_lifetime_columns(
        Installation.open(Tables(spark, data_dir), settings)
    )


def ledger_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild a lost ledger's link history in a new table by replaying the retained listings."""
    installation = Installation.open(
        Tables(spark, data_dir), settings, use_ledger=False, use_export=False
    )
    return maintenance.rebuild_links(installation)


def _run_batches_and_read_ledger(
    installation: Installation, *batches: Batch
) -> DataFrame:
    """Run batches and read the ledger. Rejected monthly cost updates are only logged; other failures raise."""
    for result in run_batches(installation, *batches):
        result.raise_unless_month_refused()
    return installation.store.scan_ledger()
