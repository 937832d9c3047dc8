"""Jobs that load the cost export, snapshots and other deployments' uploads into dedicated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from spend_ledger.functions.links import listed_status
from spend_ledger.operators import costs
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.operators.uploads import check_uploads, stage_uploads
from spend_ledger.runlog import RunLog
from spend_ledger.session import CONCURRENT_WRITERS_CONF, session_defaults
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.schemas import SNAPSHOT
from spend_ledger.sources.tables import Listings
from spend_ledger.sources.validation import build_null_checks
from spend_ledger.sources.workspace import materialize


def ingest_cost_lines(
    cost_lines: DataFrame, folder: str, months: Sequence[str] = ()
) -> PublishedTable:
    """Write cost lines partitioned by invoice month, so that single-month queries can prune partitions.

    Overwrites every month in `cost_lines`, or only `months` if given; other partitions are preserved. The
    export arrives in time order, so each task holds few months and no shuffle or sort is needed.
    """
    table = PublishedTable(
        cost_lines.sparkSession, f"{folder}/cost_lines", partition_by="invoice_month"
    )
    with RunLog("ingest_costs", months=list(months)), session_defaults(
        cost_lines.sparkSession, CONCURRENT_WRITERS_CONF
    ):
        selected_lines = (
            costs.filter_by_invoice_months(cost_lines, *months)
            if months
            else cost_lines
        )
        table.replace_partitions(
            selected_lines.withColumn("attributed", expr(costs.HAS_PROJECT)),
            values=months,
        )
    return table


def backfill_monthly_costs(cost_lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table of costs per project and invoice month, and return the stored result.

    Project-months whose costs are all null have no total and are written to `months_without_cost` instead.
    """
    spark = cost_lines.sparkSession
    with RunLog("backfill_costs") as log:
        totals = materialize(costs.compute_monthly_cost(cost_lines))
        null_cost_keys = totals.filter("month_cost IS NULL").select(
            costs.PROJECT_MONTH_KEY
        )
        excluded_count = (
            PublishedTable(spark, f"{folder}/months_without_cost")
            .replace(null_cost_keys)
            .count()
        )
        if excluded_count:
            log.warning(
                "project months without any cost were left out",
                operation="sum_costs",
                affected_count=excluded_count,
            )
        table = PublishedTable(
            spark, f"{folder}/monthly_costs", partition_by="invoice_month"
        )
        return table.replace(
            totals.filter("month_cost IS NOT NULL").hint("rebalance", "invoice_month")
        )


def archive_snapshots(
    listings: Listings, runs: RunCalendar, parent: str, folder: str
) -> DataFrame:
    """Write each run's snapshot to its own partition and return the full archive."""
    spark = listings.runs.sparkSession
    archive = PublishedTable(
        spark,
        f"{folder}/snapshots",
        partition_by="run_key",
        refuse=build_null_checks(SNAPSHOT),
    )
    with RunLog("archive_snapshots", runs=len(runs)):
        snapshots = build_snapshot(listings, runs, parent).withColumn(
            "status", listed_status()
        )
        return archive.replace_partitions(
            _with_run_key(snapshots), values=runs.micros()
        ).drop("run_key")


def publish_change_feed(events: DataFrame, runs: RunCalendar, folder: str) -> DataFrame:
    """Overwrite the change feed partitions for `runs` with `events` and return the full feed."""
    feed = PublishedTable(
        events.sparkSession, f"{folder}/change_feed", partition_by="run_key"
    )
    with RunLog("change_feed", runs=len(runs)):
        return feed.replace_partitions(
            _with_run_key(events), values=runs.micros()
        ).drop("run_key")


def load_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Stage each deployment's latest valid upload and return the staging table.

    A rejected upload leaves its deployment's rows unchanged and is recorded in the `checked_uploads` table.
    """
    spark = uploads.sparkSession
    staging_table = PublishedTable(spark, f"{folder}/staged_uploads")
    with RunLog("load_uploads") as log:
        checked_uploads = PublishedTable(spark, f"{folder}/checked_uploads").replace(
            check_uploads(uploads)
        )
        rejected_count = checked_uploads.filter("invalid_lines > 0").count()
        if rejected_count:
            log.warning(
                "some uploads were refused",
                operation="check_uploads",
                affected_count=rejected_count,
            )

        base = staging_table.current()
        existing_rows = staging_table.read(base) if base.number else None
        return staging_table.replace(
            stage_uploads(uploads, checked_uploads, existing_rows), base=base
        )


def _with_run_key(df: DataFrame) -> DataFrame:
    # Rebalancing gives each run a few well-sized files; Spark splits a run that is too large for one task.
    return df.withColumn("run_key", unix_micros("run_at")).hint("rebalance", "run_key")
