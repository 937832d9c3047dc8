"""Data freshness, integrity and reconciliation queries for troubleshooting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from spend_ledger.functions.dates import previous_month_key, shift_month
from spend_ledger.jobs.schedule import MONTHLY, get_last_applied_batches
from spend_ledger.operators import cost_audits, ledger_reports
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_link_intervals
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.export_by_month import export_by_month
from spend_ledger.sources.schemas import LEDGER
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.validation import check_required
from spend_ledger.sources.workspace import resolve_output_folder


def flagged_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger rows flagged for the next first-billing alert."""
    ledger = Tables(spark, data_dir).ledger()
    check_required(ledger, LEDGER)
    return ledger_reports.get_flagged_links(ledger)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's links per status, largest first."""
    return ledger_reports.count_links_by_status(Tables(spark, data_dir).ledger())


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ledger row that violates an integrity constraint the jobs rely on."""
    return ledger_reports.find_integrity_violations(Tables(spark, data_dir).ledger())


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when the ledger was last refreshed and when the export last received lines."""
    tables = Tables(spark, data_dir)
    return ledger_reports.get_ledger_freshness(tables.ledger()).union(
        cost_audits.get_export_freshness(tables.cost_lines())
    )


def export_daily_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count export lines per usage date over the last week, newest first."""
    daily_volume = cost_audits.export_daily_volume(
        Tables(spark, data_dir).cost_lines(), settings.today
    )
    return daily_volume.orderBy(desc("usage_date"))


def scan_budget_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Partition the export by month and check one-month, two-month and full scans against the scan budget.

    The alert job uses the same table and size estimate, so it rejects any scope that is not `allowed` here.
    """
    export = export_by_month(
        Tables(spark, data_dir), resolve_output_folder(spark, settings)
    )
    scopes = {
        "last_month": [settings.last_month],
        "two_months": [settings.base_month, settings.last_month],
        "all_history": None,
    }
    return cost_audits.estimate_scan_sizes(export, scopes, settings.scan_budget_bytes)


def cost_coverage_guard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check, for each exported month and next month, whether a merge would set every link's cost to zero."""
    tables = Tables(spark, data_dir)
    next_month = shift_month(settings.last_month, 2)
    return cost_audits.cost_coverage_guard(
        tables.ledger(), tables.cost_lines(), also_months=[next_month]
    )


def links_without_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the billed flag by listing the links whose project has no positive all-time cost."""
    tables = Tables(spark, data_dir)
    return cost_audits.find_links_without_billing(tables.ledger(), tables.cost_lines())


def ledger_cost_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the links whose stored monthly cost differs from the current export."""
    tables = Tables(spark, data_dir)
    last_monthly_batch = get_last_applied_batches(tables.ledger_version()).get(MONTHLY)
    cost_month = (
        previous_month_key(last_monthly_batch.run_at)
        if last_monthly_batch
        else settings.ledger_cost_month
    )
    return cost_audits.find_cost_drift(tables.ledger(), tables.cost_lines(), cost_month)


def late_cost_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the late-arriving cost per customer after each monthly close."""
    return cost_audits.find_late_restatements(
        Tables(spark, data_dir).cost_lines(), settings.time_zone
    )


def untracked_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project spend that has no matching ledger row and is therefore ignored by the batch jobs."""
    tables = Tables(spark, data_dir)
    return cost_audits.find_untracked_cost(tables.ledger(), tables.cost_lines())


def cost_by_link_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each customer's spend by link status as of the usage time."""
    tables = Tables(spark, data_dir)
    listings = tables.listings()
    runs = RunCalendar.completed(listings.runs)
    link_intervals = build_link_intervals(listings, runs, settings.parent)
    return cost_audits.cost_by_link_status(tables.cost_lines(), link_intervals, runs)
