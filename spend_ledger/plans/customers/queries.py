"""Statements, rollups and review lists for customer account teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spend_ledger.operators import customers, ledger_reports, signals
from spend_ledger.operators.revenue import build_revenue_bridge
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


def customer_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll links and last month's spend up from customer to parent account to the whole business."""
    return ledger_reports.roll_up_spend(Tables(spark, data_dir).ledger())


def customer_review_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hits per customer for the five built-in signals, for the monthly account review."""
    tables = Tables(spark, data_dir)
    return signals.count_hits_per_customer(
        signals.get_built_in_signals(tables.ledger(), tables.cost_lines(), settings)
    )


def customer_monthly_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the amount due per customer, invoice month and currency."""
    tables = Tables(spark, data_dir)
    account_names = customers.get_latest_account_names(
        tables.read("account_listings"), _load_completed_runs(tables)
    )
    statements = customers.build_monthly_statements(tables.cost_lines(), account_names)
    table = PublishedTable(
        spark,
        f"{resolve_output_folder(spark, settings)}/statements",
        partition_by="invoice_month",
    )
    return table.replace(statements.hint("rebalance", "invoice_month"))


def customer_cost_by_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate last month's cost by customer-defined label, for chargeback to each customer's teams."""
    return customers.sum_cost_by_label(
        Tables(spark, data_dir).read("cost_export"), settings.last_month
    )


def closed_account_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent charges on closed customer accounts, which may go unpaid."""
    tables = Tables(spark, data_dir)
    runs = _load_completed_runs(tables)
    closed_accounts = customers.find_closed_accounts(
        tables.read("account_listings"), runs, settings.parent
    )
    return customers.closed_account_exposure(
        tables.cost_lines(), closed_accounts, runs, recent_from=settings.last_month
    )


def customer_lost_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue lost from links removed since the opening ledger, as distinct from moves between customers."""
    tables = Tables(spark, data_dir)
    parent = settings.parent
    snapshot = build_snapshot(
        tables.listings(),
        RunCalendar.last_completed(tables.read("listing_runs")),
        parent,
    )
    return customers.compute_lost_revenue(
        tables.opening_ledger().filter(col("parent_account_id") == parent), snapshot
    )


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes by new, returning, expanding, contracting and churned customers."""
    return build_revenue_bridge(Tables(spark, data_dir).cost_lines())


def weekly_usage_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's weekly projects, services and spend with previous weeks."""
    return customers.compute_weekly_usage(
        Tables(spark, data_dir).cost_lines(), settings.time_zone
    )


def related_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sub-accounts connected by project transfers, so that transfers are not mistaken for churn."""
    tables = Tables(spark, data_dir)
    return customers.group_related_accounts(
        tables.ledger(), tables.read("project_listings"), _load_completed_runs(tables)
    )


def _load_completed_runs(tables: Tables) -> RunCalendar:
    return RunCalendar.completed(tables.read("listing_runs"))
