"""Cost tables and cost analyses per project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from spend_ledger.jobs.loads import backfill_monthly_costs, ingest_cost_lines
from spend_ledger.operators import cost_trends, costs
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


def cost_export_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the flattened export to a table partitioned by invoice month, and read it back."""
    return ingest_cost_lines(
        Tables(spark, data_dir).cost_lines(), resolve_output_folder(spark, settings)
    ).read()


def monthly_cost_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill every project's cost for every invoice month."""
    return backfill_monthly_costs(
        Tables(spark, data_dir).cost_lines(), resolve_output_folder(spark, settings)
    )


def subscription_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tax, subscriptions and other non-project charges per month, customer and service."""
    return costs.sum_unattributed_by_service_month(Tables(spark, data_dir).cost_lines())


def cost_by_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List last month's cost per project, customer and currency, largest first, for invoice reconciliation."""
    totals = costs.cost_by_currency(
        Tables(spark, data_dir).cost_lines(), settings.last_month
    )
    return totals.orderBy(desc("month_cost"))


def lifetime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects with a positive all-time cost, largest first."""
    return costs.lifetime_cost(Tables(spark, data_dir).cost_lines()).orderBy(
        desc("total_cost")
    )


def multi_currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project-month groups whose totals mix multiple currencies."""
    return costs.find_multi_currency_groups(Tables(spark, data_dir).cost_lines())


def billing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the billed projects with their first usage month and their first month with actual charges."""
    return costs.build_billing_history(Tables(spark, data_dir).cost_lines())


def dormant_projects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active, previously billed projects with no spend for at least three months."""
    tables = Tables(spark, data_dir)
    return cost_trends.find_dormant_projects(
        tables.ledger(), tables.cost_lines(), settings.last_month
    )


def billing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for project cohorts grouped by their first paying month."""
    return cost_trends.billing_cohorts(Tables(spark, data_dir).cost_lines())


def spend_outlier_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the months in which a project's cost is a high or low outlier relative to its typical spend."""
    return cost_trends.find_outlier_months(
        Tables(spark, data_dir).cost_lines(), settings.last_month
    )
