"""Filters and aggregations over cost lines, the flattened billing export (see `sources.tables`).

The export is by far the largest and most skewed table. It is always partially aggregated here before
any shuffle, so even a project with a third of the lines shuffles only one row per task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr

from spend_ledger.functions.dates import earliest_month, latest_month
from spend_ledger.functions.links import COST_KEY
from spend_ledger.functions.money import cast_decimals_to_double, exact_sum, to_cents

# Tax, subscriptions and their adjustments have a null or empty project id.
HAS_PROJECT = "(project_id IS NOT NULL AND project_id != '')"
NO_PROJECT = "(project_id IS NULL OR project_id = '')"

PROJECT_MONTH_KEY = [*COST_KEY, "invoice_month"]


def filter_project_lines(cost_lines: DataFrame) -> DataFrame:
    """Return the cost lines attributed to a project."""
    return cost_lines.filter(HAS_PROJECT)


def filter_unattributed_lines(cost_lines: DataFrame) -> DataFrame:
    """Return the cost lines with a null or empty project id."""
    return cost_lines.filter(NO_PROJECT)


def filter_invoiced_lines(cost_lines: DataFrame) -> DataFrame:
    """Return the cost lines that have an invoice month."""
    return cost_lines.filter("invoice_month IS NOT NULL")


def filter_by_invoice_months(cost_lines: DataFrame, *months: str) -> DataFrame:
    """Return the cost lines for the given invoice months."""
    return cost_lines.filter(col("invoice_month").isin(*months))


def filter_lines_as_of(cost_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return the cost lines exported at or before `as_of`."""
    return cost_lines.filter(col("export_time") <= as_of)


def sum_by_project_month(cost_lines: DataFrame) -> DataFrame:
    """Return the decimal `month_cost` per project and invoice month; null if all of its costs are null."""
    return (
        filter_invoiced_lines(filter_project_lines(cost_lines))
        .groupBy(*PROJECT_MONTH_KEY)
        .agg(exact_sum().alias("month_cost"))
    )


def sum_unattributed_by_service_month(cost_lines: DataFrame) -> DataFrame:
    """Sum the charges that have no project by invoice month, customer and service."""
    return (
        filter_invoiced_lines(filter_unattributed_lines(cost_lines))
        .groupBy("invoice_month", "sub_account_id", "service_name")
        .agg(
            expr("count(*) AS line_count"),
            exact_sum().cast("double").alias("month_cost"),
        )
    )


def compute_monthly_cost(cost_lines: DataFrame) -> DataFrame:
    """Compute each project's cost per invoice month, in the format stored in the ledger.

    Currencies are summed without conversion. The total is labelled with the minimum currency code so
    that reruns are deterministic, and `currency_count` identifies mixed-currency totals.
    """
    return (
        filter_invoiced_lines(filter_project_lines(cost_lines))
        .groupBy(*PROJECT_MONTH_KEY, "currency")
        .agg(exact_sum().alias("cost"))
        .groupBy("invoice_month", *COST_KEY)
        .agg(
            expr("double(sum(cost)) AS month_cost"),
            expr("min(currency) AS cost_currency"),
            expr("count(currency) AS currency_count"),
        )
    )


def summarize_lines(cost_lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming cost lines to one row per cost key, month and currency.

    Batch jobs can use the summary in place of `cost_lines` with the same results.
    """
    grouped = cost_lines.filter("project_id IS NOT NULL").groupBy(
        *PROJECT_MONTH_KEY, "currency"
    )
    return grouped.agg(
        exact_sum().alias("cost"),
        expr("count(*) AS line_count"),
        expr("max(export_time) AS last_export_time"),
    )


def compute_summary_totals(summary: DataFrame) -> DataFrame:
    """Roll up `summarize_lines` output to cost, line count, currency and last export time per project and month."""
    return summary.groupBy(*PROJECT_MONTH_KEY).agg(
        expr("double(sum(cost)) AS month_cost"),
        expr("sum(line_count) AS line_count"),
        expr("min(currency) AS cost_currency"),
        expr("max(last_export_time) AS last_export_time"),
    )


def find_multi_currency_groups(cost_lines: DataFrame) -> DataFrame:
    """Find the project-month groups with cost lines in more than one currency."""
    return (
        filter_invoiced_lines(filter_project_lines(cost_lines))
        .filter("currency IS NOT NULL")
        .select(*PROJECT_MONTH_KEY, "currency")
        .distinct()
        .withColumn(
            "currency_count", count("*").over(Window.partitionBy(*PROJECT_MONTH_KEY))
        )
        .filter("currency_count > 1")
        .groupBy("invoice_month", *COST_KEY, "currency_count")
        .agg(
            expr(
                "listagg(currency, ',') WITHIN GROUP (ORDER BY currency) AS currencies"
            )
        )
    )


def compare_monthly_totals(
    cost_lines: DataFrame, group_keys: Sequence[str], base_month: str, latest_month: str
) -> DataFrame:
    """Return two months' decimal totals, `base` and `latest`, per group; null for a month without costs."""
    return (
        filter_by_invoice_months(cost_lines, base_month, latest_month)
        .withColumn("is_base", col("invoice_month") == base_month)
        .groupBy(*group_keys)
        .agg(
            exact_sum(where="is_base").alias("base"),
            exact_sum(where="NOT is_base").alias("latest"),
        )
    )


def find_billed_projects(cost_lines: DataFrame) -> DataFrame:
    """Return the cost keys with a positive net cost and their first invoice month, counting zero-cost lines."""
    return (
        cost_lines.groupBy(*COST_KEY)
        .agg(
            exact_sum().alias("net_cost"),
            earliest_month("invoice_month").alias("first_billed_month"),
        )
        .filter("net_cost > 0")
    )


def compute_lifetime_stats(cost_lines: DataFrame) -> DataFrame:
    """Compute each cost key's decimal `net_cost`, first invoice month, and first and last net-positive months."""
    positive_month = expr("IF(month_cost > 0, invoice_month, NULL)")
    return (
        cost_lines.groupBy(*PROJECT_MONTH_KEY)
        .agg(exact_sum().alias("month_cost"))
        .groupBy(*COST_KEY)
        .agg(
            expr("sum(month_cost) AS net_cost"),
            earliest_month("invoice_month").alias("first_billed_month"),
            earliest_month(positive_month).alias("first_positive_month"),
            latest_month(positive_month).alias("last_positive_month"),
        )
    )


def build_billing_history(cost_lines: DataFrame) -> DataFrame:
    """Return the same projects as `find_billed_projects`, adding the first month with a positive net cost."""
    return cast_decimals_to_double(
        compute_lifetime_stats(cost_lines)
        .filter("net_cost > 0")
        .drop("last_positive_month")
    )


def cost_by_currency(cost_lines: DataFrame, month: str) -> DataFrame:
    """Return one month's cost per project, customer and currency, rounded to cents as on an invoice."""
    return (
        filter_by_invoice_months(cost_lines, month)
        .groupBy("project_id", "sub_account_id", "currency")
        .agg(to_cents(exact_sum()).alias("month_cost"))
    )


def lifetime_cost(cost_lines: DataFrame) -> DataFrame:
    """Return each project's total cost across all customers, keeping only positive totals."""
    return (
        cost_lines.groupBy("project_id")
        .agg(exact_sum().alias("total_cost"))
        .filter("total_cost > 0")
        .withColumn("total_cost", to_cents("total_cost"))
    )
