"""Freshness checks for the cost export, and reconciliation against the ledger and the listings.

Line items are always aggregated before joining the ledger, so skew in the export does not affect the joins.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, lit, struct

from spend_ledger.functions.dates import (
    earliest_month,
    latest_month,
    local_date,
    month_close_time,
)
from spend_ledger.functions.links import COST_KEY, LINK_KEY, listed_status
from spend_ledger.functions.money import MONEY, cast_decimals_to_double, net_sum
from spend_ledger.operators import costs
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.sources.plan_inspection import estimate_scan_bytes
from spend_ledger.sources.workspace import create_literal_df


def get_export_freshness(line_items: DataFrame) -> DataFrame:
    """Return one row with the latest export time and the total row count."""
    return line_items.selectExpr(
        "'cost_export' AS source_name",
        "max(export_time) AS latest_at",
        "count(*) AS row_count",
    )


def export_daily_volume(
    line_items: DataFrame, today: date, lookback_days: int = 7
) -> DataFrame:
    """Count line items per UTC usage date, starting `lookback_days` before `today`."""
    start_time = datetime.combine(today - timedelta(days=lookback_days), time(), UTC)
    return (
        line_items.filter(col("usage_start_time") >= start_time)
        .groupBy(local_date("usage_start_time", "UTC").alias("usage_date"))
        .agg(expr("count(*) AS row_count"))
    )


def estimate_scan_sizes(
    export: DataFrame, scopes: Mapping[str, Sequence[str] | None], budget_bytes: int
) -> DataFrame:
    """Return the row count, scan size and budget check for each scope of invoice months (`None` for all).

    The scan size is the number of bytes a rule is charged for reading that scope of the nested `export` once.
    """
    scope_stats = []
    for name, months in scopes.items():
        in_scope = lit(True) if months is None else col("invoice.month").isin(*months)
        scan_bytes = (
            lit(estimate_scan_bytes(export.filter(in_scope)))
            .cast("bigint")
            .alias("scan_bytes")
        )
        scope_stats.append(
            struct(
                lit(name).alias("scan_scope"),
                count_if(in_scope).alias("line_count"),
                scan_bytes,
            )
        )
    return (
        export.agg(array(*scope_stats).alias("scopes"))
        .selectExpr("inline(scopes)", f"bigint({budget_bytes:d}) AS budget_bytes")
        .withColumn("allowed", expr("scan_bytes <= budget_bytes"))
    )


def cost_coverage_guard(
    ledger: DataFrame, line_items: DataFrame, also_months: Sequence[str] = ()
) -> DataFrame:
    """Flag the invoice months that the monthly job would reject because no cost matches any link.

    Months in `also_months` are reported even if they have no line items.
    """
    project_months = (
        costs.filter_invoiced_lines(line_items)
        .selectExpr(
            "invoice_month", "sub_account_id", "nullif(project_id, '') AS project_id"
        )
        .distinct()
    )
    links_per_project = ledger.groupBy(*COST_KEY).agg(expr("count(*) AS links"))
    extra_month_rows = [{"invoice_month": month} for month in also_months]
    return (
        project_months.join(links_per_project, COST_KEY, "left")
        .unionByName(
            create_literal_df(
                ledger.sparkSession, extra_month_rows, "invoice_month string"
            ),
            allowMissingColumns=True,
        )
        .groupBy("invoice_month")
        .agg(
            expr("count(project_id) AS cost_count"),
            expr("coalesce(sum(links), 0) AS matched_count"),
        )
        .withColumn("link_count", ledger.selectExpr("count(*)").scalar())
        .select("invoice_month", "link_count", "cost_count", "matched_count")
        .withColumn("tripped", expr("link_count > 0 AND matched_count = 0"))
    )


def find_links_without_billing(ledger: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return links whose project has no positive lifetime cost under any customer."""
    return lookup_join(
        ledger, costs.lifetime_cost(line_items), ["project_id"], "left_anti"
    ).select(*LINK_KEY, "status", "ever_billed")


def find_cost_drift(ledger: DataFrame, line_items: DataFrame, month: str) -> DataFrame:
    """Return links whose stored cost for `month` differs from the current export total."""
    totals = costs.sum_by_project_month(
        costs.filter_by_invoice_months(line_items, month)
    )
    return cast_decimals_to_double(
        ledger.filter("prev_month_cost IS NOT NULL")
        .join(totals, COST_KEY, "left")
        .selectExpr(
            *LINK_KEY,
            "prev_month_cost AS stored_cost",
            "coalesce(month_cost, 0) AS export_cost",
        )
        .withColumn("drift", col("export_cost") - col("stored_cost").cast(MONEY))
        .filter("drift != 0")
    )


def find_late_restatements(line_items: DataFrame, time_zone: str) -> DataFrame:
    """Return costs restated by line items that arrived after the monthly close, per month, customer and currency."""
    return cast_decimals_to_double(
        costs.filter_invoiced_lines(line_items)
        .withColumn(
            "is_late", col("export_time") > month_close_time("invoice_month", time_zone)
        )
        .groupBy("invoice_month", "sub_account_id", "currency")
        .agg(
            net_sum(where="NOT is_late").alias("closed_cost"),
            net_sum(where="is_late").alias("late_cost"),
            net_sum().alias("restated_cost"),
            expr("count_if(is_late) AS late_lines"),
        )
        .filter("late_lines > 0")
    )


def find_untracked_cost(ledger: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return project spend with no matching link, along with the most likely `reason`."""
    spend = (
        costs.filter_project_lines(line_items)
        .groupBy(*COST_KEY, "currency")
        .agg(
            net_sum().cast("double").alias("total_cost"),
            expr("count(*) AS line_count"),
            earliest_month("invoice_month").alias("first_month"),
            latest_month("invoice_month").alias("last_month"),
        )
    )
    untracked = spend.join(ledger, COST_KEY, "left_anti")
    for column, flag in (
        ("project_id", "known_project"),
        ("sub_account_id", "known_account"),
    ):
        untracked = lookup_join(
            untracked, ledger.selectExpr(column, f"true AS {flag}").distinct(), [column]
        )
    return untracked.selectExpr(
        *spend.columns,
        """CASE WHEN known_project THEN 'other_account'
                WHEN known_account THEN 'unknown_project'
                ELSE 'unknown_account' END AS reason""",
    )


def cost_by_link_status(
    line_items: DataFrame, link_intervals: DataFrame, run_calendar: RunCalendar
) -> DataFrame:
    """Aggregate each customer's project spend by link status as of the latest listing before the usage."""
    # Usage before the first run has no status for any project, so it need not be grouped by project.
    usage = (
        run_calendar.with_run_as_of(
            costs.filter_project_lines(line_items), col("usage_start_time")
        )
        .groupBy(
            "sub_account_id",
            expr("IF(run_no > 0, project_id, NULL) AS project_id"),
            "currency",
            "run_no",
        )
        .agg(expr("count(*) AS line_count"), net_sum().alias("cost"))
    )
    statuses = link_intervals.select(
        *COST_KEY, "first_run", "last_run", listed_status().alias("status")
    )
    join_condition = expr(
        """used.sub_account_id = spell.sub_account_id AND used.project_id = spell.project_id
           AND run_no BETWEEN first_run AND last_run"""
    )
    return (
        usage.alias("used")
        .join(statuses.alias("spell"), join_condition, "left")
        .groupBy(
            "used.sub_account_id",
            expr(
                "IF(run_no = 0, 'UNKNOWN', coalesce(status, 'NOT_LISTED')) AS status_at_use"
            ),
            "currency",
        )
        .agg(
            expr("sum(line_count) AS line_count"),
            expr("double(sum(cost)) AS total_cost"),
        )
    )
