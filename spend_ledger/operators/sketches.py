"""Approximate dashboard metrics using mergeable sketches, whose shuffle size does not grow with the export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, percentile_approx

from spend_ledger.functions.dates import (
    SECOND,
    SECONDS_PER_DAY,
    elapsed,
    local_month_number,
    month_text,
)
from spend_ledger.functions.money import net_sum
from spend_ledger.operators.costs import (
    PROJECT_MONTH_KEY,
    filter_invoiced_lines,
    filter_project_lines,
)

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_LG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Enough counters to keep the error in a frequent item's count below 0.1% of the total row count.
FREQUENT_ITEM_COUNTERS = 4_000


def estimate_billed_project_counts(cost_lines: DataFrame) -> DataFrame:
    """Estimate distinct billed projects and customers per service and invoice month, with an `all` months rollup."""
    monthly_sketches = (
        filter_invoiced_lines(filter_project_lines(cost_lines))
        .filter("cost > 0 AND service_name IS NOT NULL")
        .groupBy("service_name", "invoice_month")
        .agg(
            expr("count(*) AS line_count"),
            hll_sketch_agg("project_id", DISTINCT_LG_REGISTERS).alias("projects"),
            hll_sketch_agg("sub_account_id", DISTINCT_LG_REGISTERS).alias("accounts"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "invoice_month", expr("explode(array(invoice_month, 'all'))")
        )
        .groupBy("service_name", "invoice_month")
        .agg(
            expr("sum(line_count) AS line_count"),
            expr("hll_sketch_estimate(hll_union_agg(projects)) AS projects"),
            expr("hll_sketch_estimate(hll_union_agg(accounts)) AS accounts"),
        )
    )


def estimate_export_lag(cost_lines: DataFrame) -> DataFrame:
    """Estimate export lag quantiles per UTC usage month, with exact counts of lines delayed over 24 and 72 hours."""
    return (
        cost_lines.filter("usage_start_time IS NOT NULL")
        .withColumn("lag", elapsed("usage_start_time", "export_time", SECOND))
        .groupBy(local_month_number("usage_start_time", "UTC").alias("month_no"))
        .agg(
            expr("count(*) AS line_count"),
            expr(f"count_if(lag > {SECONDS_PER_DAY}) AS over_24h"),
            expr(f"count_if(lag > {3 * SECONDS_PER_DAY}) AS over_72h"),
            percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .withColumn("usage_month", month_text(col("month_no")))
        .selectExpr(
            "usage_month",
            "line_count",
            "over_24h",
            "over_72h",
            "lags[0] AS p50_seconds",
            "lags[1] AS p95_seconds",
            "lags[2] AS p99_seconds",
        )
    )


def estimate_project_cost_quantiles(cost_lines: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of positive net project costs per invoice month and currency."""
    return (
        filter_invoiced_lines(filter_project_lines(cost_lines))
        .filter("currency IS NOT NULL")
        .groupBy(*PROJECT_MONTH_KEY, "currency")
        .agg(net_sum().cast("double").alias("cost"))
        .filter("cost > 0")
        .groupBy("invoice_month", "currency")
        .agg(
            expr("count(*) AS projects"),
            percentile_approx("cost", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "bands"
            ),
        )
        .selectExpr(
            "* EXCEPT (bands)",
            "bands[0] AS p10_cost",
            "bands[1] AS p50_cost",
            "bands[2] AS p90_cost",
        )
    )


def find_heavy_hitter_accounts(
    cost_lines: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return customers with at least `min_share` of an invoice month's lines. May include some just below it."""
    # Lower the threshold to allow for the sketch's estimation error.
    share_threshold = 0.75 * min_share
    top_k = int(1 / share_threshold) + 1
    max_items_tracked = max(FREQUENT_ITEM_COUNTERS, 30 * top_k)
    return (
        filter_invoiced_lines(cost_lines)
        .groupBy("invoice_month")
        .agg(
            expr("count(*) AS month_lines"),
            expr(
                f"approx_top_k(sub_account_id, {top_k}, {max_items_tracked}) AS heaviest"
            ),
        )
        .selectExpr(
            "invoice_month",
            "inline(heaviest) AS (sub_account_id, estimated_lines)",
            "month_lines",
        )
        .filter(col("estimated_lines") >= col("month_lines") * share_threshold)
    )
