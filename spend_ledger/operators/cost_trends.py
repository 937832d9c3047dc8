"""Project spend trends. Line items are first aggregated to one row per project and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lead,
    lit,
    max_by,
    size,
    struct,
)

from spend_ledger.functions.dates import latest_month, month_number, month_text
from spend_ledger.functions.links import ACTIVE, COST_KEY, LINK_KEY
from spend_ledger.functions.money import cast_decimals_to_double, or_zero
from spend_ledger.operators.costs import sum_by_project_month


def find_dormant_projects(
    ledger: DataFrame, line_items: DataFrame, end_month: str, min_idle_months: int = 3
) -> DataFrame:
    """Return active links with past spend but no positive monthly cost in the `min_idle_months` up to `end_month`."""
    last_paid = (
        sum_by_project_month(line_items.filter(col("invoice_month") <= end_month))
        .filter("month_cost > 0")
        .groupBy(*COST_KEY)
        .agg(
            latest_month("invoice_month").alias("last_paid_month"),
            max_by("month_cost", month_number("invoice_month"))
            .cast("double")
            .alias("last_paid_cost"),
        )
        .withColumn(
            "idle_months",
            month_number(lit(end_month)) - month_number("last_paid_month"),
        )
        .filter(col("idle_months") >= min_idle_months)
    )
    return (
        ledger.filter(col("status") == ACTIVE)
        .join(last_paid, COST_KEY)
        .select(
            *LINK_KEY,
            "sub_account_name",
            "last_paid_month",
            "last_paid_cost",
            "idle_months",
        )
    )


def billing_cohorts(line_items: DataFrame) -> DataFrame:
    """Group projects into cohorts by first paying month and compute monthly retention through the export's last month."""
    paying_counts = (
        sum_by_project_month(line_items)
        .filter("month_cost > 0")
        .withColumn("month_no", month_number("invoice_month"))
        .withColumn("cohort", F.min("month_no").over(Window.partitionBy(*COST_KEY)))
        .groupBy("cohort", "month_no")
        .agg(expr("count(*) AS paying"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month_no")
    last_export_month = line_items.select(
        month_number(latest_month("invoice_month"))
    ).scalar()
    return (
        paying_counts.withColumns(
            {
                "cohort_month": month_text(col("cohort")),
                "cohort_size": first("paying").over(cohort_window),
                "until": coalesce(
                    lead("month_no").over(cohort_window) - 1, last_export_month
                ),
            }
        )
        .withColumn("shown", expr("explode(sequence(month_no, until))"))
        .selectExpr(
            "cohort_month",
            "shown - cohort AS months_since",
            "cohort_size",
            "IF(shown = month_no, paying, 0) AS paying",
        )
        .withColumn("retention", expr("paying / cohort_size"))
    )


def find_outlier_months(
    line_items: DataFrame, end_month: str, min_months: int = 6, mad_threshold: int = 5
) -> DataFrame:
    """Return months whose cost is more than `mad_threshold` median absolute deviations (MAD) from the project median."""
    history = (
        sum_by_project_month(line_items.filter(col("invoice_month") <= end_month))
        .groupBy(*COST_KEY)
        .agg(
            collect_list(
                struct("invoice_month", or_zero("month_cost").alias("month_cost"))
            ).alias("months")
        )
        .filter(size("months") >= min_months)
    )
    history_with_median = _with_median(history, "months.month_cost", "median_cost")
    history_with_mad = _with_median(
        history_with_median,
        "transform(months.month_cost, x -> abs(x - median_cost))",
        "typical_deviation",
    )
    return cast_decimals_to_double(
        history_with_mad.filter("typical_deviation > 0")
        .selectExpr(*COST_KEY, "inline(months)", "median_cost", "typical_deviation")
        .filter(
            f"abs(month_cost - median_cost) > {mad_threshold:d} * typical_deviation"
        )
        .withColumn(
            "score",
            expr("double(month_cost - median_cost) / double(typical_deviation)"),
        )
    )


def _with_median(df: DataFrame, array_expr: str, output_col: str) -> DataFrame:
    """Add the exact median of an array of decimals. The built-in median would cast them to doubles."""
    middle_sum = "ordered[(size(ordered) - 1) div 2] + ordered[size(ordered) div 2]"
    # Exploding a one-element array prevents downstream filters from re-evaluating the sort.
    return (
        df.withColumn("ordered", expr(f"explode(array(sort_array({array_expr})))"))
        .withColumn(output_col, expr(f"({middle_sum}) * 0.5"))
        .drop("ordered")
    )
