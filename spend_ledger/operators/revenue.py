"""Revenue bridge: break down the month-over-month change in revenue by type of customer movement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, when

from spend_ledger.functions.dates import month_number, month_text
from spend_ledger.functions.money import cast_decimals_to_double, net_sum, or_zero
from spend_ledger.operators.costs import filter_invoiced_lines
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.workspace import materialize

# Conditions that classify a customer's change from `previous` to the current `amount`. Exactly one applies.
MOVEMENTS = {
    "gained": "previous <= 0 AND amount > 0 AND NOT paid_earlier",
    "returned": "previous <= 0 AND amount > 0 AND paid_earlier",
    "expansion": "previous > 0 AND amount >= previous",
    "contraction": "previous > 0 AND amount > 0 AND amount < previous",
    "lost": "previous > 0 AND amount <= 0",
    "other_change": "previous <= 0 AND amount <= 0",
}


def build_revenue_bridge(cost_lines: DataFrame) -> DataFrame:
    """Compute the `opening` total, the six `MOVEMENTS` and the `closing` total per currency and invoice month.

    A customer is paying in a month if their net amount is positive. `net_retention` is the ratio of current to
    previous revenue from the previous month's paying customers. Every currency has a row for each month
    of the export except the first.
    """
    movements = (
        expr(f"sum(amount - previous) FILTER (WHERE {cond}) AS {name}")
        for name, cond in MOVEMENTS.items()
    )
    current, previous = (
        f"double(sum({column}) FILTER (WHERE previous > 0))"
        for column in ("amount", "previous")
    )
    totals = materialize(
        _build_customer_months(cost_lines)
        .groupBy("currency", "month_no")
        .agg(
            expr("sum(previous) AS opening"),
            *movements,
            expr("sum(amount) AS closing"),
            expr(f"{current} / {previous} AS net_retention"),
        )
    )
    amounts = (or_zero(name).alias(name) for name in ("opening", *MOVEMENTS, "closing"))
    bridge = lookup_join(
        _generate_interior_months(totals), totals, ["currency", "month_no"]
    )
    return cast_decimals_to_double(
        bridge.select(
            month_text(col("month_no")).alias("invoice_month"),
            "currency",
            *amounts,
            "net_retention",
        )
    )


def _build_customer_months(cost_lines: DataFrame) -> DataFrame:
    """Return current and previous month amounts per customer and currency, where either month has cost lines."""
    customer_window = Window.partitionBy("sub_account_id", "currency").orderBy(
        "month_no"
    )
    is_consecutive = lag("month_no").over(customer_window) == col("month_no") - 1
    first_paid_month = F.min(expr("IF(amount > 0, month_no, NULL)")).over(
        customer_window
    )
    return (
        filter_invoiced_lines(cost_lines)
        .groupBy("sub_account_id", "currency", "invoice_month")
        .agg(net_sum().alias("amount"))
        .withColumn("month_no", month_number("invoice_month"))
        .withColumns(
            {
                "previous": or_zero(
                    when(is_consecutive, lag("amount").over(customer_window))
                ),
                "paid_earlier": coalesce(
                    first_paid_month < col("month_no"), lit(False)
                ),
                "next_month_no": lead("month_no").over(customer_window),
            }
        )
        .withColumn(
            "is_gap",
            expr(
                "explode(IF(next_month_no = month_no + 1, array(false), array(false, true)))"
            ),
        )
        .selectExpr(
            "currency",
            "IF(is_gap, month_no + 1, month_no) AS month_no",
            "IF(is_gap, amount, previous) AS previous",
            "IF(is_gap, 0, amount) AS amount",
            "paid_earlier",
        )
    )


def _generate_interior_months(totals: DataFrame) -> DataFrame:
    """Generate a row per currency for each month strictly between the first and last months of `totals`.

    The last month of `totals` falls after the end of the export.
    """
    month_range = totals.selectExpr(
        "struct(min(month_no) AS first, max(month_no) AS last)"
    ).scalar()
    return (
        totals.select("currency")
        .distinct()
        .withColumn("span", month_range)
        .selectExpr("*", "explode(sequence(span.first, span.last)) AS month_no")
        .filter("month_no > span.first AND month_no < span.last")
        .drop("span")
    )
