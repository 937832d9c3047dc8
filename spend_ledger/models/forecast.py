"""Forecast next month's cost per project.

Most projects cost about the same as last month, but a large deviation from the recent baseline is often
a spike, a ramp-up or a wind-down. The model buckets that deviation and learns the median next-month
change per bucket. Medians are robust to a heavy-tailed target, and fitting takes a single aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from spend_ledger.functions.dates import month_number
from spend_ledger.functions.links import COST_KEY
from spend_ledger.operators.costs import sum_by_project_month
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.workspace import materialize

BASELINE_MONTHS = 3

# Each bucket's estimate is shrunk towards a "no change" prior, weighted as this many examples.
PRIOR_EXAMPLES = 10


def forecast_next_month(line_items: DataFrame, cutoff_month: str) -> DataFrame:
    """Return the next month's `forecast_cost` for each project with positive cost in `cutoff_month`.

    Training uses no data after `cutoff_month`. `actual_cost` is the following month's total to date,
    so using the month before last as the cutoff backtests the model.
    """
    project_window = Window.partitionBy(*COST_KEY).orderBy("month_no")
    examples = materialize(
        sum_by_project_month(line_items)
        .withColumn(
            "month_no", month_number("invoice_month") - month_number(lit(cutoff_month))
        )
        .selectExpr(
            *COST_KEY, "month_no", "double(coalesce(month_cost, 0)) AS last_cost"
        )
        .withColumns(
            {
                "level": avg(expr("IF(last_cost > 0, log1p(last_cost), NULL)")).over(
                    project_window.rangeBetween(-BASELINE_MONTHS, -1)
                ),
                "actual_cost": coalesce(
                    F.max("last_cost").over(project_window.rangeBetween(1, 1)), lit(0.0)
                ),
            }
        )
        .filter("last_cost > 0 AND month_no <= 0")
        # Buckets are narrow near the baseline and widen away from it. Projects without a baseline share the null bucket.
        .withColumn(
            "situation", expr("int(round(2 * asinh(8 * (log1p(last_cost) - level))))")
        )
    )
    model = (
        examples.filter("month_no < 0")
        .groupBy("situation")
        .agg(
            expr(
                "percentile_approx(log1p(greatest(actual_cost, 0)) - log1p(last_cost), 0.5) AS change"
            ),
            expr("count(*) AS examples"),
        )
        .withColumn(
            "change", expr(f"change * examples / (examples + {PRIOR_EXAMPLES})")
        )
    )
    return lookup_join(
        examples.filter("month_no = 0"), model, ["situation"]
    ).selectExpr(
        *COST_KEY,
        "last_cost",
        "actual_cost",
        "greatest(expm1(log1p(last_cost) + coalesce(change, 0)), 0) AS forecast_cost",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a naive forecast that repeats last month."""
    log_actual = "log1p(greatest(actual_cost, 0))"
    return forecasts.selectExpr(
        "count(*) AS projects",
        f"avg(abs(log1p(forecast_cost) - {log_actual})) AS model_error",
        f"avg(abs(log1p(last_cost) - {log_actual})) AS repeat_error",
    )
