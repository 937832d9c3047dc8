"""Reports that depend only on the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    product,
    when,
)

from spend_ledger.functions.dates import DAY, elapsed, local_month_number, month_text
from spend_ledger.functions.links import ACTIVE, LINK_KEY, UNLINKED, listed_status
from spend_ledger.functions.money import exact_sum
from spend_ledger.operators.joins import lookup_join

_IS_LINKED = f"(status != '{UNLINKED}')"
_HAS_ENDED = f"(status = '{UNLINKED}' AND unlinked_at IS NOT NULL)"


def get_flagged_links(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows where `billing_newly_started` is set."""
    return ledger.filter("billing_newly_started")


def count_links_by_status(ledger: DataFrame) -> DataFrame:
    """Count links per status and rank the statuses by descending count."""
    return (
        ledger.groupBy("status")
        .agg(expr("count(*) AS links"))
        .withColumn(
            "size_rank", expr("row_number() OVER (ORDER BY links DESC, status)")
        )
    )


def get_ledger_freshness(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's latest fetch time and row count."""
    return ledger.selectExpr(
        "'link_ledger' AS source_name",
        "max(last_fetched_at) AS latest_at",
        "count(*) AS row_count",
    )


def find_integrity_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per link and violated rule. The jobs maintain these invariants, but manual edits may not."""
    multi_link_projects = (
        ledger.filter(f"{_IS_LINKED} AND project_id != ''")
        .groupBy("project_id")
        .agg(expr("count(*) > 1 AS has_several_links"))
        .filter("has_several_links")
    )
    violation_conditions = {
        "status_mismatch": expr(_IS_LINKED) & (col("status") != listed_status()),
        "unlink_time": expr(f"{_IS_LINKED} != (unlinked_at IS NULL)"),
        "relink_count": expr(
            "link_count < 1 OR (link_count > 1) != (relinked_at IS NOT NULL)"
        ),
        "billed_month": expr("ever_billed != (first_billed_month IS NOT NULL)"),
        "month_format": ~col("first_billed_month").rlike(
            r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
        ),
        "flag_unbilled": expr("billing_newly_started AND NOT ever_billed"),
        "linked_twice": expr(f"{_IS_LINKED} AND has_several_links"),
    }
    violations = array(
        *(
            when(condition, rule_name)
            for rule_name, condition in violation_conditions.items()
        )
    )
    return (
        lookup_join(ledger, multi_link_projects, ["project_id"])
        .select(*LINK_KEY, explode(violations).alias("fault"))
        .filter("fault IS NOT NULL")
    )


def roll_up_spend(ledger: DataFrame) -> DataFrame:
    """Roll up link counts and stored cost to customer, parent and grand-total levels, separately per currency."""
    parent_col = "parent_account_id"
    customer_col = "sub_account_id"
    currency_col = "cost_currency"
    grouping_sets = [
        [parent_col, customer_col, currency_col],
        [parent_col, currency_col],
        [currency_col],
    ]
    return (
        ledger.groupingSets(grouping_sets, parent_col, customer_col, currency_col)
        .agg(
            expr(
                f"elt(1 + grouping({parent_col}) + grouping({customer_col}), 'customer', 'parent', 'all') AS rollup_level"
            ),
            expr("count(*) AS links"),
            expr(f"count_if(status = '{ACTIVE}') AS active_links"),
            expr("count_if(ever_billed) AS billed_links"),
            exact_sum("prev_month_cost").cast("double").alias("total_cost"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def compute_churn_trend(ledger: DataFrame, time_zone: str) -> DataFrame:
    """Compute links gained, links lost and churn rate per parent and business month, filling in gap months."""
    monthly_changes = (
        ledger.withColumns(
            {
                "gained_in": local_month_number("linked_at", time_zone),
                "lost_in": when(
                    expr(_HAS_ENDED), local_month_number("unlinked_at", time_zone)
                ),
            }
        )
        .selectExpr(
            "parent_account_id",
            "stack(2, gained_in, 1, 0, lost_in, 0, 1) AS (month_no, gained, lost)",
        )
        .filter("month_no IS NOT NULL")
        .groupBy("parent_account_id", "month_no")
        .agg(expr("sum(gained) AS gained"), expr("sum(lost) AS lost"))
    )
    parent_window = Window.partitionBy("parent_account_id").orderBy("month_no")
    return (
        monthly_changes.withColumns(
            {
                "closing_links": F.sum(expr("gained - lost")).over(parent_window),
                "next_month_no": lead("month_no").over(parent_window),
            }
        )
        .withColumn(
            "shown",
            expr("explode(sequence(month_no, coalesce(next_month_no - 1, month_no)))"),
        )
        .withColumns(
            {
                name: expr(f"IF(shown = month_no, {name}, 0)")
                for name in ("gained", "lost")
            }
        )
        .withColumns(
            {
                "report_month": month_text(col("shown")),
                "opening_links": expr("closing_links - gained + lost"),
            }
        )
        .selectExpr(
            "parent_account_id",
            "report_month",
            "opening_links",
            "gained",
            "lost",
            "closing_links",
            "IF(opening_links > 0, lost / opening_links, NULL) AS churn_rate",
        )
    )


def estimate_survival_curve(ledger: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve separately for billed and never-billed links."""
    observed_until = expr(f"IF({_HAS_ENDED}, unlinked_at, last_fetched_at)")
    age_days = greatest(elapsed("linked_at", observed_until, DAY), lit(0))
    cohort_window = Window.partitionBy("ever_billed")
    return (
        ledger.groupBy("ever_billed", age_days.alias("age_days"))
        .agg(expr("count(*) AS links"), expr(f"count_if({_HAS_ENDED}) AS ended"))
        .withColumn(
            "at_risk", F.sum("links").over(cohort_window.orderBy(desc("age_days")))
        )
        .filter("ended > 0")
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(
                cohort_window.orderBy("age_days")
            ),
        )
        .select("ever_billed", "age_days", "at_risk", "ended", "survival")
    )
