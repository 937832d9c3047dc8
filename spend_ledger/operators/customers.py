"""Customer-level reports for accounting, sales and technical staff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, next_day, unix_date

from spend_ledger.functions.dates import local_date
from spend_ledger.functions.links import ACCOUNT_PREFIX, COST_KEY, UNLINKED, account_id
from spend_ledger.functions.money import (
    cast_decimals_to_double,
    exact_sum,
    net_sum,
    or_zero,
)
from spend_ledger.operators import costs
from spend_ledger.operators.components import group_by_shared_key
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.presence import build_presence_masks, masks_to_intervals
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.sources.workspace import materialize, materialize_as_parquet


def get_latest_account_names(accounts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return each account's name from the latest of `runs` that lists it, regardless of parent account."""
    return (
        runs.rows_of(accounts)
        .groupBy("account_name", "display_name")
        .agg(expr("max(run_at) AS run_at"))
        .groupBy(account_id("account_name").alias("sub_account_id"))
        .agg(expr("nullif(max_by(display_name, run_at), '') AS sub_account_name"))
    )


def build_monthly_statements(
    cost_lines: DataFrame, account_names: DataFrame
) -> DataFrame:
    """Compute project, non-project, total and year-to-date costs per customer, invoice month and currency."""
    ytd_window = Window.partitionBy(
        "sub_account_id", "currency", expr("left(invoice_month, 4)")
    ).orderBy("invoice_month")
    return cast_decimals_to_double(
        costs.filter_invoiced_lines(cost_lines)
        .groupBy("sub_account_id", "invoice_month", "currency")
        .agg(
            expr("count(DISTINCT nullif(project_id, '')) AS projects"),
            net_sum(where=costs.HAS_PROJECT).alias("project_cost"),
            net_sum(where=costs.NO_PROJECT).alias("other_cost"),
        )
        .join(account_names, "sub_account_id", "left")
        .selectExpr(
            "sub_account_id",
            "invoice_month",
            "currency",
            "sub_account_name",
            "projects",
            "project_cost",
            "other_cost",
            "project_cost + other_cost AS total_cost",
        )
        .withColumn("year_to_date", F.sum("total_cost").over(ytd_window))
    )


def compute_weekly_usage(cost_lines: DataFrame, time_zone: str) -> DataFrame:
    """Compute project count, service count and spend per customer, currency and business week.

    Each row also includes the previous week's cost and a rolling four-week total.
    """
    week_keys = ["sub_account_id", "currency", "week_start"]
    week_start = next_day(
        date_sub(local_date("usage_start_time", time_zone), 7), "Monday"
    )
    customer_window = Window.partitionBy("sub_account_id", "currency").orderBy(
        unix_date("week_start")
    )
    return cast_decimals_to_double(
        costs.filter_project_lines(cost_lines)
        .filter("usage_start_time IS NOT NULL")
        .withColumn("week_start", week_start)
        # Stacking needs two rows per line for both distinct counts and the sum; Spark's Expand would emit three.
        .selectExpr(
            *week_keys,
            "stack(2, project_id, NULL, cost, NULL, service_name, NULL) AS (project, service, cost)",
        )
        .groupBy(*week_keys, "project", "service")
        .agg(exact_sum().alias("cost"))
        .groupBy(*week_keys)
        .agg(
            expr("count(project) AS projects"),
            expr("count(service) AS services"),
            expr("coalesce(sum(cost), 0) AS week_cost"),
        )
        .withColumns(
            {
                "previous_cost": F.sum("week_cost").over(
                    customer_window.rangeBetween(-7, -7)
                ),
                "four_week_cost": F.sum("week_cost").over(
                    customer_window.rangeBetween(-21, 0)
                ),
            }
        )
    )


def sum_cost_by_label(export: DataFrame, month: str) -> DataFrame:
    """Sum one month of the nested `export` by customer, label and currency; unlabelled lines have a null key.

    A line is counted once for each of its labels, so costs are additive only within a single label key.
    """
    return (
        export.filter(col("invoice.month") == month)
        .withColumn(
            "label",
            expr(
                "explode_outer(array_distinct(filter(labels, label -> label.key IS NOT NULL)))"
            ),
        )
        .groupBy(
            expr("billing_account_id AS sub_account_id"),
            expr("label.key AS label_key"),
            expr("label.value AS label_value"),
            "currency",
        )
        .agg(
            expr("count(*) AS line_count"), net_sum().cast("double").alias("month_cost")
        )
    )


def find_closed_accounts(
    accounts: DataFrame, runs: RunCalendar, parent_account_id: str
) -> DataFrame:
    """Find the accounts listed as closed under the given parent in the latest run, with the run each closed in."""
    flagged_accounts = accounts.withColumn(
        "is_ours", col("master_billing_account") == ACCOUNT_PREFIX + parent_account_id
    )
    last_open_run = F.max(expr("IF(is_open, last_run, 0)")).over(
        Window.partitionBy("account_name")
    )
    return (
        masks_to_intervals(
            build_presence_masks(
                flagged_accounts, ["account_name", "is_open", "is_ours"], runs
            )
        )
        .withColumn("last_open", last_open_run)
        .filter("first_run > last_open")
        .groupBy("account_name")
        .agg(
            expr("min(first_run) AS closed_run"),
            expr(f"bool_or(is_ours AND last_run = {len(runs)}) AS listed"),
        )
        .filter("listed")
        .select(account_id("account_name").alias("sub_account_id"), "closed_run")
    )


def closed_account_exposure(
    cost_lines: DataFrame,
    closed_accounts: DataFrame,
    runs: RunCalendar,
    recent_from: str,
) -> DataFrame:
    """Compute the cost invoiced since `recent_from` and the cost incurred since closure, per account and currency.

    `closed_accounts` is the output of `find_closed_accounts`.
    """
    accounts = materialize_as_parquet(
        closed_accounts.select(
            "sub_account_id", runs.time("closed_run").alias("closed_since")
        )
    )
    spend = (
        lookup_join(cost_lines, accounts, ["sub_account_id"], "inner")
        .withColumn("is_recent", col("invoice_month") >= recent_from)
        .groupBy("sub_account_id", "currency")
        .agg(
            net_sum(where="is_recent").alias("recent_cost"),
            net_sum(where="usage_start_time >= closed_since").alias("cost_after_close"),
        )
    )
    return cast_decimals_to_double(
        accounts.join(spend, "sub_account_id", "left").select(
            "sub_account_id",
            "currency",
            "closed_since",
            *(
                or_zero(cost_col).alias(cost_col)
                for cost_col in ("recent_cost", "cost_after_close")
            ),
        )
    )


def compute_lost_revenue(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Sum the stored monthly cost of current `ledger` links missing from `snapshot`, by customer and currency.

    A project that appears in the snapshot under another customer counts as moved rather than lost.
    """
    missing_links = ledger.filter(col("status") != UNLINKED).join(
        snapshot, COST_KEY, "left_anti"
    )
    current_projects = snapshot.selectExpr(
        "project_id", "project_id != '' AS moved"
    ).distinct()
    return cast_decimals_to_double(
        lookup_join(missing_links, current_projects, ["project_id"])
        .groupBy("sub_account_id", "cost_currency")
        .agg(
            expr("count_if(moved IS NOT TRUE) AS lost_links"),
            net_sum("prev_month_cost", where="moved IS NOT TRUE").alias("lost_cost"),
            expr("count_if(moved) AS moved_links"),
            net_sum("prev_month_cost", where="moved").alias("moved_cost"),
        )
    )


def group_related_accounts(
    ledger: DataFrame, projects: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Group sub-accounts into connected components, connecting any two that have been linked to the same project."""
    listed_links = runs.rows_of(projects).select(
        account_id("account_name").alias("sub_account_id"), "project_id"
    )
    account_projects = materialize(
        ledger.select(COST_KEY)
        .unionByName(listed_links)
        .filter("project_id != ''")
        .distinct()
    )
    # A project's accounts are all in one component, so assign it to the lowest account id to avoid double counting.
    project_counts = (
        account_projects.groupBy("project_id")
        .agg(expr("min(sub_account_id) AS sub_account_id"))
        .groupBy("sub_account_id")
        .agg(expr("count(*) AS projects"))
    )
    account_components = group_by_shared_key(
        account_projects, "sub_account_id", "project_id"
    )
    component_stats = (
        account_components.join(project_counts, "sub_account_id", "left")
        .groupBy("component")
        .agg(
            expr("min(sub_account_id) AS group_id"),
            expr("count(*) AS group_accounts"),
            expr("sum(projects) AS group_projects"),
        )
    )
    return lookup_join(account_components, component_stats, ["component"]).drop(
        "component"
    )
