"""The five built-in business signals, and reports for analysing and tuning them."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    inline,
    lag,
    lit,
    row_number,
    struct,
)

from spend_ledger.functions.dates import format_local_date, month_number
from spend_ledger.functions.links import ACTIVE, COST_KEY, LINK_KEY
from spend_ledger.functions.money import (
    cast_decimals_to_double,
    growth_pct,
    or_zero,
    is_surge,
    to_cents,
)
from spend_ledger.operators.costs import (
    compare_monthly_totals,
    filter_project_lines,
    sum_by_project_month,
    filter_unattributed_lines,
)
from spend_ledger.settings import Settings

SALES_CHANNEL = "#deal-desk"
CARE_CHANNEL = "#customer-care"
FINANCE_CHANNEL = "#finance-watch"

_LINK_COLUMNS = [
    "parent_account_id",
    "sub_account_id",
    "sub_account_name",
    "project_id",
]
_SURGE_COLUMNS = ["base_cost", "latest_cost", "growth_pct"]
_IS_ACTIVE = f"status = '{ACTIVE}'"


def find_newly_billed_links(
    ledger: DataFrame, time_zone: str, *extra_columns: str
) -> DataFrame:
    """Return newly billed links with any `extra_columns`. Links stay flagged until the next day's batch."""
    return _with_link_date(
        ledger.filter("billing_newly_started"),
        time_zone,
        "first_billed_month",
        *extra_columns,
    )


def zero_cost(ledger: DataFrame, time_zone: str) -> DataFrame:
    """Return active links with exactly zero cost last month. Null (not yet computed) costs are excluded."""
    zero_cost_links = ledger.filter(f"{_IS_ACTIVE} AND prev_month_cost = 0")
    return _with_link_date(zero_cost_links, time_zone, "prev_month_cost", "ever_billed")


def never_billed(ledger: DataFrame, time_zone: str) -> DataFrame:
    """Return active links that have never been billed."""
    return _with_link_date(
        ledger.filter(f"{_IS_ACTIVE} AND NOT ever_billed"), time_zone
    )


def detect_project_surges(
    cost_lines: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return active links whose cost surged last month."""
    return join_active_links(
        _detect_surges(cost_lines, COST_KEY, settings), ledger
    ).select(*_LINK_COLUMNS, *_SURGE_COLUMNS)


def detect_subscription_surges(cost_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return last month's surges in non-project cost, per customer and non-null service name."""
    subscriptions = filter_unattributed_lines(cost_lines).filter(
        "service_name IS NOT NULL"
    )
    return _detect_surges(subscriptions, ["sub_account_id", "service_name"], settings)


def join_active_links(project_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inner join to active links on the cost key, adding the parent account ID and customer name."""
    return project_rows.join(ledger.filter(_IS_ACTIVE).select(_LINK_COLUMNS), COST_KEY)


@dataclass(frozen=True)
class Signal:
    """A signal's matching rows (`hits`), display columns (`shown`) and SQL sort expressions (`order`)."""

    name: str
    count_name: str
    title: str
    channel: str
    hits: DataFrame
    shown: Sequence[str]
    order: Sequence[str]


def build_billing_started_signal(
    ledger: DataFrame, time_zone: str, *extra_columns: str
) -> Signal:
    """Wrap the result of `find_newly_billed_links` in a `Signal`."""
    return Signal(
        name="alert_billing_started",
        count_name="started",
        title="Projects billed for the first time",
        channel=SALES_CHANNEL,
        hits=find_newly_billed_links(ledger, time_zone, *extra_columns),
        shown=["sub_account_name", "project_id", "first_billed_month", "linked_date"],
        order=["first_billed_month DESC", "sub_account_name", *LINK_KEY],
    )


def get_built_in_signals(
    ledger: DataFrame, cost_lines: DataFrame, settings: Settings
) -> list[Signal]:
    """Return all five signals. Each sort order breaks ties on the row key to keep digests deterministic."""
    time_zone = settings.time_zone
    return [
        build_billing_started_signal(ledger, time_zone),
        Signal(
            name="alert_zero_cost",
            count_name="zero_cost",
            title="Active projects that cost nothing last month",
            channel=CARE_CHANNEL,
            hits=zero_cost(ledger, time_zone),
            shown=[
                "sub_account_name",
                "project_id",
                "prev_month_cost",
                "ever_billed",
                "linked_date",
            ],
            order=["ever_billed", "linked_at", "sub_account_name", *LINK_KEY],
        ),
        Signal(
            name="alert_never_billed",
            count_name="never_billed",
            title="Active projects that have never been billed",
            channel=CARE_CHANNEL,
            hits=never_billed(ledger, time_zone),
            shown=["sub_account_name", "project_id", "linked_date"],
            order=["linked_at", "sub_account_name", *LINK_KEY],
        ),
        Signal(
            name="alert_project_surge",
            count_name="project_surges",
            title="Projects whose cost surged last month",
            channel=CARE_CHANNEL,
            hits=detect_project_surges(cost_lines, ledger, settings),
            shown=["sub_account_name", "project_id", *_SURGE_COLUMNS],
            order=["growth_pct DESC", *LINK_KEY],
        ),
        Signal(
            name="alert_subscription_surge",
            count_name="subscription_surges",
            title="Subscriptions whose cost surged last month",
            channel=FINANCE_CHANNEL,
            hits=detect_subscription_surges(cost_lines, settings),
            shown=["sub_account_id", "service_name", *_SURGE_COLUMNS],
            order=["growth_pct DESC", "sub_account_id", "service_name"],
        ),
    ]


def count_hits_per_customer(signals: Sequence[Signal]) -> DataFrame:
    """Count hits per signal for each customer with at least one hit."""
    hits = (
        signal.hits.select("sub_account_id", lit(signal.count_name).alias("signal"))
        for signal in signals
    )
    count_exprs = (
        expr(f"count_if(signal = '{signal.count_name}') AS {signal.count_name}")
        for signal in signals
    )
    return (
        reduce(DataFrame.unionByName, hits).groupBy("sub_account_id").agg(*count_exprs)
    )


def find_surge_drivers(
    cost_lines: DataFrame, settings: Settings, top_n: int = 3
) -> DataFrame:
    """Return each surging project's `top_n` services by cost increase, with their share of its net increase."""
    project_window = Window.partitionBy(*COST_KEY)
    rank_window = project_window.orderBy(
        desc("increase"), asc_nulls_last("service_name")
    )
    service_costs = (
        compare_monthly_totals(
            filter_project_lines(cost_lines),
            [*COST_KEY, "service_name"],
            settings.base_month,
            settings.last_month,
        )
        .withColumns({"base_cost": or_zero("base"), "latest_cost": or_zero("latest")})
        .withColumns(
            {
                "increase": expr("latest_cost - base_cost"),
                "project_base": F.sum("base_cost").over(project_window),
                "project_latest": F.sum("latest_cost").over(project_window),
            }
        )
    )
    return cast_decimals_to_double(
        service_costs.filter(
            is_surge(col("project_base"), col("project_latest"), settings.surge_ratio)
        )
        .filter("increase > 0")
        .withColumn("driver_rank", row_number().over(rank_window))
        .filter(col("driver_rank") <= top_n)
        .selectExpr(
            *COST_KEY,
            "driver_rank",
            "service_name",
            "base_cost",
            "latest_cost",
            "increase",
            "double(increase) / double(project_latest - project_base) AS increase_share",
        )
    )


def backtest_surge_thresholds(
    cost_lines: DataFrame, thresholds_pct: Sequence[int] = (30, 50, 100)
) -> DataFrame:
    """Count comparable projects, and those that would have triggered an alert, per past month and threshold."""
    month_window = Window.partitionBy(*COST_KEY).orderBy("month_no")
    threshold_checks = (
        struct(
            lit(pct).alias("threshold_pct"),
            is_surge(col("base"), col("month_cost"), 1 + Decimal(pct) / 100).alias(
                "fires"
            ),
        )
        for pct in thresholds_pct
    )
    return (
        sum_by_project_month(cost_lines)
        .withColumn("month_no", month_number("invoice_month"))
        .withColumns(
            {
                "base": lag("month_cost").over(month_window),
                "base_month_no": lag("month_no").over(month_window),
            }
        )
        .filter("month_cost IS NOT NULL AND base > 0 AND base_month_no = month_no - 1")
        .select("invoice_month", "sub_account_id", inline(array(*threshold_checks)))
        .groupBy("invoice_month", "threshold_pct")
        .agg(
            expr("count(*) AS compared"),
            expr("count_if(fires) AS surged"),
            expr("count(DISTINCT IF(fires, sub_account_id, NULL)) AS accounts"),
        )
    )


def _with_link_date(links: DataFrame, time_zone: str, *extra_columns: str) -> DataFrame:
    return links.select(
        *_LINK_COLUMNS,
        *extra_columns,
        format_local_date("linked_at", time_zone).alias("linked_date"),
        "linked_at",
    )


def _detect_surges(
    cost_lines: DataFrame, group_keys: Sequence[str], settings: Settings
) -> DataFrame:
    base_cost = col("base")
    latest_cost = col("latest")
    return (
        compare_monthly_totals(
            cost_lines, group_keys, settings.base_month, settings.last_month
        )
        .filter(is_surge(base_cost, latest_cost, settings.surge_ratio))
        .select(
            *group_keys,
            to_cents(base_cost).alias("base_cost"),
            to_cents(latest_cost).alias("latest_cost"),
            growth_pct(base_cost, latest_cost).alias("growth_pct"),
        )
    )
