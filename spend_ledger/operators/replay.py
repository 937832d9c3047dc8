"""Apply multiple batches to the ledger in a single pass.

Backfilling batch by batch would scan the cost history and rewrite the ledger once per missed day.
Links are independent, so each link's batches can instead be folded in a single expression.
The intermediate arrays hold at most one element per batch.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    isnull,
    lag,
    lit,
    named_struct,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from spend_ledger.functions.dates import earliest_month
from spend_ledger.functions.links import COST_KEY, LINK_KEY, LISTED_ATTRIBUTES
from spend_ledger.functions.money import net_sum
from spend_ledger.operators import transitions
from spend_ledger.operators.costs import filter_lines_as_of
from spend_ledger.operators.ledger import STATE_COLUMNS, zero_fill_costs
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.transitions import Fields, advance

_EMPTY_BILLING_ARRAY = "CAST(array() AS ARRAY<STRUCT<run_no: INT, is_billed: BOOLEAN, first_month: STRING>>)"
_EMPTY_MONTHS_ARRAY = (
    "CAST(array() AS ARRAY<STRUCT<month_cost: DOUBLE, month_currency: STRING>>)"
)


def replay_batches(
    ledger: DataFrame,
    link_intervals: DataFrame,
    runs: RunCalendar,
    zone: str,
    cost_lines: DataFrame | None = None,
    monthly_costs: Mapping[datetime, DataFrame] | None = None,
    quiet_first_run: bool = False,
) -> DataFrame:
    """Return the ledger after applying all batches in time order, with daily before monthly on ties.

    Args:
        ledger: The ledger before the first batch.
        link_intervals: The intervals of `runs` in which each link is listed.
        runs: The daily batch times.
        zone: The business time zone.
        cost_lines: Cost lines, filtered by export time for each daily batch. If None, billing state is unchanged.
        monthly_costs: The costs stored by each monthly batch, keyed by batch time.
        quiet_first_run: Whether the first daily batch marks links as billed without flagging them as newly started.
    """
    monthly_runs = RunCalendar(monthly_costs or {})
    final_state = aggregate(
        _build_batch_events(runs, monthly_runs),
        struct(*STATE_COLUMNS),
        lambda state, event: _apply_batch(state, event, zone, quiet_first_run),
    )
    links = _join_replay_inputs(
        ledger, link_intervals, runs, cost_lines, monthly_costs or {}
    )
    return links.withColumn("state", final_state).select(_unpack_state(ledger.columns))


def replay_history(
    ledger: DataFrame,
    link_intervals: DataFrame,
    runs: RunCalendar,
    zone: str,
    cost_lines: DataFrame | None = None,
    monthly_costs: Mapping[datetime, DataFrame] | None = None,
    quiet_first_run: bool = False,
) -> DataFrame:
    """Replay as in `replay_batches`, but return every version of each link with `valid_from` and `valid_until`.

    The initial version has a null `valid_from` and the final one a null `valid_until`. A link has a few rows, not
    one per batch, because being listed again does not start a version: `last_fetched_at` is as of `valid_from`.
    """
    # The history needs the runs that clear the billing start flag, but only for links that can have it set.
    can_be_flagged = expr(
        "billing_newly_started OR ever_billed IS NOT TRUE AND array_max(billing.is_billed)"
    )
    states = aggregate(
        "visits",
        array(struct(*STATE_COLUMNS)),
        lambda acc, event: array_append(
            acc, _apply_batch(element_at(acc, -1), event, zone, quiet_first_run)
        ),
    )
    return (
        _join_replay_inputs(
            ledger, link_intervals, runs, cost_lines, monthly_costs or {}
        )
        .withColumn(
            "visits",
            _build_batch_events(
                runs, RunCalendar(monthly_costs or {}), every_run=can_be_flagged
            ),
        )
        .select(
            "*",
            col("visits.run_at").alias("times"),
            posexplode(states).alias("visited", "state"),
        )
        .filter("state.status IS NOT NULL")
        .select(
            *_unpack_state(ledger.columns),
            expr("get(times, visited - 1) AS valid_from"),
            expr("get(times, visited) AS valid_until"),
        )
    )


def get_ledger_as_of(history: DataFrame, as_of_times: RunCalendar) -> DataFrame:
    """Return a snapshot of `replay_history` output as of each time (inclusive), with that time as `evaluated_at`."""
    last_index = when(isnull("valid_until"), len(as_of_times)).otherwise(
        as_of_times.first_to_see("valid_until") - 1
    )
    return (
        history.withColumns(
            {
                "first_moment": as_of_times.first_to_see("valid_from"),
                "last_moment": last_index,
            }
        )
        .filter("first_moment <= last_moment")
        .withColumn("moment_no", expr("explode(sequence(first_moment, last_moment))"))
        .select(*history.columns, as_of_times.time("moment_no").alias("evaluated_at"))
    )


def _join_replay_inputs(
    ledger: DataFrame,
    link_intervals: DataFrame,
    runs: RunCalendar,
    cost_lines: DataFrame | None,
    monthly_costs: Mapping[datetime, DataFrame],
) -> DataFrame:
    """Join each stored or listed link with its replay inputs: the `spells`, `billing` and `months` arrays."""
    intervals_by_link = link_intervals.groupBy(*LINK_KEY).agg(
        collect_list(struct("first_run", "last_run", *LISTED_ATTRIBUTES)).alias(
            "spells"
        )
    )
    links = ledger.join(intervals_by_link, LINK_KEY, "full_outer").withColumn(
        "months", expr(_EMPTY_MONTHS_ARRAY)
    )
    if cost_lines is None or not runs:
        links = links.withColumn("billing", expr(_EMPTY_BILLING_ARRAY))
    else:
        links = links.join(_collect_billing_changes(cost_lines, runs), COST_KEY, "left")
    for run_at in sorted(monthly_costs):
        links = (
            zero_fill_costs(links, monthly_costs[run_at])
            .withColumn(
                "months",
                expr("array_append(months, struct(month_cost, month_currency))"),
            )
            .drop("month_cost", "month_currency")
        )
    return links


def _apply_batch(
    state: Column, event: Column, zone: str, quiet_first_run: bool
) -> Column:
    link = {name: state[name] for name in STATE_COLUMNS}
    daily_state = _pack_state(_apply_daily_batch(link, event, zone, quiet_first_run))
    return when(event["month"].isNull(), daily_state).otherwise(
        _pack_state(_apply_monthly_batch(link, event))
    )


def _apply_daily_batch(
    link: Fields, event: Column, zone: str, quiet_first_run: bool
) -> Fields:
    run_at = event["run_at"]
    interval = event["spell"]
    billing = event["billing"]
    attributes = {name: interval[name] for name in LISTED_ATTRIBUTES}
    set_start_flag = event["run_no"] > 1 if quiet_first_run else lit(True)
    link = advance(link, [transitions.clear_start_flag(link, run_at, zone)], run_at)
    link = advance(
        link,
        transitions.build_listing_transitions(
            link, attributes, run_at, covered=lit(True)
        ),
        run_at,
    )
    updates = transitions.build_billing_transitions(
        link, billing["is_billed"], billing["first_month"], set_start_flag
    )
    return advance(link, updates, run_at)


def _apply_monthly_batch(link: Fields, event: Column) -> Fields:
    month = event["month"]
    cost_fields = {
        "prev_month_cost": month["month_cost"],
        "cost_currency": month["month_currency"],
    }
    return advance(link, [transitions.restate_cost(link, cost_fields)], event["run_at"])


def _pack_state(link: Fields) -> Column:
    return named_struct(
        *(part for name in STATE_COLUMNS for part in (lit(name), link[name]))
    )


def _unpack_state(columns: list[str]) -> list[str]:
    return [f"state.{name}" if name in STATE_COLUMNS else name for name in columns]


def _collect_billing_changes(cost_lines: DataFrame, runs: RunCalendar) -> DataFrame:
    """Collect a `billing` array per cost key, with the cumulative billing status at each run where it changes."""
    window = Window.partitionBy(*COST_KEY).orderBy("run_no")
    billing_status = struct("is_billed", "first_month")
    just_before_export = expr("timestamp_micros(unix_micros(export_time) - 1)")
    return (
        runs.with_run_as_of(
            filter_lines_as_of(cost_lines, runs.latest), just_before_export
        )
        .groupBy(*COST_KEY, expr("run_no + 1 AS run_no"))
        .agg(net_sum().alias("cost"), earliest_month("invoice_month").alias("month"))
        .withColumns(
            {
                "is_billed": F.sum("cost").over(window) > 0,
                "first_month": F.min("month").over(window),
            }
        )
        .withColumn(
            "is_news", ~billing_status.eqNullSafe(lag(billing_status).over(window))
        )
        .filter("is_news")
        .groupBy(*COST_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(run_no, is_billed, first_month))) AS billing"
            )
        )
    )


def _build_batch_events(
    runs: RunCalendar, monthly_runs: RunCalendar, every_run: Column | None = None
) -> Column:
    """Build a sorted array of the batches that can change a link, each with its interval, billing or monthly cost.

    Other daily runs are skipped: they could only advance `last_fetched_at` or clear the start flag, and the
    next replayed run has the same effect. No runs are skipped for links that match `every_run`.
    """
    last_run = len(runs)
    earliest_unlink_run = runs.number_as_of("last_fetched_at") + 1
    runs_to_replay = concat(
        array(lit(1), lit(last_run), earliest_unlink_run),
        expr(
            "coalesce(flatten(transform(spells, s -> array(s.first_run, s.last_run, s.last_run + 1))), array())"
        ),
        expr("coalesce(billing.run_no, array())"),
    )
    if every_run is not None:
        runs_to_replay = when(every_run, sequence(lit(1), lit(last_run))).otherwise(
            runs_to_replay
        )

    def build_batch(run_at: Column, monthly_run_no: Column, run_no: Column) -> Column:
        return struct(
            run_at.alias("run_at"),
            monthly_run_no.alias("close_no"),
            run_no.alias("run_no"),
        )

    daily = transform(
        F.filter(
            array_distinct(runs_to_replay), lambda run_no: run_no.between(1, last_run)
        ),
        lambda run_no: build_batch(runs.time(run_no), lit(0), run_no),
    )
    monthly = array(
        *(
            build_batch(lit(ts), lit(i), lit(0))
            for i, ts in enumerate(monthly_runs.times, start=1)
        )
    )

    def build_event(batch: Column) -> Column:
        run_no = batch["run_no"]
        intervals = F.filter(
            "spells",
            lambda interval: run_no.between(
                interval["first_run"], interval["last_run"]
            ),
        )
        billing_changes = F.filter("billing", lambda change: change["run_no"] <= run_no)
        return struct(
            batch["run_at"].alias("run_at"),
            run_no.alias("run_no"),
            get(intervals, 0).alias("spell"),
            try_element_at(billing_changes, lit(-1)).alias("billing"),
            get("months", batch["close_no"] - 1).alias("month"),
        )

    return transform(sort_array(concat(daily, monthly)), build_event)
