"""Link history that the ledger overwrites, reconstructed from link intervals (see `operators.snapshots`).

Window partitions hold one link's intervals or one project's runs, so their size is bounded by the run calendar.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, lead, row_number, when

from spend_ledger.functions.dates import DAY, elapsed
from spend_ledger.functions.links import (
    BILLING_DISABLED,
    COST_KEY,
    LISTED_ATTRIBUTES,
    UNLINKED,
    detect_change,
    listed_status,
)
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.transitions import UNCHANGED
from spend_ledger.sources.schemas import SNAPSHOT
from spend_ledger.sources.workspace import materialize


def classify_interval_changes(
    ledger: DataFrame, intervals: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Add the `change_type` that started each interval, and set `vanishes` if the next run lacks its link.

    `ledger` holds the same parent's rows from before the first run. They are included as baseline
    intervals: at run 0 if linked, and at run -1 otherwise.
    """
    baseline_run = f"IF(status = '{UNLINKED}', -1, 0)"
    baseline_intervals = ledger.selectExpr(
        *SNAPSHOT.names, f"{baseline_run} AS first_run", f"{baseline_run} AS last_run"
    )
    previous_cols = {
        name: lag(name).over(_link_window())
        for name in [*LISTED_ATTRIBUTES, "last_run"]
    }
    current_cols = {name: col(name) for name in LISTED_ATTRIBUTES}
    change_type = (
        when(previous_cols["last_run"].isNull(), "inserted")
        .when(previous_cols["last_run"] < expr("first_run - 1"), "relinked")
        .when(detect_change(previous_cols, current_cols, LISTED_ATTRIBUTES), "updated")
        .otherwise(UNCHANGED)
    )
    return baseline_intervals.unionByName(intervals).withColumns(
        {"change_type": change_type, "vanishes": _is_missing_in_next_run(runs)}
    )


def change_feed(classified_intervals: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return one event per run and inserted, relinked, updated or unlinked link; see `classify_interval_changes`."""
    events_sql = f"""inline(array(
        struct(first_run AS run_no, change_type, status),
        struct(last_run + 1 AS run_no, IF(vanishes, 'unlinked', NULL) AS change_type, '{UNLINKED}' AS status)))"""
    return (
        classified_intervals.withColumn("status", listed_status())
        .selectExpr(*COST_KEY, events_sql)
        .filter(f"run_no > 0 AND change_type != '{UNCHANGED}'")
        .select(runs.time("run_no").alias("run_at"), *COST_KEY, "change_type", "status")
    )


def count_changes_per_run(
    classified_intervals: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Count the snapshot links and each change type for every run; see `classify_interval_changes`."""
    run_changes = (
        classified_intervals.groupBy("first_run", "last_run", "change_type", "vanishes")
        .agg(expr("count(*) AS links"))
        .withColumn(
            "run_no", expr("explode(sequence(first_run, last_run + int(vanishes)))")
        )
        .selectExpr(
            "run_no",
            "links",
            f"""CASE WHEN run_no = first_run THEN change_type
                     WHEN run_no > last_run THEN 'unlinked'
                     ELSE '{UNCHANGED}' END AS change_type""",
        )
    )
    all_runs = classified_intervals.sparkSession.range(
        1, len(runs) + 1, numPartitions=1
    ).selectExpr("int(id) AS run_no")
    change_types = ["inserted", "relinked", "updated", UNCHANGED, "unlinked"]
    return (
        all_runs.join(run_changes, "run_no", "left")
        .groupBy(runs.time("run_no").alias("run_at"))
        .agg(
            expr("sum(IF(change_type != 'unlinked', links, 0)) AS snapshot_links"),
            *(
                expr(
                    f"sum(IF(change_type = '{change_type}', links, 0)) AS {change_type}"
                )
                for change_type in change_types
            ),
        )
    )


def build_status_intervals(intervals: DataFrame, runs: RunCalendar) -> DataFrame:
    """Build each link's SCD Type 2 status history, starting from its first appearance."""
    return _build_status_run_ranges(intervals, runs).select(
        *COST_KEY,
        runs.time("first_run").alias("valid_from"),
        runs.time(expr("first_run + run_count")).alias("valid_to"),
        "status",
        expr("bigint(run_count) AS run_count"),
    )


def count_status_transitions(intervals: DataFrame, runs: RunCalendar) -> DataFrame:
    """Count run-to-run transitions and distinct links for each status pair, including self-transitions."""
    transitions_sql = """inline(array(
        struct(status AS to_status, run_count - 1 AS transitions),
        struct(next_status AS to_status, 1 AS transitions)))"""
    return (
        _build_status_run_ranges(intervals, runs)
        .withColumn("next_status", lead("status").over(_link_window()))
        .selectExpr(*COST_KEY, "status AS from_status", transitions_sql)
        .filter("to_status IS NOT NULL AND transitions > 0")
        .groupBy("from_status", "to_status")
        .agg(
            expr("sum(transitions) AS transitions"),
            expr("count(DISTINCT sub_account_id, project_id) AS links"),
        )
        .withColumn(
            "share",
            expr("transitions / sum(transitions) OVER (PARTITION BY from_status)"),
        )
    )


def find_long_disabled_links(
    intervals: DataFrame, runs: RunCalendar, min_days: int = 14
) -> DataFrame:
    """Find the links with billing continuously disabled for at least `min_days` as of the latest run."""
    is_contiguous = (
        lag("last_run").over(_link_window()).eqNullSafe(expr("first_run - 1"))
    )
    disabled_since = runs.time("since_run")
    return (
        intervals.filter(listed_status() == BILLING_DISABLED)
        .withColumn("start", when(~is_contiguous, col("first_run")))
        .withColumn("since_run", F.max("start").over(_link_window()))
        .filter(f"last_run = {len(runs)}")
        .select(
            *COST_KEY,
            "sub_account_open",
            disabled_since.alias("disabled_since"),
            expr("bigint(last_run - since_run + 1) AS run_count"),
            elapsed(disabled_since, runs.time("last_run"), DAY).alias("disabled_days"),
        )
        .filter(col("disabled_days") >= min_days)
    )


def rank_customers_by_link_growth(
    intervals: DataFrame, runs: RunCalendar, top_n: int = 50
) -> DataFrame:
    """Return the `top_n` customers with the largest net gain in links between the first and last of `runs`."""
    link_presence = intervals.groupBy(*COST_KEY).agg(
        expr("min(first_run) = 1 AS listed_before"),
        expr(f"max(last_run) = {len(runs)} AS listed_now"),
        expr(
            f"max(IF(last_run = {len(runs)}, sub_account_name, NULL)) AS sub_account_name"
        ),
    )
    sort_order = [desc("net_gain"), asc("sub_account_id")]
    return (
        link_presence.groupBy("sub_account_id")
        .agg(
            expr("max(sub_account_name) AS sub_account_name"),
            expr("count_if(listed_before) AS links_before"),
            expr("count_if(listed_now) AS links_now"),
            expr("count_if(listed_now AND NOT listed_before) AS added_links"),
        )
        .withColumn("net_gain", expr("links_now - links_before"))
        .filter("net_gain > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("lead_rank"), "*")
    )


def project_moves(intervals: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return a row for each time a project appeared under an account it was not linked to when last seen."""
    project_intervals = materialize(
        intervals.filter("project_id != ''").select(*COST_KEY, "first_run", "last_run")
    )
    multi_account_flags = project_intervals.groupBy("project_id").agg(
        expr("min(sub_account_id) != max(sub_account_id) AS several")
    )
    multi_account_intervals = materialize(
        lookup_join(
            project_intervals,
            multi_account_flags.filter("several"),
            ["project_id"],
            "left_semi",
        )
    )

    link_runs = multi_account_intervals.selectExpr(
        *COST_KEY, "explode(sequence(first_run, last_run)) AS run_no"
    )
    project_window = Window.partitionBy("project_id").orderBy("run_no")
    last_seen = (
        link_runs.groupBy("project_id", "run_no")
        .agg(expr("min(sub_account_id) AS holder"))
        .select(
            "project_id",
            "run_no",
            lag("run_no").over(project_window).alias("previous_run"),
            lag("holder").over(project_window).alias("from_account_id"),
        )
    )
    interval_starts = multi_account_intervals.select(
        *COST_KEY,
        expr("first_run AS run_no"),
        lag("last_run").over(_link_window()).alias("own_previous_run"),
    )
    moves = lookup_join(
        interval_starts, last_seen, ["project_id", "run_no"], "inner"
    ).filter(
        "previous_run IS NOT NULL AND previous_run IS DISTINCT FROM own_previous_run"
    )
    linked_accounts = link_runs.selectExpr(
        "project_id", "run_no", "sub_account_id AS from_account_id", "true AS holds"
    )
    return lookup_join(
        moves, linked_accounts, ["project_id", "run_no", "from_account_id"]
    ).select(
        "project_id",
        runs.time("run_no").alias("moved_at"),
        expr("sub_account_id AS to_account_id"),
        "from_account_id",
        runs.time("previous_run").alias("previous_seen_at"),
        expr("holds IS NOT NULL AS still_in_old"),
    )


def _link_window() -> WindowSpec:
    return Window.partitionBy(*COST_KEY).orderBy("first_run")


def _is_missing_in_next_run(runs: RunCalendar) -> Column:
    """Return whether a run follows the interval and the link is missing from that run."""
    is_next_contiguous = (
        lead("first_run").over(_link_window()).eqNullSafe(expr("last_run + 1"))
    )
    return expr(f"last_run < {len(runs)}") & ~is_next_contiguous


def _build_status_run_ranges(intervals: DataFrame, runs: RunCalendar) -> DataFrame:
    """Collapse each link's consecutive runs with the same `status` into a `first_run` and `run_count`.

    Runs in which the link is missing are included with an unlinked status.
    """
    range_starts_sql = f"""inline(array(
        struct(first_run, status),
        struct(last_run + 1 AS first_run, IF(vanishes, '{UNLINKED}', NULL) AS status)))"""
    return (
        intervals.withColumns(
            {"status": listed_status(), "vanishes": _is_missing_in_next_run(runs)}
        )
        .selectExpr(*COST_KEY, range_starts_sql)
        .filter("status IS NOT NULL")
        .withColumn("previous_status", lag("status").over(_link_window()))
        .filter("status IS DISTINCT FROM previous_status")
        .withColumn(
            "run_count",
            lead("first_run", 1, len(runs) + 1).over(_link_window()) - col("first_run"),
        )
    )
