"""Merge operations that return an updated ledger. Extra columns pass through unchanged."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from spend_ledger.functions.links import COST_KEY, LINK_KEY, LISTED_ATTRIBUTES
from spend_ledger.operators import transitions
from spend_ledger.operators.costs import find_billed_projects
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.transitions import Fields, Transition
from spend_ledger.sources.schemas import LEDGER

STATE_COLUMNS = [name for name in LEDGER.names if name not in LINK_KEY]


def apply_daily_merge(
    ledger: DataFrame,
    snapshot: DataFrame,
    cost_lines: DataFrame | None,
    run_at: datetime,
    time_zone: str,
    set_start_flags: bool = True,
) -> DataFrame:
    """Run the daily merges in their required order: reset start flags, reconcile links, merge first billing.

    The billing merge is skipped if `cost_lines` is None.
    """
    reconciled = reconcile_links(
        reset_start_flags(ledger, run_at, time_zone), snapshot, run_at
    )
    if cost_lines is None:
        return reconciled
    return merge_first_billing(
        reconciled, find_billed_projects(cost_lines), run_at, set_start_flags
    ).drop("billing_change")


def reset_start_flags(ledger: DataFrame, run_at: datetime, time_zone: str) -> DataFrame:
    """Clear billing start flags from earlier business days. Must run before a merge updates `last_fetched_at`."""
    link_cols = _columns(["last_fetched_at", "billing_newly_started"])
    reset_transition = transitions.clear_start_flag(link_cols, lit(run_at), time_zone)
    return _apply_transitions(ledger, link_cols, [reset_transition], run_at).select(
        ledger.columns
    )


def reconcile_links(
    ledger: DataFrame,
    snapshot: DataFrame,
    run_at: datetime,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Insert, update, relink and unlink in a single join, recording the action in `change_type`.

    `snapshot` must be complete, because links missing from it are marked as unlinked. If `scope` is
    given, only links under the parents in its `parent_account_id` column can be unlinked.
    """
    snapshot_links = snapshot.select(
        *LINK_KEY, struct(*LISTED_ATTRIBUTES).alias("listed")
    )
    links = ledger.join(snapshot_links, LINK_KEY, "full_outer")
    in_scope = lit(True)
    if scope is not None:
        parents = scope.selectExpr("parent_account_id", "true AS in_scope").distinct()
        links = lookup_join(links, parents, ["parent_account_id"])
        in_scope = col("in_scope")

    link_cols = _columns(STATE_COLUMNS)
    snapshot_cols = _columns(LISTED_ATTRIBUTES, prefix="listed.")
    listing_transitions = transitions.build_listing_transitions(
        link_cols, snapshot_cols, lit(run_at), in_scope
    )
    return _apply_transitions(
        links, link_cols, listing_transitions, run_at, label="change_type"
    ).select(*ledger.columns, "change_type")


def merge_first_billing(
    ledger: DataFrame,
    billed_projects: DataFrame,
    run_at: datetime,
    set_start_flags: bool = True,
) -> DataFrame:
    """Mark links as billed or backdate their first billed month, recording the action in `billing_change`.

    `billed_projects` is the output of `costs.find_billed_projects`; rows with no ledger match are not
    inserted. Billing start flags are set only if `set_start_flags` is true.
    """
    billing_history = billed_projects.selectExpr(
        *COST_KEY, "true AS is_billed", "first_billed_month AS first_cost_month"
    )
    link_cols = _columns(
        [
            "status",
            "ever_billed",
            "first_billed_month",
            "billing_newly_started",
            "updated_at",
        ]
    )
    billing_transitions = transitions.build_billing_transitions(
        link_cols, col("is_billed"), col("first_cost_month"), lit(set_start_flags)
    )
    merged = _apply_transitions(
        ledger.join(billing_history, COST_KEY, "left"),
        link_cols,
        billing_transitions,
        run_at,
        label="billing_change",
    )
    return merged.select(*ledger.columns, "billing_change")


def count_cost_matches(ledger: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row counting all ledger links (`link_count`) and those with a matching cost (`matched_count`)."""
    cost_keys = costs.selectExpr(*COST_KEY, "true AS has_cost")
    return ledger.join(cost_keys, COST_KEY, "left").selectExpr(
        "count(*) AS link_count", "count(has_cost) AS matched_count"
    )


def zero_fill_costs(ledger: DataFrame, costs: DataFrame) -> DataFrame:
    """Add `month_cost` and `month_currency` to every link, defaulting to 0 and null if it has no cost lines."""
    monthly_costs = costs.selectExpr(
        *COST_KEY, "month_cost", "cost_currency AS month_currency"
    )
    return ledger.join(monthly_costs, COST_KEY, "left").fillna({"month_cost": 0.0})


def apply_monthly_cost(
    ledger: DataFrame, costs: DataFrame, run_at: datetime
) -> DataFrame:
    """Update the stored monthly cost of every link, including unlinked ones."""
    link_cols = _columns(["status", "prev_month_cost", "cost_currency", "updated_at"])
    cost_updates = {
        "prev_month_cost": col("month_cost"),
        "cost_currency": col("month_currency"),
    }
    cost_transition = transitions.restate_cost(link_cols, cost_updates)
    return _apply_transitions(
        zero_fill_costs(ledger, costs), link_cols, [cost_transition], run_at
    ).select(ledger.columns)


def find_changed_links(
    ledger: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the links that `merge_fn` would insert or update in `ledger`, with their `changed_columns`.

    The audit timestamps `last_fetched_at` and `updated_at` are ignored. Previous values pass through
    the merge in a struct column, so the ledger is read once and no self-join is needed.
    """
    compare_cols = [
        name for name in STATE_COLUMNS if name not in ("last_fetched_at", "updated_at")
    ]
    changed_cols_sql = ", ".join(
        f"IF(before_merge.{name} <=> {name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        merge_fn(ledger.withColumn("before_merge", struct(*compare_cols)))
        .selectExpr(
            *LINK_KEY,
            "before_merge.status AS status_before",
            "status AS status_after",
            # The explode blocks predicate pushdown, which would duplicate the merge expressions in the filter.
            f"explode(array(concat_ws(',', {changed_cols_sql}))) AS changed_columns",
        )
        .filter("changed_columns != ''")
    )


def build_change_count_aggs() -> list[Column]:
    """Build aggregates that count a reconciled ledger's rows, in total (`ledger_rows`) and per `change_type`."""
    change_counts = (
        expr(f"count_if(change_type = '{name}') AS {name}")
        for name in transitions.LISTING_CHANGES
    )
    return [expr("count(*) AS ledger_rows"), *change_counts]


def _columns(names: Iterable[str], prefix: str = "") -> dict[str, Column]:
    return {name: expr(prefix + name) for name in names}


def _apply_transitions(
    df: DataFrame,
    link_cols: Fields,
    link_transitions: Sequence[Transition],
    run_at: datetime,
    label: str | None = None,
) -> DataFrame:
    updated_cols = transitions.advance(link_cols, link_transitions, lit(run_at))
    if label:
        updated_cols[label] = transitions.change_type(link_transitions)
    return df.withColumns(updated_cols)
