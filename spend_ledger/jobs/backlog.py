"""Backlog processing: validate each batch individually, then apply them in a single pass over the ledger."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spend_ledger.errors import IncompleteListing, JobError
from spend_ledger.functions.links import LINK_KEY
from spend_ledger.jobs.daily import log_billing_stage, require_complete
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.monthly import stage_costs
from spend_ledger.jobs.schedule import DAILY, MONTHLY, Batch
from spend_ledger.operators.replay import replay_batches, replay_history
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_link_intervals
from spend_ledger.runlog import RunLog
from spend_ledger.sources.published import Version
from spend_ledger.sources.workspace import materialize_as_parquet

# Callback that receives the ledger's state history (see `replay_history`) before the final state is published.
HistoryReader = Callable[[DataFrame], None]


def run_backlog(
    site: Installation,
    base: Version,
    logs: Mapping[Batch, RunLog],
    on_history: HistoryReader | None = None,
) -> dict[Batch, JobError]:
    """Apply the batches in `logs` to ledger version `base`, using point-in-time costs for each batch.

    Returns the rejected batches with their errors. They leave the ledger unchanged and do not block other batches.
    The exception is invalid rows in a listing, which fail all batches because the listings are staged together.
    """
    site = replace(site, point_in_time=True)
    rejected = {}
    daily_batches = sorted(batch for batch in logs if batch.batch_type == DAILY)
    monthly_batches = sorted(batch for batch in logs if batch.batch_type == MONTHLY)

    completed_runs = site.completed_runs(
        among=RunCalendar(batch.run_at for batch in daily_batches)
    )
    for batch in daily_batches:
        try:
            require_complete(batch.run_at, completed_runs)
        except JobError as error:
            rejected[batch] = error
    runs = RunCalendar(batch.run_at for batch in daily_batches if batch not in rejected)
    ledger = site.store.scan_ledger(base)
    intervals = _stage_link_intervals(site, runs)

    costs = {}
    for batch in monthly_batches:
        try:
            link_keys = _get_link_keys_as_of(batch.run_at, ledger, intervals, runs)
            costs[batch.run_at] = stage_costs(
                site, link_keys, batch.run_at, logs[batch]
            )
        except JobError as error:
            rejected[batch] = error

    replay_args = (
        ledger,
        intervals,
        runs,
        site.settings.time_zone,
        site.cost_lines,
        costs,
        site.starts_quietly(base),
    )
    if on_history is None:
        merged = replay_batches(*replay_args)
    else:
        history = materialize_as_parquet(replay_history(*replay_args))
        on_history(history)
        merged = history.filter("valid_until IS NULL").select(ledger.columns)

    accepted = sorted(logs.keys() - rejected.keys())
    if accepted:
        site.store.publish(
            merged,
            base,
            {key: ts for batch in accepted for key, ts in batch.bookmark.items()},
        )
        logs[accepted[-1]].step("merge_backlog", batches=len(accepted))
    if runs:
        log_billing_stage(site, logs[Batch(runs.latest)])
    return rejected


def _stage_link_intervals(site: Installation, runs: RunCalendar) -> DataFrame:
    parent_id = site.settings.parent
    intervals = site.store.stage_spells(
        build_link_intervals(site.tables.listings(), runs, parent_id)
    )
    if site.refuse_empty_snapshot:
        run_ranges = intervals.select("first_run", "last_run").distinct()
        if run_ranges.selectExpr(
            "explode(sequence(first_run, last_run))"
        ).distinct().count() < len(runs):
            raise IncompleteListing(
                f"one of the listings holds no link under {parent_id}"
            )
    return intervals


def _get_link_keys_as_of(
    as_of: datetime, ledger: DataFrame, intervals: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Return the link keys the ledger will contain after applying the daily batches up to `as_of`."""
    listed_links = intervals.filter(runs.time("first_run") <= lit(as_of))
    return ledger.select(LINK_KEY).union(listed_links.select(LINK_KEY)).distinct()
