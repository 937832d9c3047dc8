"""Single entry point for running ledger batches."""

from collections.abc import Mapping

from spend_ledger.errors import JobError
from spend_ledger.jobs.backlog import HistoryReader, run_backlog
from spend_ledger.jobs.daily import run_daily
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.monthly import run_monthly
from spend_ledger.jobs.schedule import (
    DAILY,
    MONTHLY,
    Batch,
    BatchResult,
    get_last_applied_batches,
    require_current,
)
from spend_ledger.runlog import RunLog
from spend_ledger.sources.log_table import LogTable
from spend_ledger.sources.published import Version

_JOBS = {DAILY: run_daily, MONTHLY: run_monthly}


def run_batches(
    site: Installation,
    *batches: Batch,
    log_table: LogTable | None = None,
    on_history: HistoryReader | None = None,
) -> list[BatchResult]:
    """Apply batches in chronological order, publish the ledger once, and return a result per batch.

    Each batch logs under its own run ID. A `JobError` is logged and returned, never retried. The ledger
    records the last applied batch of each type, so rerunning that batch is a no-op.

    If provided, `log_table` also receives the log records, and `on_history` receives the ledger's state history.
    """
    sinks = {
        batch: log_table.sink_at(batch.run_at) if log_table else None
        for batch in sorted(set(batches))
    }
    logs = {batch: batch.new_log(sink).start() for batch, sink in sinks.items()}
    try:
        rejected = _apply_batches(site, logs, on_history)
    except JobError as error:
        rejected = dict.fromkeys(logs, error)
    except BaseException as error:
        for log in logs.values():
            log.end(error)
        raise
    for batch, log in logs.items():
        log.end(rejected.get(batch))
    return [
        BatchResult(batch, log.run_id, rejected.get(batch))
        for batch, log in logs.items()
    ]


def _apply_batches(
    site: Installation, logs: Mapping[Batch, RunLog], on_history: HistoryReader | None
) -> dict[Batch, JobError]:
    base = site.store.table.current()
    pending = {batch: log for batch, log in logs.items() if _is_due(batch, base, log)}
    if len(pending) > 1 or on_history:
        return run_backlog(site, base, pending, on_history)
    for batch, log in pending.items():
        _JOBS[batch.batch_type](site, base, batch.run_at, log)
    return {}


def _is_due(batch: Batch, base: Version, log: RunLog) -> bool:
    batch.require_known_type()
    require_current(batch, base)
    last_applied = get_last_applied_batches(base).values()
    if batch in last_applied:
        log.skipped("publish", "the ledger already holds this batch")
    elif (latest := max(last_applied, default=batch)) > batch:
        log.warning(
            "the batch runs after a later one of the other type",
            later_batch=latest.run_at.isoformat(),
        )
    return batch not in last_applied
