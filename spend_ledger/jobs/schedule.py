"""Batch scheduling and tracking of the batches already applied to a ledger."""

from dataclasses import dataclass
from datetime import datetime
from itertools import count, takewhile

from spend_ledger.errors import (
    ConfigurationError,
    InvalidRowsError,
    JobError,
    NoCostCoverageError,
    StaleBatchError,
)
from spend_ledger.functions.dates import monthly_run_time, shift_month
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.runlog import LogSink, RunLog
from spend_ledger.settings import Settings
from spend_ledger.sources.published import Version

DAILY = "daily"
MONTHLY = "monthly"
# Version metadata key for a listing that was merged without the rest of the daily batch.
LISTING = "listing"


@dataclass(frozen=True, order=True)
class Batch:
    """A batch identified by run time and type. On equal run times, the daily batch sorts and runs first."""

    run_at: datetime
    batch_type: str = DAILY

    @property
    def bookmark(self) -> dict[str, str]:
        """The ledger version metadata that marks this batch as applied."""
        return {self.batch_type: self.run_at.isoformat()}

    def new_log(self, sink: LogSink | None = None) -> RunLog:
        """Create a run log for one attempt at this batch."""
        return RunLog(self.batch_type, sink=sink, run_at=self.run_at.isoformat())

    def require_known_type(self) -> None:
        """Raise `ConfigurationError` if the batch type is neither daily nor monthly."""
        if self.batch_type not in (DAILY, MONTHLY):
            raise ConfigurationError(
                f"the batch type must be {DAILY} or {MONTHLY}, not {self.batch_type!r}"
            )


@dataclass(frozen=True)
class BatchResult:
    """The outcome of a batch attempt. If `error` is set, the attempt made no changes."""

    batch: Batch
    run_id: str
    error: JobError | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the batch was applied to the ledger."""
        return self.error is None

    def raise_if_failed(self) -> None:
        """Raise the stored error if the batch failed."""
        if self.error:
            raise self.error

    def raise_unless_month_refused(self) -> None:
        """Like `raise_if_failed`, but rejected monthly costs are only logged, as the previous costs remain usable."""
        if not (
            self.batch.batch_type == MONTHLY
            and isinstance(self.error, InvalidRowsError | NoCostCoverageError)
        ):
            self.raise_if_failed()


def build_batch_schedule(runs: RunCalendar, settings: Settings) -> list[Batch]:
    """Return a daily batch per run and a monthly batch per month closed since the initial ledger's cost month."""
    monthly_times = (
        monthly_run_time(shift_month(settings.ledger_cost_month, n), settings.time_zone)
        for n in count(1)
    )
    due_times = takewhile(lambda run_at: run_at <= settings.as_of, monthly_times)
    return [Batch(run_at, DAILY) for run_at in runs.times] + [
        Batch(run_at, MONTHLY) for run_at in due_times
    ]


def get_last_applied_batches(version: Version) -> dict[str, Batch]:
    """Return the last batch of each type applied to a ledger version."""
    batch_types = (
        batch_type for batch_type in (DAILY, MONTHLY) if batch_type in version.notes
    )
    return {
        batch_type: Batch(datetime.fromisoformat(version.notes[batch_type]), batch_type)
        for batch_type in batch_types
    }


def has_listing_after(version: Version, timestamp: datetime) -> bool:
    """Return whether a ledger version includes a listing later than `timestamp`."""
    return _get_watermark(Batch(timestamp), version) > timestamp


def require_current(batch: Batch, version: Version) -> None:
    """Raise `StaleBatchError` if the batch would revert the ledger to an earlier listing or month."""
    if batch.run_at < (watermark := _get_watermark(batch, version)):
        raise StaleBatchError(
            f"the {batch.batch_type} batches of this ledger have already reached {watermark.isoformat()}"
        )


def get_pending_batches(schedule: list[Batch], version: Version) -> list[Batch]:
    """Return the unapplied batches in `schedule` that are at or after the watermark for their type.

    Batches that were already applied or have been superseded are skipped with a warning.
    """
    applied = get_last_applied_batches(version).values()
    pending = [
        batch
        for batch in schedule
        if batch not in applied and batch.run_at >= _get_watermark(batch, version)
    ]
    if skipped := sorted(set(schedule) - set(pending)):
        time_range = {
            "first": skipped[0].run_at.isoformat(),
            "last": skipped[-1].run_at.isoformat(),
        }
        RunLog("schedule").warning(
            "the ledger is already past some batches",
            affected_count=len(skipped),
            **time_range,
        )
    return pending


def _get_watermark(batch: Batch, version: Version) -> datetime:
    """Return the latest run time recorded in `version` for this batch type, defaulting to `batch.run_at`."""
    bookmark_keys = (
        (DAILY, LISTING) if batch.batch_type == DAILY else (batch.batch_type,)
    )
    run_times = (
        datetime.fromisoformat(version.notes[key])
        for key in bookmark_keys
        if key in version.notes
    )
    return max(run_times, default=batch.run_at)
