"""Run the batches and the five signals on one schedule, so each signal sees the ledger as of its evaluation time.

Pending batches run in a single pass however many days they span, which also yields the intermediate states.
Digests are stored before the ledger is published and sent afterwards. An interruption at any point therefore
loses no messages, even though the ledger is never rolled back, and a rerun sends no duplicates.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, unix_seconds

from spend_ledger.functions.dates import alert_times
from spend_ledger.jobs.alerts import signal_digests
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import (
    DAILY,
    Batch,
    build_batch_schedule,
    has_listing_after,
    get_pending_batches,
)
from spend_ledger.operators.costs import filter_lines_as_of
from spend_ledger.operators.replay import get_ledger_as_of
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.signals import (
    Signal,
    build_billing_started_signal,
    get_built_in_signals,
)
from spend_ledger.runlog import ALERT_SERVICE, RunLog
from spend_ledger.settings import Settings
from spend_ledger.sources.outbox import outbox_of_runs
from spend_ledger.sources.published import PublishedTable, Version

# Day of the month on which each monthly signal is due. The billing-started signal runs daily.
SIGNAL_DAYS = {
    "alert_never_billed": 1,
    "alert_zero_cost": 6,
    "alert_project_surge": 7,
    "alert_subscription_surge": 7,
}
# Digest table metadata key for the last evaluation time, recorded whether or not there were hits.
_EVALUATED_THROUGH_KEY = "evaluated_through"


def run_signal_cycle(site: Installation) -> DataFrame:
    """Apply pending batches, send the digests due in the listings' date range, and return all digests sent so far.

    Evaluations are stateless: on a day without a batch, billing-started flags that are still set alert again.
    """
    site.require_export()
    spark = site.tables.spark
    settings = site.settings
    base = site.store.table.current()
    batches = get_pending_batches(
        build_batch_schedule(site.completed_runs(), settings), base
    )
    digest_table = PublishedTable(spark, f"{site.store.folder}/signal_digests")
    digest_version = digest_table.current()
    eval_times = _get_pending_evaluations(
        site, base, batches, digest_version.notes.get(_EVALUATED_THROUGH_KEY)
    )
    is_pending = unix_micros("evaluated_at").isin(eval_times.micros())

    def store_digests(history: DataFrame) -> None:
        due_signals = list(
            _build_due_signals(history, site.cost_lines, eval_times, settings)
        )
        digests = signal_digests(
            due_signals, settings.digest_rows, per=["evaluated_at"]
        )
        if digest_version.number:
            digests = digests.unionByName(
                digest_table.read(digest_version).filter(~is_pending)
            )
        digest_table.replace(
            digests,
            (
                {_EVALUATED_THROUGH_KEY: eval_times.latest.isoformat()}
                if eval_times
                else None
            ),
            digest_version,
        )

    for result in run_batches(site, *batches, on_history=store_digests):
        result.raise_unless_month_refused()

    with RunLog("signal_cycle", ALERT_SERVICE) as log:
        all_digests = digest_table.read()
        messages = all_digests.select(
            "channel", "text", unix_seconds("evaluated_at").alias("run")
        )
        outbox_of_runs(spark, "signal_cycle", site.store.folder).replace(messages)
        log.step("write_outbox", evaluations=len(eval_times))
        log.report(
            result_count=all_digests.filter(is_pending)
            .agg(F.sum("result_count"))
            .first()[0]
            or 0
        )
    return all_digests


def _get_pending_evaluations(
    site: Installation,
    base: Version,
    batches: list[Batch],
    evaluated_through: str | None,
) -> RunCalendar:
    """Return evaluation times that are new or affected by a late listing in `batches`, unless `base` is past them."""
    runs = RunCalendar.attempted(site.tables.read("listing_runs"))
    candidates = (
        alert_times(runs.earliest, runs.latest, site.settings.time_zone) if runs else []
    )
    if evaluated_through:
        watermark = datetime.fromisoformat(evaluated_through)
        first_listing_at = min(
            (batch.run_at for batch in batches if batch.batch_type == DAILY),
            default=None,
        )
        candidates = [
            ts
            for ts in candidates
            if ts > watermark or (first_listing_at and ts >= first_listing_at)
        ]
    eval_times = RunCalendar(ts for ts in candidates if not has_listing_after(base, ts))
    if skipped_count := len(candidates) - len(eval_times):
        RunLog("schedule").warning(
            "the ledger is already past some evaluations", affected_count=skipped_count
        )
    return eval_times


def _build_due_signals(
    history: DataFrame,
    cost_lines: DataFrame,
    eval_times: RunCalendar,
    settings: Settings,
) -> Iterator[Signal]:
    """Yield one daily signal for all `eval_times`, then each monthly signal when due. Hits include `evaluated_at`."""
    yield build_billing_started_signal(
        get_ledger_as_of(history, eval_times), settings.time_zone, "evaluated_at"
    )
    for eval_time in eval_times.times:
        eval_settings = replace(settings, as_of=eval_time)
        if eval_settings.today.day not in SIGNAL_DAYS.values():
            continue
        ledger = get_ledger_as_of(history, RunCalendar([eval_time]))
        for signal in get_built_in_signals(
            ledger, filter_lines_as_of(cost_lines, eval_time), eval_settings
        ):
            if SIGNAL_DAYS.get(signal.name) == eval_settings.today.day:
                yield replace(
                    signal, hits=signal.hits.withColumn("evaluated_at", lit(eval_time))
                )
