"""Streaming job that updates the ledger as listings arrive."""

from pyspark.sql import DataFrame

from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import Batch, get_pending_batches
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.streaming.job import StreamJob


class LinkSyncStream(StreamJob):
    """Runs the daily batch for each completed run in the `listing_runs` stream.

    The listings themselves are not streamed, because a partial listing would look like a mass unlink.
    The ledger records its last run, so replaying a micro-batch after a restart is idempotent.
    """

    def __init__(self, listing_runs_df: DataFrame, installation: Installation) -> None:
        super().__init__(listing_runs_df, f"{installation.store.folder}/link_sync")
        self._site = installation

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        available_batches = [
            Batch(run_at) for run_at in RunCalendar.completed(batch_df).times
        ]
        for outcome in run_batches(
            self._site,
            *get_pending_batches(available_batches, self._site.store.table.current()),
        ):
            outcome.raise_if_failed()

    def result(self) -> DataFrame:
        return self._site.store.scan_ledger()
