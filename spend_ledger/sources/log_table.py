"""The `job_logs` table, written by the jobs and read by the monitors."""

import secrets
from datetime import datetime
from itertools import count
from typing import Self

from pyspark.sql import SparkSession

from spend_ledger.runlog import LogSink
from spend_ledger.sources.schemas import JOB_LOGS
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import create_literal_df


class LogTable:
    """Buffered writer for the `job_logs` table under `folder`, which can be read through `tables`.

    Use it as a context manager. Each run's few log records are flushed to a single new file on exit,
    even if the block raises an exception.
    """

    def __init__(self, spark: SparkSession, folder: str, deployment_id: int) -> None:
        self.tables = Tables(spark, folder)
        self._deployment_id = deployment_id
        # Increasing IDs break timestamp ties within a run. A random start avoids collisions between writers.
        self._ids = count(secrets.randbits(62))
        self._pending: list[dict] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        create_literal_df(self.tables.spark, self._pending, JOB_LOGS).write.parquet(
            self.tables.path("job_logs"), "append"
        )
        self._pending = []

    def sink_at(self, timestamp: datetime) -> LogSink:
        """Return a sink that stamps records with `timestamp`, so a backfilled run is logged at its scheduled time."""
        return lambda record: self._pending.append(
            record.as_row(next(self._ids), self._deployment_id, timestamp)
        )
