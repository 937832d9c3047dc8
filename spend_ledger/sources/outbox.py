"""Message outbox: `{channel, text}` records in JSON Lines format, consumed by a chat sender."""

from datetime import UTC
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.settings import Settings
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.schemas import OUTBOX_MESSAGE
from spend_ledger.sources.workspace import resolve_output_folder


def outbox(spark: SparkSession, job_name: str, settings: Settings) -> PublishedTable:
    """Return the outbox table for one job run, identified by its timestamp and alert filter."""
    run_key = f"{settings.as_of.astimezone(UTC):%Y%m%dT%H%M%S}Z"
    if settings.only_alerts:
        run_key += (
            "-" + sha256(repr(sorted(settings.only_alerts)).encode()).hexdigest()[:12]
        )
    root = f"{resolve_output_folder(spark, settings)}/outbox/{job_name}/{run_key}"
    return PublishedTable(spark, root, OUTBOX_MESSAGE, file_format="json")


def outbox_of_runs(spark: SparkSession, job_name: str, folder: str) -> PublishedTable:
    """Return the outbox table for a job that backfills multiple runs at once, partitioned by `run`."""
    return PublishedTable(
        spark,
        f"{folder}/outbox/{job_name}",
        OUTBOX_MESSAGE,
        partition_by="run",
        file_format="json",
    )


def write_outbox(messages_df: DataFrame, job_name: str, settings: Settings) -> None:
    """Publish a run's messages. A rerun overwrites them without affecting other runs."""
    outbox(messages_df.sparkSession, job_name, settings).replace(
        messages_df.select(OUTBOX_MESSAGE.names)
    )
