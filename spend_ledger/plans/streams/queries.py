"""Streaming queries that process all available input and return the job's output table.

With a fixed `Settings.output_dir`, later calls resume from the checkpoint and read only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs.installation import Installation
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder
from spend_ledger.streaming.costs import (
    CostTotalsStream,
    FirstBillingStream,
    SurgeWarningStream,
)
from spend_ledger.streaming.errors import ErrorRateStream, IncidentMonitor
from spend_ledger.streaming.links import LinkSyncStream
from spend_ledger.streaming.runs import AlertDeliveryStream, StalledRunsStream


def error_rate_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count errors per monitored resource in five-minute windows over the log stream."""
    logs = Tables(spark, data_dir).stream("job_logs", settings.micro_batch_bytes)
    return ErrorRateStream(
        logs, f"{resolve_output_folder(spark, settings)}/error_rates"
    ).drain()


def error_incident_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize the log stream's error windows into incidents that close after one day of inactivity."""
    logs = Tables(spark, data_dir).stream("job_logs", settings.micro_batch_bytes)
    return IncidentMonitor(
        logs, f"{resolve_output_folder(spark, settings)}/incidents"
    ).drain()


def stalled_runs_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect runs that start but do not end within their timeout."""
    logs = Tables(spark, data_dir).stream("job_logs", settings.micro_batch_bytes)
    return StalledRunsStream(
        logs, f"{resolve_output_folder(spark, settings)}/stalled_runs"
    ).drain()


def alert_delivery_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the alert run and delivery receipt streams to diagnose undelivered messages."""
    tables = Tables(spark, data_dir)
    logs, receipts = (
        tables.stream(name, settings.micro_batch_bytes)
        for name in ("job_logs", "delivery_receipts")
    )
    return AlertDeliveryStream(
        logs, receipts, f"{resolve_output_folder(spark, settings)}/alert_deliveries"
    ).drain()


def cost_totals_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each project's monthly total as exports arrive, without rescanning history."""
    cost_lines = Tables(spark, data_dir).cost_line_stream(settings.micro_batch_bytes)
    return CostTotalsStream(
        cost_lines, f"{resolve_output_folder(spark, settings)}/cost_totals"
    ).drain()


def first_billing_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit a project's first-billing event once, as soon as its cost arrives."""
    tables = Tables(spark, data_dir)
    cost_lines = tables.cost_line_stream(settings.micro_batch_bytes)
    return FirstBillingStream(
        cost_lines,
        tables.ledger,
        f"{resolve_output_folder(spark, settings)}/first_billing",
    ).drain()


def surge_warning_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Warn as soon as a project's month-to-date cost exceeds 130% (by default) of the previous month's cost."""
    cost_lines = Tables(spark, data_dir).cost_line_stream(settings.micro_batch_bytes)
    return SurgeWarningStream(
        cost_lines,
        f"{resolve_output_folder(spark, settings)}/surge_warnings",
        settings.surge_ratio,
    ).drain()


def link_sync_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each listing into the ledger once it is fully ingested. `first_billing_merge` handles billing."""
    installation = Installation.open(
        Tables(spark, data_dir), settings, use_export=False
    )
    return LinkSyncStream(
        installation.tables.stream("listing_runs", settings.micro_batch_bytes),
        installation,
    ).drain()
