"""Queries on job run status, durations and failure causes."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.functions.dates import DAY
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.self_monitoring import run_monitored
from spend_ledger.operators import logs, monitoring
from spend_ledger.runlog import RUN_FINISHED
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.tables import Tables


def self_monitoring_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run pending batches and the next day's alert rules, then summarize each run's outcome from its logs."""
    installation = Installation.open(
        Tables(spark, data_dir), settings, point_in_time=True
    )
    return run_monitored(installation, alerts_at=settings.as_of + DAY).drop(
        "deployment_id"
    )


def error_log_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error logs for the three monitored resources, with their error type and detail."""
    return monitoring.extract_error_details(Tables(spark, data_dir).logs())


def run_log_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the log lines within each run and flag finished runs."""
    return logs.build_run_log_trace(Tables(spark, data_dir).logs())


def log_message_lookup(
    spark: SparkSession,
    data_dir: str,
    message: str = RUN_FINISHED,
    resource_type: str = "job",
) -> DataFrame:
    """Find log lines by message, without needing a run ID. Defaults to batch completion messages."""
    return logs.find_logs_by_message(
        Tables(spark, data_dir).logs(), message, resource_type
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's timing, duration and outcome."""
    return logs.summarize_run_outcomes(Tables(spark, data_dir).logs())


def step_durations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the duration of each batch step per day, across all deployments."""
    return logs.step_durations(Tables(spark, data_dir).logs(), settings.time_zone)


def log_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the monitored jobs write structured logs with all required fields."""
    return logs.audit_log_format(Tables(spark, data_dir).logs())


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the error types that abort runs."""
    return logs.rank_failure_causes(Tables(spark, data_dir).logs())


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to recovery for each failed batch."""
    return logs.compute_failure_recovery(Tables(spark, data_dir).logs())


def missed_daily_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days without a successful daily batch for each deployment, including days with no logs."""
    return logs.missed_daily_runs(Tables(spark, data_dir).logs(), settings.time_zone)


def scan_volume_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report export bytes scanned per deployment and month."""
    return logs.compute_scan_volume_trend(
        Tables(spark, data_dir).logs(), settings.time_zone, settings.scan_budget_bytes
    )
