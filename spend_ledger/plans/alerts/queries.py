"""Queries for sales, customer care and accounting alerts, and their delivery status."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs import alerts
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.signal_cycle import run_signal_cycle
from spend_ledger.operators import deliveries, signals
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.export_by_month import export_by_month
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


def alert_billing_started(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the projects that were just billed for the first time."""
    return signals.find_newly_billed_links(
        Tables(spark, data_dir).ledger(), settings.time_zone
    ).drop("linked_at")


def alert_zero_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active projects with zero cost last month."""
    return signals.zero_cost(Tables(spark, data_dir).ledger(), settings.time_zone).drop(
        "linked_at"
    )


def alert_never_billed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active projects that have never been billed."""
    return signals.never_billed(
        Tables(spark, data_dir).ledger(), settings.time_zone
    ).drop("linked_at")


def alert_project_surge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active projects whose cost grew by more than 30% last month."""
    tables = Tables(spark, data_dir)
    return signals.detect_project_surges(tables.cost_lines(), tables.ledger(), settings)


def alert_subscription_surge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the non-project charges that grew by more than 30% last month."""
    return signals.detect_subscription_surges(
        Tables(spark, data_dir).cost_lines(), settings
    )


def signal_digest_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the five built-in signals and write a digest to the outbox for each one with hits."""
    tables = Tables(spark, data_dir)
    digests = alerts.send_signal_digests(tables.ledger(), tables.cost_lines(), settings)
    return digests.select("signal_name", "result_count", "overflow", "hit_lines")


def scheduled_signal_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the batches and the five signals on their schedule, and return all emitted digests."""
    digests = run_signal_cycle(
        Installation.open(Tables(spark, data_dir), settings, point_in_time=True)
    )
    return digests.select(
        "evaluated_at", "signal_name", "result_count", "overflow", "hit_lines"
    )


def customer_digests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a digest to the outbox for each customer, listing its linked projects by last month's cost."""
    digests = alerts.send_customer_digests(Tables(spark, data_dir).ledger(), settings)
    return digests.select(
        "parent_account_id", "sub_account_id", "result_count", "overflow", "hit_lines"
    )


def alert_rule_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the enabled SQL rules and, for each one with hits, write a digest for its channel to the outbox."""
    digests = alerts.run_alerts(
        *_load_rule_inputs(Tables(spark, data_dir), settings), settings
    )
    return digests.select("rule_name", "channel", "result_count", "overflow", "digest")


def sql_rule_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run every SQL rule on real data without sending alerts, to validate the catalogue before deployment."""
    results = alerts.dry_run_rules(
        *_load_rule_inputs(Tables(spark, data_dir), settings), settings
    )
    return results.select("rule_name", "enabled", "channel", "outcome", "result_count")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each digest delivery attempt as delivered or as one of four failure types."""
    return deliveries.classify_deliveries(
        Tables(spark, data_dir).read("delivery_receipts")
    )


def failing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chat channels where delivery is currently failing, with the failure start time and reason."""
    return deliveries.failing_channels(delivery_outcomes(spark, data_dir))


def surge_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects that surge thresholds of 30, 50 and 100% would have flagged in each past month."""
    return signals.backtest_surge_thresholds(Tables(spark, data_dir).cost_lines())


def surge_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the top three services by cost increase for each project whose cost surged."""
    return signals.find_surge_drivers(Tables(spark, data_dir).cost_lines(), settings)


def _load_rule_inputs(
    tables: Tables, settings: Settings
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    export = export_by_month(tables, resolve_output_folder(tables.spark, settings))
    return (
        tables.read("alert_rules"),
        tables.read("channel_overrides"),
        {"ledger": tables.ledger(), "export": export},
    )
