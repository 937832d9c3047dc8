"""Change feeds, status histories and churn metrics derived from the retained listings and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spend_ledger.jobs.alerts import send_change_digests
from spend_ledger.jobs.loads import publish_change_feed
from spend_ledger.operators import ledger_reports, link_history
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_link_intervals
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


def reconcile_change_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count inserted, relinked, updated, unchanged and unlinked links per complete listing."""
    return link_history.count_changes_per_run(
        *_load_interval_changes(spark, data_dir, settings)
    )


def link_change_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a per-run change feed of new links, unlinks, relinks and attribute changes in the retained listings."""
    changes, runs = _load_interval_changes(spark, data_dir, settings)
    return publish_change_feed(
        link_history.change_feed(changes, runs),
        runs,
        resolve_output_folder(spark, settings),
    )


def link_change_digests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the latest listing's changes to the outbox, routing additions to sales and the rest to customer care."""
    changes, runs = _load_interval_changes(spark, data_dir, settings)
    digests = send_change_digests(
        runs[-1:].rows_of(link_history.change_feed(changes, runs)), settings
    )
    return digests.select(
        "change_type", "channel", "result_count", "overflow", "hit_lines"
    )


def link_status_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each link's status history as contiguous, non-overlapping intervals."""
    return link_history.build_status_intervals(
        *_load_link_intervals(spark, data_dir, settings)
    )


def status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the frequency of each link status transition between consecutive runs."""
    return link_history.count_status_transitions(
        *_load_link_intervals(spark, data_dir, settings)
    )


def project_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find project moves between customers, which the ledger records as an unlink and an unrelated insert."""
    return link_history.project_moves(*_load_link_intervals(spark, data_dir, settings))


def long_disabled_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find links whose billing has been disabled for at least two weeks."""
    return link_history.find_long_disabled_links(
        *_load_link_intervals(spark, data_dir, settings)
    )


def link_growth_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top 50 customers by projects gained over the retained listings."""
    listings = Tables(spark, data_dir).listings()
    boundary_runs = RunCalendar.completed_ends(listings.runs)
    return link_history.rank_customers_by_link_growth(
        build_link_intervals(listings, boundary_runs, settings.parent), boundary_runs
    )


def link_churn_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report links gained, links lost and churn rate per parent account and month."""
    return ledger_reports.compute_churn_trend(
        Tables(spark, data_dir).ledger(), settings.time_zone
    )


def link_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate link survival curves for billed and never-billed projects."""
    return ledger_reports.estimate_survival_curve(Tables(spark, data_dir).ledger())


def _load_link_intervals(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, RunCalendar]:
    listings = Tables(spark, data_dir).listings()
    runs = RunCalendar.completed(listings.runs)
    return build_link_intervals(listings, runs, settings.parent), runs


def _load_interval_changes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, RunCalendar]:
    intervals, runs = _load_link_intervals(spark, data_dir, settings)
    ledger = (
        Tables(spark, data_dir)
        .opening_ledger()
        .filter(col("parent_account_id") == settings.parent)
    )
    return link_history.classify_interval_changes(ledger, intervals, runs), runs
