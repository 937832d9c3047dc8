"""Queries that read, validate, archive, import and export the ledger's source snapshots."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs.loads import archive_snapshots, load_uploads
from spend_ledger.operators.listing_quality import compute_listing_quality
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot, count_projects_per_account
from spend_ledger.operators.uploads import get_rejected_lines
from spend_ledger.runlog import RunLog
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.snapshot_csv import export_snapshot_csv, read_snapshot_csv
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


def sub_account_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the parent's sub-accounts and their project counts for each complete listing."""
    listings = Tables(spark, data_dir).listings()
    return count_projects_per_account(
        listings, RunCalendar.completed(listings.runs), settings.parent
    )


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, orphaned records, shared projects and missing links per listing."""
    return compute_listing_quality(Tables(spark, data_dir).listings())


def link_snapshot_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive the snapshot of every complete listing, with each link's status."""
    listings = Tables(spark, data_dir).listings()
    runs = RunCalendar.completed(listings.runs)
    return archive_snapshots(
        listings, runs, settings.parent, resolve_output_folder(spark, settings)
    )


def snapshot_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current links as CSV to a new directory under `snapshot_csv` and read them back."""
    listings = Tables(spark, data_dir).listings()
    path = f"{resolve_output_folder(spark, settings)}/snapshot_csv/{settings.today}-{uuid.uuid4().hex[:8]}"
    with RunLog("export_csv", path=path):
        latest_run = RunCalendar.last_completed(listings.runs)
        export_snapshot_csv(build_snapshot(listings, latest_run, settings.parent), path)
    return read_snapshot_csv(spark, path)


def snapshot_upload_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the latest fully valid snapshot file for each deployment."""
    uploads = Tables(spark, data_dir).read("snapshot_uploads")
    return load_uploads(uploads, resolve_output_folder(spark, settings)).drop(
        "uploaded_at"
    )


def snapshot_upload_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid upload lines and return each with its first validation error."""
    quarantine = PublishedTable(
        spark, f"{resolve_output_folder(spark, settings)}/quarantine"
    )
    return quarantine.replace(
        get_rejected_lines(Tables(spark, data_dir).read("snapshot_uploads"))
    ).drop("json_line")
