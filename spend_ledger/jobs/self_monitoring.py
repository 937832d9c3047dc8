"""Run the batches and alert rules, then monitor those runs using the logs they produce."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from spend_ledger.jobs.alerts import run_each_alert
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import build_batch_schedule, get_pending_batches
from spend_ledger.operators.monitoring import build_run_reports
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.sources.export_by_month import export_by_month
from spend_ledger.sources.log_table import LogTable
from spend_ledger.streaming.errors import IncidentMonitor


def run_monitored(site: Installation, alerts_at: datetime) -> DataFrame:
    """Attempt all pending batches, run each enabled rule at `alerts_at`, and build run reports from the logs alone.

    Batches are also attempted for incomplete listings, so that their failure opens an incident. Logs and
    incidents are stored under `monitoring` in the output folder, and later calls append to them.
    """
    tables = site.tables
    folder = f"{site.store.folder}/monitoring"
    log_table = LogTable(tables.spark, folder, site.settings.deployment_id)

    schedule = build_batch_schedule(
        RunCalendar.attempted(tables.read("listing_runs")), site.settings
    )
    with log_table:
        run_batches(
            site,
            *get_pending_batches(schedule, site.store.table.current()),
            log_table=log_table,
        )

    alert_config = tables.read("alert_rules"), tables.read("channel_overrides")
    inputs = {
        "ledger": site.store.scan_ledger(),
        "export": export_by_month(tables, site.store.folder),
    }
    settings = replace(site.settings, as_of=alerts_at, output_dir=site.store.folder)
    with log_table:
        run_each_alert(*alert_config, inputs, settings, log_table.sink_at(alerts_at))

    monitor = IncidentMonitor(
        log_table.tables.stream("job_logs", settings.micro_batch_bytes), folder
    )
    return build_run_reports(log_table.tables.logs(), monitor.drain())
