"""Integration tests for batches with their downstream signals and monitors."""

import json
import re
from datetime import timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pytest

from spend_ledger.jobs import signal_cycle
from spend_ledger.operators.logs import audit_log_format
from spend_ledger.plans.alerts.queries import scheduled_signal_cycle
from spend_ledger.plans.monitoring.queries import self_monitoring_job
from spend_ledger.plans.plain_sql import load_plain_sql
from spend_ledger.sources.ledger_store import LedgerStore
from spend_ledger.sources.outbox import outbox_of_runs
from spend_ledger.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    by,
    charge,
    make_ledger_row,
    records,
)

BILLING_STARTED_ALERT = "alert_billing_started"
MONTHLY_SIGNALS = {
    1: ["alert_never_billed"],
    6: ["alert_zero_cost"],
    7: ["alert_project_surge", "alert_subscription_surge"],
}


def compute_expected_daily_digests(data_dir):
    """Yield expected digests by applying each day's batches in DuckDB, then evaluating that morning's signals."""
    db = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        db.execute(
            f"CREATE VIEW given_{path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for table in (
        "link_ledger",
        "listing_runs",
        "account_listings",
        "project_listings",
    ):
        db.execute(f"CREATE TABLE {table} AS FROM given_{table}")
    db.execute(
        """CREATE TABLE waiting AS SELECT run_at, 'daily' AS batch_type FROM listing_runs WHERE completed UNION ALL
           SELECT unnest(['2026-01-04 18:00:00+00', '2026-02-04 18:00:00+00'])::TIMESTAMPTZ, 'monthly'"""
    )
    [run_at_bounds] = db.sql(
        "SELECT min(run_at), max(run_at) FROM listing_runs"
    ).fetchall()
    start_date, end_date = (
        ts.astimezone(ZoneInfo("Asia/Tokyo")).date() for ts in run_at_bounds
    )
    for day in (
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ):
        evaluated_at = at(f"{day} 00:00")
        db.execute(
            f"""CREATE OR REPLACE VIEW cost_export AS FROM given_cost_export WHERE export_time <= '{evaluated_at}';
                CREATE OR REPLACE TABLE link_ledger AS
                WITH schedule AS (FROM waiting WHERE run_at <= '{evaluated_at}'), lines AS ({load_plain_sql("cost_lines")})
                FROM ({load_plain_sql("after_schedule")});
                DELETE FROM waiting WHERE run_at <= '{evaluated_at}'"""
        )
        prev_month_end = day.replace(day=1) - timedelta(1)
        month_replacements = {
            "202601": f"{prev_month_end:%Y%m}",
            "202512": f"{prev_month_end.replace(day=1) - timedelta(1):%Y%m}",
        }
        sql_parts = re.split("(202601|202512)", load_plain_sql("signal_digest_job"))
        digests = db.sql(
            "".join(month_replacements.get(part, part) for part in sql_parts)
        )
        for digest in digests.fetchall():
            if digest[0] in [BILLING_STARTED_ALERT, *MONTHLY_SIGNALS.get(day.day, [])]:
                yield {"evaluated_at": evaluated_at} | dict(
                    zip(digests.columns, digest, strict=True)
                )


def read_sent_messages(spark, landing):
    outbox_dirs = outbox_of_runs(spark, "signal_cycle", landing.out).paths()
    return read_messages(
        path for outbox_dir in outbox_dirs for path in Path(outbox_dir).glob("*.json")
    )


def read_messages(files):
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_single_pass_cycle_matches_day_by_day_evaluation(
    spark, landing, request, tables
):
    data_dir = request.getfixturevalue(tables)
    digests = records(scheduled_signal_cycle(spark, data_dir, landing.settings))
    assert digests
    assert_same_rows(digests, list(compute_expected_daily_digests(data_dir)))
    assert_matches_sql(
        LedgerStore(spark, landing.out).scan_ledger(), "scheduled_batch_cycle", data_dir
    )
    assert [list(message) for message in read_sent_messages(spark, landing)] == [
        ["channel", "text"]
    ] * len(digests)


def test_alert_fires_while_flag_is_set_and_crash_loses_no_messages(
    spark, landing, monkeypatch
):
    def run_cycle_and_get_alerts():
        digests = by(
            "evaluated_at",
            scheduled_signal_cycle(spark, landing.folder, landing.settings),
            "hit_lines",
        )
        assert len(read_sent_messages(spark, landing)) == len(digests)
        return {
            evaluated_at.day: re.findall(r"project_id: (\w+)", lines)
            for evaluated_at, lines in digests.items()
        }

    # The second project's flag is set after one morning's evaluation and cleared before the next.
    export_times = {
        "twice": "2026-01-10 12:00",
        "never": "2026-01-13 01:00",
        "later": "2026-01-14 12:00",
    }
    landing.add("link_ledger", [make_ledger_row(project) for project in export_times])
    landing.add(
        "cost_export",
        [
            charge(1, project=project, export_time=at(ts))
            for project, ts in export_times.items()
        ],
    )
    for run_at in (
        "2026-01-10 17:00",
        "2026-01-12 17:00",
        "2026-01-13 03:00",
        "2026-01-13 17:00",
    ):
        landing.add_listing(at(run_at), export_times)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(signal_cycle, "outbox_of_runs", lambda *_: 1 / 0)
        run_cycle_and_get_alerts()
    assert LedgerStore(spark, landing.out).table.current().number == 1
    assert not read_sent_messages(spark, landing)

    landing.add_listing(at("2026-01-15 00:00"), export_times)
    assert (
        run_cycle_and_get_alerts()
        == run_cycle_and_get_alerts()
        == {11: ["twice"], 12: ["twice"], 15: ["later"]}
    )
    assert LedgerStore(spark, landing.out).table.current().number == 2


def test_self_monitoring_opens_incidents_for_failures_and_reports_non_firing_rules(
    spark, landing
):
    listings = {
        "01-10 17:00": True,
        "01-11 17:02": False,
        "01-12 17:04": False,
        "01-14 17:00": False,
    }
    for run_at, completed in (listings | {"01-15 17:00": True}).items():
        landing.add_listing(at(f"2026-{run_at}"), ["p1", "p2"], completed)
    landing.add("link_ledger", [make_ledger_row()])
    landing.add("cost_export", [charge(5, "202601")])
    sql_by_rule = {
        "all": "SELECT project_id FROM {ledger} ORDER BY 1",
        "none": "SELECT cost FROM {export} WHERE invoice.month = '{base_month}'",
        "broken": "SELECT owner FROM {ledger}",
        "off": "SELECT 1",
    }
    rules = (
        {"rule_name": name, "query_text": sql, "enabled": name != "off"}
        for name, sql in sql_by_rule.items()
    )
    landing.add(
        "alert_rules",
        (
            rule | {"cron": "0 9 * * *", "channel": "#own", "message": "Hits"}
            for rule in rules
        ),
    )
    landing.add("channel_overrides", [{"rule_name": "none", "channel": "#other"}])

    runs = by("run_id", self_monitoring_job(spark, landing.folder, landing.settings))

    def summarize_run(run):
        values = (
            value
            for name, value in run.items()
            if name != "run_id" and value is not None
        )
        return " ".join(
            f"{value:%m-%d %H:%M}" if hasattr(value, "tzinfo") else str(value)
            for value in values
        )

    assert sorted(map(summarize_run, runs.values())) == [
        "alerts 02-08 00:00 all succeeded #own 2",
        "alerts 02-08 00:00 broken failed #own 02-08 00:00 02-09 00:05",
        "alerts 02-08 00:00 none nothing_to_send #other 0",
        "daily 01-10 17:00 succeeded",
        "daily 01-11 17:02 failed 01-11 17:00 01-13 17:05",
        "daily 01-12 17:04 failed 01-11 17:00 01-13 17:05",
        "daily 01-14 17:00 failed 01-14 17:00 01-15 17:05",
        "daily 01-15 17:00 succeeded",
        "monthly 01-04 18:00 failed 01-04 18:00 01-05 18:05",
        "monthly 02-04 18:00 succeeded",
    ]
    assert read_messages(Path(landing.out, "outbox").rglob("part-*.json")) == [
        {"channel": "#own", "text": "*Hits*\n```project_id: p1\nproject_id: p2```"}
    ]

    logs_df = Tables(spark, f"{landing.out}/monitoring").logs()
    assert all(
        audit["sound_lines"] == audit["line_count"]
        for audit in records(audit_log_format(logs_df))
    )
    errors = by("run_id", logs_df.filter("severity = 'ERROR'"), "json_fields")
    assert errors.keys() == {
        run_id for run_id, run in runs.items() if run["outcome"] == "failed"
    }
    assert all(
        {"error_type", "error_detail", "stack_trace"} <= json.loads(json_fields).keys()
        for json_fields in errors.values()
    )
    assert all(
        line["ts"] == runs[line["run_id"]]["started_at"]
        for line in by("log_id", logs_df).values()
    )
