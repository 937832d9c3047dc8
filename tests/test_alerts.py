"""Tests for signals, SQL rules, digests and the outbox."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from spend_ledger.errors import ConfigurationError, ScanTooLarge
from spend_ledger.jobs import alerts
from spend_ledger.jobs.loads import ingest_cost_lines
from spend_ledger.operators import signals
from spend_ledger.plans.alerts.queries import alert_rule_job, sql_rule_dry_run
from spend_ledger.plans.audits.queries import scan_budget_audit
from spend_ledger.settings import DEFAULTS
from spend_ledger.sources.export_by_month import export_by_month
from spend_ledger.sources.outbox import outbox
from spend_ledger.sources.plan_inspection import (
    estimate_scan_bytes,
    enforce_scan_budget,
)
from spend_ledger.sources.schemas import (
    ALERT_RULES,
    CHANNEL_OVERRIDES,
    COST_EXPORT,
    LEDGER,
)
from tests.support import (
    make_arrow_table,
    by,
    charge,
    cost_lines,
    make_dataframe,
    make_ledger_row,
    run_sql,
)

# Maps each rule's SQL template to its expected dry-run outcome.
EXPECTED_OUTCOMES = {
    "SELECT * FROM {ledger};": "firing",
    "WITH l AS (SELECT * FROM {ledger}) SELECT * FROM l -- a remark": "firing",
    "SELECT '{{x}}' AS a, 1 AS a, 'DROP TABLE t;' AS `b.c`": "firing",
    "SELECT * FROM {ledger} WHERE '{last_month}' < '{base_month}'": "empty",
    "SELECT * FROM {budgets}": "bad_template",
    "SELECT '{}'": "bad_template",
    "SELECT '{ledger.upper}'": "bad_template",
    "SELECT {last_month!r}": "bad_template",
    "SELECT '}'": "bad_template",
    "SELECT '{'": "bad_template",
    "": "invalid",
    "SELECT owner FROM {ledger}": "invalid",
    "SELECT 1; SELECT 2": "invalid",
    "SELECT 1) UNION (SELECT 2": "invalid",
    "SELECT 1 / (id - 70) FROM range(80) ORDER BY id": "invalid",
    "SELECT java_method('java.lang.System', 'lineSeparator')": "invalid",
    "SELECT TRANSFORM(id) USING 'cat' FROM range(1)": "invalid",
    "DROP VIEW {ledger}": "invalid",
    "SET rule.was.run = true": "invalid",
}


def make_rule_catalog(spark, **sql_by_rule):
    rules = [
        {
            "rule_name": name,
            "cron": "0 9 * * *",
            "query_text": sql,
            "channel": "#own",
            "message": name,
            "enabled": True,
        }
        for name, sql in sql_by_rule.items()
    ]
    return make_dataframe(spark, rules, ALERT_RULES), make_dataframe(
        spark, [], CHANNEL_OVERRIDES
    )


def read_messages(spark, settings, job_name):
    outbox_dirs = outbox(spark, job_name, settings).paths()
    files = (
        path for outbox_dir in outbox_dirs for path in Path(outbox_dir).glob("*.json")
    )
    return [
        json.loads(line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def compute_expected_rule_results(data_dir):
    """Evaluate each rule in DuckDB and yield the rule with its resolved channel, outcome and result rows."""
    bindings = {
        "ledger": "link_ledger",
        "export": "cost_export",
        "last_month": "202601",
        "base_month": "202512",
    }
    overrides = {
        row["rule_name"]: row["channel"]
        for row in run_sql("FROM channel_overrides", data_dir)
    }
    for rule in run_sql("FROM alert_rules", data_dir):
        rule["channel"] = (
            overrides.get(rule["rule_name"], rule["channel"])
            if rule["enabled"]
            else None
        )
        try:
            hits = run_sql(f"({rule['query_text'].format_map(bindings)})", data_dir)
        except KeyError:
            yield rule, "bad_template", None
        except duckdb.Error:
            yield rule, "invalid", None
        else:
            yield rule, "firing" if hits else "empty", hits


def cell(value):
    return (
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if isinstance(value, float)
        else value
    )


def test_dry_run_matches_duckdb(spark, sample_dir):
    actual = {
        row[0]: tuple(row[1:]) for row in sql_rule_dry_run(spark, sample_dir).collect()
    }
    assert actual == {
        rule["rule_name"]: (
            rule["enabled"],
            rule["channel"],
            outcome,
            None if hits is None else len(hits),
        )
        for rule, outcome, hits in compute_expected_rule_results(sample_dir)
    }


def test_rule_digests_match_duckdb(spark, sample_dir):
    expected = {}
    for rule, _, hits in compute_expected_rule_results(sample_dir):
        if rule["enabled"] and hits:
            lines = "\n".join(
                " | ".join(f"{name}: {cell(value)}" for name, value in hit.items())
                for hit in hits[:50]
            )
            digest = f"*{rule['message']}*\n```{lines}```"
            expected[rule["rule_name"]] = (
                rule["channel"],
                len(hits),
                max(len(hits) - 50, 0),
                digest,
            )
    assert {
        row[0]: tuple(row[1:]) for row in alert_rule_job(spark, sample_dir).collect()
    } == expected


def test_runs_only_read_only_queries_and_isolates_rule_failures(
    spark, tmp_path, job_log
):
    insert_sql = f"WITH l AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM l"
    expected_outcomes = EXPECTED_OUTCOMES | {insert_sql: "invalid"}
    rules = make_rule_catalog(spark, **{sql: sql for sql in expected_outcomes})
    results_df = alerts.dry_run_rules(
        *rules, {"ledger": make_dataframe(spark, [make_ledger_row()], LEDGER)}, DEFAULTS
    )

    assert by("rule_name", results_df, "outcome") == expected_outcomes
    assert spark.conf.get("rule.was.run", None) is None
    assert not (tmp_path / "out").exists()
    failed_rules = {
        sql
        for sql, outcome in expected_outcomes.items()
        if outcome in ("invalid", "bad_template")
    }
    assert {
        line["rule_name"] for line in job_log.lines(severity="ERROR")
    } == failed_rules
    assert job_log.lines(message="run finished")


def test_outbox_reports_overflow_and_rerun_overwrites_only_its_own_messages(
    spark, landing
):
    settings = replace(landing.settings, digest_rows=2)
    make_range_query = "SELECT id FROM range({}) ORDER BY id DESC".format
    rules = make_rule_catalog(
        spark,
        none=make_range_query(0),
        full=make_range_query(2),
        over=make_range_query(3),
    )
    alerts.run_alerts(*rules, {}, settings)
    messages = sorted(read_messages(spark, settings, "rules"), key=str)
    assert messages == [
        {"channel": "#own", "text": "*full*\n```id: 1\nid: 0```"},
        {"channel": "#own", "text": "*over*\n```id: 2\nid: 1```\n_1 more not shown_"},
    ]

    next_day_settings = replace(settings, as_of=settings.as_of + timedelta(days=1))
    alerts.run_alerts(*rules, {}, next_day_settings)
    alerts.run_alerts(*make_rule_catalog(spark), {}, settings)
    assert (
        len(read_messages(spark, settings, "rules")),
        len(read_messages(spark, next_day_settings, "rules")),
    ) == (0, 2)


def test_separately_scheduled_rules_do_not_overwrite_each_others_messages(
    spark, landing
):
    rules = make_rule_catalog(spark, daily="SELECT 1 AS a", monthly="SELECT 2 AS a")
    run_settings = [
        replace(landing.settings, only_alerts=[name]) for name in ("daily", "monthly")
    ]
    for settings in run_settings:
        alerts.run_alerts(*rules, {}, settings)
    message_texts = [
        [message["text"] for message in read_messages(spark, settings, "rules")]
        for settings in run_settings
    ]
    assert message_texts == [["*daily*\n```a: 1```"], ["*monthly*\n```a: 2```"]]
    with pytest.raises(ConfigurationError, match="weekly"):
        alerts.run_alerts(*rules, {}, replace(landing.settings, only_alerts=["weekly"]))


def test_rule_over_scan_budget_is_rejected_before_execution(spark, landing, job_log):
    landing.add("link_ledger", [make_ledger_row()])
    rules = make_rule_catalog(
        spark,
        small="SELECT 1",
        large="SELECT (SELECT max(raise_error(status)) FROM {ledger})",
    )
    low_budget_settings = replace(landing.settings, scan_budget_bytes=10)
    digests_df = alerts.run_alerts(
        *rules, {"ledger": landing.tables.ledger()}, low_budget_settings
    )
    assert list(by("rule_name", digests_df)) == ["small"]
    assert job_log.lines(rule_name="large", error_type="ScanTooLarge")
    dry_run_df = alerts.dry_run_rules(
        *rules, {"ledger": landing.tables.ledger()}, low_budget_settings
    )
    assert by("rule_name", dry_run_df, "outcome") == {
        "small": "firing",
        "large": "too_large",
    }
    assert by("rule_name", dry_run_df, "result_count") == {"small": 1, "large": None}


def test_scan_budget_accounts_for_partition_pruning(spark, landing):
    stored_df = ingest_cost_lines(
        cost_lines(spark, [charge(1, "202512"), charge(2, "202601")]), landing.out
    ).read()
    one_month_bytes = sum(
        path.stat().st_size
        for path in Path(landing.out).rglob("invoice_month=202601/*.parquet")
    )
    assert (
        estimate_scan_bytes(stored_df.filter("invoice_month = '202601'"))
        == one_month_bytes
    )
    with pytest.raises(ScanTooLarge):
        enforce_scan_budget(stored_df, one_month_bytes)


def test_audit_and_job_agree_at_two_month_scan_budget_boundary(
    spark, sample_dir, job_log
):
    two_month_bytes = by(
        "scan_scope", scan_budget_audit(spark, sample_dir), "scan_bytes"
    )["two_months"]
    for budget, allowed in ((two_month_bytes, True), (two_month_bytes - 1, False)):
        settings = replace(DEFAULTS, scan_budget_bytes=budget)
        allowed_by_scope = by(
            "scan_scope", scan_budget_audit(spark, sample_dir, settings), "allowed"
        )
        assert allowed_by_scope == {
            "last_month": True,
            "two_months": allowed,
            "all_history": False,
        }
        fired_rules = by("rule_name", alert_rule_job(spark, sample_dir, settings))
        assert [
            rule in fired_rules
            for rule in ("refund-lines", "broad-users", "used-after-leaving")
        ] == [*allowed_by_scope.values()]
    assert job_log.lines(rule_name="used-after-leaving", error_type="ScanTooLarge")


def test_export_by_month_loads_incrementally_and_detects_modified_files(landing):
    def load_costs_and_files():
        export_df = export_by_month(landing.tables, landing.out)
        return sorted(by("cost", export_df)), set(export_df.inputFiles())

    landing.add("cost_export", [charge(1), charge(2, None)])
    initial_load = load_costs_and_files()
    assert initial_load == load_costs_and_files()
    landing.add("cost_export", [charge(3)])
    costs, files = load_costs_and_files()
    assert costs == [1, 2, 3] and initial_load[1] < files
    pq.write_table(
        make_arrow_table([charge(9)], COST_EXPORT),
        landing.folder / "cost_export.parquet" / "0001.parquet",
    )
    assert load_costs_and_files()[0] == [3, 9]


def test_rule_with_many_hits_is_evaluated_once_and_logs_its_channel(
    spark, landing, job_log
):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: rows_read.add(1) or value, "long")
    ledger_df = spark.range(500, numPartitions=4).select(counting_udf("id").alias("id"))
    digests_df = alerts.run_alerts(
        *make_rule_catalog(spark, many="SELECT id FROM {ledger}"),
        {"ledger": ledger_df},
        landing.settings,
    )
    assert by("rule_name", digests_df, "result_count") == {"many": 500}
    assert rows_read.value == 500
    assert job_log.lines(operation="run_rule", channel="#own")
    assert job_log.lines(message="run finished", result_count=500)


def test_rule_with_join_and_group_by_splits_skewed_key_across_tasks(large, landing):
    export_df = large.range(30_000, numPartitions=8).selectExpr(
        "id AS cost", "IF(id % 3 = 0, 0, id) AS id"
    )
    rule = """SELECT id, sum(cost)
              FROM (SELECT id, cost, spark_partition_id() AS task FROM {ledger} JOIN {export} USING (id))
              GROUP BY id HAVING id = 0 AND min(task) < max(task)"""
    tables = {"ledger": large.range(30_000), "export": export_df}
    dry_run_df = alerts.dry_run_rules(
        *make_rule_catalog(large, spread=rule), tables, landing.settings
    )
    assert by("rule_name", dry_run_df, "result_count") == {"spread": 1}


def test_signals_without_hits_send_no_messages(spark, landing):
    ledger_df = make_dataframe(
        spark,
        [make_ledger_row(ever_billed=True, prev_month_cost=0.0, sub_account_name=None)],
        LEDGER,
    )
    digests_df = alerts.send_signal_digests(
        ledger_df, cost_lines(spark, []), landing.settings
    )
    assert list(by("signal_name", digests_df)) == ["alert_zero_cost"]
    [message] = read_messages(spark, landing.settings, "signals")
    assert message["text"] == (
        "*Active projects that cost nothing last month*\n"
        "```sub_account_name: None | project_id: p1 | prev_month_cost: 0.00"
        " | ever_billed: True | linked_date: 2025-12-29```"
    )


def test_reruns_keep_one_message_per_customer(spark, landing):
    project_counts = {"exact": 50, "over": 51}
    ledger_rows = [
        make_ledger_row(f"p{i}", sub_account_id=account)
        for account, count in project_counts.items()
        for i in range(count)
    ]
    for _ in range(2):
        digests_df = alerts.send_customer_digests(
            make_dataframe(spark, ledger_rows, LEDGER), landing.settings
        )
    assert by("sub_account_id", digests_df, "overflow") == {"exact": 0, "over": 1}
    assert len(read_messages(spark, landing.settings, "customers")) == 2


def test_surge_requires_positive_baseline_and_growth_above_threshold(spark):
    monthly_costs = {
        "exactly 30%": (100, 130),
        "30% in awkward fractions": (0.7, 0.91),
        "just over": (100, 130.000001),
        "from nothing": (0, 50),
        "from a refund": (-10, 50),
        "from no cost": (None, 50),
    }
    charges = [
        charge(baseline, "202512", project_id)
        for project_id, (baseline, _) in monthly_costs.items()
    ]
    charges += [
        charge(latest, "202601", project_id)
        for project_id, (_, latest) in monthly_costs.items()
    ]
    ledger_df = make_dataframe(
        spark, [make_ledger_row(project_id) for project_id in monthly_costs], LEDGER
    )
    surges_df = signals.detect_project_surges(
        cost_lines(spark, charges), ledger_df, DEFAULTS
    )
    assert by("project_id", surges_df, "growth_pct") == {"just over": 30.0}
