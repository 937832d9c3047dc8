"""Tests for the CLI, invoked as a scheduler would invoke it."""

import json

from spend_ledger.cli import main
from spend_ledger.plans.catalogue import get_queries_by_name
from spend_ledger.sources.schemas import JOB_LOGS
from spend_ledger.streaming.errors import IncidentMonitor
from spend_ledger.streaming.runs import AlertDeliveryStream
from tests.support import PARENT_ACCOUNT_ID, at, by, charge

DAILY_BATCH_ARGS = ["batch", "--parent-account-id", PARENT_ACCOUNT_ID]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    described_queries = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert described_queries == list(get_queries_by_name())


def test_alert_reads_ledger_published_by_batch(spark, landing, capsys):
    landing.add("cost_export", [charge(5)])
    landing.add_listing(at("2026-02-01 17:00"), ["p1", "p2"])
    dir_args = ["--data-dir", str(landing.folder), "--output-dir", str(landing.folder)]

    assert main([*DAILY_BATCH_ARGS, *dir_args]) == 0
    log_lines = [json.loads(line) for line in capsys.readouterr().err.splitlines()]
    assert (log_lines[0]["message"], log_lines[-1]["message"]) == (
        "run started",
        "run finished",
    )
    assert all(
        json.loads(line["json_fields"])["batch_name"] == "daily" for line in log_lines
    )

    assert (
        main(["query", "alert_billing_started", *dir_args, "--save", landing.out]) == 0
    )
    assert by("project_id", spark.read.parquet(landing.out), "linked_date") == {
        "p1": "2026-02-02"
    }


def test_incomplete_listing_returns_nonzero_exit_code(landing, capsys):
    landing.add_listing(at("2026-02-01 17:00"), ["p1"], completed=False)
    assert (
        main(
            [
                *DAILY_BATCH_ARGS,
                "--data-dir",
                str(landing.folder),
                "--output-dir",
                landing.out,
            ]
        )
        == 1
    )
    assert "IncompleteListing" in capsys.readouterr().err


def test_listing_merge_query_fails_without_parent_account(landing, capsys):
    landing.add_listing(at("2026-02-01 17:00"), ["p1"])
    assert (
        main(
            [
                "query",
                "daily_link_sync",
                "--data-dir",
                str(landing.folder),
                "--output-dir",
                landing.out,
            ]
        )
        == 1
    )
    assert "parent account" in capsys.readouterr().err


def test_monitors_consume_cli_job_logs(spark, landing, capsys, tmp_path):
    landing.add_listing(at("2026-02-01 17:00"), ["p1"], completed=False)
    for table in ("link_ledger", "cost_export", "delivery_receipts"):
        landing.add(table)
    common_args = [
        "--data-dir",
        str(landing.folder),
        "--output-dir",
        landing.out,
        "--deployment-id",
        "7",
    ]
    assert (
        main([*DAILY_BATCH_ARGS, *common_args]),
        main(["query", "signal_digest_job", *common_args]),
    ) == (1, 0)
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "jobs.json").write_text(
        capsys.readouterr().err, encoding="utf-8"
    )

    logs_df = spark.readStream.schema(JOB_LOGS).json(str(tmp_path / "logs"))
    [incident] = IncidentMonitor(logs_df, f"{landing.out}/incidents").drain().collect()
    assert (incident.deployment_id, incident.resource_name, incident.error_count) == (
        7,
        "daily",
        1,
    )
    deliveries_df = AlertDeliveryStream(
        logs_df, landing.tables.stream("delivery_receipts"), f"{landing.out}/deliveries"
    ).drain()
    assert by("deployment_id", deliveries_df, "result_state") == {7: "nothing_to_send"}
