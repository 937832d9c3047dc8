"""Tests for published tables, their load jobs, and scratch directories."""

import csv
import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from spend_ledger.errors import (
    ConcurrentPublishError,
    ConfigurationError,
    InvalidRowsError,
)
from spend_ledger.jobs import loads
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.plans.audits.queries import flagged_links, scan_budget_audit
from spend_ledger.plans.history.queries import link_change_feed
from spend_ledger.plans.listings.queries import snapshot_upload_rejects
from spend_ledger.settings import Settings
from spend_ledger.sources.ledger_store import LedgerStore, extend_schema
from spend_ledger.sources.published import PublishedTable, Version
from spend_ledger.sources.schemas import (
    LEDGER,
    SNAPSHOT,
    SNAPSHOT_UPLOADS,
    STRING,
    optional,
    required,
)
from spend_ledger.sources.snapshot_csv import (
    CSV_COLUMNS,
    export_snapshot_csv,
    read_snapshot_csv,
)
from spend_ledger.sources.workspace import get_checkpoint_root, new_scratch_folder
from tests.support import (
    LAST_RUN_AT,
    PARENT_ACCOUNT_ID,
    by,
    charge,
    cost_lines,
    make_dataframe,
    make_ledger_row,
    listed,
    records,
)

NEXT_RUN_AT = LAST_RUN_AT + timedelta(days=1)


def ids(df):
    return sorted(row.id for row in df.collect())


def make_upload_rows(upload_id, deployment_id, *lines, uploaded_at=LAST_RUN_AT):
    metadata = {
        "upload_id": upload_id,
        "deployment_id": deployment_id,
        "uploaded_at": uploaded_at,
    }
    return [
        metadata | {"line_no": line_no, "json_line": line}
        for line_no, line in enumerate(lines)
    ]


def test_failed_and_rejected_writes_leave_table_unchanged(spark, landing):
    table = PublishedTable(spark, landing.out, refuse={"negative": col("id") < 0})
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('executor lost'), id) AS id"
            )
        )
    with pytest.raises(InvalidRowsError, match=r"negative \(2 rows\)"):
        table.replace(spark.range(-2, 5))
    assert ids(table.read()) == [0, 1]


def test_reader_requires_only_table_path(spark, landing):
    df = spark.range(3).selectExpr("id", "nullif('20260' || id, '202600') AS month")
    PublishedTable(
        spark, landing.out, partition_by="month", file_format="json"
    ).replace(df)
    assert by("id", PublishedTable(spark, landing.out).read(), "month") == {
        0: None,
        1: "202601",
        2: "202602",
    }


def test_write_from_stale_base_version_is_rejected(spark, landing):
    table = PublishedTable(spark, landing.out)
    base_version = table.current()
    table.replace(spark.range(1), base=base_version)
    with pytest.raises(ConcurrentPublishError):
        table.replace(spark.range(5), base=base_version)
    assert ids(table.read()) == [0]


def test_reader_sees_commits_from_another_writer(spark, landing):
    reader = PublishedTable(spark, landing.out)
    writer = PublishedTable(spark, landing.out)
    writer.replace(spark.range(1))
    assert ids(reader.read()) == [0]
    writer.append(spark.range(1, 2))
    writer.append(spark.range(2, 3))
    assert ids(reader.read()) == [0, 1, 2]


def test_old_versions_stay_readable_and_can_be_listed_for_removal(spark, landing):
    table = PublishedTable(spark, landing.out)
    table.replace(spark.range(1))
    table.replace(spark.range(1, 2))
    table.append(spark.range(2, 3))
    assert (ids(table.read(table.version(1))), ids(table.read())) == ([0], [1, 2])
    assert table.superseded_paths(keep=1) == table.paths(table.version(1))
    assert table.superseded_paths(keep=3) == []


def test_reloading_month_overwrites_only_its_partition(spark, landing):
    def ingest_and_get_costs(lines, months=()):
        table = loads.ingest_cost_lines(cost_lines(spark, lines), landing.out, months)
        return by("invoice_month", table.read(), "cost")

    assert ingest_and_get_costs([charge(1, "202512"), charge(2), charge(3, None)]) == {
        "202512": 1,
        "202601": 2,
        None: 3,
    }
    assert ingest_and_get_costs([charge(9)]) == {"202512": 1, "202601": 9, None: 3}
    assert ingest_and_get_costs([charge(5)], months=["202512"]) == {
        "202601": 9,
        None: 3,
    }


def test_rearchiving_run_overwrites_only_that_run(landing):
    def archive(*run_times):
        return loads.archive_snapshots(
            landing.tables.listings(),
            RunCalendar(run_times),
            PARENT_ACCOUNT_ID,
            landing.out,
        )

    landing.add_listing(LAST_RUN_AT, ["p1"])
    landing.add_listing(NEXT_RUN_AT, ["p2"])
    archive(LAST_RUN_AT, NEXT_RUN_AT)
    landing.add_listing(NEXT_RUN_AT, ["p3"])
    assert by("project_id", archive(NEXT_RUN_AT), "run_at") == {
        "p1": LAST_RUN_AT,
        "p2": NEXT_RUN_AT,
        "p3": NEXT_RUN_AT,
    }


def test_change_feed_rerun_is_idempotent(spark, landing):
    landing.add("link_ledger", [make_ledger_row("leaves")])
    landing.add_listing(NEXT_RUN_AT, ["joins"])
    for _ in range(2):
        feed_df = link_change_feed(spark, str(landing.folder), landing.settings)
    assert by("project_id", feed_df, "change_type") == {
        "leaves": "unlinked",
        "joins": "inserted",
    }


def test_cost_backfill_reports_skipped_null_cost_months(spark, landing, job_log):
    stored_df = loads.backfill_monthly_costs(
        cost_lines(spark, [charge(0), charge(None, project="p2")]), landing.out
    )
    assert by("project_id", stored_df, "month_cost") == {"p1": 0.0}
    assert list(
        by(
            "project_id",
            PublishedTable(spark, f"{landing.out}/months_without_cost").read(),
        )
    ) == ["p2"]
    assert job_log.lines(severity="WARNING", affected_count=1)


def test_only_newer_valid_upload_replaces_staged_upload(spark, landing, job_log):
    def load(*uploads):
        uploads_df = make_dataframe(
            spark, [row for upload in uploads for row in upload], SNAPSHOT_UPLOADS
        )
        return by(
            "deployment_id", loads.load_uploads(uploads_df, landing.out), "upload_id"
        )

    valid_line = json.dumps(listed())
    assert load(*(make_upload_rows(10 + n, n, valid_line) for n in range(1, 5))) == {
        1: 11,
        2: 12,
        3: 13,
        4: 14,
    }
    # The truncated JSON line is synthetic test data.
    malformed = make_upload_rows(22, 2, valid_line, valid_line[:-1])
    newer = make_upload_rows(21, 1, valid_line)
    older = make_upload_rows(3, 3, valid_line)
    resent = make_upload_rows(14, 4, valid_line)
    assert load(newer, malformed, older, resent) == {1: 21, 2: 12, 3: 13, 4: 14}
    assert job_log.lines(severity="WARNING", affected_count=1)


def test_quarantine_preserves_raw_line(spark, landing):
    landing.add("snapshot_uploads", make_upload_rows(1, 1, json.dumps(listed()), "[]"))
    snapshot_upload_rejects(spark, str(landing.folder), landing.settings)
    assert by(
        "json_line", PublishedTable(spark, f"{landing.out}/quarantine").read(), "reason"
    ) == {"[]": "not_object"}


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, landing
):
    names = [
        'say "hi", twice',
        '""',
        '"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    names += ["  padded\t", " ", "#1", "株🛰", "null"]
    snapshot = [
        listed(f"p{index}", sub_account_name=name)
        for index, name in enumerate([*names, None])
    ]
    export_snapshot_csv(
        make_dataframe(spark, [*snapshot, listed("")], SNAPSHOT).coalesce(1),
        landing.out,
    )
    expected = {row["project_id"]: row["sub_account_name"] for row in snapshot}
    assert (
        by("project_id", read_snapshot_csv(spark, landing.out), "sub_account_name")
        == expected
    )

    [path] = Path(landing.out).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert file.readline() == ",".join(f'"{name}"' for name in CSV_COLUMNS) + "\n"
        assert {
            row[4]: row[2] or None
            for row in csv.reader(file, quoting=csv.QUOTE_NONNUMERIC)
        } == expected


def test_scan_bytes_match_file_sizes_per_scope(spark, landing):
    landing.add(
        "cost_export",
        [
            charge(1, "202512"),
            charge(1, "202512"),
            charge(2, "202401"),
            charge(3, None),
        ],
    )
    low_budget_settings = Settings(scan_budget_bytes=1, output_dir=landing.out)
    scopes = by(
        "scan_scope", scan_budget_audit(spark, str(landing.folder), low_budget_settings)
    )

    def sum_file_sizes(pattern):
        return sum(path.stat().st_size for path in Path(landing.out).rglob(pattern))

    assert {
        name: (row["line_count"], row["scan_bytes"], row["allowed"])
        for name, row in scopes.items()
    } == {
        "last_month": (0, 0, True),
        "two_months": (2, sum_file_sizes("invoice_month=202512/*.parquet"), False),
        "all_history": (4, sum_file_sizes("*.parquet"), False),
    }


def test_ledger_schema_evolution_allows_only_nullable_columns(spark, landing):
    store = LedgerStore(spark, landing.out)
    store.publish(make_dataframe(spark, [make_ledger_row()], LEDGER), Version())
    assert records(
        store.scan_ledger(schema=extend_schema(LEDGER, optional("owner", STRING)))
    ) == [make_ledger_row() | {"owner": None}]
    with pytest.raises(ConfigurationError):
        extend_schema(LEDGER, required("owner", STRING))


def test_flagged_links_validates_entire_ledger(spark, landing):
    landing.add("link_ledger", [make_ledger_row(status=None)])
    with pytest.raises(InvalidRowsError, match="null_status"):
        flagged_links(spark, str(landing.folder))


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
