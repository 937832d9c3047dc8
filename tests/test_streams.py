"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from dataclasses import replace
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spend_ledger.errors import ConfigurationError
from spend_ledger.functions.dates import month_key
from spend_ledger.parallel import map_concurrently
from spend_ledger.plans.ledger.queries import daily_sync_incremental
from spend_ledger.plans.streams import queries
from spend_ledger.sources import files
from spend_ledger.sources.published import PublishedTable
from spend_ledger.streaming.costs import FirstBillingStream
from spend_ledger.streaming.errors import IncidentMonitor
from spend_ledger.streaming.runs import StalledRunsStream
from spend_ledger.streaming.sink import StreamTable
from spend_ledger.streaming.state import STATE_BUCKETS, compute_partial_sums
from tests.awkward_tables import generate_edge_case_rows
from tests.support import assert_matches_sql, at, by, charge, make_log_line, receipt

NOON = at("2026-02-01 12:00")
ALERT_LOG_FIELDS = {
    "resource_type": "service",
    "resource_name": "alerts",
    "severity": "INFO",
}

# Query name -> (streaming source tables, arrival order column, output table at which to inject a failure).
STREAM_CASES = {
    "error_rate_stream": (["job_logs"], None, "windows"),
    "error_incident_monitor": (["job_logs"], None, "incidents"),
    "stalled_runs_stream": (["job_logs"], None, "stalled"),
    "alert_delivery_stream": (["job_logs", "delivery_receipts"], None, "matches"),
    "cost_totals_stream": (["cost_export"], None, "summary"),
    "first_billing_stream": (["cost_export"], "export_time", "announced"),
    "surge_warning_stream": (["cost_export"], "export_time", "announced_waiting"),
    "link_sync_stream": (["listing_runs"], "run_at", "ledger"),
}


def split_into_three_batches(rows, order_col):
    """Split rows into three batches, sorted by ``order_col`` if given. Ties may span batches."""
    if order_col is None:
        return [rows[start::3] for start in range(3)]
    sorted_rows = sorted(rows, key=itemgetter(order_col))
    return [
        sorted_rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3]
        for index in range(3)
    ]


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_recovers_from_failure_between_publish_and_checkpoint(
    spark, landing, monkeypatch, name
):
    streamed_tables, order_col, failing_table = STREAM_CASES[name]
    rows_by_table = generate_edge_case_rows(seed=2)
    create_text = files.create_text
    for table in rows_by_table.keys() - streamed_tables:
        landing.add(table, rows_by_table[table])

    def publish_then_fail(session, path, text):
        published = create_text(session, path, text)
        if f"/{failing_table}/versions/" in path:
            raise OSError("stopped by the test")
        return published

    def ingest_and_run(batch_index):
        for table in streamed_tables:
            landing.add(
                table,
                split_into_three_batches(rows_by_table[table], order_col)[batch_index],
            )
        return getattr(queries, name)(spark, str(landing.folder), landing.settings)

    ingest_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(files, "create_text", publish_then_fail)
        ingest_and_run(1)
    assert_matches_sql(ingest_and_run(2), name, landing.folder)


def test_bytes_read_stay_bounded_across_forty_micro_batches_and_restart(
    spark, landing, monkeypatch
):
    query_names = [
        name
        for name in STREAM_CASES
        if name not in ("error_rate_stream", "cost_totals_stream", "link_sync_stream")
    ]
    session = spark.newSession()
    settings = replace(landing.settings, micro_batch_bytes=1)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_read = PublishedTable.read_partitions
    bytes_read = []

    def read_and_record_bytes(table, values):
        df = original_read(table, values)
        bytes_read.append(
            sum(
                Path(file.removeprefix("file:")).stat().st_size
                for file in df.inputFiles()
            )
        )
        return df

    def ingest_and_run(weeks):
        for week in weeks:
            now, run_id, previous_run_id = (
                NOON + timedelta(weeks=week),
                f"r{week}",
                f"r{week - 1}",
            )
            ended_at, month = now - timedelta(weeks=1, seconds=-9 * week), month_key(
                now, "UTC"
            )
            late_error = make_log_line(
                -week - 1, ended_at, run_id=previous_run_id, **ALERT_LOG_FIELDS
            ) | {"severity": "ERROR"}
            landing.add(
                "job_logs",
                [
                    make_log_line(
                        week, now, "run started", run_id=run_id, **ALERT_LOG_FIELDS
                    ),
                    late_error,
                ],
            )
            landing.add(
                "delivery_receipts", [receipt(week, ended_at, run_id=previous_run_id)]
            )
            landing.add(
                "cost_export",
                [
                    charge(1.2**week // 1, month, project_id, export_time=now)
                    for project_id in ("p1", run_id)
                ],
            )
        bytes_read.clear()
        jobs = (getattr(queries, name) for name in query_names)
        return map_concurrently(
            session, lambda job: job(session, landing.folder, settings), jobs
        ), sum(bytes_read)

    monkeypatch.setattr(PublishedTable, "read_partitions", read_and_record_bytes)
    landing.add("link_ledger")
    (_, first_run_bytes), (results, second_run_bytes) = ingest_and_run(
        range(20)
    ), ingest_and_run(range(20, 40))
    assert 0 < second_run_bytes < 1.2 * first_run_bytes
    assert (
        PublishedTable(spark, f"{landing.out}/incidents/incidents")
        .current()
        .notes["batch_id"]
        == 39
    )
    for name, result_df in zip(query_names, results, strict=True):
        assert_matches_sql(result_df, name, landing.folder)


@pytest.mark.parametrize(
    "query", [queries.first_billing_stream, queries.surge_warning_stream]
)
def test_export_split_across_files_is_treated_as_single_export(spark, landing, query):
    def ingest_and_count_alerts(*lines):
        landing.add("cost_export", lines)
        result_count = query(spark, str(landing.folder), landing.settings).count()
        [announced_path] = Path(landing.out).glob("*/announced")
        return result_count, PublishedTable(spark, str(announced_path)).read().count()

    landing.add("link_ledger")
    prior_charges = [charge(1, "202512"), charge(-1, "202511")]
    assert ingest_and_count_alerts(*prior_charges, charge(5, export_time=NOON)) == (
        1,
        0,
    )
    assert ingest_and_count_alerts(charge(-5, export_time=NOON)) == (0, 0)
    assert ingest_and_count_alerts(charge(5, export_time=NOON + timedelta(days=1))) == (
        1,
        0,
    )
    assert ingest_and_count_alerts(
        charge(0, project=None, export_time=NOON + timedelta(days=2))
    ) == (1, 1)


def test_late_run_end_with_zero_results_sets_nothing_to_send(spark, landing):
    def ingest_and_get_states(*lines):
        landing.add("job_logs", lines)
        return by(
            "log_id",
            queries.alert_delivery_stream(spark, str(landing.folder), landing.settings),
            "result_state",
        )

    landing.add("delivery_receipts")
    start_events = [
        make_log_line(
            day, NOON + timedelta(days=day), "run started", **ALERT_LOG_FIELDS
        )
        for day in range(2)
    ]
    assert ingest_and_get_states(*start_events) == {0: "no_receipt", 1: "no_receipt"}
    end_event = make_log_line(
        9, NOON + timedelta(days=30), "run finished", json_fields='{"result_count": 0}'
    )
    assert ingest_and_get_states(end_event) == {
        0: "nothing_to_send",
        1: "nothing_to_send",
    }


def test_partial_sums_preaggregate_hot_key(spark):
    lines_df = spark.range(90_000, numPartitions=3).selectExpr(
        "1 AS project", "nullif(id % 2, 0) AS month", "1L AS cost"
    )
    partial_sums = compute_partial_sums(lines_df, "cost").collect()
    assert sum(row.cost for row in partial_sums) == 90_000
    assert len(partial_sums) < 30


def test_bucketed_state_bounds_row_count_and_preserves_per_project_sums(landing):
    def ingest_and_get_detected_costs(lines):
        landing.add("cost_export", lines)
        job = FirstBillingStream(
            landing.tables.cost_line_stream(), landing.tables.ledger, landing.out
        )
        query = job.start()
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal <= STATE_BUCKETS
        return by("project_id", job.result(), "cost_at_detection")

    project_ids = [
        'p","',
        "p\\",
        "null",
        "é🛰\n",
        *(f"p{index}" for index in range(STATE_BUCKETS)),
    ]
    credits = {project_id: amount for amount, project_id in enumerate(project_ids, 1)}
    landing.add("link_ledger")
    assert (
        ingest_and_get_detected_costs(
            charge(-credit, project=project_id)
            for project_id, credit in credits.items()
        )
        == {}
    )
    assert (
        ingest_and_get_detected_costs(
            charge(2 * credit, project=project_id, export_time=NOON)
            for project_id, credit in credits.items()
        )
        == credits
    )


def test_stream_table_limits_file_count_without_aqe(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = StreamTable(session, landing.out, "id bigint", ["id"], period="id % 10")
    table.write(session.range(800, numPartitions=8), 0)
    assert table.read().count() == 800
    assert len(table.read().inputFiles()) < 20


def test_late_error_merges_two_incidents(landing):
    def run_monitor():
        incidents_df = IncidentMonitor(
            landing.tables.stream("job_logs"), landing.out
        ).drain()
        return by("opened_at", incidents_df, "error_count")

    landing.add(
        "job_logs", [make_log_line(1, NOON), make_log_line(2, NOON + timedelta(days=2))]
    )
    assert run_monitor() == {NOON: 1, NOON + timedelta(days=2): 1}
    landing.add(
        "job_logs", [make_log_line(3, NOON + timedelta(days=1)), make_log_line(1, NOON)]
    )
    assert run_monitor() == {NOON: 3}


def test_run_is_marked_stalled_after_timeout_and_cleared_by_late_end_event(landing):
    def ingest_and_get_stalled_runs(line):
        landing.add("job_logs", [line])
        return list(
            by(
                "run_id",
                StalledRunsStream(
                    landing.tables.stream("job_logs"), landing.out
                ).drain(),
            )
        )

    assert ingest_and_get_stalled_runs(make_log_line(1, NOON, "run started")) == []
    assert ingest_and_get_stalled_runs(
        make_log_line(
            2, NOON + timedelta(seconds=601), "probe", deployment_id=2, run_id=None
        )
    ) == ["r1"]
    assert (
        ingest_and_get_stalled_runs(
            make_log_line(3, NOON + timedelta(seconds=600), "run finished")
        )
        == []
    )


def test_stalled_runs_use_native_aggregation_and_earlier_start_changes_week_partition(
    landing,
):
    def ingest_and_get_start_times(*lines):
        landing.add("job_logs", lines)
        job = StalledRunsStream(landing.tables.stream("job_logs"), landing.out)
        query = job.start()
        query.awaitTermination()
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
        return by("run_id", job.result(), "started_at")

    earlier_start = NOON - timedelta(weeks=2)
    line_without_start = make_log_line(2, NOON + timedelta(days=1), run_id="r2")
    assert ingest_and_get_start_times(
        make_log_line(1, NOON, "run started"), line_without_start
    ) == {"r1": NOON}
    assert ingest_and_get_start_times(
        make_log_line(3, earlier_start, "run started")
    ) == {"r1": earlier_start}


def test_link_stream_warns_that_billing_is_skipped(spark, landing, job_log):
    landing.add_listing(NOON, ["p1"])
    landing.add_listing(NOON + timedelta(days=1), [], completed=False)
    ledger_df = queries.link_sync_stream(
        spark, str(landing.folder), replace(landing.settings, output_dir=None)
    )
    assert by("project_id", ledger_df, "status") == {"p1": "ACTIVE"}
    assert job_log.lines(severity="WARNING", operation="scan_export")


def test_incremental_sync_retains_costs_without_rereading_processed_files(
    spark, landing
):
    def sync_and_get_billed_flags(day, *lines):
        landing.add("cost_export", lines)
        landing.add_listing(NOON + timedelta(days=day), ["p1", ""])
        return by(
            "project_id",
            daily_sync_incremental(spark, str(landing.folder), landing.settings),
            "ever_billed",
        )

    assert sync_and_get_billed_flags(0, charge(-5), charge(-5, project="")) == {
        "p1": False,
        "": False,
    }
    [first_export] = (landing.folder / "cost_export.parquet").iterdir()
    # Deliberately corrupt the processed file so that rereading it would fail.
    first_export.write_bytes(b"not Parquet")
    assert sync_and_get_billed_flags(1, charge(5), charge(6, project="")) == {
        "p1": False,
        "": True,
    }


def test_stream_table_rewrites_only_affected_partitions_and_skips_replayed_batch(
    spark, landing
):
    table = StreamTable(
        spark, landing.out, "id bigint, value int", ["id"], period="id DIV 10"
    )

    def make_changes(*ids, value):
        ids_sql = ", ".join(map(str, ids))
        return spark.sql(
            f"SELECT abs(col) AS id, {value} AS value, col < 0 AS withdrawn FROM explode(array({ids_sql}))"
        )

    table.write(make_changes(1, 2, 3, 11, 21, value=0), 0)
    unaffected_files = [
        file for file in table.read().inputFiles() if "period=1/" in file
    ]
    table.write(make_changes(-1, 2, 4, -21, value=1), 1)
    table.write(make_changes(3, 11, value=99), 1)
    assert by("id", table.read(), "value") == {2: 1, 3: 0, 4: 1, 11: 0}
    assert set(unaffected_files) < set(table.read().inputFiles())
    with pytest.raises(ConfigurationError, match="checkpoint"):
        table.write(make_changes(3, value=99), 0)
