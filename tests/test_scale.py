"""Skewed keys are distributed across tasks without changing results, and scans prune unneeded data."""

import re
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from spend_ledger.operators.components import connected_components
from spend_ledger.operators.costs import summarize_lines
from spend_ledger.operators.digests import render_digest
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.running import (
    OrderedGroups,
    WindowFrame,
    running_max,
    running_min,
    running_sum,
)
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.plans.alerts.queries import alert_project_surge
from spend_ledger.plans.audits.queries import cost_by_link_status
from spend_ledger.plans.customers.queries import closed_account_exposure
from spend_ledger.plans.monitoring.queries import run_log_trace
from spend_ledger.plans.streams.queries import cost_totals_stream
from spend_ledger.sources.plan_inspection import estimate_scan_bytes
from spend_ledger.sources.schemas import ACCOUNT_LISTINGS, COST_EXPORT
from spend_ledger.sources.tables import Listings, Tables
from tests.support import (
    LAST_RUN_AT,
    PARENT_ACCOUNT_ID,
    assert_same_rows,
    by,
    charge,
    make_dataframe,
    make_log_line,
    records,
)


def get_executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_ordered_groups_match_window_functions_and_distribute_skewed_key(large):
    df = large.range(6000).selectExpr(
        "id",
        "IF(id < 3000, 0, id div 5) AS run",
        "timestamp_micros(IF(id % 101 = 0, NULL, id * 7919 % 1000)) AS ts",
        "IF(id % 7 = 0, NULL, id % 13 - 6) AS amount",
    )
    range_window, row_window = (
        Window.partitionBy("run").orderBy(*order) for order in (["ts"], ["ts", "id"])
    )
    expected_df = df.withColumns(
        {
            "total": F.sum("amount").over(range_window),
            "lowest": F.min("id").over(range_window),
            "previous": F.max("ts").over(
                row_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "overall": F.sum("amount").over(Window.partitionBy("run")),
        }
    )
    running_df = OrderedGroups(df, ["run"], ["ts"]).with_running(
        df, total=running_sum("amount"), lowest=running_min("id")
    )
    actual_df = OrderedGroups(df, ["run"], ["ts", "id"]).with_running(
        running_df,
        previous=running_max("ts", WindowFrame.BEFORE),
        overall=running_sum("amount", WindowFrame.WHOLE_GROUP),
    )
    assert_same_rows(records(actual_df), records(expected_df))
    partition_counts_df = running_df.groupBy(spark_partition_id()).agg(
        count("lowest").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 1500


def test_lookup_join_uses_skew_join_for_hot_key(large, capsys):
    skewed_df = large.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS account"
    )
    lookup_df = large.range(30_000).groupBy(col("id").alias("account")).count()
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, lookup_df, ["account"]), capsys
    )


def test_snapshot_uses_skew_join_for_large_customer(large, capsys):
    account = {
        "run_at": LAST_RUN_AT,
        "is_open": True,
        "master_billing_account": f"billingAccounts/{PARENT_ACCOUNT_ID}",
    }
    accounts_df = make_dataframe(
        large,
        [account | {"account_name": f"billingAccounts/{n}"} for n in range(3000)],
        ACCOUNT_LISTINGS,
    )
    projects_df = large.range(30_000, numPartitions=8).selectExpr(
        "string(id) AS project_id",
        "'billingAccounts/' || IF(id % 3 = 0, 0, id div 10) AS account_name",
        "true AS billing_enabled",
    )
    listings = Listings(
        None, accounts_df, projects_df.withColumn("run_at", lit(LAST_RUN_AT))
    )
    assert "skew=true" in get_executed_plan(
        build_snapshot(listings, RunCalendar([LAST_RUN_AT]), PARENT_ACCOUNT_ID), capsys
    )


def test_digest_applies_group_limit_before_shuffle(spark, capsys):
    hits_df = spark.range(1000).selectExpr("id", "id % 2 AS customer")
    plan = get_executed_plan(
        render_digest(hits_df, ["customer"], ["id"], ["id DESC"], rows=50), capsys
    )
    assert re.search(r"row_number\(\), 50, Partial", plan)


def test_surge_scan_pushes_down_month_filter_and_prunes_columns(
    spark, sample_dir, capsys
):
    plan = get_executed_plan(alert_project_surge(spark, sample_dir), capsys)
    assert "In(invoice.month, [202512,202601])" in plan
    assert (
        "<billing_account_id:string,project:struct<id:string>,invoice:struct<month:string>,cost:double>"
        in plan
    )
    assert "SortAggregate" not in plan


def test_month_filter_prunes_export_partitions(spark, landing):
    export_df = make_dataframe(
        spark, [charge(1, "202512"), charge(2, "202601"), charge(3, None)], COST_EXPORT
    )
    export_dir = landing.folder / "cost_export.parquet"
    export_df.withColumn("invoice_month", col("invoice.month")).write.parquet(
        str(export_dir), partitionBy="invoice_month"
    )
    assert by("invoice_month", landing.tables.cost_lines(), "cost") == {
        "202512": 1,
        "202601": 2,
        None: 3,
    }
    month_df = landing.tables.read("cost_export").filter("invoice.month = '202601'")
    assert estimate_scan_bytes(month_df) == sum(
        path.stat().st_size for path in export_dir.glob("*=202601/*.parquet")
    )
    streamed_df = cost_totals_stream(spark, str(landing.folder))
    assert by("invoice_month", streamed_df, "month_cost") == {"202512": 1, "202601": 2}


def test_daily_snapshot_pushes_down_run_filter(spark, sample_dir, capsys):
    listings = Tables(spark, sample_dir).listings()
    plan = get_executed_plan(
        build_snapshot(
            listings, RunCalendar.last_completed(listings.runs), PARENT_ACCOUNT_ID
        ),
        capsys,
    )
    assert all(
        "EqualTo(run_at" in filters
        for filters in re.findall(r"PushedFilters: .*", plan)
    )


def test_run_calendar_scales_to_years_of_daily_runs(spark):
    calendar = RunCalendar(LAST_RUN_AT + timedelta(days=day) for day in range(3000))
    run_at = timestamp_seconds(col("id") * 86_400 + LAST_RUN_AT.timestamp())
    listing_df = calendar.numbered(
        spark.range(-1, 3600, 500).withColumn("run_at", run_at)
    )
    numbered_df = listing_df.select(
        "id", "run_no", calendar.number_as_of("run_at"), calendar.first_to_see("run_at")
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (day, *[day + 1] * 3) for day in range(499, 3000, 500)
    ]


def test_as_of_join_matches_calendar_lookup(spark):
    calendar = RunCalendar(
        LAST_RUN_AT + timedelta(hours=hours) for hours in (0, 1, 7, 31, 200)
    )
    offsets_df = spark.range(-50, 260).selectExpr(
        "nullif(id, -50) AS hour", "explode(array(-1, 0)) AS micros"
    )
    event_time = timestamp_micros(
        unix_micros(lit(LAST_RUN_AT)) + col("hour") * 3_600_000_000 + col("micros")
    )
    joined_df = calendar.with_run_as_of(offsets_df, event_time)
    assert (
        joined_df.filter(col("run_no") == calendar.number_as_of(event_time)).count()
        == joined_df.count()
        == offsets_df.count()
    )


@pytest.mark.parametrize(
    "query",
    [
        cost_by_link_status,
        closed_account_exposure,
        lambda spark, data_dir: summarize_lines(Tables(spark, data_dir).cost_lines()),
    ],
    ids=[
        "cost_by_link_status",
        "closed_account_exposure",
        "the totals stream's aggregate",
    ],
)
def test_cost_queries_avoid_sort_aggregates_and_higher_order_functions(
    spark, sample_dir, capsys, query
):
    assert not re.search(
        "SortAggregate|lambdafunction",
        get_executed_plan(query(spark, sample_dir), capsys),
    )


def test_log_trace_numbers_skewed_run_across_tasks(large, landing):
    log_lines = (
        make_log_line(n, LAST_RUN_AT + timedelta(seconds=n), run_id=f"r{n % 2 * n}")
        for n in range(8_000)
    )
    landing.add("job_logs", log_lines)
    trace_df = run_log_trace(large, str(landing.folder)).withColumn(
        "task", spark_partition_id()
    )
    skewed_rows = records(trace_df.filter("run_id = 'r0'"))
    assert {row["log_id"]: row["line_no"] for row in skewed_rows} == {
        n: n // 2 + 1 for n in range(0, 8_000, 2)
    }
    assert max(Counter(row["task"] for row in skewed_rows).values()) < 1_500


def test_connected_components_labels_chain_star_and_isolated_pairs(spark):
    chain = Random(3).sample(range(200), 200)
    expected_components = [
        chain,
        [1000, *range(1001, 1300)],
        [2000, 2001],
        [2002, 2003],
    ]
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in expected_components[1])]
    edges += [(2000, 2001), (2001, 2000), (2003, 2002), (5000, 5000)]
    edges_df = make_dataframe(
        spark,
        [{"node": src, "neighbour": dst} for src, dst in edges],
        "node int, neighbour int",
    )
    labels = by("node", connected_components(edges_df), "component")
    nodes_by_label = {
        label: {node for node in labels if labels[node] == label}
        for label in set(labels.values())
    }
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, expected_components)
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_connected_components_converges_on_very_long_chain(spark):
    chain_df = spark.range(100_000).selectExpr("id AS node", "id + 1 AS neighbour")
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert [row["count"] for row in sizes_df.collect()] == [100_001]
