"""Test that writes partitioned by invoice month do not buffer all of a task's rows."""

import time
from pathlib import Path

from pyspark.sql.functions import udf

from spend_ledger.jobs.loads import ingest_cost_lines
from spend_ledger.plans.audits.queries import scan_budget_audit
from spend_ledger.session import session_defaults
from spend_ledger.sources.tables import Tables
from tests.support import by

LINE_COUNT = 200_000


def write_two_interleaved_months(spark, landing):
    df = spark.range(LINE_COUNT, numPartitions=1).selectExpr(
        "double(id) AS cost",
        "named_struct('month', IF(id % 2 = 0, '202512', '202601')) AS invoice",
    )
    df.write.parquet(landing.tables.path("cost_export"))


def block_last_row_until_write_starts(df, output_dir):
    """Return `df` with a filter that blocks on the last row until a Parquet file appears under `output_dir`."""

    def wait_if_last_row(cost):
        deadline = time.monotonic() + 20
        while cost == LINE_COUNT - 1 and not any(Path(output_dir).rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise AssertionError("all lines were held before any was written")
            time.sleep(0.1)
        return True

    return df.filter(udf(wait_if_last_row, "boolean", useArrow=False)("cost"))


def test_session_defaults_preserve_existing_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("ledger.own", "kept")
    with session_defaults(
        session, {"ledger.own": "default", "ledger.other": "default"}
    ):
        assert (session.conf.get("ledger.own"), session.conf.get("ledger.other")) == (
            "kept",
            "default",
        )
    assert (session.conf.get("ledger.own"), session.conf.get("ledger.other", None)) == (
        "kept",
        None,
    )


def test_ingest_writes_without_buffering_all_rows(spark, landing):
    write_two_interleaved_months(spark, landing)
    ingested_df = ingest_cost_lines(
        block_last_row_until_write_starts(landing.tables.cost_lines(), landing.out),
        landing.out,
    ).read()
    counts_by_month = by(
        "invoice_month", ingested_df.groupBy("invoice_month").count(), "count"
    )
    assert counts_by_month == {"202512": LINE_COUNT // 2, "202601": LINE_COUNT // 2}


def test_scan_budget_audit_copies_without_buffering_all_rows(
    spark, landing, monkeypatch
):
    write_two_interleaved_months(spark, landing)
    original_read = Tables.read
    monkeypatch.setattr(
        Tables,
        "read",
        lambda tables, name: block_last_row_until_write_starts(
            original_read(tables, name), landing.out
        ),
    )
    counts_by_scope = by(
        "scan_scope",
        scan_budget_audit(spark, str(landing.folder), landing.settings),
        "line_count",
    )
    assert counts_by_scope == {
        "last_month": LINE_COUNT // 2,
        "two_months": LINE_COUNT,
        "all_history": LINE_COUNT,
    }
