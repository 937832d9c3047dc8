"""Test row builders with defaults, and result comparison helpers. All IDs and names are synthetic."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spend_ledger.plans.plain_sql import load_plain_sql
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.schemas import COST_EXPORT, INPUT_TABLES
from spend_ledger.sources.tables import Tables, flatten_cost_export

PARENT_ACCOUNT_ID = DEFAULTS.parent_account_id


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


LAST_RUN_AT = at("2025-12-28 17:00")


def listed(project_id: str = "p1", **overrides: object) -> dict:
    """Build a snapshot row."""
    return {
        "parent_account_id": PARENT_ACCOUNT_ID,
        "sub_account_id": "A1",
        "sub_account_name": "Acme",
        "project_id": project_id,
        "billing_enabled": True,
        "sub_account_open": True,
    } | overrides


def make_ledger_row(project_id: str = "p1", **overrides: object) -> dict:
    """Build a ledger row that defaults to active, unbilled, and last updated at `LAST_RUN_AT`."""
    default_state = {
        "status": "ACTIVE",
        "linked_at": LAST_RUN_AT,
        "unlinked_at": None,
        "relinked_at": None,
        "link_count": 1,
        "last_fetched_at": LAST_RUN_AT,
        "updated_at": LAST_RUN_AT,
        "prev_month_cost": None,
        "cost_currency": None,
        "ever_billed": False,
        "first_billed_month": None,
        "billing_newly_started": False,
    }
    return listed(project_id) | default_state | overrides


def charge(
    cost: float | None,
    month: str | None = "202601",
    project: str | None = "p1",
    account: str = "A1",
    service: str | None = "Compute",
    **overrides: object,
) -> dict:
    """Build a nested cost export row."""
    return {
        "billing_account_id": account,
        "project": {"id": project},
        "service": {"description": service},
        "invoice": {"month": month},
        "cost": cost,
        "currency": "USD",
        "export_time": LAST_RUN_AT,
    } | overrides


def make_log_line(
    log_id: int, ts: datetime, message: str | None = "run aborted", **overrides: object
) -> dict:
    """Build a log row that defaults to an error from one deployment's daily job."""
    return {
        "log_id": log_id,
        "deployment_id": 1,
        "ts": ts,
        "received_at": ts,
        "resource_type": "job",
        "resource_name": "daily",
        "severity": "ERROR",
        "message": message,
        "run_id": "r1",
    } | overrides


def receipt(
    receipt_id: int, posted_at: datetime = LAST_RUN_AT, **overrides: object
) -> dict:
    """Build a receipt row that defaults to a successful delivery."""
    return {
        "receipt_id": receipt_id,
        "deployment_id": 1,
        "run_id": "r1",
        "posted_at": posted_at,
        "channel": "#room",
        "status_code": 200,
        "body": '{"ok": true}',
    } | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with every column nullable, so that tests can supply invalid rows."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def cost_lines(spark: SparkSession, charges: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of flattened cost lines from `charge` rows."""
    return flatten_cost_export(make_dataframe(spark, charges, COST_EXPORT))


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def by(key_column: str, df: DataFrame, value_column: str | None = None) -> dict:
    """Map each key to its row, or to its `value_column` value if given. Keys must be unique."""
    rows = records(df)
    assert len({row[key_column] for row in rows}) == len(rows), f"{key_column} repeats"
    return {row[key_column]: row[value_column] if value_column else row for row in rows}


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    """Run SQL in DuckDB against the input tables in `data_dir` and return the rows as dicts."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match in any order, with a small float tolerance for rounding errors in ratios."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(left) == list(right)
        assert all(
            _values_match(left[column], right[column]) for column in left
        ), f"{left} != {right}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the result matches the output of the query's reference SQL on the same tables."""
    assert_same_rows(records(result_df), run_sql(load_plain_sql(query_name), data_dir))


class LandingZone:
    """A directory of input tables that tests append to, one file at a time."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.folder = root / "in"
        self.out = str(root / "out")
        self.tables = Tables(spark, str(self.folder))
        self.settings = Settings(PARENT_ACCOUNT_ID, output_dir=self.out)
        self._arrivals = count(1)

    def add(self, table: str, rows: Iterable[dict] = ()) -> None:
        """Append rows to a table as a new Parquet file."""
        file_number = next(self._arrivals)
        path = self.folder / f"{table}.parquet" / f"{file_number:04d}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(rows, INPUT_TABLES[table]), path)
        # The streaming file source reads files in order of modification time.
        os.utime(path, (LAST_RUN_AT.timestamp() + file_number,) * 2)

    def add_listing(
        self, run_at: datetime, projects: Iterable[str | dict], completed: bool = True
    ) -> None:
        """Write one listing run for account A1. Each project is an ID or a partial listing row."""
        account = {"account_name": "billingAccounts/A1", "run_at": run_at}
        details = {
            "display_name": "Acme",
            "is_open": True,
            "master_billing_account": f"billingAccounts/{PARENT_ACCOUNT_ID}",
        }
        rows = (
            {"project_id": project} if isinstance(project, str) else project
            for project in projects
        )
        self.add("account_listings", [account | details])
        self.add(
            "project_listings",
            (account | {"billing_enabled": True} | row for row in rows),
        )
        self.add("listing_runs", [{"run_at": run_at, "completed": completed}])


class JobLog:
    """Structured log records captured from jobs."""

    def __init__(self, caplog: pytest.LogCaptureFixture) -> None:
        self._captured = caplog

    def lines(self, **filters: object) -> list[dict]:
        """Return the flattened log records that match all `filters`."""
        lines = (
            {
                "severity": record.levelname,
                "message": record.event,
                "run_id": record.run_id,
                **record.fields,
            }
            for record in self._captured.records
            if record.name == "spend_ledger"
        )
        return [line for line in lines if filters.items() <= line.items()]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-14)
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    values = [
        value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    non_float_values = [value for value in values if not isinstance(value, float)]
    return repr(non_float_values), [
        value for value in values if isinstance(value, float)
    ]
