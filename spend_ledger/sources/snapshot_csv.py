"""CSV export of the current link snapshot, for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spend_ledger.sources.schemas import SNAPSHOT

CSV_COLUMNS = [
    "parent_account_id",
    "sub_account_id",
    "sub_account_name",
    "sub_account_open",
    "project_id",
    "billing_enabled",
]

# Escape quotes by doubling them, as spreadsheets expect. Preserve whitespace and line breaks within values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_snapshot_csv(snapshot_df: DataFrame, path: str) -> None:
    """Write links with a non-empty project ID to a new folder as CSV, with a header and all values quoted."""
    snapshot_df.filter("project_id != ''").select(CSV_COLUMNS).write.csv(
        path, quoteAll=True, **_CSV_OPTIONS
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by `export_snapshot_csv`, failing on any malformed record."""
    schema = StructType([SNAPSHOT[name] for name in CSV_COLUMNS])
    return spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
