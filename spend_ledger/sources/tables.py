"""Readers that load the input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spend_ledger.settings import MICRO_BATCH_BYTES
from spend_ledger.sources import files
from spend_ledger.sources.ledger_store import LedgerStore
from spend_ledger.sources.published import Version
from spend_ledger.sources.schemas import INPUT_TABLES, LEDGER
from spend_ledger.sources.workspace import create_empty_df


def flatten_cost_export(export_df: DataFrame) -> DataFrame:
    """Flatten the nested export (batch or streaming) into the *cost lines* that all cost operators take as input."""
    return export_df.selectExpr(
        "billing_account_id AS sub_account_id",
        "project.id AS project_id",
        "service.description AS service_name",
        "invoice.month AS invoice_month",
        "cost",
        "currency",
        "usage_start_time",
        "export_time",
    )


def with_month_from_partition(export_df: DataFrame) -> DataFrame:
    """An export that was read from `invoice_month=` folders, such that a filter on `invoice.month` prunes them."""
    return export_df.withColumn(
        "invoice", expr("struct(string(invoice_month) AS month)")
    ).drop("invoice_month")


@dataclass(frozen=True)
class Listings:
    """Raw listing data: the attempted runs, and the accounts and projects that each run returned."""

    runs: DataFrame
    accounts: DataFrame
    projects: DataFrame


@dataclass(frozen=True)
class Tables:
    """Reads the input tables under `folder`. Each is stored as `<name>.parquet`, a single file or a folder."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return True if the table exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents, ignoring columns that are not in its declared schema.

        If the cost export is partitioned by `invoice_month`, filters on the month prune partitions.
        """
        schema = INPUT_TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if "invoice_month" in df.columns:
            df = with_month_from_partition(df)
        return df if df.columns == schema.names else df.select(schema.names)

    def is_stored_by_month(self, name: str) -> bool:
        """Return True if the table is partitioned by `invoice_month`."""
        return (
            files.find_last_glob_match(self.spark, f"{self.path(name)}/invoice_month=*")
            is not None
        )

    def data_files(self, name: str) -> DataFrame:
        """List the `path`, `length` and `modificationTime` of the table's files without opening them."""
        return self.spark.read.load(self.path(name), format="binaryFile").select(
            "path", "length", "modificationTime"
        )

    def stream(self, name: str, batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Stream the table's files, oldest first. A micro-batch reads up to `batch_bytes`, but at least one file."""
        path = self.path(name)
        if files.is_file(self.spark, path):
            # The streaming file source requires a folder or a glob, so match a single file with a glob.
            path = self.path(f"{{{name}}}")
        return (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
        )

    def ledger_version(self) -> Version:
        """Return the latest published ledger version, or version 0 if no batch job has published to this folder."""
        return LedgerStore(self.spark, self.folder).table.current()

    def has_ledger(self) -> bool:
        """Return True if a ledger exists. A new installation has none."""
        return self.has("link_ledger") or self.ledger_version().number > 0

    def ledger(self) -> DataFrame:
        """Read the latest published ledger, falling back to the `link_ledger` input table."""
        version = self.ledger_version()
        return (
            LedgerStore(self.spark, self.folder).scan_ledger(version)
            if version.number
            else self.read("link_ledger")
        )

    def opening_ledger(self) -> DataFrame:
        """Read the ledger as it was before the first retained listing. It is empty for a new installation."""
        return (
            self.read("link_ledger")
            if self.has("link_ledger")
            else create_empty_df(self.spark, LEDGER)
        )

    def cost_lines(self) -> DataFrame:
        """Read the cost export as flattened cost lines."""
        return flatten_cost_export(self.read("cost_export"))

    def cost_line_stream(self, batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Stream the cost export as flattened cost lines."""
        return flatten_cost_export(self.stream("cost_export", batch_bytes))

    def listings(self) -> Listings:
        """Read the three listing tables."""
        return Listings(
            self.read("listing_runs"),
            self.read("account_listings"),
            self.read("project_listings"),
        )

    def logs(self) -> DataFrame:
        """Read the job logs for all deployments."""
        return self.read("job_logs")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
