"""Versioned storage for the ledger and its staging tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag
from pyspark.sql.types import StructField, StructType

from spend_ledger.errors import ConfigurationError
from spend_ledger.functions.links import LINK_KEY
from spend_ledger.sources.published import PublishedTable, Version
from spend_ledger.sources.schemas import LEDGER, MONTHLY_COST, SNAPSHOT
from spend_ledger.sources.validation import (
    ValidationChecks,
    build_duplicate_key_checks,
    build_null_checks,
)
from spend_ledger.sources.workspace import create_empty_df


def extend_schema(schema: StructType, *new_fields: StructField) -> StructType:
    """Return `schema` with `new_fields` appended. They must be nullable, as existing rows have no value for them."""
    for field in new_fields:
        if not field.nullable:
            raise ConfigurationError(
                f"cannot add the required column {field.name} to stored rows"
            )
    return StructType(
        [*schema, *(field for field in new_fields if field.name not in schema.names)]
    )


class LedgerStore:
    """Reads and writes one installation's ledger under `folder`.

    Until the first version is published, reads fall back to `opening_df`, which is never modified.
    A new installation has neither, so its ledger reads as empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, opening_df: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.table = PublishedTable(spark, f"{folder}/ledger")
        self._opening = opening_df

    def is_new(self, version: Version) -> bool:
        """Return True if no ledger existed at `version`."""
        return version.number == 0 and self._opening is None

    def scan_ledger(
        self, version: Version | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the ledger at `version` (default: latest). Columns that exist only in `schema` are null."""
        version = version or self.table.current()
        if version.number:
            return replace(self.table, schema=schema).read(version)
        empty_df = create_empty_df(self.spark, schema or LEDGER)
        return (
            empty_df
            if self._opening is None
            else empty_df.unionByName(self._opening, allowMissingColumns=True)
        )

    def publish(
        self, ledger_df: DataFrame, base: Version, notes: dict | None = None
    ) -> DataFrame:
        """Publish `ledger_df`, derived from version `base`, as the next version and read it back."""
        return self.table.replace(ledger_df, notes=notes, base=base)

    def publish_changes(
        self, merged_df: DataFrame, base: Version, notes: dict | None = None
    ) -> DataFrame:
        """Like `publish`, but keep `change_type` in the result while excluding it from the published schema."""
        replace(self.table, schema=merged_df.drop("change_type").schema).replace(
            merged_df, notes, base
        )
        return self.scan_ledger(self.table.version(base.number + 1), merged_df.schema)

    def stage_snapshot(self, snapshot_df: DataFrame) -> DataFrame:
        """Overwrite the staged snapshot. Fails on nulls in required columns or duplicate link keys."""
        checks = build_null_checks(SNAPSHOT) | build_duplicate_key_checks(LINK_KEY)
        return self._stage("snapshot", snapshot_df.select(SNAPSHOT.names), checks)

    def stage_spells(self, intervals_df: DataFrame) -> DataFrame:
        """Like `stage_snapshot`, for multiple snapshots encoded as run intervals that must not overlap per link."""
        previous_end = lag("last_run").over(
            Window.partitionBy(*LINK_KEY).orderBy("first_run")
        )
        checks = build_null_checks(SNAPSHOT) | {
            "conflicting_key": col("first_run") <= previous_end
        }
        return self._stage("spells", intervals_df, checks)

    def stage_monthly_cost(self, costs_df: DataFrame) -> DataFrame:
        """Overwrite the staged monthly costs. Fails on nulls in required columns."""
        return self._stage(
            "costs",
            costs_df.select(MONTHLY_COST.names),
            build_null_checks(MONTHLY_COST),
        )

    def _stage(self, name: str, df: DataFrame, checks: ValidationChecks) -> DataFrame:
        return PublishedTable(
            self.spark, f"{self.folder}/staged_{name}", refuse=checks
        ).replace(df)
