"""Idempotent table sinks for streaming results.

Per-key state lives in Spark's state store. Only `WatermarkedTable` keeps working state: its watermark and pending rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from spend_ledger.errors import ConfigurationError
from spend_ledger.functions.dates import SECONDS_PER_DAY, timestamp_literal
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.workspace import materialize

INVOICE_MONTH_PARTITION = "coalesce(try_cast(invoice_month AS int), 0)"


def week_partition_expr(time_col: str) -> str:
    """Return the SQL expression that partitions a table by the week of `time_col`."""
    return f"unix_seconds({time_col}) DIV {7 * SECONDS_PER_DAY}"


class StreamTable:
    """A table with one row per `key`, partitioned by the integer expression `period`.

    A micro-batch reads and overwrites only the affected partitions, so its cost does not grow with the
    table. The batch ID is committed together with the rows, so a replayed micro-batch is not written again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        key: Sequence[str],
        period: str,
    ) -> None:
        schema = StructType.fromDDL(f"{columns}, period bigint")
        self._table = PublishedTable(spark, root, schema, partition_by="period")
        self._columns = schema.names[:-1]
        self._key = list(key)
        self._period = period

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().select(self._columns)

    def read_last_touched(self) -> DataFrame:
        """Return the current rows in the partitions affected by the latest micro-batch."""
        return self._table.read_partitions(
            self._table.current().notes.get("periods", ())
        ).select(self._columns)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. A change with the optional `withdrawn` column set to true deletes its key instead."""
        # Materializing also lets Spark commit the stream's state, which only happens when the micro-batch is computed.
        changes_df = materialize(
            changes_df.selectExpr("*", f"bigint({self._period}) AS period")
        )
        if _is_batch_committed(self._table, batch_id):
            return
        periods = [
            row.period for row in changes_df.select("period").distinct().collect()
        ]
        unchanged_df = lookup_join(
            self._table.read_partitions(periods),
            changes_df.select(self._key),
            self._key,
            "left_anti",
        )
        upserts_df = (
            changes_df.filter("NOT withdrawn")
            if "withdrawn" in changes_df.columns
            else changes_df
        )
        # Repartition explicitly: stateful streams ignore rebalance hints, so every task would write a file per period.
        merged_df = (
            upserts_df.to(self._table.schema)
            .unionByName(unchanged_df)
            .repartitionByRange("period", *self._key)
        )
        self._table.publish_partitions(
            merged_df, periods, notes={"batch_id": batch_id, "periods": periods}
        )


class WatermarkedTable:
    """Buffers rows in a small staging table until the watermark passes their `time_col`, then writes them to `due`, a `StreamTable`.

    The watermark is the maximum value seen so far in the changes' `clock` column; see `state.compute_max_event_times`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        key: Sequence[str],
        time_col: str,
    ) -> None:
        self.due = StreamTable(spark, root, columns, key, week_partition_expr(time_col))
        self.waiting = PublishedTable(
            spark, f"{root}_waiting", StructType.fromDDL(columns)
        )
        self._key, self._time = list(key), time_col

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply changes as in `StreamTable.write`, and publish the pending rows that the watermark has passed."""
        changes_df = materialize(changes_df)
        if _is_batch_committed(self.waiting, batch_id):
            return
        previous_watermark = lit(self.waiting.current().notes.get("clock")).cast(
            "bigint"
        )
        watermark = changes_df.select(
            greatest(F.max("clock"), previous_watermark)
        ).first()[0]
        changes_df = changes_df.filter("clock IS NULL").drop("clock")
        unchanged_df = lookup_join(
            self.waiting.read(), changes_df.select(self._key), self._key, "left_anti"
        )
        merged_df = changes_df.unionByName(
            unchanged_df.withColumn("withdrawn", lit(False))
        )
        is_due = col(self._time) < timestamp_literal(watermark)
        self.due.write(merged_df.filter(is_due), batch_id)
        # Write the staging table last, so a micro-batch replayed after a restart sees the same pending rows.
        pending_df = merged_df.filter(~is_due & ~col("withdrawn")).to(
            self.waiting.schema
        )
        self.waiting.replace(
            pending_df, notes={"batch_id": batch_id, "clock": watermark}
        )


def _is_batch_committed(table: PublishedTable, batch_id: int) -> bool:
    last_batch_id = table.current().notes.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise ConfigurationError(
            f"{table.root} is ahead of its stream, which has lost its checkpoint"
        )
    return last_batch_id == batch_id
