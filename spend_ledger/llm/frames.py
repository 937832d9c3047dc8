"""DataFrame helpers shared by the corpus operators: materialization, row wrapping and salted joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
)

from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.workspace import materialize_as_parquet

NUM_SALTS = 32
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared scratch storage, so the result survives executor loss.

    Upstream shuffle files can be as large as the corpus and are no longer needed, so Spark is
    configured to delete them immediately instead of waiting for garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_as_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def document_key() -> Column:
    """Return a 128-bit hash of `doc_id` and `text` that identifies documents even when ids are null or duplicated."""
    parts = [coalesce(col(name).cast("string"), lit("")) for name in ("doc_id", "text")]
    return unhex(md5(concat_ws(":", *parts)))


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unwrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the `row` struct. Each of `columns` replaces the field of the same name or is appended."""
    fields = rows.schema["row"].dataType.names
    row_columns = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in fields
    }
    return rows.select(
        *(value.alias(name) for name, value in (row_columns | columns).items())
    )


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_source: Column
) -> DataFrame:
    """Left join to a lookup with one row per key, salting each key into `NUM_SALTS` buckets by `salt_source`.

    Adaptive query execution splits any partitions that are still skewed, or broadcasts the lookup if it is small.
    """
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    salted = rows.withColumn("salt", pmod(F.hash(salt_source), lit(NUM_SALTS)))
    return lookup_join(salted, replicated, [*keys, "salt"]).drop("salt")
