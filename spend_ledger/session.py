"""Spark session configuration tuned for these jobs. Results are the same with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on customer or project keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has Parquet statistics that enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state for per-project monthly totals is too large to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up checkpoints of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge the codegen cache: a batch runs dozens of stages, and a stream reruns the same stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let each task keep one writer open per output partition instead of first sorting all its rows in memory.
# Beyond about three years of monthly partitions, Spark falls back to sorting the task's remaining rows.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "38"}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under `spark-submit`, which supplies its own."""
    builder = SparkSession.builder.appName("spend-ledger").config(
        map=_DEFAULT_SPARK_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `options` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
