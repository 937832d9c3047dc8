"""Scratch storage that survives executor loss, and helpers for building small literal DataFrames."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from spend_ledger.errors import ConfigurationError
from spend_ledger.settings import Settings
from spend_ledger.sources.files import delete_at_exit


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spend-ledger-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/spend-ledger-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, settings: Settings) -> str:
    """Return the run's configured output folder, falling back to a new scratch folder."""
    return settings.output_dir or new_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared scratch storage so that plans can reuse it without recomputing it."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet for iterative use. The new folder is deleted when the application exits.

    A checkpoint (see `materialize`) inherits its plan's size estimate. Over repeated joins the estimate
    grows until just multiplying it stalls the planner, whereas files report their actual size.
    """
    spark = df.sparkSession
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from a literal. Unlike with `createDataFrame`, reading it starts no Python worker."""
    array_schema = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    rows_json = json.dumps(list(rows), default=_to_utc_iso)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), array_schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_literal_df(spark, [], schema).limit(0)


def _to_utc_iso(moment: datetime) -> str:
    return moment.astimezone(UTC).isoformat()
