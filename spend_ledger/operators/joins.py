"""Skew-tolerant joins for data dominated by a single customer, project or upload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` that was aggregated to one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A plain equi-join would reuse the aggregate's partitioning and prevent that; a null-safe
    join reshuffles the aggregate. A small lookup is still broadcast once Spark knows its size.
    """
    aliases = {key: f"lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
