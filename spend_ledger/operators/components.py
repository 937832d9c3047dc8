"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-ranked node among itself and its neighbours, then drops
self-loops. The first iteration ranks by node ID, which resolves stars and cliques immediately. Later
iterations rank by hash, so the graph shrinks by a constant factor in expectation and even a long chain
converges in O(log n) iterations. Neighbours are never collected into lists or expanded into pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.workspace import materialize, materialize_as_parquet

# Takes the edges and the iteration number, and maps each `node` to the connected `component` it merges into.
MergeStep = Callable[[DataFrame, int], DataFrame]


def group_by_shared_key(df: DataFrame, member_col: str, key_col: str) -> DataFrame:
    """Return one row per member with its `component`, grouping members that share a key directly or transitively."""
    hubs = (
        df.groupBy(key_col)
        .agg(F.min(member_col).alias("hub"), count("*").alias("members"))
        .filter("members > 1")
    )
    edges = lookup_join(df, hubs, [key_col], "inner").selectExpr(
        f"{member_col} AS node", "hub AS neighbour"
    )
    labels = connected_components(edges).withColumnRenamed("node", member_col)
    members = df.select(member_col).distinct().join(labels, member_col, "left")
    return materialize(
        members.withColumn("component", coalesce("component", member_col))
    )


def connected_components(
    edges: DataFrame, merge_step: MergeStep | None = None
) -> DataFrame:
    """Label each non-isolated `node` in the edge list (`node`, `neighbour`) with its connected `component`.

    A component's ID is the ID of one of its nodes. `merge_step` overrides how each iteration picks merge targets.
    """
    merge_history = []
    remaining_edges = materialize_as_parquet(_normalize_edges(edges))
    while not merge_history or not remaining_edges.isEmpty():
        merges = materialize_as_parquet(
            (merge_step or _find_min_neighbours)(remaining_edges, len(merge_history))
        )
        merge_history.append(merges)
        remaining_edges = materialize_as_parquet(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "node", merges), "neighbour", merges
                )
            )
        )

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = _relabel_nodes(merges, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    if seed:
        min_endpoint = least(
            *(
                struct(xxhash64(column, lit(seed)), col(column).alias("id"))
                for column in edges.columns
            )
        )
        min_target = F.min("target")["id"]
    else:
        min_endpoint = least(*edges.columns)
        min_target = F.min("target")
    endpoints = edges.select(
        explode(array("node", "neighbour")).alias("node"), min_endpoint.alias("target")
    )
    return endpoints.groupBy("node").agg(min_target.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, leaving unmatched nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )
