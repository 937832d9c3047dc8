"""Assign rows to duplicate groups using the edges between their equivalence classes."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, min_by, struct, xxhash64

from spend_ledger.llm.frames import materialize
from spend_ledger.operators.components import connected_components
from spend_ledger.operators.joins import lookup_join

_BATCHES_PER_CHUNK = 50


def with_duplicate_groups(
    rows: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Label each row with the connected component of its `node` in `edges` (`node`, `neighbour`).

    Adds `component` (a representative node), `component_id` (the smallest row id in the component) and `kept`
    (whether the row has that id). A row with a null node is a singleton with a null `component`.
    """
    labelled = lookup_join(rows, find_components_by_contraction(edges), ["node"])
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    min_ids = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min(id_column).alias("component_id"))
    )
    return (
        lookup_join(members, min_ids, ["component"])
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def find_components_by_contraction(edges: DataFrame) -> DataFrame:
    """Run `connected_components` in fewer iterations by contracting each task's local components in every pass."""
    return connected_components(edges, _find_min_rank_components)


def _find_min_rank_components(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(col(name).alias("node"), xxhash64(name, lit(seed)).alias("rank"))
        for name in edges.columns
    ]
    node_type = edges.schema["node"].dataType.simpleString()
    local_roots = edges.select(array(*endpoints).alias("ends")).mapInArrow(
        _contract_edges, f"node {node_type}, target {node_type}, rank long"
    )
    return local_roots.groupBy("node").agg(min_by("target", "rank").alias("component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded chunk of edges, map every node to the lowest-ranked node in its component."""
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        nodes, ranks = pa.concat_arrays(
            [batch["ends"].flatten() for batch in chunk]
        ).flatten()
        _, first_idx, codes = np.unique(
            nodes.dictionary_encode().indices, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks.to_numpy()[first_idx])
        edges = np.argsort(rank_order)[codes].reshape(-1, 2)
        roots = np.arange(len(rank_order))
        while len(edges):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
            edges = roots[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        node_idx = first_idx[rank_order]
        root_idx = first_idx[rank_order[roots]]
        yield pa.record_batch(
            {
                "node": nodes.take(node_idx),
                "target": nodes.take(root_idx),
                "rank": ranks.take(root_idx),
            }
        )
