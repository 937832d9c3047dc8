"""Near-duplicate vector detection: build per-shard graphs, merge them, search, verify matches and audit recall."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from spend_ledger.llm.batches import sizes_to_offsets
from spend_ledger.llm.duplicates import (
    find_components_by_contraction,
    with_duplicate_groups,
)
from spend_ledger.llm.frames import materialize
from spend_ledger.llm.vectors.geometry import (
    cosine_at_twice_the_distance,
    pair_cosines,
    unit_vectors,
)
from spend_ledger.llm.vectors.graph import FlatGraph
from spend_ledger.llm.vectors.shards import overlapping_shards
from spend_ledger.sources.shipping import ship_library

_log = logging.getLogger(__name__)

# The graph uses single precision, so candidates just below the threshold are also passed on for verification.
_ROUNDING_TOLERANCE = 1e-4
_AUDIT_BLOCK_ROWS = 2_048
_AUDIT_DRAWS = 1 << 40


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the graph index and auditing its recall.

    Each point has `degree` edges per shard, shards hold up to roughly `shard_rows` points, and `beam` is the
    search beam width. See `overlapping_shards` for `overlap`. The audit samples `audit_rows` vectors by hash,
    or the fraction `audit_share` if that is larger, and counts their links by brute force against all rows.
    While recall, either overall or averaged per linked vector, is below `min_recall`, the index is rebuilt
    with double the degree, beam and overlap, up to `attempts` builds in total.
    """

    degree: int = 16
    beam: int = 16
    shard_rows: int = 1_024
    overlap: float = 1.0
    audit_rows: int = 2_000
    min_recall: float = 0.95
    attempts: int = 4
    audit_share: float = 0.01


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`; `n_links`, the number of other rows directly linked to it;
    `component_id`, the minimum id in its connected component; `kept`, whether the row has that id; and the
    run's `audited_recall`, the lower of per-link and per-linked-vector recall, or null if no audited vector
    has a link. The search is approximate and may miss links, but each link is verified in double precision.

    A row is never linked if its label is null, or if its vector is null, empty or zero or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Repeated rows count as duplicates,
    and a null id is the minimum only if its component has no other id. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    ship_library(embeddings.sparkSession)
    rows = _with_node_ids(embeddings)
    rows_by_node = rows.dropna(subset="node").groupBy("node", "space")
    points = materialize(
        rows_by_node.agg(count("*").alias("copies"), first("vector").alias("vector"))
    )
    ground_truth = _brute_force_sample(points, threshold, index)

    for _ in range(index.attempts):
        search_results = materialize(_search_neighbours(points, threshold, index))
        if (
            recall := _estimate_recall(search_results, ground_truth)
        ) is None or recall >= index.min_recall:
            break
        _log.warning("recall is only %.3f with %s", recall, index)
        index = replace(
            index,
            degree=2 * index.degree,
            beam=2 * index.beam,
            overlap=2 * index.overlap,
        )

    duplicate_counts = points.selectExpr("node", "copies - 1 AS linked_rows")
    link_counts = (
        search_results.select(duplicate_counts.columns)
        .union(duplicate_counts)
        .groupBy("node")
        .agg(F.sum("linked_rows").alias("n_links"))
    )
    rows_with_counts = rows.select("vec_id", "node").join(
        materialize(link_counts.filter("n_links > 0")), "node", "left"
    )
    clustered = with_duplicate_groups(
        rows_with_counts.fillna(0, "n_links"),
        search_results.selectExpr("node", "component AS neighbour"),
        "vec_id",
    )
    audited_recall = lit(recall).cast("double").alias("audited_recall")
    return clustered.select("vec_id", "n_links", "component_id", "kept", audited_recall)


def _with_node_ids(embeddings: DataFrame) -> DataFrame:
    """Add `node`, a hash of label and vector, and `space`, a blocking key hashed from label and dimension."""
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return embeddings.selectExpr(
        "vec_id", "label", "cast(embedding AS array<double>) AS vector"
    ).selectExpr(
        "vec_id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        f"if(label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0), "
        "unhex(md5(to_json(struct(label, vector)))), NULL) AS node",
    )


def _search_neighbours(
    points: DataFrame, threshold: float, index: IndexSettings
) -> DataFrame:
    """Return one row per linked `node` and shard, with its `component` and the link counts attributed to that shard."""
    shards = overlapping_shards(
        points, threshold, index.overlap, index.shard_rows
    ).groupBy("shard")
    schema = "node binary, copies long, vector array<double>, shard long, edges array<struct<cosine float, node binary>>"
    graphs = materialize(
        shards.applyInArrow(lambda shard: _build_shard_graph(shard, index), schema)
    )

    # Merge each node's nearest neighbours across all shards into its adjacency list in each shard.
    ranked_neighbours = array_distinct(
        sort_array(flatten(collect_list("edges")), asc=False)["node"]
    )
    top_neighbours = graphs.groupBy("node").agg(
        F.slice(ranked_neighbours, 1, index.degree).alias("united")
    )
    merged = (
        graphs.join(top_neighbours, "node")
        .withColumn("edges", array_union("edges.node", "united"))
        .drop("united")
    )
    schema = "node binary, neighbour binary"
    root_edges = merged.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, threshold, index.beam), schema
    )

    # A link's endpoints share a component whichever shard found it, so it can be counted in their first common shard.
    linked_nodes = graphs.drop("edges").join(
        find_components_by_contraction(root_edges), "node"
    )
    members = linked_nodes.withColumn(
        "shards", collect_list("shard").over(Window.partitionBy("node"))
    )
    schema = "node binary, component binary, neighbours long, linked_rows long"
    return members.groupBy("shard").applyInArrow(
        lambda shard: _count_links(shard, threshold), schema
    )


def _build_shard_graph(shard: pa.Table, index: IndexSettings) -> pa.Table:
    shard = shard.sort_by("node").select(["node", "copies", "vector", "shard"])
    graph = FlatGraph.build(unit_vectors(shard["vector"]), index.degree, index.beam)
    edge_mask = graph.edges != graph.rows[:, None]
    targets = graph.edges[edge_mask]
    field_arrays = [
        pair_cosines(graph.points, np.nonzero(edge_mask)[0], targets),
        shard["node"].combine_chunks().take(targets),
    ]
    edges = pa.StructArray.from_arrays(field_arrays, ["cosine", "node"])
    return shard.append_column(
        "edges",
        pa.ListArray.from_arrays(sizes_to_offsets(edge_mask.sum(axis=1)), edges),
    )


def _search_shard(shard: pa.Table, threshold: float, beam: int) -> pa.Table:
    shard = shard.sort_by("node")
    unit_vecs = unit_vectors(shard["vector"])
    targets = (
        pc.index_in(pc.list_flatten(shard["edges"]), shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = pc.list_parent_indices(shard["edges"]).to_numpy()
    graph = FlatGraph(unit_vecs, sources[targets >= 0], targets[targets >= 0], beam)
    candidates = (
        graph.range_search(cosine_at_twice_the_distance(threshold))
        >= threshold - _ROUNDING_TOLERANCE
    )
    roots = _component_roots(
        _verify_candidates(unit_vecs, candidates | candidates.T, threshold)
    )
    return pa.table({"node": shard["node"], "neighbour": shard["node"].take(roots)})


def _count_links(shard: pa.Table, threshold: float) -> pa.Table:
    components = pc.index_in(
        shard["component"], pc.unique(shard["component"])
    ).to_numpy()
    candidates = np.equal.outer(components, components) & ~_shares_earlier_shard(shard)
    adjacency = _verify_candidates(unit_vectors(shard["vector"]), candidates, threshold)
    counts = {
        "neighbours": adjacency.sum(axis=1),
        "linked_rows": adjacency @ shard["copies"].to_numpy(),
    }
    return pa.table({"node": shard["node"], "component": shard["component"]} | counts)


def _verify_candidates(
    unit_vecs: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Verify a symmetric matrix of candidate pairs in double precision and return the adjacency matrix."""
    left, right = np.nonzero(np.triu(candidates, 1))
    adjacency = np.zeros_like(candidates)
    adjacency[left, right] = adjacency[right, left] = (
        pair_cosines(unit_vecs, left, right) >= threshold
    )
    return adjacency


def _shares_earlier_shard(shard: pa.Table) -> np.ndarray:
    """Flag pairs that also share a shard with a lower id. Each pair is counted only in its first common shard."""
    rows = pc.list_parent_indices(shard["shards"]).to_numpy()
    shard_ids = pc.list_flatten(shard["shards"]).to_numpy()
    is_earlier = shard_ids < shard["shard"][0].as_py()
    earlier_shard_ids, columns = np.unique(shard_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(shard), len(earlier_shard_ids)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership @ membership.T > 0


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots


def _estimate_recall(
    search_results: DataFrame, ground_truth: DataFrame
) -> float | None:
    """Return the lower of per-link and per-vector recall, as a large cluster can dominate links and mask missed pairs."""
    counts = (
        search_results.join(ground_truth, "node", "left_semi")
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    hits = least(coalesce("neighbours", lit(0)), "true_neighbours")
    link_recall = F.sum(hits) / F.sum("true_neighbours")
    vector_recall = avg(hits / col("true_neighbours"))
    return (
        ground_truth.join(counts, "node", "left")
        .agg(least(link_recall, vector_recall))
        .first()[0]
    )


def _brute_force_sample(
    points: DataFrame, threshold: float, index: IndexSettings
) -> DataFrame:
    """Count `true_neighbours` for each sampled `node` by brute force, dropping nodes that have none."""
    n_points = points.count()
    sample_fraction = min(
        max(index.audit_share, index.audit_rows / max(n_points, 1)), 1.0
    )
    n_blocks = int(sample_fraction * n_points) // _AUDIT_BLOCK_ROWS + 1
    hash_bucket = pmod(xxhash64("node", "space"), lit(_AUDIT_DRAWS))
    sample = materialize(points.filter(hash_bucket < sample_fraction * _AUDIT_DRAWS))
    block_counts = (
        _count_true_neighbours(
            sample.filter(hash_bucket % n_blocks == block), points, threshold
        )
        for block in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, block_counts)


def _count_true_neighbours(
    block: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Broadcast one small block of the sample and count each of its nodes' neighbours among all points."""
    queries_by_space = {
        space: (nodes.to_pylist(), unit_vecs)
        for space, nodes, unit_vecs in _group_by_space(block.toArrow())
    }
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries_by_space)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = {}
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
                for space, _, unit_vecs in _group_by_space(
                    batch.slice(start, _AUDIT_BLOCK_ROWS)
                ):
                    if space in broadcast_queries.value:
                        in_range = (
                            unit_vecs @ broadcast_queries.value[space][1].T >= threshold
                        )
                        matches[space] = matches.get(space, 0) + in_range.sum(axis=0)
        for space, counts in matches.items():
            yield pa.record_batch(
                {"node": broadcast_queries.value[space][0], "matches": counts}
            )

    matches = points.select("node", "space", "vector").mapInArrow(
        count_matches, "node binary, matches long"
    )
    neighbour_counts = matches.groupBy("node").agg(
        (F.sum("matches") - 1).alias("true_neighbours")
    )
    linked_nodes = materialize(neighbour_counts.filter("true_neighbours > 0"))
    broadcast_queries.destroy()
    return linked_nodes


def _group_by_space(
    points: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Array | pa.ChunkedArray, np.ndarray]]:
    spaces = points["space"].to_numpy()
    for space in np.unique(spaces).tolist():
        members = points.filter(spaces == space)
        yield space, members["node"], unit_vectors(members["vector"])
