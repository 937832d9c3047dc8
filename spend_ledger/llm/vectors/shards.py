"""Partition vectors into overlapping shards that each fit in one task.

Oversized clusters are split recursively with k-means. Each vector is assigned to its nearest centroid
and replicated to any other cell whose boundary is within a margin of it. A cluster too dense to split,
such as a large group of near-duplicates, is hash-partitioned into blocks instead. Each pair of blocks
forms a shard, so every pair of the cluster's vectors still shares at least one shard.
"""

from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from spend_ledger.llm.frames import materialize
from spend_ledger.llm.vectors.geometry import cosine_at_twice_the_distance, unit_vectors

# Approximate batch size for centroid assignment. A cluster's centroids are fitted on one such batch.
SAMPLE_ROWS = 4_096
_MAX_CENTROIDS = 64
# Over-partition to leave headroom for overlap and skewed cluster sizes.
_CENTROIDS_PER_SHARD = 4
_LLOYD_STEPS = 8
# Split a cluster only if its children together hold at most this fraction of its vector pairs.
_MAX_PAIR_SHARE = 0.9
_POINT_COLUMNS = ("node", "copies", "vector")


def overlapping_shards(
    points: DataFrame, threshold: float, overlap: float, shard_rows: int
) -> DataFrame:
    """Return one row per point (`node`, `copies`, `vector`) and assigned `shard`. Shards never span `space` values.

    `overlap` is the boundary margin, in standard deviations of the distance along a random direction
    between two vectors whose cosine similarity is `threshold`.
    """

    def fit_shard_centroids(sample: pa.Table) -> pa.Table:
        num_centroids = min(
            ceil(_CENTROIDS_PER_SHARD * sample["count"][0].as_py() / shard_rows),
            _MAX_CENTROIDS,
        )
        centroids = _fit_centroids(
            unit_vectors(sample.sort_by("node")["vector"]),
            num_centroids,
            threshold,
            overlap,
        )
        return (
            sample.select(["shard", "parts"])
            .slice(0, 1)
            .append_column("centroids", [[centroids.tobytes()]])
        )

    def assign_child_clusters(batch: pa.Table, centroid_table: pa.Table) -> pa.Table:
        batch = batch.select([*_POINT_COLUMNS, "shard", "count"])
        if (
            not len(batch)
            or not len(centroid_table)
            or not (centroids := centroid_table["centroids"][0].as_py())
        ):
            return batch.append_column("child", pa.nulls(len(batch), pa.int64()))
        vectors = unit_vectors(batch["vector"])
        membership = _assign_cells(
            vectors,
            np.frombuffer(centroids).reshape(-1, vectors.shape[1]),
            threshold,
            overlap,
        )
        rows, children = np.nonzero(membership)
        return batch.take(rows).append_column("child", pa.array(children))

    final_shards = []
    clusters = points.select(*_POINT_COLUMNS, col("space").alias("shard"))
    while True:
        sizes = clusters.groupBy("shard").count().filter(col("count") > shard_rows)
        oversized = materialize(
            sizes.withColumn("parts", F.ceil(col("count") / SAMPLE_ROWS))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_shards, clusters)
        final_shards.append(clusters.join(oversized, "shard", "left_anti"))

        to_split = clusters.join(oversized, "shard").withColumn(
            "part", expr("pmod(xxhash64(node, shard), parts)")
        )
        shard_centroids = (
            to_split.filter("part = 0")
            .groupBy("shard")
            .applyInArrow(
                fit_shard_centroids, "shard long, parts long, centroids binary"
            )
        )
        batch_centroids = materialize(shard_centroids).selectExpr(
            "shard", "explode(sequence(0, parts - 1)) AS part", "centroids"
        )
        cogrouped = to_split.groupBy("shard", "part").cogroup(
            batch_centroids.groupBy("shard", "part")
        )
        schema = "node binary, copies long, vector array<double>, shard long, count long, child long"
        assigned = materialize(cogrouped.applyInArrow(assign_child_clusters, schema))
        final_shards.append(_block_pairs(assigned.filter("child IS NULL"), shard_rows))
        clusters = assigned.filter("child IS NOT NULL").select(
            *_POINT_COLUMNS, xxhash64("shard", "child").alias("shard")
        )


def _block_pairs(clusters: DataFrame, shard_rows: int) -> DataFrame:
    num_blocks = f"ceil(2 * count / {shard_rows})"
    return (
        clusters.selectExpr("*", f"pmod(xxhash64(node), {num_blocks}) AS own")
        .selectExpr("*", f"explode(sequence(0, {num_blocks} - 1)) AS other")
        .filter("own != other")
        .selectExpr(
            *_POINT_COLUMNS,
            "xxhash64(shard, least(own, other), greatest(own, other)) AS shard",
        )
    )


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, threshold: float, overlap: float
) -> np.ndarray:
    """Fit spherical k-means. Return no centroids if splitting would not reduce the pair count enough."""
    centroids = sample[:num_centroids]
    for _ in range(_LLOYD_STEPS):
        sums = np.eye(len(centroids))[:, (sample @ centroids.T).argmax(axis=1)] @ sample
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        # Drop centroids close enough to split a single group of near-duplicates.
        too_close = np.tril(
            centroids @ centroids.T >= cosine_at_twice_the_distance(threshold), -1
        )
        centroids = centroids[~too_close.any(axis=1)]
    cell_fractions = _assign_cells(sample, centroids, threshold, overlap).mean(axis=0)
    return centroids if (cell_fractions**2).sum() <= _MAX_PAIR_SHARE else centroids[:0]


def _assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, overlap: float
) -> np.ndarray:
    """Return a mask of whether each unit vector is in each centroid's Voronoi cell or within the margin of its boundary."""
    margin = overlap * sqrt(2 * (1 - threshold) / vectors.shape[1])
    cosines = vectors @ centroids.T
    centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)[
        cosines.argmax(axis=1)
    ]
    return cosines.max(axis=1, keepdims=True) - cosines <= margin * centroid_distances
