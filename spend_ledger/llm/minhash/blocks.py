"""Find connected components in groups of any size from a pairwise predicate, without materializing all pairs.

Each group is hash-partitioned into task-sized blocks, and a few members, the hubs, are replicated to every
block. Within a block, two members are compared only if they are not already connected. This resolves a
group of near-duplicates in linear work, since they all connect to a hub. Members left outside the
group's largest component are then compared against every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    desc,
    lit,
    min_by,
    struct,
    xxhash64,
)

from spend_ledger.llm.frames import materialize
from spend_ledger.llm.minhash.similarity import PairPredicate
from spend_ledger.operators.joins import lookup_join

_NUM_HUBS = 3
_TILES_PER_BATCH = 256
_PASSTHROUGH_COLUMNS = ("group", "node", "load", "blocks")
# A tile is a task's unit of comparison: one block against itself, or a left block against a right block.
_WITHIN, _LEFT, _RIGHT = 0, 1, 2


def spanning_links(
    members: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    block_rows: int,
) -> DataFrame:
    """Return edges (`node`, `neighbour`) with the same connected components as the matching pairs in each group.

    `members` has `group`, `node` and `load`, the number of block rows the node counts as. `features` has
    one row per `node` with the columns that `make_predicate` reads. Both DataFrames are read more than once.
    """
    hubs = array_distinct(
        array(
            *(min_by("node", xxhash64("node", lit(seed))) for seed in range(_NUM_HUBS))
        )
    )
    groups = members.groupBy("group").agg(
        _num_blocks(F.sum("load"), block_rows).alias("blocks"), hubs.alias("hubs")
    )
    assignments = (
        lookup_join(members, groups, ["group"], "inner")
        .selectExpr(
            "*", "pmod(hash(node), blocks) AS home", "array_contains(hubs, node) AS hub"
        )
        .selectExpr(
            "*", "explode(if(hub, sequence(0, blocks - 1), array(home))) AS block"
        )
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "node AS root",
            "hub",
            f"{_WITHIN} AS side",
            "xxhash64(group, block) AS tile",
        )
    )
    connected = materialize(_connect_tiles(assignments, features, make_predicate))

    # A multi-block group with a single root is already fully connected through its hubs.
    roots = (
        connected.filter("blocks > 1")
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(F.min("root").alias("root"))
    )
    if not (
        unresolved := materialize(_find_unresolved_groups(roots, block_rows))
    ).isEmpty():
        connected = connected.unionByName(
            _connect_tiles(
                _assign_remaining_tiles(roots, unresolved), features, make_predicate
            )
        )
    return connected.filter("node != root").selectExpr("node", "root AS neighbour")


def _find_unresolved_groups(roots: DataFrame, block_rows: int) -> DataFrame:
    """Return multi-component groups with their largest (`core`) and block counts for it (`inner`) and the rest (`outer`)."""
    component_loads = roots.groupBy("group", "root").agg(F.sum("load").alias("load"))
    groups = component_loads.groupBy("group").agg(
        F.max(struct("load", "root"))["root"].alias("core"),
        _num_blocks(F.max("load"), block_rows).alias("inner"),
        _num_blocks(F.sum("load") - F.max("load"), block_rows).alias("outer"),
    )
    return groups.filter("`outer` > 0")


def _assign_remaining_tiles(roots: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Assign nodes to tiles that pair each group's outer blocks with each other and with its inner blocks."""
    block_expr = "if(root = core, `outer` + pmod(hash(node), `inner`), pmod(hash(node), `outer`))"
    partners_expr = "sequence(0, `outer` + if(root = core, 0, `inner`) - 1)"
    return (
        roots.join(unresolved, "group")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "root",
            "false AS hub",
            f"CASE WHEN block = partner THEN {_WITHIN} WHEN block < partner THEN {_LEFT} ELSE {_RIGHT} END AS side",
            "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        )
    )


def _num_blocks(load: Column, block_rows: int) -> Column:
    return ceil(load / block_rows)


def _connect_tiles(
    assignments: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    """Return the local component `root` of each `node` in every tile it is assigned to."""

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            np.stack(
                [
                    *map(tile.column, _PASSTHROUGH_COLUMNS),
                    _find_roots(tile, make_predicate(tile)),
                ]
            )
            for tile in _iter_tiles(batches)
        )
        for chunk in batched(results, _TILES_PER_BATCH):
            yield pa.record_batch(
                list(np.hstack(chunk)), [*_PASSTHROUGH_COLUMNS, "root"]
            )

    tiles = (
        assignments.join(features, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", desc("hub"), "node")
    )
    return tiles.mapInArrow(
        connect_partition, "group long, node long, load long, blocks long, root long"
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input must be sorted by `tile`."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_ids = batch["tile"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(tile_ids)]
            ):
                yield tile_ids[start], batch.slice(start, stop - start)

    for _, tile_slices in groupby(iter_slices(), key=lambda item: item[0]):
        parts = [part for _, part in tile_slices]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _find_roots(tile: pa.RecordBatch, predicate: PairPredicate) -> np.ndarray:
    """Label each row with the root of the first row in its connected component."""
    roots = tile["root"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    right_start = int(sides.searchsorted(_RIGHT))
    for row in range(right_start):
        start = row + 1 if sides[row] == _WITHIN else right_start
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := predicate(row, candidates)):
            merge_mask = np.isin(roots, [roots[row], *roots[matches]], kind="sort")
            roots[merge_mask] = roots[merge_mask.argmax()]
    return roots
