"""Find all repeated byte windows in a corpus without building a global suffix array.

Identical windows share an anchor (minimizer), so partitioning by anchor never loses a match. The first
shuffle carries only digests: a segment with a unique anchor contains no repeats, and identical segments
are counted rather than sorted repeatedly. One copy of each remaining segment is then added to its
shard's suffix array. Skewed anchors that would exceed the shard size are split by re-segmenting with
longer anchors, repeating as needed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spend_ledger.llm.batches import sizes_to_offsets
from spend_ledger.llm.frames import wrap_row, document_key, materialize, unwrap_row
from spend_ledger.llm.substrings.segments import split_into_segments
from spend_ledger.llm.substrings.suffix_array import find_repeat_starts
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.shipping import ship_library

# Target a shard size well below the limit, since small shards can be sorted within the CPU cache.
_SHARD_HEADROOM = 8
_SENTINEL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_RANGE_SCHEMA = "key binary, start long, end long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in `docs` (`doc_id`, `text`).

    Text is processed as UTF-8. Matches may be in the same document and may overlap, but never cross
    document boundaries. Repeats are detected on the original input, and all occurrences are removed.
    Adds `removed`, the merged byte ranges (`start`, `end`) that were removed, and `kept_bytes`, the
    remaining bytes, which may contain partial multi-byte characters.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows
    count as repeats too. Other columns pass through unless their names collide with an added column.
    `shard_bytes` limits the bytes one anchor contributes to a suffix array and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    ship_library(docs.sparkSession)
    texts = docs.filter(octet_length("text") >= length).select(
        document_key().alias("key"),
        expr("0L AS offset"),
        expr("1L AS copies"),
        expr("binary(text) AS data"),
    )
    ranges = reduce(
        DataFrame.unionByName, _find_repeated_ranges(texts, length, shard_bytes)
    )
    ranges_by_doc = materialize(
        ranges.groupBy("key").agg(
            expr("sort_array(collect_set(array(start, end))) AS ranges")
        )
    )

    remove_ranges_udf = arrow_udf(
        _remove_ranges, "removed array<struct<start long, end long>>, kept binary"
    )
    joined = wrap_row(docs, key=document_key()).join(ranges_by_doc, "key", "left")
    result = joined.select(
        "row", remove_ranges_udf(col("row.text").cast("binary"), "ranges").alias("cut")
    )
    return unwrap_row(result, removed=col("cut.removed"), kept_bytes=col("cut.kept"))


def _find_repeated_ranges(
    fragments: DataFrame, length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ranges (`key`, `start`, `end`) whose union covers exactly the repeated windows."""
    n_candidates = length - length // 4
    while True:
        segments = materialize(
            _filter_shared_anchors(
                materialize(split_into_segments(fragments, length, n_candidates))
            )
        )
        variants = materialize(_deduplicate_segments(segments))
        yield segments.join(
            variants.filter("copies > 1"), "digest", "left_semi"
        ).selectExpr("key", "offset + start AS start", "offset + start + size AS end")

        needs_split = (col("anchor_bytes") > shard_bytes) & lit(n_candidates > 1)
        unresolved = materialize(
            _with_segment_data(
                _find_unresolved_variants(variants), fragments
            ).withColumn("crowded", needs_split)
        )
        bytes_by_split_flag = dict(unresolved.groupBy("crowded").sum("size").collect())
        if False in bytes_by_split_flag:
            shard_id = pmod(
                xxhash64("anchor"),
                lit(bytes_by_split_flag[False] * _SHARD_HEADROOM // shard_bytes + 1),
            )
            shards = unresolved.filter("NOT crowded").select(
                shard_id.alias("shard"), "key", "offset", "data"
            )
            yield materialize(
                shards.groupBy("shard").applyInArrow(
                    lambda shard: _find_shard_repeats(shard, length), _RANGE_SCHEMA
                )
            )
        if True not in bytes_by_split_flag:
            return
        fragments = unresolved.filter("crowded")
        n_candidates = max(n_candidates // 4, 1)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    occurrences = F.sum(col("copies") + col("periodic").cast("long")).alias(
        "occurrences"
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    return lookup_join(segments, shared_anchors, ["anchor"], "inner")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment (variant) with its total `copies` and the location of one occurrence."""
    location = F.min(struct("key", "offset", "start")).alias("place")
    variants = segments.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), location
    )
    return variants.select("anchor", "digest", "size", "copies", "place.*")


def _find_unresolved_variants(variants: DataFrame) -> DataFrame:
    """Return all variants of anchors that have a single-occurrence variant, with their total size as `anchor_bytes`."""
    anchor_stats = variants.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), F.sum("size").alias("anchor_bytes")
    )
    return lookup_join(
        variants, anchor_stats.filter("fewest = 1").drop("fewest"), ["anchor"], "inner"
    )


def _with_segment_data(variants: DataFrame, fragments: DataFrame) -> DataFrame:
    """Slice each variant's bytes from its source fragment and return the variants as new fragments."""
    slices = variants.groupBy("key", "offset").agg(
        collect_list(struct("start", "size", "copies", "anchor", "anchor_bytes")).alias(
            "wanted"
        )
    )
    sources = (
        fragments.select("key", "offset", "data")
        .dropDuplicates(["key", "offset"])
        .join(slices, ["key", "offset"])
    )
    return sources.selectExpr("key", "offset", "data", "inline(wanted)").selectExpr(
        "key",
        "offset + start AS offset",
        "substring(data, int(start) + 1, int(size)) AS data",
        *("size", "copies", "anchor", "anchor_bytes"),
    )


def _find_shard_repeats(segments: pa.Table, length: int) -> pa.Table:
    """Return the document byte ranges covered by the repeated windows in one shard."""
    contents = segments["data"].to_pylist()
    bounds = sizes_to_offsets([len(content) + 1 for content in contents])
    text = (
        np.frombuffer(b" ".join([*contents, b" "]), np.uint8).astype(np.int16)
        + _FIRST_BYTE
    )
    text[bounds[1:] - 1], text[-1] = _SEPARATOR, _SENTINEL

    starts = find_repeat_starts(text, length)
    segment_ids = bounds.searchsorted(starts, "right") - 1
    within_segment = starts + length < bounds[segment_ids + 1]
    starts = starts[within_segment]
    segment_ids = segment_ids[within_segment]
    is_run_start = np.diff(starts, prepend=-2) > 1
    is_run_end = np.diff(starts, append=len(text) + 1) > 1
    shifts = (segments["offset"].to_numpy() - bounds[:-1])[segment_ids[is_run_start]]
    keys = segments["key"].take(segment_ids[is_run_start])
    return pa.table(
        {
            "key": keys,
            "start": starts[is_run_start] + shifts,
            "end": starts[is_run_end] + length + shifts,
        }
    )


def _remove_ranges(texts: pa.Array, sorted_ranges: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent ranges and return them with the remaining bytes."""
    removed_spans, kept_bytes = [], []
    for text, ranges in zip(texts, sorted_ranges):
        bounds: list[int] = []
        for start, end in ranges.as_py() or ():
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += start, end
        data, starts, ends = text.as_py() or b"", bounds[::2], bounds[1::2]
        removed_spans.append(list(zip(starts, ends)))
        kept_bytes.append(
            b"".join(
                data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(removed_spans, _SPANS_TYPE), pa.array(kept_bytes, pa.binary())],
        ["removed", "kept"],
    )
