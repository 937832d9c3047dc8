"""Split texts into content-defined segments so identical windows get the same anchor at any position.

A window's anchor is its minimizer: the minimum hash of its shorter substrings (Roberts et al., 2004).
It depends only on the window's own bytes. Consecutive windows usually share an anchor, and each such
run forms a segment. Every window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

_WINDOWS_PER_CHUNK = 1 << 14
_SEGMENTS_PER_BATCH = 10_000
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def split_into_segments(
    fragments: DataFrame, length: int, n_candidates: int
) -> DataFrame:
    """Split `fragments` (`key`, `offset`, `copies`, `data`) into segments, using windows of `length` bytes.

    Each window's anchor is chosen from `n_candidates` substrings; fewer candidates give longer, rarer ones.
    Each segment has its fragment's columns except `data`, plus `start` (relative to the fragment), `size`,
    `anchor`, `digest` and `periodic`, which flags segments that may contain two identical windows.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = enumerate(batch["data"])
            segments = (
                (row, *segment)
                for row, data in texts
                for segment in _iter_segments(data.as_py(), length, n_candidates)
            )
            for segment_batch in batched(segments, _SEGMENTS_PER_BATCH):
                row_indices, *columns = map(pa.array, zip(*segment_batch))
                source_rows = batch.drop_columns("data").take(row_indices)
                names = [
                    *source_rows.column_names,
                    "start",
                    "size",
                    "anchor",
                    "digest",
                    "periodic",
                ]
                yield pa.record_batch([*source_rows.columns, *columns], names)

    schema = "key binary, offset long, copies long, start long, size long, anchor long, digest binary, periodic boolean"
    return fragments.select("key", "offset", "copies", "data").mapInArrow(
        split_batches, schema
    )


def _iter_segments(
    data: bytes, length: int, n_candidates: int
) -> Iterator[tuple[int, int, int, bytes, bool]]:
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1]
        anchors = _compute_anchors(chunk, length, n_candidates)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for (start, stop), anchor in zip(
            pairwise([*starts, len(anchors)]), anchors[starts].tolist()
        ):
            segment = chunk[start : stop + length - 1]
            n_windows = stop - start
            # If two windows are identical, the overlap common to all windows recurs later in the segment.
            is_periodic = segment.find(segment[n_windows - 1 : length], n_windows) >= 0
            yield chunk_start + start, len(segment), anchor, xxh3_128_digest(
                segment
            ), is_periodic


def _compute_anchors(data: bytes, length: int, n_candidates: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of each window."""
    substring_length = length - n_candidates + 1
    word_size = 8 if substring_length > 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    return _widen_windows(
        _widen_windows(words, word_size, substring_length, _mix_hashes).view(np.int64),
        1,
        n_candidates,
        np.minimum,
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed
