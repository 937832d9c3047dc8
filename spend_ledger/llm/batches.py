"""Utilities for processing texts in size-bounded Arrow batches and splitting them into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from xxhash import xxh3_64_intdigest

from spend_ledger.sources.shipping import ship_library

SLICE_BYTES = 2 << 20
# Overhead added to each text's byte length, which also caps the number of rows per slice.
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_to_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: str,
    result_type: str,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, one slice at a time, with nulls replaced by empty strings.

    Several copies of each batch are held outside the JVM heap, so this sets the session's Arrow batch
    size limit to a few slices unless one is already configured.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch))
        # Release unused memory, since this worker may sit idle while others need it.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again inside a filter.
    return arrow_udf(map_slices, result_type).asNondeterministic()(
        make_valid_utf8(col(column).cast("string"))
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each about `SLICE_BYTES` excluding its first text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *split_indices, len(texts)])
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `ids` index into `distinct`, and text `i` maps to `ids[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        parts = pc.ascii_split_whitespace(texts)
        flat_parts = parts.flatten()
        is_word = pc.binary_length(flat_parts).to_numpy() > 0
        encoded = flat_parts.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word in order, stable across processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `window_size` consecutive 64-bit values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        windows += hashes[offset : offset + num_windows]
        windows *= _ODD_MULTIPLIER
    return windows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, ..., start + size - 1` of each range."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def binary_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )
