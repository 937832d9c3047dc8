"""Feature extraction for a batch of texts: basic counts, and hashed word and character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spend_ledger.llm.batches import Words, segment_sums, window_hashes

REPEAT_WINDOW = 8
_BUCKET_BITS = 16
# Word unigrams, word bigrams and character trigrams are hashed into separate bucket ranges.
N_FEATURES = 3 << _BUCKET_BITS

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WHITE_SPACE = " \t\x0b\x0c\r"
# Replaces a word that repeats the previous one, so that consecutive repeats hash the same for any word.
_REPEAT_MARKER = np.uint64(1)


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and `N_FEATURES` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count the words, word code points, symbols, duplicate lines and words in repeated passages of each text."""

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return segment_sums(word_values.to_numpy()[words.ids], words.offsets)

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.distinct)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.fromiter(
            map(_count_repeated_lines, texts.to_pylist()), np.int64, len(texts)
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
    }


def ngram_features(texts: pa.Array, words: Words) -> Iterator[SparseFeatures]:
    """Yield features for each n-gram type: the square root of each hash bucket's relative frequency in a text.

    This gives each type's vector unit L2 norm, so that scores do not depend on text length.
    """
    text_indices = _text_indices(words.counts)
    repeat_positions = (
        np.flatnonzero((np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)) + 1
    )
    tokens = words.hashes.copy()
    tokens[repeat_positions] = _REPEAT_MARKER
    yield _count_hashed_ngrams(0, window_hashes(tokens, 1), text_indices)
    yield _count_hashed_ngrams(1, window_hashes(tokens, 2), text_indices)
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    yield _count_hashed_ngrams(
        2,
        window_hashes(code_points, 3),
        _text_indices(pc.utf8_length(texts).to_numpy()),
    )


def _count_hashed_ngrams(
    ngram_type: int, hashes: np.ndarray, text_indices: np.ndarray
) -> SparseFeatures:
    """Compute normalized n-gram counts per text and bucket, excluding n-grams that cross a text boundary."""
    start_rows = text_indices[: len(hashes)]
    end_rows = text_indices[len(text_indices) - len(hashes) :]
    hashes >>= np.uint64(64 - _BUCKET_BITS)
    keys, counts = np.unique(
        (start_rows << _BUCKET_BITS | hashes.astype(np.uint32))[start_rows == end_rows],
        return_counts=True,
    )
    rows, buckets = np.divmod(keys, np.uint32(1 << _BUCKET_BITS))
    return SparseFeatures(
        rows,
        buckets + (ngram_type << _BUCKET_BITS),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def _text_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in any window of `REPEAT_WINDOW` words that occurs more than once in its text."""
    mask = np.zeros(len(words.ids), bool)
    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count > REPEAT_WINDOW:
            hashes = windows[start : start + count - REPEAT_WINDOW + 1]
            sorted_hashes = np.sort(hashes)
            if len(
                repeated := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            ):
                repeat_starts = start + np.flatnonzero(
                    repeated.take(np.searchsorted(repeated, hashes), mode="clip")
                    == hashes
                )
                for offset in range(REPEAT_WINDOW):
                    mask[repeat_starts + offset] = True
    return mask
