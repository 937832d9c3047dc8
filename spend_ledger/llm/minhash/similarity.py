"""Shingling, MinHash signatures and two-stage verification of candidate pairs.

The first stage is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): signatures are compared a batch
at a time, and a pair is pruned once the posterior probability that it meets the threshold is too low.
The second stage computes the exact Jaccard similarity of the full shingle sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spend_ledger.llm.batches import (
    Words,
    binary_to_matrix,
    sizes_to_offsets,
    window_hashes,
)

N_HASHES = 256
BATCH_SIZE = 32
SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, signature binary"

# Takes a query row index and candidate row indices within a block, and returns the candidates that pass.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]

_HASH_COEFFICIENTS = np.array(
    [xxh3_64_intdigest(str(i)) | 1 for i in range(2 * N_HASHES)], np.uint64
)
_PERMUTATIONS = _HASH_COEFFICIENTS[:N_HASHES].astype(np.uint32)
_BAND_WEIGHTS = _HASH_COEFFICIENTS[N_HASHES:]
# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_CHUNK = 256
_POSTERIOR_GRID_SIZE = 2_000


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    `miss_probability` is the approximate false negative rate for a pair exactly at the threshold, and
    applies separately to LSH banding and to pruning. Both rates fall steeply for more similar pairs.
    Pairs below the threshold are never matched.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and miss probability must lie between 0 and 1"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of hashes per band that satisfies `miss_probability`, which minimizes false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (N_HASHES // rows)
            for rows in range(1, N_HASHES + 1)
        }
        return max(
            (
                rows
                for rows, rate in miss_rates.items()
                if rate <= self.miss_probability
            ),
            default=1,
        )

    @cached_property
    def fewest_agreements(self) -> list[int]:
        """The minimum cumulative hash matches needed after each batch to avoid pruning, under a uniform prior."""
        similarities = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
        meets_threshold = similarities + 0.5 / _POSTERIOR_GRID_SIZE >= self.threshold
        match_probability = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        min_matches = []
        for n_compared in range(BATCH_SIZE, N_HASHES + 1, BATCH_SIZE):
            n_matches = np.arange(n_compared + 1)[:, None]
            likelihood = match_probability**n_matches * (1 - match_probability) ** (
                n_compared - n_matches
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(
                int(
                    np.argmax(
                        posterior >= self.miss_probability * BATCH_SIZE / N_HASHES
                    )
                )
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        windows = window_hashes(words.hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start > self.shingle_words:
                shingles = np.sort(windows[start : stop - self.shingle_words + 1])
                sets.append(
                    shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
                )
            else:
                sets.append(
                    window_hashes(words.hashes[start:stop], max(stop - start, 1))
                )
        return sets

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, 128-bit digest, LSH band buckets and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        minhashes = np.array(
            [_compute_minhashes(shingles) for shingles in sets], np.uint32
        ).reshape(-1, N_HASHES)
        n_bands = N_HASHES // self.band_rows
        weighted_hashes = (minhashes * _BAND_WEIGHTS)[:, : n_bands * self.band_rows]
        buckets = weighted_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * n_bands, buckets
            ),
            "signature": pa.array(
                map(bytes, (minhashes >> 1).astype(np.uint8)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def plausible_pairs(self, block: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that prunes candidates by running BayesLSH-Lite on the `signature` column."""
        signatures = binary_to_matrix(block["signature"], np.uint8).reshape(
            len(block), -1, BATCH_SIZE
        )

        def prune_candidates(query_row: int, candidates: np.ndarray) -> np.ndarray:
            n_matches = np.zeros(len(candidates), np.int64)
            for batch, min_matches in enumerate(self.fewest_agreements):
                n_matches += (
                    signatures[candidates, batch] == signatures[query_row, batch]
                ).sum(axis=1)
                keep_mask = n_matches >= min_matches
                candidates = candidates[keep_mask]
                n_matches = n_matches[keep_mask]
                if not len(candidates):
                    break
            return candidates

        return prune_candidates

    def similar_pairs(self, block: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that prunes candidates, then verifies the rest by exact Jaccard similarity on `text`."""
        prune_candidates = self.plausible_pairs(block)
        threshold = Fraction(self.threshold).limit_denominator()
        sets = self.shingle_sets(block["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        ids_by_row = np.split(shingle_ids, sizes.cumsum()[:-1])
        in_query = np.zeros(len(unique_shingles), bool)

        def verify_candidates(query_row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prune_candidates(query_row, candidates)):
                return candidates
            in_query[ids_by_row[query_row]] = True
            hits = in_query[
                np.concatenate(
                    [ids_by_row[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_query[ids_by_row[query_row]] = False
            intersection_sizes = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[query_row] + sizes[candidates] - intersection_sizes
            return candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]

        return verify_candidates


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation of the odd 32-bit integers."""
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | 1
    minhashes = np.full(N_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
        np.minimum(
            minhashes,
            (odd_hashes[start : start + _SHINGLES_PER_CHUNK] * _PERMUTATIONS).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes
