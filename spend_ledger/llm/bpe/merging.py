"""Vectorized application of ranked BPE merges to a batch of words.

Each short word is stored as a contiguous row of tokens, with a parallel row of merge ranks for its adjacent
pairs. Each step merges the lowest-ranked pair and recomputes the two neighbouring ranks. Words with the
same token count are processed together, then batched with the words that have one token fewer.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from spend_ledger.llm.batches import sizes_to_offsets

# Scanning is quadratic in word length, so longer words use a heap of ranks instead. The result is the same.
SHORT_WORD_LENGTH = 64


class Merges:
    """A tokenizer's merge rules as (left, right, merged) token ids, in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.pairs = pd.Index(_pair_keys(left, right))
        self.never = len(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word `symbols[offsets[i]:offsets[i + 1]]` and return the tokens and their offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        for word_starts, word_tokens in self._merge_short(symbols, starts, sizes):
            tokens[word_starts[:, None] + np.arange(word_tokens.shape[1])] = word_tokens
        for start, size in zip(
            starts[sizes > SHORT_WORD_LENGTH], sizes[sizes > SHORT_WORD_LENGTH]
        ):
            tokens[start : start + size] = self._merge_long(
                symbols[start : start + size]
            )
        return tokens[tokens >= 0], sizes_to_offsets(tokens >= 0)[offsets]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or the sentinel `never` if it has no merge rule."""
        indices = self.pairs.get_indexer(_pair_keys(left, right).ravel())
        return (
            np.where(indices < 0, self.never, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and final tokens of the short words, grouped by token count."""
        max_width = sizes[sizes <= SHORT_WORD_LENGTH].max(initial=1)
        offsets = starts[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_offsets = starts[sizes == width]
            unmerged = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, unmerged])
            ranks = np.concatenate(
                [ranks, self.ranks(unmerged[:, :-1], unmerged[:, 1:])]
            )
            done = (ranks == self.never).all(axis=1)
            yield offsets[done], tokens[done]
            if width > 1:
                offsets, (tokens, ranks) = offsets[~done], self._delete_boundary(
                    tokens[~done], ranks[~done]
                )

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row, choosing the leftmost on ties."""
        rows = np.arange(len(tokens))
        boundary = ranks.argmin(axis=1)
        tokens[rows, boundary] = self.merged[ranks[rows, boundary]]
        prefix_mask = np.arange(ranks.shape[1]) <= boundary[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbour in (boundary - 1, boundary):
            in_bounds = (neighbour >= 0) & (neighbour < ranks.shape[1])
            row, pos = rows[in_bounds], neighbour[in_bounds]
            ranks[row, pos] = self.ranks(tokens[row, pos], tokens[row, pos + 1])
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one long word, returning each token at the position of its first symbol and -1 elsewhere."""
        tokens, length = symbols.tolist(), len(symbols)
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))
        ranks = [*self.ranks(symbols[:-1], symbols[1:]).tolist(), self.never]
        heap = sorted(
            rank * length + pos for pos, rank in enumerate(ranks) if rank != self.never
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self.merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = self.never
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    pair_key = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair_key)
                        if pair_key in self.pairs
                        else self.never
                    )
                    if ranks[left] != self.never:
                        heapq.heappush(heap, ranks[left] * length + left)
        return tokens


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
