"""Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021).

Identical packs are stored as one pattern with a count, so time and memory depend only on the sequence
length, not on the number of documents: each distinct length adds at most three patterns.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A layout shared by `count` packs of `used` tokens each, encoded as `runs` of (piece length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for `count` of these packs with one piece of `length` tokens appended."""
        *previous_runs, (last_length, n_pieces) = self.runs
        runs = (
            (*previous_runs, (length, n_pieces + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest pack with room, opening a new pack if there is none."""
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_remaining -= n_assigned
        # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
        n_full_packs, remainder = divmod(n_remaining, capacity // length)
        for n_pieces, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if n_pieces and count:
                heapq.heappush(
                    patterns, Pattern(n_pieces * length, ((length, n_pieces),), count)
                )
    return sorted(patterns, reverse=True)


def plan_packs(
    tail_counts: Mapping[int, int], capacity: int, allowed_padding: float
) -> tuple[int, list[Pattern]]:
    """Return a maximum piece length that meets the padding budget, and the patterns for tails split at that length.

    Tails are not split if packing them whole wastes at most `allowed_padding` tokens beyond the last,
    partial pack. Otherwise (e.g. when most are just over half the capacity), the maximum piece length is
    halved until the padding is within budget.
    """
    min_packs = -(
        -sum(length * count for length, count in tail_counts.items()) // capacity
    )
    max_length = capacity
    while True:
        patterns = shortest_pack_first(
            _split_long_pieces(tail_counts, max_length), capacity
        )
        if (
            sum(pattern.count for pattern in patterns) - min_packs
        ) * capacity <= allowed_padding:
            return max_length, patterns
        max_length //= 2


def slots(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield one slot per pattern run, mapping a rank range of equal-length pieces to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + n_pieces * pattern.count,
                "per_sequence": n_pieces,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += n_pieces * pattern.count
            offset += n_pieces * length
        first_sequence += pattern.count


def _split_long_pieces(histogram: Mapping[int, int], max_length: int) -> dict[int, int]:
    piece_counts = Counter()
    for length, count in histogram.items():
        piece_counts[max_length] += length // max_length * count
        piece_counts[length % max_length] += count
    return {length: count for length, count in piece_counts.items() if length and count}
