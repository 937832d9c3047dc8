"""SA-IS suffix array construction (Nong, Zhang and Chan, 2009) and permuted longest common prefix (LCP) arrays.

A text is an integer array terminated by a sentinel 0 that appears nowhere else.
"""

import numpy as np

_COMPARISONS_PER_CHUNK = 1 << 18


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time.

    Only the leftmost S-type (LMS) suffixes are sorted explicitly, by recursing on the names of the
    LMS substrings. The order of the remaining suffixes is induced from them.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _s_type_mask(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = substring_order[is_lms[substring_order]]
    names = _name_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(names):
        sorted_lms = lms_positions[suffix_array(names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order, excluding the sentinel.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position,
    so only the other (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty(len(text) - 1, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(len(predecessors), dtype=np.int32)
    irreducible = positions[text[positions - 1] != text[predecessors - 1]]
    ends = np.zeros_like(positions)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return predecessors, np.maximum.accumulate(ends) - positions


def find_repeat_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted start positions of all substrings of `length` symbols that occur more than once."""
    predecessors, plcp = permuted_lcp(text, suffix_array(text))
    is_repeated = plcp >= length
    is_repeated[predecessors[is_repeated]] = True
    return np.flatnonzero(is_repeated)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix), whose leading run is followed by a larger symbol."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce the L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    lms_positions = lms_positions[np.argsort(text[lms_positions], kind="stable")]
    cumulative_non_lms = bucket_ends - np.cumsum(
        np.bincount(text[lms_positions], minlength=len(bucket_sizes))
    )
    suffixes = np.zeros(len(text), np.int32)
    suffixes[
        cumulative_non_lms[text[lms_positions]] + np.arange(len(lms_positions))
    ] = lms_positions
    _induce_pass(suffixes, np.where(is_s_type, 0, text), bucket_ends - bucket_sizes)
    _induce_pass(suffixes[::-1], np.where(is_s_type, text, 0), len(text) - bucket_ends)
    return suffixes


def _induce_pass(
    suffixes: np.ndarray, buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffixes` and, for each suffix i, write i - 1 to the next free slot of its bucket, skipping bucket 0.

    Empty slots hold suffix 0, which has no preceding suffix.
    """
    slots = memoryview(suffixes)
    preceding_bucket = memoryview(np.roll(buckets, 1))
    next_free = bucket_heads.tolist()
    for suffix in slots:
        if bucket := preceding_bucket[suffix]:
            slot = next_free[bucket]
            slots[slot] = suffix - 1
            next_free[bucket] = slot + 1


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in the sorted `order`, so identical substrings share a name."""
    starts = lms_positions[order]
    sizes = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    equals_previous = (sizes[1:] == sizes[:-1]) & (
        _common_prefix_lengths(text, starts[1:], starts[:-1], sizes[1:]) >= sizes[1:]
    )
    names = np.zeros(len(order), np.int32)
    names[order[1:]] = np.cumsum(~equals_previous)
    return names


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. Comparison may stop early on reaching `limits`."""
    lengths, active_pairs, width = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        width = max(min(2 * width, _COMPARISONS_PER_CHUNK // len(active_pairs)), 1)
        offsets = lengths[active_pairs, None] + np.arange(width)
        mismatches = np.not_equal(
            *(
                text.take(starts[active_pairs, None] + offsets, mode="clip")
                for starts in (left, right)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active_pairs = active_pairs[
            ~has_mismatch & (lengths[active_pairs] < limits[active_pairs])
        ]
    return lengths
