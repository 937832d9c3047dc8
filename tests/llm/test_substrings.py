"""Test suffix arrays against naive sorting and substring deduplication against brute-force window counts."""

import hashlib
from collections import Counter
from itertools import compress
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spend_ledger.llm.queries import read_table, repeated_passages
from spend_ledger.llm.substrings import remove_repeated_passages
from spend_ledger.llm.substrings.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import by, records


def deduplicate_substrings_brute_force(texts, min_length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, hashes_by_doc):
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                removed_mask[start : start + min_length] = True
        ranges = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"start": start, "end": end} for start, end in ranges], bytes(
            compress(data, ~removed_mask)
        )


def assert_removes_duplicate_substrings(spark, texts, min_length, **options):
    rows_by_id = by(
        "doc_id",
        remove_repeated_passages(documents(spark, texts), min_length, **options),
    )
    actual = [
        (rows_by_id[doc_id]["removed"], rows_by_id[doc_id]["kept_bytes"])
        for doc_id in range(len(texts))
    ]
    assert actual == list(deduplicate_substrings_brute_force(texts, min_length))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_naive_implementation(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffixes = suffix_array(np.array(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = permuted_lcp(np.array(text), suffixes)
    assert lcp.tolist() == [
        len(commonprefix([text[start:], text[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


def test_handles_boundary_lengths_intra_document_repeats_and_long_texts(spark):
    rng = Random(0)
    at_threshold, below_threshold, split_passage, repeated_passage = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (400, 399, 400, 450)
    )
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        split_passage,
        split_passage[:200],
        split_passage[200:],
    ]
    texts += [
        f"é{repeated_passage}è and è{repeated_passage}é",
        "a" * 400,
        "b" * 401,
        "cd" * 30_000,
        generate_text(2, 30) * 4,
    ]
    texts += [long_text, long_text[50_000:90_000]]
    assert_removes_duplicate_substrings(spark, texts, 400)


@pytest.mark.parametrize("length", [1, 12])
def test_random_small_alphabet_texts_match_brute_force(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 120))) for _ in range(40)]
    assert_removes_duplicate_substrings(spark, [*texts, "xyz"], length)


def test_splits_anchors_exceeding_shard_size_without_losing_matches(spark):
    shared_passage = generate_text(1, 40)
    texts = [
        f"{generate_text(seed, 9)} {replace_random_words(shared_passage, seed, seed % 3)} {generate_text(-seed - 999, 9)}"
        for seed in range(2, 150)
    ]
    assert_removes_duplicate_substrings(spark, texts, 48, shard_bytes=1_000)


def test_detects_duplicates_by_text_rather_than_id(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [(1, text_a), (1, text_a), (None, text_b), (None, text_c)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    colliding_df = docs.withColumns(
        {name: lit(7) for name in ("key", "ranges", "removed")}
    )
    actual = records(remove_repeated_passages(colliding_df))
    assert sorted(row["kept_bytes"] for row in actual) == sorted(
        [b"", b"", text_b.encode(), text_c.encode()]
    )
    assert {(row["key"], row["ranges"]) for row in actual} == {(7, 7)}


def test_sample_table_matches_brute_force(spark, sample_dir):
    texts = by("doc_id", read_table(spark, sample_dir, "documents"), "text")
    actual = by("doc_id", repeated_passages(spark, sample_dir))
    for (doc_id, text), (ranges, kept_bytes) in zip(
        texts.items(), deduplicate_substrings_brute_force(texts.values(), 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(ranges),
            digest,
        ]
