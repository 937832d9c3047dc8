"""Test that sequence packing places every token exactly once and achieves a high fill ratio."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spend_ledger.llm.packing import assemble_sequences, pack_documents
from spend_ledger.llm.packing.patterns import shortest_pack_first
from spend_ledger.llm.queries import default_tokenizer, packed_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import by, records


def group_pieces(pieces, group_key, offset_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        assert [piece[offset_key] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group),
        ][:-1]
    return groups


def compute_fill_ratio(pieces, capacity=2048):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    sizes = [
        sum(piece["length"] for piece in sequence) for sequence in sequences.values()
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(sizes) <= capacity
    return sum(sizes) / (capacity * len(sizes))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_patterns_match_sequential_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 32:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(Counter(lengths), 32)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in patterns
        for length, n_pieces in pattern.runs
        for _ in range(n_pieces * pattern.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_pieces_reconstruct_document_tokens(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer().removeprefix("file://"))
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * size for size in (2_046, 2_047, 2_048, 4_095)),
        generate_text(0, 100_000),
    ]
    texts += [generate_text(seed, rng.randint(1, 900)) for seed in range(1, 200)]
    pieces = records(pack_documents(documents(spark, texts), default_tokenizer()))
    assert compute_fill_ratio(pieces) > 0.99
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (
            np.frombuffer(
                b"".join(piece["ids"] for piece in pieces_by_doc[doc_id]), "<u4"
            ).tolist()
            == expected_ids
        )
        assert {piece["doc_tokens"] for piece in pieces_by_doc[doc_id]} == {
            len(expected_ids)
        }


def test_splits_duplicate_documents_just_over_half_capacity(spark):
    docs = documents(spark, [{"doc_id": None, "text": "a " * 1_100}] * 400)
    colliding_df = docs.withColumns(
        {name: lit("mine") for name in ("ids", "length", "rank", "start")}
    )
    pieces = records(pack_documents(colliding_df, default_tokenizer()))
    assert sum(piece["length"] for piece in pieces) == 400 * 1_101
    assert compute_fill_ratio(pieces) > 0.99


@pytest.mark.parametrize(("words", "padding"), [(2, 13), (3, 0), (15, 0)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padding):
    pieces_df = pack_documents(
        documents(spark, ["a " * words]), default_tokenizer(), capacity=16
    )
    sequence = by(
        "sequence_id", assemble_sequences(pieces_df, capacity=16, padding_id=9)
    )[0]
    assert (
        np.frombuffer(sequence["ids"], "<u4").tolist()
        == [320] * words + [1] + [9] * padding
    )


def test_packs_sample_table_with_high_fill_ratio(spark, sample_dir):
    pieces = records(packed_pieces(spark, sample_dir))
    assert compute_fill_ratio(pieces) > 0.99
    assert (
        len(group_pieces(pieces, "doc_id", "start"))
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
