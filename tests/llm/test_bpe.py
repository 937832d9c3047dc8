"""Tests that BPE encoding and decoding match the `tokenizers` library token for token."""

import hashlib
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spend_ledger.llm.bpe import decode_ids, encode_texts, round_trip
from spend_ledger.llm.bpe.codec import load_codec
from spend_ledger.llm.queries import default_tokenizer, read_table, token_digests
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import by, make_dataframe, records

EDGE_CASE_INPUTS = [
    "It's 'sup DON'T!'s we'll've 12.5%",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endoftext",
    "İstanbul ΣΑΣ é \u0301 ﬁ ½ ²3 日本語\u3000テスト 👩\u200d👩\u200d👧 \x1c\x85",
    *("a" * length for length in (63, 64, 65, 1_001)),
    "".join(Random(0).choices("etaoinsh", k=50_000)),
    "!?" * 5_000,
]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def encode_and_decode_reference(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_matches_reference_for_edge_cases_and_long_texts(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_INPUTS, generate_text(1, 400_000)]
    actual = by("doc_id", round_trip(documents(spark, texts), default_tokenizer()))
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id]["ids"],
            actual[doc_id]["decoded"],
        ) == encode_and_decode_reference(library, text)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aes't .,!\"1<éÉ\u0301\n"), max_size=20))
def test_encoding_matches_reference_for_arbitrary_text(definition, library, texts):
    assert load_codec(definition).encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_and_decode_reference(library, text)[0] for text in texts
    ]


def test_encoding_matches_reference_for_latin_characters_in_every_position(
    definition, library
):
    text = " ".join(
        f"{char} a{char}B {char}. 1{char} '{char}" for char in map(chr, range(0x250))
    )
    assert load_codec(definition).encode(pa.array([text])).to_pylist() == [
        encode_and_decode_reference(library, text)[0]
    ]


def test_token_digests_match_reference_for_all_documents(spark, sample_dir, library):
    actual = by("doc_id", token_digests(spark, sample_dir))
    for doc_id, text in by(
        "doc_id", read_table(spark, sample_dir, "documents"), "text"
    ).items():
        ids, decoded = encode_and_decode_reference(library, text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]
        assert list(actual[doc_id].values()) == [doc_id, len(ids), *digests]


def test_decoding_skips_null_and_unknown_ids(spark):
    id_lists = [None, [], [320, None, -1, 10**6, 49407]]
    df = make_dataframe(
        spark,
        [{"n": n, "ids": ids} for n, ids in enumerate(id_lists)],
        "n int, ids array<int>",
    )
    assert by("n", decode_ids(df, default_tokenizer()), "decoded") == {
        0: "",
        1: "",
        2: "a</w> <|endoftext|>",
    }


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(spark, [{"doc_id": None, "text": "A"}] * 2).withColumns(
        {"ids": lit("x"), "coded": lit(7)}
    )
    decoded_df = decode_ids(
        encode_texts(docs_df, default_tokenizer()), default_tokenizer()
    )
    assert records(decoded_df) == records(round_trip(docs_df, default_tokenizer()))
    assert [(row["ids"], row["coded"]) for row in records(decoded_df)] == [
        ([320], 7)
    ] * 2


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        encode_texts(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        )
