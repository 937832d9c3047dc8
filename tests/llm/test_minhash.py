"""Test that MinHash components match a brute-force pairwise comparison regardless of block size."""

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spend_ledger.llm.duplicates import find_components_by_contraction
from spend_ledger.llm.minhash import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_documents,
)
from spend_ledger.llm.minhash.blocks import spanning_links
from spend_ledger.llm.queries import document_duplicates, read_table
from spend_ledger.sources.shipping import ship_library
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import by, records

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def deduplicate_brute_force(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingle_sets[doc_id] = {
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        }
    links = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a
        and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b))
        and 100 * len(a & b) >= 85 * len(a | b)
    )
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in find_connected_components(
            shingle_sets, links
        ).items()
    }


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number}" for number in range(count))


@pytest.mark.parametrize("block_rows", [1_024, 8])
def test_components_match_brute_force(spark, block_rows):
    chain = [generate_text(1, 200)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], seed, 4))
    cluster = [
        replace_random_words(generate_text(2, 150), seed, seed % 6)
        for seed in range(90)
    ]
    long_text = generate_text(3, 200_000)
    boundary_texts = [
        make_numbered_words(*args)
        for args in (("a", 102), ("a", 87), ("b", 102), ("b", 86))
    ]
    short_texts = [
        "ONE",
        "one two",
        "One\ttwo",
        "two one",
        "É",
        "é",
        "a a a",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *boundary_texts,
        *chain[::2],
        *chain[1::2],
        *cluster,
    ]
    texts += [long_text, replace_random_words(long_text, 0, 99)]
    result_df = near_duplicate_documents(
        documents(spark, texts), TRIGRAM_SIMILARITY, block_rows
    )
    assert by("doc_id", result_df) == deduplicate_brute_force(dict(enumerate(texts)))


def test_sample_table_matches_brute_force(spark, sample_dir):
    texts = by("doc_id", read_table(spark, sample_dir, "documents"), "text")
    assert by(
        "doc_id", document_duplicates(spark, sample_dir)
    ) == deduplicate_brute_force(texts)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def count_candidate_pairs(shared_shingles):
        texts = [
            make_numbered_words(f"p{pair}_", count + 2)
            for pair in range(300)
            for count in (100, shared_shingles)
        ]
        filter_candidates = TRIGRAM_SIMILARITY.plausible_pairs(
            pa.RecordBatch.from_struct_array(TRIGRAM_SIMILARITY.sketch(pa.array(texts)))
        )
        return sum(
            len(filter_candidates(index, np.array([index + 1])))
            for index in range(0, len(texts), 2)
        )

    assert (count_candidate_pairs(85), count_candidate_pairs(60)) == (300, 0)


def test_link_count_is_linear_in_group_size(spark):
    ship_library(spark)
    members_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS node", "1L AS load"
    )
    links_df = spanning_links(
        members_df,
        members_df.select("node"),
        lambda _: lambda member, candidates: candidates,
        block_rows=500,
    )
    assert 19_999 <= links_df.count() < 20_200


def test_keeps_one_row_per_component_with_duplicate_ids_null_ids_and_column_name_collisions(
    spark,
):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (9, text_a),
    ]
    rows += [(5, text_b), (None, text_c), (7, None)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    colliding_df = docs.withColumns(
        {name: lit("mine") for name in ("key", "node", "component", "kept", "row")}
    )
    deduplicated_df = drop_near_duplicates(colliding_df)
    assert deduplicated_df.columns == colliding_df.columns
    assert sorted(
        (row["doc_id"] or 0, row["key"]) for row in records(deduplicated_df)
    ) == [(n, "mine") for n in (0, 5, 5, 7)]

    result_rows = near_duplicate_documents(colliding_df).collect()
    assignments = [
        (row.doc_id or 0, row.component_id or 0, row.kept) for row in result_rows
    ]
    assert sorted(assignments) == [
        (0, 0, True),
        (0, 5, False),
        *[(5, 5, True)] * 4,
        (7, 7, True),
        (9, 5, False),
    ]


def test_joins_texts_without_broadcast_when_row_is_heavily_duplicated(large):
    texts = {
        0: generate_text(0, 200),
        1: replace_random_words(generate_text(0, 200), 0, 1),
        2: generate_text(1, 200),
    }
    docs = documents(
        large,
        [{"doc_id": doc_id, "text": texts[doc_id]} for doc_id in (0, *[1] * 100, 2)],
    )
    actual = records(near_duplicate_documents(docs, TRIGRAM_SIMILARITY))
    assert len(actual) == 102
    assert {row["doc_id"]: row for row in actual} == deduplicate_brute_force(texts)


def test_chain_spanning_partitions_forms_one_component(large):
    ship_library(large)
    edges_df = (
        large.range(6_000)
        .filter("id != 1999")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    component_sizes_df = (
        find_components_by_contraction(edges_df).groupBy("component").count()
    )
    assert sorted(row["count"] for row in component_sizes_df.collect()) == [
        2_000,
        4_001,
    ]
