"""Test that graph-based vector search has high recall and no false positives compared with brute force."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spend_ledger.llm.queries import embedding_duplicates, read_table
from spend_ledger.llm.vectors import IndexSettings, dedup, near_duplicate_vectors
from spend_ledger.llm.vectors.graph import FlatGraph
from tests.llm.support import find_connected_components
from tests.support import by, make_dataframe, records

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def embeddings(spark, vectors):
    rows = (
        {"vec_id": n, "embedding": list(vector), "label": 0}
        for n, vector in enumerate(vectors)
    )
    return make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)


def find_neighbors_brute_force(vectors, labels=0):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def compute_recall(result_df, adjacency):
    """Check for false positives, then return the fraction of true links found."""
    rows = [row for _, row in sorted(by("vec_id", result_df).items())]
    components = find_connected_components(
        range(len(adjacency)), zip(*np.nonzero(adjacency))
    )
    assert all(
        row["n_links"] <= true_degree
        for row, true_degree in zip(rows, adjacency.sum(axis=1), strict=True)
    )
    assert all(
        components[row["component_id"]] == components[row["vec_id"]] for row in rows
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)
    return sum(row["n_links"] for row in rows) / adjacency.sum()


def generate_vectors_with_duplicates(n_base_vectors, n_pairs, n_crowd=0):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(n_base_vectors, 32))
    near_duplicates = base_vectors[:n_pairs] + rng.uniform(
        0.05, 0.25, (n_pairs, 1)
    ) * rng.normal(size=(n_pairs, 32))
    dense_cluster = base_vectors[-1] + 0.13 * rng.normal(size=(n_crowd, 32))
    return rng.permutation(
        np.vstack(
            [base_vectors, near_duplicates, dense_cluster, base_vectors[[0] * 20]]
        )
    )


def test_recall_stays_high_across_many_shards_with_large_dense_cluster(spark):
    vectors = generate_vectors_with_duplicates(1_500, 500, n_crowd=1_000)
    result_df = near_duplicate_vectors(
        embeddings(spark, vectors), index=IndexSettings(shard_rows=200, attempts=1)
    )
    adjacency = find_neighbors_brute_force(vectors)
    assert compute_recall(result_df, adjacency) >= 0.98
    assert result_df.first().audited_recall >= 0.98
    n_components = len(
        set(
            find_connected_components(
                range(len(adjacency)), zip(*np.nonzero(adjacency))
            ).values()
        )
    )
    assert n_components <= result_df.filter("kept").count() <= n_components + 10


def test_audit_detects_low_recall_and_triggers_index_rebuild(spark):
    vectors = generate_vectors_with_duplicates(600, 300)
    low_recall_settings = IndexSettings(degree=2, beam=2, attempts=1)
    result_df = near_duplicate_vectors(
        embeddings(spark, vectors), index=low_recall_settings
    )
    assert result_df.first().audited_recall < 0.9
    rebuilt_df = near_duplicate_vectors(
        embeddings(spark, vectors), index=replace(low_recall_settings, attempts=4)
    )
    assert compute_recall(rebuilt_df, find_neighbors_brute_force(vectors)) >= 0.95


def test_dense_cluster_does_not_mask_missed_pairs_in_audit(spark, monkeypatch):
    def colocate_only_dense_cluster(points, *_):
        return points.selectExpr(
            "node",
            "copies",
            "vector",
            "IF(vector[0] > 0.5, 0, xxhash64(node)) AS shard",
        )

    monkeypatch.setattr(dedup, "overlapping_shards", colocate_only_dense_cluster)
    vectors = np.eye(32)[
        [0] * 60 + [*range(1, 21)] * 2
    ] + 0.001 * np.random.default_rng(0).normal(size=(100, 32))
    result_df = near_duplicate_vectors(
        embeddings(spark, vectors), index=IndexSettings(attempts=1)
    )
    assert result_df.first().audited_recall == pytest.approx(0.6)


def test_audit_sample_scales_with_table_size(spark):
    duplicate_pairs_df = spark.range(6_000).selectExpr(
        "unhex(md5(string(id))) AS node", "id DIV 2 AS space", "array(1D) AS vector"
    )
    neighbor_counts = by(
        "node",
        dedup._brute_force_sample(
            duplicate_pairs_df, 0.98, IndexSettings(audit_share=0.5)
        ),
        "true_neighbours",
    )
    assert len(neighbor_counts) == pytest.approx(3_000, rel=0.05)
    assert set(neighbor_counts.values()) == {1}


def test_recall_is_null_when_no_links_are_audited(spark):
    result_df = near_duplicate_vectors(embeddings(spark, np.eye(3)))
    assert (
        result_df.first().audited_recall,
        dict(result_df.dtypes)["audited_recall"],
    ) == (None, "double")


def test_link_found_only_in_later_shard_merges_components_and_counts_once(
    spark, monkeypatch
):
    # Each group has two near-duplicate pairs. With degree=1, the shard containing all groups links only within pairs.
    rng = np.random.default_rng(0)
    pair_centers = rng.normal(size=(20, 32)).repeat(2, axis=0) + 0.05 * rng.normal(
        size=(40, 32)
    )
    vectors = pair_centers.repeat(2, axis=0) + 0.005 * rng.normal(size=(80, 32))
    shard_assignments = [
        {"vector": list(vector), "shard": shard}
        for n, vector in enumerate(vectors)
        for shard in [0, 100 + n // 2] + [200 + n // 4] * (n % 2)
    ]
    shards_df = make_dataframe(
        spark, shard_assignments, "vector array<double>, shard long"
    )
    monkeypatch.setattr(
        dedup, "overlapping_shards", lambda points, *_: points.join(shards_df, "vector")
    )
    result_df = near_duplicate_vectors(
        embeddings(spark, vectors), index=IndexSettings(degree=1, beam=1, attempts=1)
    )
    expected = [(n, 3, n - n % 4) for n in range(80)]
    assert (
        sorted(result_df.select("vec_id", "n_links", "component_id").collect())
        == expected
    )


def test_sample_table_matches_brute_force(spark, sample_dir):
    rows = records(read_table(spark, sample_dir, "embeddings").orderBy("vec_id"))
    adjacency = find_neighbors_brute_force(
        np.array([row["embedding"] for row in rows]), [row["label"] for row in rows]
    )
    actual = by("vec_id", embedding_duplicates(spark, sample_dir))
    components = find_connected_components(
        range(len(adjacency)), zip(*np.nonzero(adjacency))
    )
    assert [(actual[n]["n_links"], actual[n]["component_id"]) for n in components] == [
        (adjacency[n].sum(), component_id) for n, component_id in components.items()
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_vector_with_cosine(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    # Each case is (vec_id, embedding, label, expected n_links, expected component_id).
    cases = [
        (1, [1.0, 0.0], 0, 4, 1),
        (1, [1.0, 0.0], 0, 4, 1),
        (None, [1e300, 0.0], 0, 4, 1),
        (3, [1e-300, -0.0], 0, 4, 1),
        (4, make_vector_with_cosine(0.98 + 1e-12), 0, 5, 1),
        (5, make_vector_with_cosine(0.98 - 1e-12), 0, 1, 1),
        (6, [-1.0, 0.0], 0, 0, 6),
        (7, [1.0, 0.0, 0.0], 0, 0, 7),
        (8, [1.0, 0.0], 1, 0, 8),
        *((9 + n, [1.0, 0.0], None, 0, 9 + n) for n in range(2)),
        *(
            (20 + n, vector, 0, 0, 20 + n)
            for n, vector in enumerate(invalid_vectors * 2)
        ),
    ]
    embeddings_df = make_dataframe(
        spark,
        [dict(zip(("vec_id", "embedding", "label"), case)) for case in cases],
        EMBEDDINGS_SCHEMA,
    )
    result_df = near_duplicate_vectors(
        embeddings_df.withColumns(
            {name: lit("mine") for name in ("node", "vector", "kept")}
        )
    )
    assert sorted(
        map(tuple, result_df.select("vec_id", "n_links", "component_id").collect()),
        key=str,
    ) == sorted(((vec_id, *expected) for vec_id, _, _, *expected in cases), key=str)


@pytest.mark.parametrize("size", [1, 2, 9, 500])
def test_graph_has_bounded_degree_and_links_most_nearest_neighbors(size):
    unit_vectors = np.random.default_rng(size).normal(size=(size, 16))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    graph = FlatGraph.build(unit_vectors, degree=16, beam=16)
    nearest_neighbors = (unit_vectors @ unit_vectors.T - 3 * np.eye(size)).argmax(
        axis=1
    )
    assert graph.edges.shape == (size, 16)
    assert (graph.edges == nearest_neighbors[:, None]).any(axis=1).mean() >= 0.98


def test_range_search_covers_dense_cluster_with_edges_pointing_to_center():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 64))
    vectors[:400] = vectors[0] + rng.uniform(0.03, 0.1, (400, 1)) * rng.normal(
        size=(400, 64)
    )
    graph = FlatGraph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=16, beam=16
    )
    assert (graph.range_search(0.92) >= 0.98)[
        find_neighbors_brute_force(vectors)
    ].mean() >= 0.99
