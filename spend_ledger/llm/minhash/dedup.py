"""Find near-duplicate documents in three steps. Only the last one shuffles text.

1. Group documents with identical shingle sets and pick one representative per group.
2. Build candidate components from representatives that share an LSH bucket and pass the sequential signature test.
3. Join in the text for each candidate component and verify its candidate pairs on their full shingle sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from spend_ledger.llm.batches import apply_to_texts
from spend_ledger.llm.duplicates import (
    find_components_by_contraction,
    with_duplicate_groups,
)
from spend_ledger.llm.frames import wrap_row, document_key, materialize, unwrap_row
from spend_ledger.llm.minhash.blocks import spanning_links
from spend_ledger.llm.minhash.similarity import SKETCH_SCHEMA, Similarity
from spend_ledger.operators.joins import lookup_join

BLOCK_ROWS = 1_024
# A document with more shingles than this counts as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 1_024


def near_duplicate_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`), returning `doc_id`, `n_shingles`, `component_id` and `kept` for each.

    `component_id` is the smallest id among transitively similar documents, and `kept` is true if the document
    has that id. Words are split on ASCII whitespace and compared after lowercasing A to Z.
    Null or blank text has no shingles and matches nothing. Every row counts as a document, so repeated rows
    are duplicates, and `component_id` is null only if every id in the component is null. Other columns are
    ignored. `block_rows` bounds per-task memory and does not affect the result.
    """
    return _group_near_duplicates(docs, similarity, block_rows).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicate_documents` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows with the same id and
    text are treated as one.
    """
    members = _group_near_duplicates(docs, similarity, block_rows)
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("key")
    representative_keys = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(first_key)
        .select("key")
    )
    keys_to_keep = representative_keys.unionByName(
        members.filter("component IS NULL").select("key")
    )
    return unwrap_row(
        wrap_row(docs, key=document_key())
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
    )


def _group_near_duplicates(
    docs: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    sketch = apply_to_texts(docs.sparkSession, similarity.sketch, "text", SKETCH_SCHEMA)
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    # Node ids are non-deterministic, but stable once materialized.
    with_node_ids = keyed_docs.select(
        "doc_id",
        "key",
        sketch.alias("sketch"),
        monotonically_increasing_id().alias("node"),
    )
    sketches = materialize(with_node_ids.select("doc_id", "key", "node", "sketch.*"))
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"))
    )

    candidate_components = _find_candidate_components(
        sketches, representatives, similarity, block_rows
    )
    texts = keyed_docs.select(
        "key", make_valid_utf8("text").alias("text")
    ).dropDuplicates(["key"])
    with_signatures = candidate_components.join(
        sketches.select("node", "key", "n_shingles", "signature"), "node"
    )
    candidates = materialize(with_signatures.join(texts, "key"))
    load = least(ceil(col("n_shingles") / _SHINGLES_PER_ROW), lit(block_rows))
    members = candidates.select(
        col("component").alias("group"), "node", load.alias("load")
    )
    edges = spanning_links(
        members,
        candidates.select("node", "signature", "text"),
        similarity.similar_pairs,
        block_rows,
    )

    documents = lookup_join(
        sketches.select("doc_id", "key", "n_shingles", "digest"),
        representatives,
        ["digest"],
    )
    return with_duplicate_groups(documents.drop("digest"), edges, "doc_id")


def _find_candidate_components(
    sketches: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    block_rows: int,
) -> DataFrame:
    """Return the `component` of each `node` that has a candidate match in one of its LSH buckets."""
    representative_sketches = sketches.join(representatives, "node", "left_semi")
    bucket_entries = representative_sketches.select(
        explode("buckets").alias("group"), "node"
    )
    shared_buckets = (
        bucket_entries.groupBy("group").count().filter("count > 1").select("group")
    )
    members = materialize(
        lookup_join(bucket_entries, shared_buckets, ["group"], "inner").selectExpr(
            "*", "1L AS load"
        )
    )
    signatures = sketches.select("node", "signature")
    return find_components_by_contraction(
        spanning_links(members, signatures, similarity.plausible_pairs, block_rows)
    )
