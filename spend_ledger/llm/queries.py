"""Queries that run the corpus operators with production settings on the full tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from spend_ledger.llm.bpe import round_trip
from spend_ledger.llm.html import extract_main_text
from spend_ledger.llm.line_dedup import drop_boilerplate_lines
from spend_ledger.llm.minhash import Similarity, near_duplicate_documents
from spend_ledger.llm.packing import pack_documents
from spend_ledger.llm.pii import default_span_model, find_personal_data
from spend_ledger.llm.pii.candidates import PII_KINDS
from spend_ledger.llm.quality import fit_quality_model, score_quality
from spend_ledger.llm.substrings import remove_repeated_passages
from spend_ledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    select_seed_hosts,
)
from spend_ledger.llm.vectors import near_duplicate_vectors

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, where `name` is `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the URI of the end-of-word BPE tokenizer in the `TOKENIZER_DIR` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to host reputation seeded from the same rules."""
    pages = read_table(spark, data_dir, "pages")
    reputation = compute_host_reputation(
        extract_host_links(pages), select_seed_hosts(pages, URL_RULES)
    )
    return classify_urls(pages.select("page_id", "url"), URL_RULES, reputation).drop(
        "url"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag whether it passes the count-based checks and a classifier trained on `labels`."""
    docs = _read_texts(spark, data_dir)
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans flagged `certain`."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in PII_KINDS))
        return array_join(
            transform(
                by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(
        _read_texts(spark, data_dir), default_span_model(spark)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(certain_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return round_trip(
        _read_texts(spark, data_dir), tokenizer or default_tokenizer()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across otherwise distinct documents from the same source."""
    return drop_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer or default_tokenizer()
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings, returning per-document removal counts and a digest of the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with three-word shingle similarity of at least 0.85."""
    return near_duplicate_documents(
        _read_texts(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
