"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All stages except the last return the `documents` schema, with `n_chars`
recomputed when the text changes. See each operator for how it handles null text, duplicate rows and
empty tables. Input columns outside the `documents` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spend_ledger.llm.frames import materialize
from spend_ledger.llm.line_dedup import drop_boilerplate_lines
from spend_ledger.llm.minhash import Similarity, drop_near_duplicates
from spend_ledger.llm.packing import pack_documents
from spend_ledger.llm.pii import default_span_model, redact_personal_data
from spend_ledger.llm.quality import fit_quality_model, score_quality
from spend_ledger.llm.queries import default_tokenizer, read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a classifier trained on `labels`."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(docs.select(DOCUMENT_COLUMNS), model)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across otherwise distinct documents from the same source."""
    return _recompute_n_chars(drop_boilerplate_lines(docs.select(DOCUMENT_COLUMNS)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the first per group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), Similarity(shingle_words=5, threshold=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`."""
    return _recompute_n_chars(
        redact_personal_data(docs.select(DOCUMENT_COLUMNS), default_span_model(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each chunk's tokens and position."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", keep_one_per_group),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
