"""BPE encoding and decoding of DataFrame rows, without a shuffle.

Every function takes the path of a tokenizer file on any file system that Spark can read. Rows are processed
independently, so duplicate rows produce identical results. Other columns pass through unless they share a
name with an output column.
"""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from spend_ledger.llm.batches import apply_to_texts
from spend_ledger.llm.bpe.codec import Codec, load_codec, require_supported
from spend_ledger.llm.frames import wrap_row, unwrap_row
from spend_ledger.sources.files import read_text
from spend_ledger.sources.shipping import ship_library

ID_BYTES = 4


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`. Null or blank text yields an empty array.

    No special tokens are added, but any that appear literally in the text are encoded as special tokens.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    ids = apply_to_texts(
        docs.sparkSession, lambda texts: get_codec().encode(texts), "text", "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a `decoded` column with the space-separated tokens for `ids`. Null and unknown ids are skipped."""
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the equivalent of `encode_texts` followed by `decode_ids` in a single Python UDF."""
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    wrapped = wrap_row(
        docs,
        coded=apply_to_texts(
            docs.sparkSession, encode_decode, "text", "ids array<int>, decoded string"
        ),
    )
    return unwrap_row(wrapped, ids=col("coded.ids"), decoded=col("coded.decoded"))


def packed_ids(spark: SparkSession, tokenizer_path: str) -> Column:
    """Encode `text` as a binary column of little-endian 32-bit token ids, which Spark can slice and move cheaply."""
    get_codec = _broadcast_codec(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                ids.values.to_numpy().astype("<u4").tobytes()
                for ids in get_codec().encode(texts)
            ],
            pa.binary(),
        )

    return apply_to_texts(spark, encode, "text", "binary")


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    """Broadcast a tokenizer file, whose size is independent of the data, and return a function that loads its codec."""
    ship_library(spark)
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    require_supported(json.loads(definition.value))
    return lambda: load_codec(definition.value)
