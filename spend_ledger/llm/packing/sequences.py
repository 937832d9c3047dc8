"""Split tokenized documents into pieces and join each piece to its slot in a packing pattern."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from spend_ledger.llm.bpe.columns import ID_BYTES, packed_ids
from spend_ledger.llm.frames import materialize
from spend_ledger.llm.packing.patterns import plan_packs, shortest_pack_first, slots

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "length",
            "first_rank",
            "end_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    separator_id: int = 1,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) and pack them into sequences of at most `capacity` tokens.

    `separator_id` is appended to each document, so a null or blank text yields only that token. Each
    document fills as many full sequences as it can, and its remainder (the tail) is packed with other
    tails. Tails are split further only if padding would otherwise exceed `max_padding` of all tokens.

    Returns one row per piece: `doc_id`; `start`, its token offset in the document; `length`; `ids_crc32`;
    `doc_tokens`; a zero-based `sequence_id`; `offset` in that sequence; and `ids`, as little-endian 32-bit
    integers. If `ids` is dropped, no tokens are shuffled. Every input row is packed, even if its id is
    null or duplicated, and other columns are ignored.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive and max_padding not negative")
    spark = docs.sparkSession
    ids = concat(packed_ids(spark, tokenizer), lit(_token_id_to_bytes(separator_id)))
    encoded_df = docs.select("doc_id", ids.alias("ids"))
    tokens_df = materialize(
        encoded_df.withColumn("doc_tokens", expr(f"length(ids) DIV {ID_BYTES}"))
    )

    # Safe to collect: at most `capacity` rows.
    histogram = (
        tokens_df.groupBy((col("doc_tokens") % capacity).alias("tail"))
        .agg(count("*").alias("documents"), F.sum("doc_tokens").alias("tokens"))
        .collect()
    )
    tail_counts = {row.tail: row.documents for row in histogram}
    n_full_sequences = (
        sum(row.tokens - row.tail * row.documents for row in histogram) // capacity
    )
    max_length, patterns = plan_packs(
        tail_counts, capacity, max_padding * sum(row.tokens for row in histogram)
    )
    # The slot count is bounded by the capacity, but still too large to inline in the query plan.
    slot_rows = list(
        slots(shortest_pack_first({capacity: n_full_sequences}, capacity) + patterns)
    )
    slots_df = materialize(
        spark.createDataFrame(pa.Table.from_pylist(slot_rows, _SLOT_SCHEMA))
    )

    joined_df = _rank_within_length(_pieces(tokens_df, capacity, max_length)).join(
        broadcast(slots_df), "length"
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per `sequence_id`: `n_tokens`, `piece_lengths` and `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two and it can be batched as is.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = call_function(
        "rpad",
        unpadded_ids,
        lit(capacity * ID_BYTES),
        lit(_token_id_to_bytes(padding_id)),
    )
    ids = when(bit_count("n_tokens") == 1, unpadded_ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        ids.alias("ids"),
    )


def _pieces(tokens_df: DataFrame, capacity: int, max_length: int) -> DataFrame:
    """Split each document into full sequences, followed by tail pieces of at most `max_length` tokens."""
    tail_start = f"(doc_tokens - doc_tokens % {capacity})"
    starts = f"array_union(sequence(0L, {tail_start}, {capacity}), sequence({tail_start}, doc_tokens, {max_length}))"
    return (
        tokens_df.selectExpr("*", f"explode({starts}) AS start")
        .filter("start < doc_tokens")
        .withColumn(
            "length",
            expr(
                f"least(doc_tokens - start, if(start < {tail_start}, {capacity}, {max_length}))"
            ),
        )
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
            ),
        )
        .withColumn("ids_crc32", crc32("ids"))
    )


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among pieces of the same length.

    Many pieces can share a length, so the key is salted with `lane` to avoid skew. Pieces are ranked
    within each salt bucket, and only the bucket counts are summed per length.
    """
    n_buckets = int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces_df.withColumn(
        "lane", pmod(xxhash64("doc_id", "doc_tokens", "start"), lit(n_buckets))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - col(
        "count"
    )
    offsets_df = materialize(
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("earlier"))
    )
    window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "doc_tokens", "start", "ids_crc32"
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", col("earlier") + row_number().over(window) - 1
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")
