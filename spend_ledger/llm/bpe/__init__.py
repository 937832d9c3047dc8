"""Byte-pair encoding and decoding with the vocabulary of a pretrained tokenizer."""

from spend_ledger.llm.bpe.columns import (
    decode_ids,
    encode_texts,
    packed_ids,
    round_trip,
)

__all__ = ["decode_ids", "encode_texts", "packed_ids", "round_trip"]
