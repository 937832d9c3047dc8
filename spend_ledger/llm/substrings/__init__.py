"""Exact substring deduplication of a corpus, using suffix arrays over content-defined shards."""

from spend_ledger.llm.substrings.dedup import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
