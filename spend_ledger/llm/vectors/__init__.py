"""Cluster near-duplicate embeddings using a proximity graph with robust pruning."""

from spend_ledger.llm.vectors.dedup import IndexSettings, near_duplicate_vectors

__all__ = ["IndexSettings", "near_duplicate_vectors"]
