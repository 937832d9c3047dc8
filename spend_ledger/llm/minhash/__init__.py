"""Near-duplicate detection on word shingles, using MinHash LSH banding and sequential Bayesian verification."""

from spend_ledger.llm.minhash.dedup import (
    drop_near_duplicates,
    near_duplicate_documents,
)
from spend_ledger.llm.minhash.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_documents"]
