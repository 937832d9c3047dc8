"""Document quality filtering using count-based heuristics and a classifier trained on labelled documents."""

from spend_ledger.llm.quality.scoring import QualityModel, score_quality
from spend_ledger.llm.quality.training import fit_quality_model

__all__ = ["QualityModel", "fit_quality_model", "score_quality"]
