"""Score document quality in Arrow batches and flag the documents that pass fixed thresholds."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spend_ledger.llm.batches import Words, apply_to_texts
from spend_ledger.llm.calibration import Calibration
from spend_ledger.llm.frames import wrap_row, unwrap_row
from spend_ledger.llm.quality.features import N_FEATURES, ngram_features, text_counts

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on hashed n-grams. The default instance is untrained and predicts 0.5 for every text."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(N_FEATURES, np.float32)
    )
    intercept: float = 0.0
    calibration: Calibration = Calibration()

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the uncalibrated log odds that each text is high quality."""
        return self.intercept + sum(
            np.bincount(
                features.rows,
                features.values * self.weights[features.columns],
                len(texts),
            )
            for features in ngram_features(texts, words)
        )

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's counts and its calibrated probability of being high quality."""
        words = Words.of(texts)
        metrics = text_counts(texts, words) | {
            "probability": self.calibration.probability(self.margins(texts, words))
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Score each row's `text`, adding counts, `quality_probability`, `base_failed` and `kept` without a shuffle.

    Words are separated by ASCII whitespace. The counts are `n_words`; `word_chars`, the code points in those
    words; `n_symbols`, the characters in `#*$%&|<>`; `n_dup_lines`, the non-blank lines that duplicate an
    earlier line; and `n_repeat_words`, the words in 8-grams that occur more than once in the text.

    `base_failed` means fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated
    8-grams. Other documents are marked `kept` if their probability is at least `min_probability`. A null or
    blank text has no words and fails. Rows are scored independently, so duplicate rows get identical scores.
    Input columns pass through unless overwritten by an added column of the same name.
    """
    schema = (
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", probability double"
    )
    metrics_df = wrap_row(
        docs, measures=apply_to_texts(docs.sparkSession, model.measure, "text", schema)
    )
    counts = {name: col("measures")[name] for name in _COUNT_COLUMNS}
    probability = col("measures.probability")
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    fails_heuristics = (counts["n_words"] < min_words) | is_repetitive
    is_accepted = ~fails_heuristics & (probability >= min_probability)
    return unwrap_row(
        metrics_df,
        **counts,
        base_failed=fails_heuristics,
        kept=is_accepted,
        quality_probability=probability,
    )
