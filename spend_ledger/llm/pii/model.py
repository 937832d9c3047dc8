"""Gradient-boosted tree classifier for candidate spans, trained with Spark ML and applied as a SQL expression."""

import re
import weakref
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, explode, lit, pmod, xxhash64

from spend_ledger.llm.calibration import Calibration
from spend_ledger.llm.frames import materialize
from spend_ledger.llm.pii.candidates import find_candidate_spans
from spend_ledger.llm.pii.examples import generate_labelled_sentences
from spend_ledger.sources.workspace import create_literal_df

LABELLED_TEXTS_SCHEMA = (
    "text string, spans array<struct<kind string, start int, end int>>"
)

_CALIBRATION_FOLDS = 4
_DEFAULT_SENTENCES = 4_000
_default_models: weakref.WeakKeyDictionary[SparkContext, "SpanModel"] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class SpanModel:
    """A calibrated span classifier. `margin` is a SQL expression summing the trees for a candidate named `span`."""

    margin: str
    calibration: Calibration = Calibration()

    @property
    def probability(self) -> str:
        """SQL expression for the calibrated probability that `span` is PII."""
        return f"1 / (1 + exp(-({self.calibration.slope!r}D * ({self.margin}) + {self.calibration.intercept!r}D)))"


def fit_span_model(
    labelled_df: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 5,
) -> SpanModel:
    """Train a span model on rows with a `text` and all of its PII `spans` (`kind`, `start`, `end`).

    A candidate span is a positive example if it exactly matches a labelled span. At most `max_examples`
    candidates are sampled by hash, and those from a quarter of the texts are held out for calibration.
    Null texts and spans are treated as empty. Raises `ValueError` unless the training set has both
    positive and negative examples.
    """
    texts_df = labelled_df.select(coalesce("text", lit("")).alias("text"), "spans")
    candidates_df = texts_df.select(
        "spans",
        xxhash64("text").alias("draw"),
        explode(find_candidate_spans(col("text"))),
    )
    is_labelled = "exists(spans, known -> (known.kind, known.start, known.end) = (col.kind, col.start, col.end))"
    examples_df = candidates_df.selectExpr(
        "draw", "col AS span", f"double({is_labelled} IS TRUE) AS label"
    )
    sampled_df = materialize(examples_df.orderBy("draw", "span").limit(max_examples))
    is_holdout = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0

    train_df = sampled_df.filter(~is_holdout).select(
        array_to_vector(col("span.features")).alias("features"), "label"
    )
    if not 0 < (train_df.agg(avg("label")).first()[0] or 0) < 1:
        raise ValueError(
            "training needs proposed spans that are labelled and ones that are not"
        )
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(train_df)
    margin_sql = " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(model.treeWeights, model.trees)
    )
    holdout_df = sampled_df.filter(is_holdout).selectExpr(
        f"{margin_sql} AS margin", "label"
    )
    return SpanModel(margin_sql, Calibration.fit(holdout_df.collect()))


def default_span_model(spark: SparkSession) -> SpanModel:
    """Return the default model, trained on synthetic sentences and cached per Spark application."""
    if spark.sparkContext not in _default_models:
        sentences_df = create_literal_df(
            spark,
            generate_labelled_sentences(_DEFAULT_SENTENCES),
            LABELLED_TEXTS_SCHEMA,
        )
        _default_models[spark.sparkContext] = fit_span_model(sentences_df)
    return _default_models[spark.sparkContext]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in Spark ML's `toDebugString` output, a Predict leaf or an If/Else split, to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(span.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
