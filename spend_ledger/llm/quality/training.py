"""Train the quality classifier on a bounded sample of labelled documents."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spend_ledger.llm.batches import (
    Words,
    apply_to_texts,
    sizes_to_offsets,
    iter_text_slices,
)
from spend_ledger.llm.calibration import Calibration
from spend_ledger.llm.frames import materialize
from spend_ledger.llm.quality.features import N_FEATURES, ngram_features
from spend_ledger.llm.quality.scoring import QualityModel
from spend_ledger.sources.shipping import ship_library

_CALIBRATION_FOLDS = 5
_EXAMPLES_PER_TASK = 2_000
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 30


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Train a classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`: 1 is good, 0 is bad).

    Samples at most `max_examples` labelled ids by hash and holds out a fifth of them for probability
    calibration. Null labels, null texts and ids with conflicting labels are dropped. If an id has
    multiple texts, the first in sort order is used. If the training set lacks either class, returns
    a default model that scores every text 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels, max_examples))
    train_df = examples.where("NOT held_out").select("text", "label")
    class_counts = dict(train_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return QualityModel()

    ship_library(docs.sparkSession)
    schema = StructType().add("features", VectorUDT()).add("label", "double")
    features_df = train_df.repartition(
        sum(class_counts.values()) // _EXAMPLES_PER_TASK + 1
    ).mapInArrow(_vectorize, schema)
    lr_model = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=_MAX_ITERATIONS
    ).fit(features_df)
    model = QualityModel(
        lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
    )

    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(model.margins(texts, Words.of(texts)))

    holdout_df = examples.where("held_out").select(
        apply_to_texts(docs.sparkSession, compute_margins, "text", "double"), "label"
    )
    return replace(model, calibration=Calibration.fit(holdout_df.collect()))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    # Assign folds by text hash so duplicates of a training example cannot leak into the holdout set.
    return (
        labelled_docs.groupBy("doc_id", "label")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
        .withColumn("held_out", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0)
    )


def _vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield pa.record_batch(
                {
                    "features": _sparse_vectors(texts),
                    "label": batch["label"].slice(offset, len(texts)),
                }
            )
            offset += len(texts)


def _sparse_vectors(texts: pa.Array) -> pa.StructArray:
    """Return each text's features in Spark ML's sparse vector format: type 0, size, indices and values."""
    rows, columns, values = map(
        np.concatenate, zip(*ngram_features(texts, Words.of(texts)))
    )
    order = np.argsort(rows, kind="stable")
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    field_arrays = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), N_FEATURES, np.int32),
        pa.ListArray.from_arrays(offsets, columns[order].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values[order]),
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(field_arrays, vector_type.names).cast(vector_type)
