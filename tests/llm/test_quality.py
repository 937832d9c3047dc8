"""Test quality metrics against a Python reference and evaluate the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spend_ledger.llm.calibration import Calibration
from spend_ledger.llm.quality import QualityModel, fit_quality_model, score_quality
from spend_ledger.llm.queries import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import by, make_dataframe, records

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_python_reference(spark):
    phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \n<a|b> #1 $%&*",
        generate_text(2, 19),
        generate_text(2, 20),
        phrase,
        phrase,
    ]
    texts += [
        f"{phrase} {generate_text(3, n_filler_words)} {phrase}"
        for n_filler_words in (41, 42)
    ]
    texts.append(generate_text(4, 400_000) + " " + generate_text(4, 1_000))
    scored = by("doc_id", score_quality(documents(spark, texts), QualityModel()))
    for doc_id, text in enumerate(texts):
        assert compute_expected_counts(text).items() <= scored[doc_id].items()
        assert scored[doc_id]["kept"] != scored[doc_id]["base_failed"]


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    model = fit_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    held_out_df = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    scored_rows = records(score_quality(held_out_df, model).filter("NOT base_failed"))
    probabilities, true_labels = (
        np.array([row[name] for row in scored_rows])
        for name in ("quality_probability", "quality")
    )
    assert (true_labels == 0).sum() >= 5
    assert (probabilities[true_labels == 1] >= 0.5).mean() >= 0.98
    assert (probabilities[true_labels == 0] < 0.5).mean() >= 0.9
    assert ((probabilities - true_labels) ** 2).mean() < 0.02


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(0, 1), (1, 0), (1, 1), (2, None), (None, 0), (9, 0)]],
    ids=["none", "one class", "conflicting, null and unknown"],
)
def test_falls_back_to_heuristics_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [generate_text(seed, 30) for seed in range(3)] + [None])
    model = fit_quality_model(
        docs,
        make_dataframe(
            spark,
            [{"doc_id": n, "quality": label} for n, label in labels],
            LABELS_SCHEMA,
        ),
    )
    assert by("doc_id", score_quality(docs, model), "kept") == {
        0: True,
        1: True,
        2: True,
        3: False,
    }


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = documents(spark, [{"doc_id": None, "text": generate_text(1, 30)}] * 2)
    colliding_df = docs.withColumns(
        {name: lit("mine") for name in ("kept", "n_words", "measures", "row")}
    )
    scored_df = score_quality(colliding_df, QualityModel()).select(
        "kept", "n_words", "measures", "row"
    )
    assert scored_df.collect() == [(True, 30, "mine", "mine")] * 2


def test_calibration_recovers_true_parameters_and_smooths_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    fitted = Calibration.fit(
        list(
            zip(
                margins,
                rng.random(len(margins)) < Calibration(3, -1).probability(margins),
            )
        )
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.1)
    separable_fit = Calibration.fit([(-5, 0)] * 8 + [(5, 1)] * 8)
    assert separable_fit.probability(np.array([-5, 5])) == pytest.approx([0.1, 0.9])
    assert Calibration.fit([]) == Calibration.fit([(2, 1)]) == Calibration()
