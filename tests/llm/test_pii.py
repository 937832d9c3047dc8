"""Tests for regex-based and model-based PII detection and redaction. All names and numbers are synthetic."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from spend_ledger.llm.pii import (
    default_span_model,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from spend_ledger.llm.pii.examples import generate_labelled_sentences
from spend_ledger.llm.pii.model import LABELLED_TEXTS_SCHEMA
from spend_ledger.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import by, make_dataframe, records


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "\ufeff𝒳 write to ann.b@mail.example.org,\ufeff é": "\ufeff𝒳 write to [EMAIL],\ufeff é",
    "10.0.0.255 and 10.0.0.256": "[IP] and 10.0.0.256",
    "paid with 4111 1111 1111 1111.": "paid with [CARD].",
    "it was 4111111111111112 then": "it was 4111111111111112 then",
    "my card number 4111111111111112 then": "my card number [CARD] then",
    "see 4111 1111 1111 1111 12.5": "see [CARD] 12.5",
    "+1 (338) 555-7198 90.218.187.176": "[PHONE] [IP]",
    "ring (212) 555-0147 today": "ring [PHONE] today",
    "phone: 2125550147": "phone: [PHONE]",
    "order 2125550147": "order 2125550147",
    "ann [at] example [dot] org": "[EMAIL]",
    "from 2001:db8::8a2e:7334 at 12:30:45": "from [IP] at 12:30:45",
    "ssn 219-29-4999": "ssn [NATIONAL_ID]",
    "+49 30 1234567@example.org": "[PHONE]",
}


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_rule_based_spans_match_reference_detectors(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *"0123456789" * 2,
        *"..--  @@++()a_%é𝒳\n",
        "4111111111111111",
        "a@b.c",
        "1.2.3.4",
        "00255",
        "+1 (22) 333",
    ]
    texts = [*EDGE_CASE_TEXTS, *REDACTION_CASES, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1_500)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = by("doc_id", personal_data_spans(spark, str(tmp_path)))

    for doc_id, text in enumerate(texts):
        expected = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        }
        spans = [span for kind_spans in expected.values() for span in kind_spans]
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert [actual[doc_id][f"n_{kind}"] for kind in expected] == list(
            map(len, expected.values())
        )
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))


def test_redacts_based_on_format_and_context(spark, model):
    cases = REDACTION_CASES | {
        text: text for text in [*EDGE_CASE_TEXTS, generate_text(1, 500)]
    }
    redacted_df = redact_personal_data(documents(spark, cases), model)
    assert by("doc_id", redacted_df, "text") == dict(enumerate(cases.values()))
    assert not re.search("Python|Exchange", get_physical_plan(redacted_df))


def test_high_precision_and_recall_on_held_out_sentences(spark, model):
    labelled_df = make_dataframe(
        spark, generate_labelled_sentences(1_500, seed=1), LABELLED_TEXTS_SCHEMA
    ).withColumnRenamed("spans", "truth")
    rows = records(find_personal_data(labelled_df, model))
    true_spans, predicted_spans = (
        {
            (n, span["kind"], span["start"], span["end"])
            for n, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("truth", "spans")
    )
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_thresholds_filter_model_spans_but_not_rule_based_spans(spark, model):
    docs = documents(spark, ["(212) 555-0147 or +1 212 555 0147"])
    [row] = records(redact_personal_data(docs, model, thresholds={"phone": 1.0}))
    assert row["text"] == "(212) 555-0147 or [PHONE]"


def test_handles_long_character_runs_and_many_matches(spark, model):
    long_runs = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "1." * 3 + "9" * 100_000,
    ]
    texts = [*long_runs, "x@y" + ".z" * 100_000, "é a@b.org " * 20_000]
    redacted = by(
        "doc_id", redact_personal_data(documents(spark, texts), model), "text"
    )
    assert redacted == dict(enumerate([*long_runs, "[EMAIL]", "é [EMAIL] " * 20_000]))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    docs = documents(spark, [{"doc_id": None, "text": "a@b.org"}] * 2)
    actual = records(
        find_personal_data(
            docs.withColumns({name: lit(7) for name in ("spans", "span", "row")}), model
        )
    )
    assert [(row["spans"][0]["end"], row["span"], row["row"]) for row in actual] == [
        (7, 7, 7)
    ] * 2


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="labelled"):
        fit_span_model(
            make_dataframe(
                spark, [{"text": "order 12"}, {"text": None}], LABELLED_TEXTS_SCHEMA
            )
        )
