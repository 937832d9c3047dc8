"""Candidate span generation and feature extraction for PII detection.

The patterns limit backtracking: quantifiers are possessive, and a match can only begin at the start of a
run of matching characters. A megabyte of digits or letters is scanned in linear time without stack growth.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from spend_ledger.llm.arrays import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id")

# Keywords that indicate each PII kind, or a non-PII number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "address", "client", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "national_id": ("ssn", "social security", "tax id", "taxpayer"),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    *(
        "order",
        "invoice",
        "version",
        "isbn",
        "serial",
        "tracking",
        "part",
        "ticket",
        "build",
        "total",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
CONTEXT_CHARS = 32

_SPAN_TYPE = "struct<generator: int, kind: string, start: int, end: int, certain: boolean, features: array<double>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class SpanGenerator:
    """Generates candidate spans of one PII kind from the leftmost non-overlapping matches of `pattern`.

    `well_formed` validates a match. A valid match from a `strict` generator is treated as PII regardless
    of the model's score. `hint` is a cheaper prefilter regex, and must match within every match of `pattern`.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    well_formed: Callable[[Column], Column] = isnotnull
    strict: bool = False


SPAN_GENERATORS = (
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        strict=True,
    ),
    SpanGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        well_formed=_has_valid_octets,
        strict=True,
    ),
    SpanGenerator(
        "card", "[0-9](?:[ -]?[0-9])++", well_formed=_is_card_number, strict=True
    ),
    SpanGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", well_formed=_has_phone_length, strict=True
    ),
    # Obfuscated email addresses, e.g. "name [at] host [dot] org".
    SpanGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"[\[(](?i)at",
    ),
    SpanGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        hint=r":\p{XDigit}",
        well_formed=lambda value: value.contains("::") | (size(split(value, ":")) == 8),
    ),
    # Card or phone numbers that are mistyped, lack a country code, or are adjacent to another number.
    SpanGenerator(
        "card",
        r"[0-9](?<!\w.)[0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        well_formed=_is_card_number,
    ),
    SpanGenerator(
        "phone",
        r"(?=[+(0-9])(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?!\w)",
        well_formed=_has_phone_length,
    ),
    SpanGenerator(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text. Spans may overlap.

    Each span has a `generator`, a `kind`, `start` and `end` as zero-based code point offsets, a
    `certain` flag, and `features`.
    """
    empty = array().cast(f"array<{_SPAN_TYPE}>")
    spans_by_hint: dict[str, list[Column]] = {}
    for generator_id, generator in enumerate(SPAN_GENERATORS):
        spans_by_hint.setdefault(generator.hint, []).append(
            _match_spans(generator_id, generator, text, empty)
        )
    return concat(
        *(
            when(text.rlike(hint), concat(*spans)).otherwise(empty)
            for hint, spans in spans_by_hint.items()
        )
    )


def _match_spans(
    generator_id: int, generator: SpanGenerator, text: Column, empty: Column
) -> Column:
    """Return the candidate spans for one generator.

    Spark does not expose match offsets, so they are computed as a prefix sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(CONTEXT_CHARS))
            return struct(
                lit(generator_id).alias("generator"),
                lit(generator.kind).alias("kind"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                (lit(generator.strict) & generator.well_formed(value)).alias("certain"),
                _span_features(generator, before, value, after).alias("features"),
            )

        return transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            prefix_scan(segment_lengths, add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(empty)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), matches_to_spans)


def _span_features(
    generator: SpanGenerator, before: Column, value: Column, after: Column
) -> Column:
    """Build a numeric feature vector from the span's format and surrounding context."""

    def has_preceding_keyword(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b")

    features = [
        *(lit(generator.kind == kind) for kind in PII_KINDS),
        lit(generator.strict),
        generator.well_formed(value),
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit("[ .:-]")),
        value.rlike("^[+(]"),
        has_preceding_keyword(CONTEXT_KEYWORDS[generator.kind]),
        has_preceding_keyword(NEGATIVE_CONTEXT_KEYWORDS),
        before.rlike(r"[0-9][ .-]?\z"),
        after.rlike("^[ .-]?[0-9]"),
    ]
    return array(*(feature.cast("double") for feature in features))
