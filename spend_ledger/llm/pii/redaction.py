"""Select PII spans by calibrated probability thresholds and redact them, without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from spend_ledger.llm.arrays import let, prefix_scan
from spend_ledger.llm.frames import wrap_row, unwrap_row
from spend_ledger.llm.pii.candidates import PII_KINDS, find_candidate_spans
from spend_ledger.llm.pii.model import SpanModel

DEFAULT_THRESHOLD = 0.5
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Add a `spans` column with the PII detected anywhere in `text`, sorted by start offset.

    Each span has a `kind`, `start` and `end` as zero-based code point offsets, a `probability`, and a
    `certain` flag. Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers
    are certain and always included. Any other span is included if its probability meets the entry for its
    kind in `thresholds` (default 0.5) and it is not nested in another included span.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows give identical
    results. An existing `spans` column is overwritten, and other columns pass through.
    """
    return unwrap_row(_with_spans(docs, model, thresholds or {}), spans=col("spans"))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's kind. A null text stays null,
    and other columns pass through.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    return unwrap_row(_with_spans(docs, model, thresholds or {}), text=redacted)


def _with_spans(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float]
) -> DataFrame:
    candidates_df = wrap_row(
        docs, spans=find_candidate_spans(coalesce(col("text").cast("string"), lit("")))
    )
    # The first three fields are the sort key: a span follows any enclosing span and any certain span with equal bounds.
    fields = (
        "span.start, -span.end, NOT span.certain, span.kind, span.end, span.certain"
    )
    scored = expr(
        f"transform(spans, span -> struct({fields}, {model.probability} AS probability))"
    )
    threshold_map = create_map(
        *(
            lit(x)
            for kind in PII_KINDS
            for x in (kind, thresholds.get(kind, DEFAULT_THRESHOLD))
        )
    )
    accepted = F.filter(
        scored,
        lambda span: span["certain"]
        | (span["probability"] >= threshold_map[span["kind"]]),
    )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.certain | (span.end > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "probability", "certain")
            )
        )

    return candidates_df.withColumn(
        "spans", transform(let(sort_array(accepted), drop_nested_spans), to_output_span)
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span (0 for the first), then the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` with placeholders. Slicing the text as UTF-32 avoids scanning from the start for each offset."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text itself.
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, redact_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
