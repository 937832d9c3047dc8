"""Group free-text errors by recurring root cause using log template mining.

IDs, counts and timestamps are masked first, reducing millions of messages to a few *patterns*. If
several patterns of one error type differ only at the same token position, such as a table or host name,
that token is also masked to form their *template*. Each pattern gets one template that it matches
directly, so similar messages are never merged transitively. Patterns are grouped by a hash of their other
tokens, avoiding pairwise comparison. A cause is a template plus the stack frame that raised the error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from spend_ledger.functions.json_values import may_contain_field
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.logs import with_json_fields
from spend_ledger.sources.workspace import materialize

WILDCARD = "<*>"

# Minimum fraction of a pattern's tokens that must match its template.
MIN_SIMILARITY = 0.8
# Two values at one position, such as "exceeded" and "expired", may well be distinct causes. More indicate a variable.
MIN_VARIABLE_CARDINALITY = 3

# Matches a word, path or address that contains a digit.
_VARIABLE_PATTERN = r"(?<![\w.:/@-])(?=[\w.:/@-]*\d)[\w.:/@-]+"


def extract_error_patterns(logs: DataFrame) -> DataFrame:
    """Return deduplicated logs that have an error detail or stack trace, with `pattern`, `origin` and a trace hash.

    The pattern is derived from the full detail, falling back to the full trace. The origin is the
    innermost stack frame: the last frame of a Python trace, or the first of any other.
    """
    error_logs = logs.filter(
        may_contain_field("json_fields", "error_detail")
        | may_contain_field("json_fields", "stack_trace")
    )
    masked_detail = regexp_replace(
        expr("nullif(error_detail, '')"), _VARIABLE_PATTERN, WILDCARD
    )
    # Preserve frame names; only their line numbers change between releases.
    masked_trace = regexp_replace("stack_trace", r"\b\d+\b", WILDCARD)

    def extract_frame(prefix: str, index: int) -> Column:
        return try_element_at(
            regexp_extract_all(masked_trace, lit(rf"(?m)^[ \t]*({prefix}.*)"), 1),
            lit(index),
        )

    return (
        with_json_fields(error_logs, "error_type", "error_detail", "stack_trace")
        .withColumn(
            "pattern",
            trim(regexp_replace(coalesce(masked_detail, masked_trace), r"\s+", " ")),
        )
        .filter("pattern != ''")
        .select(
            "log_id",
            "deployment_id",
            "ts",
            "error_type",
            "pattern",
            expr("xxhash64(coalesce(error_type, ''), pattern) AS pattern_id"),
            coalesce(extract_frame('File "', -1), extract_frame("at ", 1)).alias(
                "origin"
            ),
            when(isnotnull("stack_trace"), xxhash64(masked_trace)).alias("trace_id"),
        )
        .distinct()
    )


def assign_error_causes(logs: DataFrame) -> DataFrame:
    """Return the output of `extract_error_patterns` with a `cause_id` and the template as `cause`.

    A missing origin is filled with the most frequent origin for the same template.
    """
    errors = materialize(extract_error_patterns(logs))
    templates = materialize(
        _extract_templates(
            errors.select("pattern_id", "error_type", "pattern").distinct()
        )
    )
    templated_errors = lookup_join(errors, templates, ["pattern_id"])
    most_common_origins = (
        templated_errors.dropna(subset="origin")
        .groupBy("error_type", "cause", "origin")
        .count()
        .groupBy("error_type", "cause")
        .agg(expr("max(struct(count, origin)).origin AS usual_origin"))
    )
    return (
        lookup_join(templated_errors, most_common_origins, ["error_type", "cause"])
        .withColumn("origin", coalesce("origin", "usual_origin"))
        .withColumn(
            "cause_id", expr("xxhash64(coalesce(error_type, ''), cause, origin)")
        )
        .drop("usual_origin")
    )


def summarize_error_causes(errors_with_causes: DataFrame) -> DataFrame:
    """Return one row per cause with occurrence and distinct counts, first and last seen times, and an example log ID."""
    return errors_with_causes.groupBy("cause_id", "error_type", "cause", "origin").agg(
        expr("count(*) AS occurrences"),
        expr("count(DISTINCT deployment_id) AS deployments"),
        expr("count(DISTINCT pattern_id) AS wordings"),
        expr("count(DISTINCT trace_id) AS stack_traces"),
        expr("min(ts) AS first_seen"),
        expr("max(ts) AS last_seen"),
        expr("min(log_id) AS example_log_id"),
    )


def _extract_templates(patterns: DataFrame) -> DataFrame:
    """Derive each pattern's template (`cause`) by masking its highest-cardinality variable token, if any."""
    tokenized = patterns.withColumn("words", split("pattern", " "))
    candidates = _build_masked_token_keys(
        tokenized.filter(1 - 1 / size("words") >= MIN_SIMILARITY)
    )
    variable_keys = (
        candidates.groupBy("key")
        .count()
        .filter(col("count") >= MIN_VARIABLE_CARDINALITY)
    )
    mask_positions = (
        lookup_join(candidates, variable_keys, ["key"], "inner")
        .groupBy("pattern_id")
        .agg(expr("max(struct(count, position)).position AS variable"))
    )
    masked_tokens = f"transform(words, (word, position) -> IF(position = variable, '{WILDCARD}', word))"
    return tokenized.join(mask_positions, "pattern_id", "left").selectExpr(
        "pattern_id", f"array_join({masked_tokens}, ' ') AS cause"
    )


def _build_masked_token_keys(patterns: DataFrame) -> DataFrame:
    """Build a `key` for each pattern and token `position` by hashing the error type and all the other tokens."""
    return (
        patterns.withColumn(
            "hashes",
            expr("transform(words, (word, position) -> xxhash64(position, word))"),
        )
        .withColumn(
            "whole",
            expr(
                "aggregate(hashes, xxhash64(error_type, size(words)), (all, one) -> all ^ one)"
            ),
        )
        .selectExpr("pattern_id", "whole", "posexplode(hashes) AS (position, word)")
        .selectExpr("pattern_id", "position", "xxhash64(position, whole ^ word) AS key")
    )
