"""User-defined alert rules: Spark SQL templates with placeholders for tables and months."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from string import Formatter

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from spend_ledger.errors import InvalidTemplateError, InvalidQueryError
from spend_ledger.functions.text import format_row
from spend_ledger.sources.plan_inspection import calls_external_code


def route_rules(rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each rule's effective `channel`. Overrides take precedence, and disabled rules get null."""
    channel_overrides = overrides.selectExpr("rule_name", "channel AS override")
    return (
        rules.join(channel_overrides, "rule_name", "left")
        .withColumn("channel", expr("IF(enabled, coalesce(override, channel), NULL)"))
        .drop("override")
    )


@contextmanager
def table_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[dict[str, str]]:
    """Register DataFrames as uniquely named temp views and yield a mapping from placeholder to view name."""
    view_names = {
        placeholder: f"{placeholder}_{uuid.uuid4().hex}" for placeholder in tables
    }
    try:
        for placeholder, df in tables.items():
            df.createTempView(view_names[placeholder])
        yield view_names
    finally:
        for name in view_names.values():
            spark.catalog.dropTempView(name)


def bind_template(template: str, bindings: Mapping[str, str]) -> str:
    """Replace each `{placeholder}` with its binding and unescape doubled braces."""
    try:
        parts = list(Formatter().parse(template))
    except ValueError as error:
        raise InvalidTemplateError(f"unpaired brace: {error}") from error
    for _, name, spec, conversion in parts:
        if name is not None and (name not in bindings or spec or conversion):
            raise InvalidTemplateError(
                f"unknown placeholder {{{name}}}; the known ones are {', '.join(bindings)}"
            )
    return template.format_map(bindings)


def run_sql_rule(
    spark: SparkSession, template: str, bindings: Mapping[str, str]
) -> DataFrame:
    """Return a rule's hits as a lazy DataFrame. Raise `InvalidQueryError` rather than run SQL that may modify data."""
    query = bind_template(template, bindings).rstrip("; \t\r\n")
    try:
        # `spark.sql` executes commands eagerly, so validate first: only a query parses inside parentheses.
        spark.sql(f"(\n{query}\n)")
        hits = spark.sql(query)
    except ParseException as error:
        raise InvalidQueryError(f"not a single query: {error.getMessage()}") from error
    if calls_external_code(hits):
        raise InvalidQueryError("a rule may not run scripts or Java methods")
    return hits


def summarize_hits(hits: DataFrame, max_rows: int) -> tuple[int, list[str]]:
    """Return the hit count and the first `max_rows` hits formatted as text, in query order."""
    # Rename columns by position, since a rule may return arbitrary or duplicate column names.
    renamed = hits.toDF(*(f"cell_{position}" for position in range(len(hits.columns))))
    formatted = renamed.select(
        format_row(renamed.schema.fields, hits.columns).alias("line")
    )
    # The IDs increase in result order, and their lower 33 bits hold the 0-based row index within the partition.
    # This lets a single pass count the hits and collect the first `max_rows` of each partition.
    preview_expr = (
        f"IF(position % {2**33} < {max_rows:d}, struct(position, line), NULL)"
    )
    summary = formatted.withColumn(
        "position", monotonically_increasing_id()
    ).selectExpr(
        "count(*) AS hits",
        f"slice(sort_array(collect_list({preview_expr})), 1, {max_rows:d}).line AS first",
        # Force evaluation of every row. A count alone would prune the columns and miss errors beyond the preview.
        "max(length(line))",
    )
    hit_count, preview_lines, _ = summary.first()
    return hit_count, preview_lines
