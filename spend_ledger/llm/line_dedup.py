"""Remove site boilerplate: lines that repeat across otherwise distinct pages of the same host.

Aggregations use only line hashes and lengths. Text is shuffled at most once, and not at all if the
boilerplate table is small enough for Spark to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spend_ledger.llm.arrays import sorted_contains
from spend_ledger.llm.frames import wrap_row, salted_lookup, materialize, unwrap_row
from spend_ledger.operators.joins import lookup_join

_WHITE_SPACE = " \t\x0b\x0c\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    ratio: float = 0.0005,
    min_pages: int = 3,
    template_ratio: float = 0.05,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `ratio` of the pages with the same `host`.

    A line must also appear on at least `min_pages` pages; otherwise a small site would lose all its text.
    Duplicate articles also repeat lines, and those must be preserved. Template lines, which appear on more than
    `template_ratio` of the pages, are removed outright. Other frequent lines are removed only if most pages
    containing them are originals: pages with more characters in infrequent lines than in frequent non-template lines.

    Lines are split on line feeds and trimmed for comparison; blank lines are preserved.
    A line is counted once per page, but all its occurrences are removed. Every row counts as a page, including
    duplicates and rows without text, and null hosts are grouped together. All rows are returned, with
    `n_dropped_lines` added and other columns unchanged; null text stays null.
    """
    pages = wrap_row(docs, host=col(host), text=col("text"))
    fingerprints = materialize(
        pages.select(
            "host",
            F.hash(_salt_source(docs)).alias("spread"),
            _line_fingerprints("text").alias("lines"),
        )
    )
    boilerplate = materialize(
        _find_boilerplate_hashes(fingerprints, ratio, min_pages, template_ratio)
    )
    joined = salted_lookup(
        pages.drop("text"), boilerplate, ["host"], _salt_source(docs)
    )
    with_lines = joined.select(
        "row", "boilerplate", split("row.text", "\n").alias("lines")
    )

    def is_content(line: Column) -> Column:
        return ~sorted_contains(col("boilerplate"), _line_hash(line))

    return unwrap_row(
        with_lines.select(
            "row",
            array_size("lines").alias("n_lines"),
            F.filter("lines", is_content).alias("kept"),
        ),
        text=array_join("kept", "\n"),
        n_dropped_lines=coalesce(col("n_lines") - array_size("kept"), lit(0)).cast(
            "long"
        ),
    )


def _find_boilerplate_hashes(
    fingerprints: DataFrame, ratio: float, min_pages: int, template_ratio: float
) -> DataFrame:
    """Return each host's sorted boilerplate hashes. Their count is at most its mean lines per page divided by `ratio`."""
    lines = fingerprints.select(
        "host", explode(array_distinct("lines.hash")).alias("line")
    )
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = fingerprints.groupBy("host").agg(count("*").alias("host_pages"))
    page_ratio = col("pages") / col("host_pages")
    frequent_lines = materialize(
        lookup_join(repeated_lines, host_totals, ["host"], "inner")
        .filter(page_ratio > ratio)
        .select("host", "line", (page_ratio > template_ratio).alias("in_template"))
    )
    boilerplate = (
        frequent_lines.filter("in_template")
        .select("host", "line")
        .unionByName(_filter_lines_on_original_pages(fingerprints, frequent_lines))
    )
    return boilerplate.groupBy("host").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )


def _filter_lines_on_original_pages(
    fingerprints: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Return the frequent non-template lines (`host`, `line`) for which over half the containing pages are originals."""

    def filter_lines(hashes_column: str) -> Column:
        return F.filter(
            "lines", lambda line: sorted_contains(col(hashes_column), line["hash"])
        ).alias(hashes_column)

    def count_chars(lines_column: str) -> Column:
        return aggregate(lines_column, lit(0), lambda acc, line: acc + line["chars"])

    hashes_by_host = frequent_lines.groupBy("host").agg(
        sort_array(collect_list(when(col("in_template"), col("line")))).alias(
            "template"
        ),
        sort_array(collect_list(when(~col("in_template"), col("line")))).alias(
            "shared"
        ),
    )
    joined = salted_lookup(
        fingerprints, materialize(hashes_by_host), ["host"], col("spread")
    )
    infrequent_chars = (
        count_chars("lines") - count_chars("template") - count_chars("shared")
    )
    return (
        joined.select("host", "lines", filter_lines("template"), filter_lines("shared"))
        .select(
            "host",
            "shared",
            (infrequent_chars > count_chars("shared")).alias("is_original"),
        )
        .select(
            "host", "is_original", explode(array_distinct("shared.hash")).alias("line")
        )
        .groupBy("host", "line")
        .agg(count_if("is_original").alias("originals"), count("*").alias("pages"))
        .filter("2 * originals > pages")
        .select("host", "line")
    )


def _line_fingerprints(text_column: str) -> Column:
    """Return the `hash` and length (`chars`) of each non-blank line."""
    lines = array_remove(transform(split(text_column, "\n"), _trim_line), "")
    return transform(
        lines,
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("chars")),
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(_trim_line(line))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE))


def _salt_source(docs: DataFrame) -> Column:
    """Return the value used to salt a host's pages. Including `doc_id`, if present, also spreads duplicate texts."""
    return struct(
        *(col("row")[name] for name in ("doc_id", "text") if name in docs.columns)
    )
