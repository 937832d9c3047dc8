"""Alert digests: an alert's top hits rendered as text, with the total hit count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spend_ledger.functions.text import format_digest, format_message, format_row


def get_top_hits(
    hits: DataFrame, groups: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame:
    """Return the top `rows` hits per group by the SQL sort expressions in `order`, with their rank in `position`.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    position = expr(
        f"row_number() OVER (PARTITION BY {', '.join(groups)} ORDER BY {', '.join(order)})"
    )
    return hits.withColumn("position", position).filter(f"position <= {rows:d}")


def render_digest(
    hits: DataFrame,
    groups: Sequence[str],
    shown: Sequence[str],
    order: Sequence[str],
    rows: int,
) -> DataFrame:
    """Render the top `rows` hits of each non-empty group as `hit_lines`, with `result_count` and `overflow`."""
    formatted_line = format_row([hits.schema[name] for name in shown], shown)
    hit_lines = get_top_hits(hits, groups, order, rows).select(
        *groups, "position", formatted_line.alias("line")
    )
    hit_counts = hits.groupBy(*groups).agg(expr("count(*) AS result_count"))
    return (
        hit_lines.unionByName(hit_counts, allowMissingColumns=True)
        .groupBy(*groups)
        .agg(
            expr("max(result_count) AS result_count"),
            expr(
                "listagg(line, chr(10)) WITHIN GROUP (ORDER BY position) AS hit_lines"
            ),
        )
        .select(*groups, "result_count", overflow(rows), "hit_lines")
    )


def overflow(rows: int) -> Column:
    """Return how many of the `result_count` hits are omitted from a digest limited to `rows` lines."""
    return expr(f"greatest(result_count - {rows:d}, 0) AS overflow")


def drop_empty_digests(digests: DataFrame) -> DataFrame:
    """Drop digests with no hits, since those alerts send no message."""
    return digests.filter("result_count > 0")


def with_message_text(digests: DataFrame, title: Column | str) -> DataFrame:
    """Add the titled `digest` and the message `text`, which also includes the overflow count."""
    digest = format_digest(title, "hit_lines")
    return digests.withColumns(
        {"digest": digest, "text": format_message(digest, col("overflow"))}
    )
