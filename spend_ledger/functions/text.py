"""Format result rows for chat messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, expr, format_string, lit, when
from pyspark.sql.types import BooleanType, DecimalType, FractionalType, StructField


def format_cell(field: StructField) -> Column:
    """Format a value as a string: null as `None`, booleans as `True`/`False`, and fractional types to two places."""
    quoted_col = f"`{field.name}`"
    text_sql = f"CAST({quoted_col} AS STRING)"
    if isinstance(field.dataType, BooleanType):
        text_sql = f"initcap({text_sql})"
    elif isinstance(field.dataType, FractionalType):
        # Cast to decimal to avoid scientific notation and negative zero. Format the value directly if it does not fit.
        fallback_sql = (
            text_sql
            if isinstance(field.dataType, DecimalType)
            else f"printf('%.2f', {quoted_col})"
        )
        decimal_sql = f"CAST(try_cast({quoted_col} AS DECIMAL(38, 2)) AS STRING)"
        text_sql = (
            f"IF({quoted_col} IS NULL, NULL, coalesce({decimal_sql}, {fallback_sql}))"
        )
    return expr(f"coalesce({text_sql}, 'None')")


def format_row(fields: Sequence[StructField], labels: Sequence[str]) -> Column:
    """Format a row as `label: value | label: value`."""
    cells = (
        concat(lit(f"{label}: "), format_cell(field))
        for field, label in zip(fields, labels, strict=True)
    )
    return concat_ws(" | ", *cells)


def format_digest(title: Column | str, hit_lines: Column | str) -> Column:
    """Format a digest as a bold title followed by the hit lines in a code block."""
    return format_string("*%s*\n```%s```", title, hit_lines)


def format_message(digest: Column, omitted: Column) -> Column:
    """Append an italic line with the number of omitted hits if the digest is truncated."""
    return when(
        omitted > 0, format_string("%s\n_%s more not shown_", digest, omitted)
    ).otherwise(digest)
