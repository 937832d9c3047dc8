"""Faults that stop a job before bad rows are published."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, isnull
from pyspark.sql.types import StructType

from spend_ledger.errors import InvalidRowsError

# Conditions that no row may meet, each under a name that says what is wrong with a row that does.
ValidationChecks = Mapping[str, Column]


def build_null_checks(schema: StructType) -> dict[str, Column]:
    """A null in any column that `schema` requires."""
    return {
        f"null_{field.name}": isnull(field.name)
        for field in schema
        if not field.nullable
    }


def build_duplicate_key_checks(key: Sequence[str]) -> dict[str, Column]:
    """A second row with the same `key`."""
    return {"conflicting_key": count("*").over(Window.partitionBy(*key)) > 1}


def build_violation_count_aggs(faults: ValidationChecks) -> list[Column]:
    """Aggregates that count each fault, over rows to which `faults` were added as columns."""
    return [expr(f"count_if({name}) AS {name}") for name in faults]


def raise_for_violations(counts: Mapping[str, int]) -> None:
    """Raise `InvalidRows` if any fault was counted."""
    found = [f"{name} ({rows} rows)" for name, rows in counts.items() if rows]
    if found:
        raise InvalidRowsError(f"refusing rows with faults: {', '.join(found)}")


def check_required(rows: DataFrame, schema: StructType) -> None:
    """Raise `InvalidRows` if a column that `schema` requires holds a null.

    On sound Parquet files this reads footers only, since their statistics rule out every row group.
    """
    faults = build_null_checks(schema)
    faulty = rows.withColumns(faults).filter(" OR ".join(faults))
    raise_for_violations(
        faulty.agg(*build_violation_count_aggs(faults)).first().asDict()
    )
