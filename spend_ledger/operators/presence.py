"""Encode listings as *presence masks*: bitmasks with a bit set for each run that contains a given row.

Listings are nearly identical from day to day. A single aggregation builds the masks and removes
duplicates, so downstream joins and windows process a row per link instead of a row per link and run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spend_ledger.operators.runs import RunCalendar

# Runs per 64-bit mask. Two bits are left unused so that adding 1 to a full mask does not overflow.
RUNS_PER_PAGE = 62


def build_presence_masks(
    listing: DataFrame, key_columns: Sequence[str], runs: RunCalendar
) -> DataFrame:
    """Build a `seen` bitmask of the runs that contain each key, with one row per key and `page` of runs."""
    return (
        runs.numbered(listing)
        .withColumn("position", col("run_no") - 1)
        .groupBy(*key_columns, expr(f"int(position div {RUNS_PER_PAGE}) AS page"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {RUNS_PER_PAGE})) AS seen"))
    )


def explode_presence_masks(masks: DataFrame, runs: RunCalendar) -> DataFrame:
    """Explode masks into one row per set bit, with its `bit` index and the corresponding `run_at`."""
    return (
        masks.withColumn(
            "bit", expr(f"explode(sequence(0, {min(len(runs), RUNS_PER_PAGE - 1)}))")
        )
        .filter("getbit(seen, bit) = 1")
        .withColumn("run_at", runs.time(expr(f"page * {RUNS_PER_PAGE} + bit + 1")))
    )


def masks_to_intervals(masks: DataFrame) -> DataFrame:
    """Convert masks to one row per interval of consecutive runs, from `first_run` to `last_run` inclusive.

    An interval that crosses a page boundary is split into adjacent intervals.
    """
    shifted_mask = "shiftright(seen, bit)"
    trailing_ones = f"bit_count({shifted_mask} ^ ({shifted_mask} + 1)) - 1"
    return (
        masks.filter("seen != 0")
        .withColumn("bit", expr(f"explode(sequence(0, {RUNS_PER_PAGE - 1}))"))
        .filter("getbit(seen & ~shiftleft(seen, 1), bit) = 1")
        .selectExpr(
            "* EXCEPT (page, seen, bit)",
            f"page * {RUNS_PER_PAGE} + bit + 1 AS first_run",
            f"page * {RUNS_PER_PAGE} + bit + {trailing_ones} AS last_run",
        )
    )
