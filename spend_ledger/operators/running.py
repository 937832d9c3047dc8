"""Skew-tolerant running sums, minima and maxima over ordered groups.

A window function processes each group in a single task, and one looping job can produce a third of all
log lines. To handle this skew, large groups are range-partitioned into blocks. Each block is windowed
independently, then merged with the totals of the group's other blocks. The result is exact regardless
of the block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    least,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spend_ledger.functions.search import count_at_most
from spend_ledger.sources.workspace import materialize

# Use several blocks per shuffle partition to keep partitions balanced when block sizes vary.
BLOCKS_PER_PARTITION = 4


class WindowFrame(Enum):
    """The window frame of a running aggregate. `SO_FAR` includes rows that tie with the current row."""

    BEFORE = auto()
    SO_FAR = auto()
    WHOLE_GROUP = auto()

    def of(self, window: WindowSpec) -> WindowSpec:
        """Apply this frame to an ordered window."""
        if self is WindowFrame.SO_FAR:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        end = -1 if self is WindowFrame.BEFORE else Window.unboundedFollowing
        return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged into the result over both."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running sum of the non-null values in `frame`."""
    return RunningAggregate(
        value, frame, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running minimum of the non-null values in `frame`."""
    return RunningAggregate(value, frame, F.min, least)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running maximum of the non-null values in `frame`."""
    return RunningAggregate(value, frame, F.max, greatest)


class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`.

    `rows` is scanned once to sample block boundaries. It only needs the same distribution as the input
    to `with_running`, so pass the cheapest such DataFrame. The sample size depends only on the session's
    shuffle partition count, and bounds the amount of data collected or broadcast here.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        self._n_cuts = BLOCKS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Sample boundaries by hash, so each group's block count is proportional to its size.
        boundaries = (
            rows.select(*keys, struct(*order).alias("position"))
            .orderBy(xxhash64(*keys, "position"))
            .limit(self._n_cuts)
            .groupBy(*keys)
            .agg(sort_array(collect_set("position")).alias("cuts"))
        )
        # Materialize so that every stage and retry uses the same boundaries.
        self._cuts = materialize(boundaries)

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column to `rows` for each running aggregate."""
        block_key = [*self._keys, "block"]
        carry_totals = self._carried(self._with_block(rows, "inner"), aggregates)
        return (
            self._windowed(self._with_block(rows, "left"), block_key, aggregates)
            .join(broadcast(carry_totals), block_key, "left")
            .withColumns(
                {
                    name: spec.merge(col(name), col(f"carried.{name}"))
                    for name, spec in aggregates.items()
                }
            )
            .select(*dict.fromkeys([*rows.columns, *aggregates]))
        )

    def _with_block(self, rows: DataFrame, how: str) -> DataFrame:
        """Assign a `block` index to the rows of large groups. A left join keeps other rows, with a null `block`."""
        sort_key = struct(*self._order).cast(
            self._cuts.schema["cuts"].dataType.elementType
        )
        return (
            rows.join(broadcast(self._cuts), self._keys, how)
            .withColumn(
                "block",
                when(
                    isnotnull("cuts"),
                    count_at_most(col("cuts"), sort_key, self._n_cuts),
                ),
            )
            .drop("cuts")
        )

    def _windowed(
        self, rows: DataFrame, keys: list[str], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(spec.span.of(window))
                for name, spec in aggregates.items()
            }
        )

    def _carried(
        self, block_rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return a `carried` struct per block, with the partial aggregates contributed by its group's other blocks."""
        block_window = Window.partitionBy(*self._keys).orderBy("block")
        preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
        following = block_window.rowsBetween(1, Window.unboundedFollowing)

        def aggregate_other_blocks(name: str, spec: RunningAggregate) -> Column:
            carry = spec.aggregate(name).over(preceding)
            return (
                spec.merge(carry, spec.aggregate(name).over(following))
                if spec.span is WindowFrame.WHOLE_GROUP
                else carry
            )

        block_totals = block_rows.groupBy(*self._keys, "block").agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        carry_struct = struct(
            *(
                aggregate_other_blocks(name, spec).alias(name)
                for name, spec in aggregates.items()
            )
        )
        return block_totals.select(*self._keys, "block", carry_struct.alias("carried"))
