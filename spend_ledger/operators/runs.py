"""An ordered calendar that maps listing run timestamps to run numbers."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
)

from spend_ledger.errors import IncompleteListing
from spend_ledger.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from spend_ledger.functions.search import count_at_most

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


class RunCalendar:
    """Run timestamps in ascending order, numbered from 1.

    Timestamps are embedded in query plans as literals, so filters on them can prune listing files. This
    adds eight bytes per run to the plan, regardless of the number of customers.
    """

    def __init__(self, times: Iterable[datetime]) -> None:
        self.times = sorted(set(times))

    @classmethod
    def attempted(cls, runs: DataFrame) -> Self:
        """Build a calendar of all `runs`, including incomplete ones."""
        rows = runs.select(unix_micros("run_at").alias("micros")).dropna().collect()
        return cls(_EPOCH + row.micros * _MICROSECOND for row in rows)

    @classmethod
    def completed(cls, runs: DataFrame) -> Self:
        """Build a calendar of completed runs. A missing link implies removal only in a completed run."""
        return cls.attempted(runs.filter("completed"))

    @classmethod
    def last_attempted(cls, runs: DataFrame, count: int = 1) -> Self:
        """Build a calendar of the latest `count` runs, for jobs that do not need the full history."""
        return cls.attempted(
            runs.select("run_at").distinct().orderBy(desc("run_at")).limit(count)
        )

    @classmethod
    def completed_ends(cls, runs: DataFrame) -> Self:
        """Build a calendar containing only the first and last completed runs."""
        return cls.attempted(
            runs.filter("completed").selectExpr(
                "explode(array(min(run_at), max(run_at))) AS run_at"
            )
        )

    @classmethod
    def last_completed(cls, runs: DataFrame) -> Self:
        """Build a calendar containing only the last completed run."""
        return cls.completed_ends(runs)[-1:]

    def __len__(self) -> int:
        return len(self.times)

    def __getitem__(self, run_slice: slice) -> Self:
        return type(self)(self.times[run_slice])

    @property
    def earliest(self) -> datetime:
        """The timestamp of the first run."""
        return self._not_empty()[0]

    @property
    def latest(self) -> datetime:
        """The timestamp of the last run."""
        return self._not_empty()[-1]

    def micros(self) -> list[int]:
        """Return the run timestamps as epoch microseconds, the format used in directory names."""
        return [(time - _EPOCH) // _MICROSECOND for time in self.times]

    def rows_of(self, listing: DataFrame) -> DataFrame:
        """Filter a listing table to the runs in this calendar."""
        timestamps_sql = ", ".join(
            f"timestamp_micros({micros})" for micros in self.micros()
        )
        return listing.filter(
            f"run_at IN ({timestamps_sql})" if timestamps_sql else "false"
        )

    def numbered(self, listing: DataFrame) -> DataFrame:
        """Filter a listing table to the runs in this calendar and add `run_no`."""
        runs = listing.sparkSession.range(1, numPartitions=1).select(
            posexplode(self._array())
        )
        run_numbers = runs.selectExpr(
            "pos + 1 AS run_no", "timestamp_micros(col) AS run_at"
        )
        return self.rows_of(listing).join(run_numbers, "run_at")

    def with_run_as_of(self, df: DataFrame, timestamp: Column) -> DataFrame:
        """Add a `run_no` column equivalent to `number_as_of`, optimized for large tables.

        Uses a range join against the intervals between runs, binned by day, instead of a per-row search.
        """
        run_micros = self.micros()
        micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
        if not run_micros:
            return df.withColumn("run_no", lit(0))
        # Clamping is safe: the run number is constant before the first run and from the last run onward.
        min_micros = run_micros[0] - 1
        max_micros = run_micros[-1]
        bounds = _long_array([min_micros, *run_micros, max_micros + 1])
        intervals = (
            df.sparkSession.range(len(run_micros) + 1, numPartitions=1)
            .selectExpr("int(id) AS run_no")
            .select(
                "run_no",
                bounds[col("run_no")].alias("since"),
                bounds[col("run_no") + 1].alias("until"),
            )
            .selectExpr(
                "*",
                f"explode(sequence(since DIV {micros_per_day}, (until - 1) DIV {micros_per_day})) AS day",
            )
        )
        clamped = least(
            greatest(unix_micros(timestamp), lit(min_micros)), lit(max_micros)
        )
        binned = df.withColumn("moment", clamped).selectExpr(
            "*", f"moment DIV {micros_per_day} AS day"
        )
        return (
            binned.join(intervals, "day")
            .filter("moment >= since AND moment < until")
            .select(*df.columns, "run_no")
        )

    def number_as_of(self, timestamp: Column | str) -> Column:
        """Return the latest run number at or before `timestamp`, or 0 if there is none or `timestamp` is null."""
        return self._runs_through(unix_micros(timestamp))

    def first_to_see(self, timestamp: Column | str) -> Column:
        """Return the earliest run number at or after `timestamp`, or `len(self) + 1` if there is none."""
        return self._runs_through(unix_micros(timestamp) - 1) + 1

    def time(self, run_no: Column | str) -> Column:
        """Return the timestamp for `run_no`, or null if the run does not exist."""
        index = (col(run_no) if isinstance(run_no, str) else run_no) - 1
        return timestamp_micros(get(self._array(), index))

    def _runs_through(self, micros: Column) -> Column:
        return count_at_most(self._array(), micros, len(self))

    def _array(self) -> Column:
        return _long_array(self.micros())

    def _not_empty(self) -> list[datetime]:
        if not self.times:
            raise IncompleteListing("no listing run has completed")
        return self.times


def _long_array(values: list[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>)")
