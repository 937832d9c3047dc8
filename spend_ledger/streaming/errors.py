"""Streaming jobs that track error rates and incidents."""

from dataclasses import InitVar, dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from spend_ledger.functions.dates import MICROS_PER_SECOND
from spend_ledger.operators.logs import RESOURCE_KEY
from spend_ledger.operators.monitoring import (
    INCIDENT_KEY,
    INCIDENT_GAP_SECONDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
    filter_error_logs,
    find_high_error_rate_windows,
)
from spend_ledger.streaming.job import StreamJob
from spend_ledger.streaming.sink import StreamTable, week_partition_expr
from spend_ledger.streaming.state import (
    Events,
    StateTracker,
    compute_partial_sums,
    track_state_changes,
)

_WINDOWS_SCHEMA = """deployment_id bigint, resource_name string, window_start timestamp, window_end timestamp,
              error_count bigint, errors_per_second double"""
_INCIDENTS_SCHEMA = """deployment_id bigint, resource_name string, opened_at timestamp, closes_at timestamp,
                window_count bigint, error_count bigint"""


class ErrorRateStream(StreamJob):
    """Emits each five-minute window on its first error and upserts it as more arrive, with no lateness limit."""

    def __init__(self, logs_df: DataFrame, folder: str) -> None:
        super().__init__(
            find_high_error_rate_windows(filter_error_logs(logs_df)),
            folder,
            output_mode="update",
        )
        root = f"{folder}/windows"
        self.windows = StreamTable(
            logs_df.sparkSession,
            root,
            _WINDOWS_SCHEMA,
            WINDOW_KEY,
            week_partition_expr("window_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class IncidentMonitor(StreamJob):
    """Maintains a table of open and closed incidents. A late-arriving error can extend an incident or merge two.

    A streaming session window would emit an incident only after it had closed, and would drop late errors.
    """

    def __init__(
        self, logs_df: DataFrame, folder: str, quiet: int = INCIDENT_GAP_SECONDS
    ) -> None:
        window_expr = f"floor(unix_seconds(ts) / {WINDOW_SECONDS}) AS window"
        errors_df = (
            filter_error_logs(logs_df)
            .selectExpr("log_id", *RESOURCE_KEY, window_expr)
            .dropDuplicates()
        )
        counts_df = compute_partial_sums(
            errors_df.selectExpr(*RESOURCE_KEY, "window", "1L AS errors"), "errors"
        )
        super().__init__(
            track_state_changes(
                counts_df,
                RESOURCE_KEY,
                partial(IncidentState, quiet=quiet),
                _INCIDENTS_SCHEMA,
            ),
            folder,
        )
        root = f"{folder}/incidents"
        self.incidents = StreamTable(
            logs_df.sparkSession,
            root,
            _INCIDENTS_SCHEMA,
            INCIDENT_KEY,
            week_partition_expr("opened_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.incidents.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.incidents.read()


@dataclass(kw_only=True)
class IncidentState(StateTracker):
    """Tracks one resource's incidents as (start window, bitmap of firing windows, error count) tuples.

    Windows are indexed from the Unix epoch. Each bitmap is relative to its start window and is stored
    as hex, so a full day of errors takes 72 characters.
    """

    quiet: InitVar[int]
    incidents: list[tuple[int, str, int]] = field(default_factory=list)

    def __post_init__(self, quiet: int) -> None:
        self._quiet = quiet

    def absorb(self, events: Events) -> list[tuple]:
        new_incidents = [
            (window, 1, error_count)
            for window, error_count in zip(
                events["window"].tolist(), events["errors"].tolist()
            )
        ]
        merged: list[list[int]] = []
        for start_window, bitmap, error_count in sorted(
            self._decoded() + new_incidents
        ):
            if (
                merged
                and (start_window - _get_last_window(*merged[-1][:2])) * WINDOW_SECONDS
                <= self._quiet
            ):
                merged[-1][1] |= bitmap << (start_window - merged[-1][0])
                merged[-1][2] += error_count
            else:
                merged.append([start_window, bitmap, error_count])
        self.incidents = [
            (start_window, f"{bitmap:x}", error_count)
            for start_window, bitmap, error_count in merged
        ]
        return []

    def standing(self) -> list[tuple]:
        return [
            (
                start_window * WINDOW_SECONDS * MICROS_PER_SECOND,
                (
                    (_get_last_window(start_window, bitmap) + 1) * WINDOW_SECONDS
                    + self._quiet
                )
                * MICROS_PER_SECOND,
                bitmap.bit_count(),
                error_count,
            )
            for start_window, bitmap, error_count in self._decoded()
        ]

    def _decoded(self) -> list[tuple[int, int, int]]:
        return [
            (start_window, int(hex_bitmap, 16), error_count)
            for start_window, hex_bitmap, error_count in self.incidents
        ]


def _get_last_window(start_window: int, bitmap: int) -> int:
    return start_window + bitmap.bit_length() - 1
