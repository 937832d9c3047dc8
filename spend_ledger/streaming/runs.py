"""Streaming jobs that track stalled runs and the delivery status of alerts.

A run's log lines can arrive out of order and arbitrarily late. Both jobs keep minimal state in
Spark's state store and never expire it, so late data always corrects the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from spend_ledger.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from spend_ledger.operators.deliveries import (
    RECEIPT_WAIT_SECONDS,
    build_delivery_events,
    match_receipts,
)
from spend_ledger.operators.logs import RUN_KEY
from spend_ledger.operators.monitoring import MONITORED_RUN_KEY, extract_run_boundaries
from spend_ledger.sources.shipping import ship_library
from spend_ledger.sources.workspace import materialize
from spend_ledger.streaming.job import StreamJob
from spend_ledger.streaming.sink import (
    WatermarkedTable,
    StreamTable,
    week_partition_expr,
)
from spend_ledger.streaming.state import (
    Events,
    StateTracker,
    compute_max_event_times,
    compute_partial_sums,
    track_state_changes,
)

_STALLED_RUNS_SCHEMA = """deployment_id bigint, resource_name string, run_id string,
              started_at timestamp, deadline timestamp, ended_at timestamp"""
_DELIVERY_MATCHES_SCHEMA = """log_id bigint, deployment_id bigint, run_id string, started_at timestamp,
              receipt_id bigint, status_code int, result_state string"""
# Starts and receipts are bucketed into time slots of this length, in case a single run ID spans days.
_SLOT_SECONDS = 600
_WEEK_MICROS = 7 * SECONDS_PER_DAY * MICROS_PER_SECOND


class StalledRunsStream(StreamJob):
    """Maintains a table of runs that missed their deadline. The watermark is the latest log time across all deployments."""

    def __init__(self, logs_df: DataFrame, base_dir: str) -> None:
        ship_library(logs_df.sparkSession)
        boundaries_df = extract_run_boundaries(logs_df)
        run_state_df = (
            boundaries_df.mapInPandas(_prune_run_events, boundaries_df.schema)
            .groupBy(*MONITORED_RUN_KEY)
            .agg(
                expr("min(IF(is_start, time, NULL)) AS started_at"),
                expr("min(IF(is_start, deadline, NULL)) AS deadline"),
                expr(
                    f"collect_set(IF(is_start, deadline - deadline % {_WEEK_MICROS}, NULL)) AS weeks"
                ),
                expr("collect_set(IF(is_start, NULL, time)) AS ends"),
            )
        )
        changes_df = _get_stalled_run_changes(run_state_df).unionByName(
            compute_max_event_times(logs_df, "ts"), allowMissingColumns=True
        )
        super().__init__(changes_df, base_dir, output_mode="update")
        self.stalled = WatermarkedTable(
            logs_df.sparkSession,
            f"{base_dir}/stalled",
            _STALLED_RUNS_SCHEMA,
            MONITORED_RUN_KEY,
            "deadline",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stalled.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.stalled.due.read()


def _get_stalled_run_changes(run_state_df: DataFrame) -> DataFrame:
    """Return a change row for each run, marked `withdrawn` if the run is known to have met its deadline.

    An earlier start can move a run to another weekly partition, so the run is also retracted from all its later `weeks`.
    """
    runs_df = run_state_df.withColumn(
        "ended_at", expr("array_min(filter(ends, time -> time >= started_at))")
    )
    run_partitions_df = runs_df.withColumn(
        "place",
        expr("explode(array_append(filter(weeks, week -> week > deadline), deadline))"),
    )
    return run_partitions_df.selectExpr(
        *MONITORED_RUN_KEY,
        "timestamp_micros(started_at) AS started_at",
        "timestamp_micros(place) AS deadline",
        "timestamp_micros(ended_at) AS ended_at",
        "place > deadline OR (ended_at <= deadline) IS TRUE AS withdrawn",
    ).where("started_at IS NOT NULL")


def _prune_run_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each batch, keep each run's earliest start and the end events that could be the first after any start."""
    for events in batches:
        events = events.drop_duplicates().sort_values(
            ["time", "is_start"], ascending=[True, False]
        )
        has_started = events.groupby(MONITORED_RUN_KEY, dropna=False)[
            "is_start"
        ].cummax()
        yield pd.concat(
            [
                events[~has_started],
                events[has_started].drop_duplicates([*MONITORED_RUN_KEY, "is_start"]),
            ]
        )


class AlertDeliveryStream(StreamJob):
    """Maintains a table that matches each alert run to its delivery receipt, or records why it has none."""

    def __init__(
        self, logs_df: DataFrame, receipts_df: DataFrame, base_dir: str
    ) -> None:
        # Also assign each receipt to the slot of the earliest start it could match.
        lower_bound_expr = (
            f"unix_seconds(ts) - IF(kind = 'receipt', {RECEIPT_WAIT_SECONDS}, 0)"
        )
        slots_expr = f"sequence(floor(({lower_bound_expr}) / {_SLOT_SECONDS}), floor(unix_seconds(ts) / {_SLOT_SECONDS}))"
        events_df = build_delivery_events(logs_df, receipts_df).selectExpr(
            "*", f"explode({slots_expr}) AS slot"
        )

        run_events_df = compute_partial_sums(
            events_df.where("kind != 'receipt'").select(*RUN_KEY, "slot", "kind")
        )
        no_hits_df = track_state_changes(
            run_events_df,
            RUN_KEY,
            NoHitRunTracker,
            "deployment_id bigint, run_id string, slot bigint, kind string",
        )
        events_by_slot_df = (
            events_df.where("kind != 'no_hits'")
            .unionByName(no_hits_df.drop("withdrawn"), allowMissingColumns=True)
            .groupBy(*RUN_KEY, "slot")
            .agg(
                collect_set(struct("kind", "event_id", "ts", "status_code")).alias(
                    "events"
                )
            )
        )
        super().__init__(
            events_by_slot_df.selectExpr(*RUN_KEY, "inline(events)"),
            base_dir,
            output_mode="update",
        )
        self.matches = StreamTable(
            logs_df.sparkSession,
            f"{base_dir}/matches",
            _DELIVERY_MATCHES_SCHEMA,
            ["log_id"],
            week_partition_expr("started_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.matches.write(match_receipts(materialize(batch_df)), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


@dataclass
class NoHitRunTracker(StateTracker):
    """Propagates a run's `no_hits` event to every slot in which the run has a start event."""

    slots: list[int] = field(default_factory=list)
    had_no_hits: bool = False

    def absorb(self, events: Events) -> list[tuple]:
        slot_events = list(zip(events["slot"].tolist(), events["kind"].tolist()))
        self.slots = sorted(
            {*self.slots, *(slot for slot, kind in slot_events if kind == "start")}
        )
        self.had_no_hits |= any(kind == "no_hits" for _, kind in slot_events)
        return []

    def standing(self) -> list[tuple]:
        return [(slot, "no_hits") for slot in self.slots if self.had_no_hits]
