"""Custom per-key state in Spark's state store, for logic that the built-in stateful operators cannot express.

Stateful operators have no partial aggregation, so a skewed key with a third of the rows would send them all
to one task. Each job therefore pre-aggregates its rows within each input partition.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    pmod,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spend_ledger.sources.shipping import ship_library

# Sending even a tiny group to Python takes milliseconds, so keys are hashed into buckets with one state row each.
# A checkpoint is only valid for the bucket count it was written with.
STATE_BUCKETS = 4096

# One key's events in a micro-batch, as a mapping from column name to values.
Events = Mapping[str, np.ndarray]


class StateTracker(ABC):
    """State for one key. Subclasses must be dataclasses with JSON-serializable fields. Timestamps are in microseconds."""

    @abstractmethod
    def absorb(self, events: Events) -> Iterable[tuple]:
        """Update the state with a micro-batch's events and return the finalized result rows."""

    @abstractmethod
    def standing(self) -> Iterable[tuple]:
        """Return the provisional result rows, which later events may change."""


def track_state_changes(
    events_df: DataFrame,
    key_cols: Sequence[str],
    tracker_factory: Callable[..., StateTracker],
    schema_ddl: str,
) -> DataFrame:
    """Return a change stream of the trackers' rows, each either an insert or a retraction (`withdrawn`).

    `schema_ddl` describes the rows, key columns first. Keys are strings or integers, and may be null.
    """
    ship_library(events_df.sparkSession)
    result_schema = StructType.fromDDL(f"{schema_ddl}, withdrawn boolean")
    value_schema = result_schema[len(key_cols) :]
    timestamp_cols = [
        field.name for field in value_schema if field.dataType == TimestampType()
    ]
    encoded_fields = [
        StructField(field.name, LongType()) if field.name in timestamp_cols else field
        for field in value_schema
    ]
    udf_schema = StructType([StructField("key", StringType()), *encoded_fields])
    payload_cols = [name for name in events_df.columns if name not in key_cols]

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        changes = []
        bucket_events = pd.concat(batches, copy=False)
        column_values = {name: bucket_events[name].to_numpy() for name in payload_cols}
        for key, row_indices in bucket_events.groupby(
            "key", sort=False
        ).indices.items():
            tracker = tracker_factory(**state_by_key.get(key, {}))
            previous_rows = set(tracker.standing())
            current_rows = {
                *tracker.absorb(
                    {name: column_values[name][row_indices] for name in payload_cols}
                ),
                *tracker.standing(),
            }
            state_by_key[key] = asdict(tracker)
            changes += [
                (key, *row, row not in current_rows)
                for row in previous_rows ^ current_rows
            ]
        state.update((json.dumps(state_by_key),))
        if changes:
            yield pd.DataFrame(changes, columns=udf_schema.names, dtype=object)

    changes_df = (
        events_df.select(
            to_json(array(*(col(name).cast("string") for name in key_cols))).alias(
                "key"
            ),
            *payload_cols,
        )
        .withColumn("bucket", pmod(xxhash64("key"), lit(STATE_BUCKETS)).cast("int"))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            udf_schema,
            "trackers string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {"key": from_json("key", "array<string>")}
            | {name: timestamp_micros(name) for name in timestamp_cols}
        )
    )
    key_exprs = (
        col("key")[index].cast(result_schema[name].dataType).alias(name)
        for index, name in enumerate(key_cols)
    )
    return changes_df.select(*key_exprs, *value_schema.names)


def compute_partial_sums(df: DataFrame, *sum_cols: str) -> DataFrame:
    """Sum the integer `sum_cols` within each Arrow batch, grouping by all other columns, without a shuffle."""
    group_cols = [name for name in df.columns if name not in sum_cols]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(group_cols, use_threads=False)
                .aggregate([(name, "sum") for name in sum_cols])
            )
            yield from sums.rename_columns([*group_cols, *sum_cols]).to_batches()

    return df.mapInArrow(
        aggregate_batches, df.select(*group_cols, *sum_cols).schema.toNullable()
    )


def compute_max_event_times(df: DataFrame, time_col: str) -> DataFrame:
    """Return the maximum `time_col` of each Arrow batch as a `clock` column, in microseconds."""

    def get_max_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"clock": [pc.max(batch["clock"])]})
            for batch in batches
            if len(batch)
        )

    return (
        df.select(unix_micros(time_col).alias("clock"))
        .dropna()
        .mapInArrow(get_max_per_batch, "clock bigint")
    )
