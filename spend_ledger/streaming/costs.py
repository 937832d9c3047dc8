"""Streaming jobs over the cost export: monthly totals, first-billing detection and intra-month surge warnings."""

from collections.abc import Callable
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spend_ledger.functions.links import COST_KEY, UNLINKED
from spend_ledger.functions.money import MONEY, integer_parts
from spend_ledger.operators import costs
from spend_ledger.operators.costs import PROJECT_MONTH_KEY
from spend_ledger.streaming.crossings import (
    ThresholdDetector,
    FirstBillingDetector,
    SurgeDetector,
)
from spend_ledger.streaming.job import StreamJob
from spend_ledger.streaming.sink import (
    INVOICE_MONTH_PARTITION,
    WatermarkedTable,
    StreamTable,
)
from spend_ledger.streaming.state import (
    compute_max_event_times,
    compute_partial_sums,
    track_state_changes,
)

_PROJECT_SCHEMA = "sub_account_id string, project_id string"
_PROJECT_MONTH_SCHEMA = f"{_PROJECT_SCHEMA}, invoice_month string"
_SUMMARY_SCHEMA = f"""{_PROJECT_MONTH_SCHEMA}, currency string,
               cost {MONEY.simpleString()}, line_count bigint, last_export_time timestamp"""
_TOTALS_SCHEMA = f"{_PROJECT_MONTH_SCHEMA}, month_cost double, line_count bigint, cost_currency string, last_export_time timestamp"
_DETECTIONS_SCHEMA = f"{_PROJECT_SCHEMA}, detected_at timestamp, cost_at_detection double, first_billed_month string"
_WARNINGS_SCHEMA = f"{_PROJECT_MONTH_SCHEMA}, warned_at timestamp, base_cost double, latest_cost double"


class CostSummaryStream(StreamJob):
    """Maintains a pre-aggregated cost export that batch jobs can read instead of scanning the full history.

    The summary aggregates across export times, so it cannot be used for point-in-time replays.
    """

    def __init__(self, lines_df: DataFrame, folder: str) -> None:
        super().__init__(costs.summarize_lines(lines_df), folder, output_mode="update")
        key_columns = [*PROJECT_MONTH_KEY, "currency"]
        self.summary = StreamTable(
            lines_df.sparkSession,
            f"{folder}/summary",
            _SUMMARY_SCHEMA,
            key_columns,
            INVOICE_MONTH_PARTITION,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()


class CostTotalsStream(CostSummaryStream):
    """Maintains monthly cost totals per project. Late-arriving lines update their month regardless of its age."""

    def __init__(self, lines_df: DataFrame, folder: str) -> None:
        super().__init__(
            costs.filter_invoiced_lines(costs.filter_project_lines(lines_df)), folder
        )
        self.totals = StreamTable(
            lines_df.sparkSession,
            f"{folder}/totals",
            _TOTALS_SCHEMA,
            PROJECT_MONTH_KEY,
            INVOICE_MONTH_PARTITION,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self.totals.write(
            costs.compute_summary_totals(self.summary.read_last_touched()), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ThresholdCrossingStream(StreamJob):
    """Emits a single detection for the first export after which a project's running cost crosses a threshold.

    Exports must arrive in `export_time` order, but may be split across micro-batches at any point.
    Detections from the latest export are stored separately as pending until a later export confirms
    that it was complete. `result` includes these pending detections.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        folder: str,
        detector_factory: Callable[..., ThresholdDetector],
        columns: str,
        sink: WatermarkedTable,
    ) -> None:
        units, micros = integer_parts("coalesce(cost, 0)")
        events_df = self.watched(costs.filter_project_lines(lines_df)).selectExpr(
            *PROJECT_MONTH_KEY,
            "unix_micros(export_time) AS export_time",
            f"{units} AS units",
            f"{micros} AS millionths",
        )
        crossings_df = track_state_changes(
            compute_partial_sums(events_df, "units", "millionths"),
            COST_KEY,
            detector_factory,
            columns,
        )
        super().__init__(
            crossings_df.unionByName(
                compute_max_event_times(lines_df, "export_time"),
                allowMissingColumns=True,
            ),
            folder,
        )
        self.announced = sink

    def watched(self, lines_df: DataFrame) -> DataFrame:
        """Return the project cost lines to evaluate against the threshold. Defaults to all of them."""
        return lines_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.announced.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.announced.due.read().unionByName(self.announced.waiting.read())


class FirstBillingStream(ThresholdCrossingStream):
    """Detects the first billing of each project that is not already marked as billed in the ledger.

    `read_ledger` is called for every micro-batch because batch jobs keep updating the ledger.
    """

    def __init__(
        self, lines_df: DataFrame, read_ledger: Callable[[], DataFrame], folder: str
    ) -> None:
        schema = f"{_DETECTIONS_SCHEMA}, notify boolean"
        sink = WatermarkedTable(
            lines_df.sparkSession,
            f"{folder}/announced",
            schema,
            COST_KEY,
            "detected_at",
        )
        super().__init__(
            lines_df, folder, FirstBillingDetector, _DETECTIONS_SCHEMA, sink
        )
        self._read_ledger = read_ledger

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flag_aggs = expr("bool_or(ever_billed) AS billed"), expr(
            f"bool_or(status != '{UNLINKED}') AS notify"
        )
        ledger_flags_df = self._read_ledger().groupBy(*COST_KEY).agg(*flag_aggs)
        changes_df = batch_df.join(ledger_flags_df, COST_KEY, "left").filter(
            "billed IS NOT TRUE OR withdrawn"
        )
        super().apply(changes_df.drop("billed").fillna({"notify": False}), batch_id)


class SurgeWarningStream(ThresholdCrossingStream):
    """Warns as soon as a project's monthly cost exceeds `ratio` times the previous month's cost."""

    def __init__(self, lines_df: DataFrame, folder: str, ratio: Decimal) -> None:
        sink = WatermarkedTable(
            lines_df.sparkSession,
            f"{folder}/announced",
            _WARNINGS_SCHEMA,
            PROJECT_MONTH_KEY,
            "warned_at",
        )
        super().__init__(
            lines_df,
            folder,
            partial(SurgeDetector, ratio=Fraction(ratio)),
            _WARNINGS_SCHEMA,
            sink,
        )

    def watched(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(col("invoice_month").rlike(r"\A[0-9]{6}\z"))
