"""Stateful detectors that find the first export after which a project's running cost crosses a threshold."""

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import InitVar, dataclass, field
from fractions import Fraction

from spend_ledger.functions.dates import shift_month
from spend_ledger.streaming.state import Events, StateTracker

_MICROS_PER_UNIT = 10**6


@dataclass(kw_only=True)
class ThresholdDetector(StateTracker):
    """Processes exports in event-time order, tracking costs in micros (millionths of a currency unit).

    The latest export may still be incomplete, so its threshold crossings are provisional until a later
    export arrives. Out-of-order lines are attributed to the latest export.
    """

    export_time: int | None = None

    def absorb(self, events: Events) -> Iterator[tuple]:
        sort_indices = events["export_time"].argsort(kind="stable")
        sorted_columns = (
            events[name][sort_indices].tolist()
            for name in ("export_time", "invoice_month", "units", "millionths")
        )
        for export_time, month, units, micros in zip(*sorted_columns):
            if self.export_time is None or export_time > self.export_time:
                yield from self.close_export()
                self.export_time = export_time
            self.add(month, units * _MICROS_PER_UNIT + micros)

    @abstractmethod
    def add(self, month: str | None, cost_micros: int) -> None:
        """Add a cost to the running total, attributing it to the latest export."""

    @abstractmethod
    def close_export(self) -> list[tuple]:
        """Finalize and return the latest export's threshold crossings."""


@dataclass(kw_only=True)
class FirstBillingDetector(ThresholdDetector):
    """Fires once, when the project's running cost first exceeds 0."""

    total: int = 0
    first_month: str | None = None
    announced: bool = False

    def add(self, month: str | None, cost_micros: int) -> None:
        self.total += cost_micros
        if month is not None and (self.first_month is None or month < self.first_month):
            self.first_month = month

    def standing(self) -> list[tuple]:
        should_emit = self.total > 0 and not self.announced
        return (
            [(self.export_time, self.total / _MICROS_PER_UNIT, self.first_month)]
            if should_emit
            else []
        )

    def close_export(self) -> list[tuple]:
        crossings = self.standing()
        self.announced |= bool(crossings)
        return crossings


@dataclass(kw_only=True)
class SurgeDetector(ThresholdDetector):
    """Fires once per month, when new lines first push its total above `ratio` times the previous month's total."""

    ratio: InitVar[Fraction]
    totals: dict[str, int] = field(default_factory=dict)
    in_newest_export: list[str] = field(default_factory=list)
    warned: list[str] = field(default_factory=list)

    def __post_init__(self, ratio: Fraction) -> None:
        self._ratio = ratio

    def add(self, month: str | None, cost_micros: int) -> None:
        self.totals[month] = self.totals.get(month, 0) + cost_micros
        if month not in self.in_newest_export:
            self.in_newest_export.append(month)

    def standing(self) -> Iterator[tuple]:
        for month in self.in_newest_export:
            previous_total = self.totals.get(shift_month(month, -1), 0)
            current_total = self.totals[month]
            if (
                previous_total > 0
                and month not in self.warned
                and current_total > previous_total * self._ratio
            ):
                yield month, self.export_time, previous_total / _MICROS_PER_UNIT, current_total / _MICROS_PER_UNIT

    def close_export(self) -> list[tuple]:
        crossings = list(self.standing())
        self.warned += [month for month, *_ in crossings]
        self.in_newest_export = []
        return crossings
