"""Shared inputs, ledger store and configuration for the daily and monthly batches."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from spend_ledger.errors import ConfigurationError
from spend_ledger.operators.costs import filter_lines_as_of
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.settings import Settings
from spend_ledger.sources.ledger_store import LedgerStore
from spend_ledger.sources.published import Version
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class Installation:
    """The inputs, ledger and job options for a single reseller.

    Attributes:
        tables: The source tables that contain the listings.
        store: The ledger store that the batches update.
        cost_lines: The flattened cost export, or `None` if none is configured.
        settings: The business parameters.
        point_in_time: Exclude cost lines exported after a batch's run time, e.g. for a historical replay.
        quiet_bootstrap: Suppress alerts for existing billing in the run that creates the ledger.
        refuse_empty_snapshot: Fail when a listing contains no links, instead of unlinking everything.
    """

    tables: Tables
    store: LedgerStore
    cost_lines: DataFrame | None
    settings: Settings
    point_in_time: bool = False
    quiet_bootstrap: bool = False
    refuse_empty_snapshot: bool = False

    @classmethod
    def open(
        cls,
        tables: Tables,
        settings: Settings,
        use_ledger: bool = True,
        use_export: bool = True,
        **options: bool
    ) -> Self:
        """Open the ledger under `settings.output_dir`, seeded with the initial ledger from `tables`.

        The initial ledger and the cost export are each treated as absent if disabled or missing from `tables`.
        """
        initial_ledger = tables.ledger() if use_ledger and tables.has_ledger() else None
        cost_lines = (
            tables.cost_lines() if use_export and tables.has("cost_export") else None
        )
        store = LedgerStore(
            tables.spark, resolve_output_folder(tables.spark, settings), initial_ledger
        )
        return cls(tables, store, cost_lines, settings, **options)

    def last_attempts(self, count: int = 1) -> RunCalendar:
        """Return the latest `count` listing runs, including incomplete ones."""
        return RunCalendar.last_attempted(self.tables.read("listing_runs"), count)

    def last_completed_run(self) -> RunCalendar:
        """Return the latest completed listing run."""
        return RunCalendar.last_completed(self.tables.read("listing_runs"))

    def completed_runs(self, among: RunCalendar | None = None) -> RunCalendar:
        """Return the completed listing runs, optionally restricted to those in `among`."""
        runs = self.tables.read("listing_runs")
        return RunCalendar.completed(runs if among is None else among.rows_of(runs))

    def starts_quietly(self, base: Version) -> bool:
        """Return whether a daily batch on version `base` creates the ledger and should suppress billing alerts."""
        return self.quiet_bootstrap and self.store.is_new(base)

    def require_export(self) -> None:
        """Raise `ConfigurationError` if no cost export is configured."""
        if self.cost_lines is None:
            raise ConfigurationError(
                "this job needs a cost export, and none is configured"
            )

    def lines_for(self, run_at: datetime) -> DataFrame | None:
        """Return the cost lines visible to a batch at `run_at`, or `None` if there is no export."""
        if self.point_in_time and self.cost_lines is not None:
            return filter_lines_as_of(self.cost_lines, run_at)
        return self.cost_lines
