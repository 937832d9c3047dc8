"""Per-installation and per-run configuration. Jobs never read the system clock or environment variables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

from spend_ledger.errors import ConfigurationError
from spend_ledger.functions.dates import month_key

MICRO_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Settings:
    """Business parameters for a single run.

    Attributes:
        parent_account_id: The reseller's own billing account, which holds one sub-account per customer.
            It has no default, because merging listings under the wrong account would unlink every project.
        as_of: The reference time for reports and alerts; it must be timezone-aware.
        time_zone: The time zone used for business dates.
        ledger_cost_month: The invoice month of the opening ledger's `prev_month_cost`.
        surge_ratio: The surge threshold; a month's cost must strictly exceed this multiple of the previous month's.
        only_alerts: The names of the rules or signals to run. If empty, all are run.
        digest_rows: The maximum number of hits shown in one chat message.
        scan_budget_bytes: The maximum number of bytes that one alert rule may scan.
        micro_batch_bytes: The maximum number of input bytes per streaming micro-batch.
        deployment_id: The ID that identifies this installation in the logs.
        output_dir: The root directory for output tables. If unset, each run uses a new temporary directory.
    """

    parent_account_id: str | None = None
    as_of: datetime = datetime(2026, 2, 7, tzinfo=UTC)
    time_zone: str = "Asia/Tokyo"
    ledger_cost_month: str = "202511"
    surge_ratio: Decimal = Decimal("1.30")
    only_alerts: Sequence[str] = ()
    digest_rows: int = 50
    scan_budget_bytes: int = 10 * 2**30
    micro_batch_bytes: int = MICRO_BATCH_BYTES
    deployment_id: int = 0
    output_dir: str | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")

    @property
    def parent(self) -> str:
        """`parent_account_id`, for jobs that require it. Raises `ConfigurationError` if it is unset."""
        if not self.parent_account_id:
            raise ConfigurationError(
                "this job needs the parent account id, and none is configured"
            )
        return self.parent_account_id

    @property
    def today(self) -> date:
        """The business date of `as_of`."""
        return self.as_of.astimezone(ZoneInfo(self.time_zone)).date()

    @property
    def last_month(self) -> str:
        """The last full invoice month, as `yyyyMM`."""
        return month_key(self.as_of, self.time_zone, lag=1)

    @property
    def base_month(self) -> str:
        """The month before `last_month`, used as its comparison baseline."""
        return month_key(self.as_of, self.time_zone, lag=2)


# Default query settings: use the sample reseller account and write only to temporary directories.
DEFAULTS = Settings(parent_account_id="F0A100-7C42D9-5E8B31")
