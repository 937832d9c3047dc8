"""Build per-run link snapshots from raw listings.

A run's *snapshot* has one row per link. Snapshots across many runs are represented compactly as *intervals*:
ranges of consecutive runs in which a link is listed with the same attributes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spend_ledger.functions.links import ACCOUNT_PREFIX, account_id
from spend_ledger.operators.presence import (
    explode_presence_masks,
    build_presence_masks,
    masks_to_intervals,
)
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.sources.schemas import SNAPSHOT
from spend_ledger.sources.tables import Listings

_ACCOUNT_COLUMNS = [
    "parent_account_id",
    "sub_account_id",
    "sub_account_name",
    "sub_account_open",
]
_ACCOUNT_PAGE_KEY = ["account_name", "page"]


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Add the ledger's account columns, stripping ID prefixes and converting empty names to null."""
    return accounts.withColumns(
        {
            "parent_account_id": account_id("master_billing_account"),
            "sub_account_id": account_id("account_name"),
            "sub_account_name": expr("nullif(display_name, '')"),
            "sub_account_open": col("is_open"),
        }
    )


def scan_sub_accounts(
    accounts: DataFrame, runs: RunCalendar, parent_id: str | None
) -> DataFrame:
    """Build presence masks for open and closed accounts under `parent_id`, or under any parent if it is `None`."""
    master_account = col("master_billing_account")
    sub_accounts = accounts.filter(
        master_account != ""
        if parent_id is None
        else master_account == ACCOUNT_PREFIX + parent_id
    )
    listing_columns = [
        "account_name",
        "display_name",
        "is_open",
        "master_billing_account",
    ]
    return normalize_accounts(build_presence_masks(sub_accounts, listing_columns, runs))


def scan_project_links(projects: DataFrame, runs: RunCalendar) -> DataFrame:
    """Build presence masks for each project under each account."""
    return build_presence_masks(
        projects, ["account_name", "project_id", "billing_enabled"], runs
    )


def build_snapshot(
    listings: Listings, runs: RunCalendar, parent_id: str | None
) -> DataFrame:
    """Return a snapshot for each run, with `run_at` and the six snapshot columns."""
    return explode_presence_masks(
        _build_link_masks(listings, runs, parent_id), runs
    ).select("run_at", *SNAPSHOT.names)


def build_link_intervals(
    listings: Listings, runs: RunCalendar, parent_id: str
) -> DataFrame:
    """Return the snapshots of `runs` as intervals, with the six snapshot columns, `first_run` and `last_run`.

    A link's intervals do not overlap, but adjacent intervals may have identical attributes.
    """
    return masks_to_intervals(_build_link_masks(listings, runs, parent_id))


def count_projects_per_account(
    listings: Listings, runs: RunCalendar, parent_id: str
) -> DataFrame:
    """Count listed projects per run and sub-account, including sub-accounts with no projects."""
    project_counts_by_mask = (
        scan_project_links(listings.projects, runs)
        .groupBy(*_ACCOUNT_PAGE_KEY, expr("seen AS projects_seen"))
        .agg(expr("count(*) AS projects"))
    )
    account_masks = scan_sub_accounts(listings.accounts, runs, parent_id)
    return (
        explode_presence_masks(
            account_masks.join(project_counts_by_mask, _ACCOUNT_PAGE_KEY, "left"), runs
        )
        .groupBy("run_at", *_ACCOUNT_COLUMNS)
        .agg(
            expr(
                "sum(IF(getbit(projects_seen, bit) = 1, projects, 0)) AS project_count"
            )
        )
    )


def _build_link_masks(
    listings: Listings, runs: RunCalendar, parent_id: str | None
) -> DataFrame:
    """Intersect project and account presence masks, since a link exists only in runs that list both."""
    account_masks = scan_sub_accounts(
        listings.accounts, runs, parent_id
    ).withColumnRenamed("seen", "account_seen")
    return (
        scan_project_links(listings.projects, runs)
        .join(account_masks, _ACCOUNT_PAGE_KEY)
        .selectExpr(*SNAPSHOT.names, "page", "seen & account_seen AS seen")
    )
