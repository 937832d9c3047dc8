"""Key columns and statuses for links between projects and billing accounts."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

LINK_KEY = ["parent_account_id", "sub_account_id", "project_id"]

# Join key between cost lines and links. Cost lines have no parent account column.
COST_KEY = ["sub_account_id", "project_id"]

# Non-key link attributes provided by a listing.
LISTED_ATTRIBUTES = ["sub_account_name", "billing_enabled", "sub_account_open"]

ACTIVE = "ACTIVE"
BILLING_DISABLED = "BILLING_DISABLED"
SUB_CLOSED = "SUB_CLOSED"
UNLINKED = "UNLINKED"

ACCOUNT_PREFIX = "billingAccounts/"


def account_id(account_name: Column | str) -> Column:
    """The id in a resource name such as `billingAccounts/<id>`."""
    return substring_index(account_name, "/", -1)


def derive_status(billing_enabled: Column, account_open: Column) -> Column:
    """Derive the status of a listed link. Disabled billing takes precedence over a closed account."""
    return (
        when(~billing_enabled, BILLING_DISABLED)
        .when(~account_open, SUB_CLOSED)
        .otherwise(ACTIVE)
    )


def listed_status() -> Column:
    """Apply `derive_status` to the `billing_enabled` and `sub_account_open` columns."""
    return derive_status(col("billing_enabled"), col("sub_account_open"))


def detect_change(
    old: Mapping[str, Column], new: Mapping[str, Column], columns: Iterable[str]
) -> Column:
    """Check whether any of `columns` differs between `old` and `new`, using null-safe equality."""
    return ~reduce(and_, (old[name].eqNullSafe(new[name]) for name in columns))
