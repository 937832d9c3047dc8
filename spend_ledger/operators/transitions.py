"""State transitions for a ledger row, defined as column expressions.

The single-run merges in `operators.ledger` and the multi-run `operators.replay` share these
transitions to keep their behaviour consistent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from spend_ledger.functions.dates import local_date
from spend_ledger.functions.links import (
    LISTED_ATTRIBUTES,
    UNLINKED,
    derive_status,
    detect_change,
)

Fields = Mapping[str, Column]

UNCHANGED = "unchanged"
LISTING_CHANGES = ["inserted", "relinked", "updated", "unlinked", UNCHANGED]


@dataclass(frozen=True)
class Transition:
    """A conditional update that assigns the values in `sets` to rows where `applies` is true.

    A transition with a `change_type` is a tracked change and also sets `updated_at`.
    """

    applies: Column
    sets: Mapping[str, object]
    change_type: str | None = None


def advance(
    link: Fields, transitions: Sequence[Transition], run_at: Column
) -> dict[str, Column]:
    """Apply all `transitions` and return the updated fields. Each is evaluated against the original row."""
    updated_fields = dict(link)
    for transition in transitions:
        audit_fields = {"updated_at": run_at} if transition.change_type else {}
        for name, value in {**transition.sets, **audit_fields}.items():
            updated_fields[name] = when(transition.applies, value).otherwise(
                updated_fields[name]
            )
    return updated_fields


def change_type(transitions: Sequence[Transition]) -> Column:
    """Return the first applicable change type in `transitions`, or `unchanged` if there is none."""
    change_types = [
        when(transition.applies, transition.change_type)
        for transition in transitions
        if transition.change_type
    ]
    return coalesce(*change_types, lit(UNCHANGED))


def clear_start_flag(link: Fields, run_at: Column, time_zone: str) -> Transition:
    """Clear `billing_newly_started` once the local date advances, so a same-day rerun does not lose the alert."""
    is_expired = local_date(link["last_fetched_at"], time_zone) < local_date(
        run_at, time_zone
    )
    return Transition(
        link["billing_newly_started"] & is_expired, {"billing_newly_started": False}
    )


def build_listing_transitions(
    link: Fields, listing_row: Fields, run_at: Column, covered: Column
) -> list[Transition]:
    """Build the transitions that merge a complete listing into a ledger row.

    `link` is all null if the link is missing from the ledger, and `listing_row` if it is missing from the listing.
    `covered` indicates whether the link is within the listing's scope.
    """
    is_listed = listing_row["billing_enabled"].isNotNull()
    return [
        apply_listing_values(listing_row, is_listed, run_at),
        insert_new_links(link, is_listed, run_at),
        relink_links(link, is_listed, run_at),
        update_changed_links(link, listing_row, is_listed),
        unlink_missing(link, covered & ~is_listed, run_at),
    ]


def apply_listing_values(
    listing_row: Fields, is_listed: Column, run_at: Column
) -> Transition:
    """Refresh every listed link's attributes, status and `last_fetched_at`, even if the listing is unchanged."""
    status = derive_status(
        listing_row["billing_enabled"], listing_row["sub_account_open"]
    )
    return Transition(
        is_listed, {**listing_row, "status": status, "last_fetched_at": run_at}
    )


def insert_new_links(link: Fields, is_listed: Column, run_at: Column) -> Transition:
    """Initialize new links as unbilled, with no cost computed yet."""
    initial_values = {
        "linked_at": run_at,
        "link_count": 1,
        "ever_billed": False,
        "billing_newly_started": False,
    }
    return Transition(is_listed & link["status"].isNull(), initial_values, "inserted")


def relink_links(link: Fields, is_listed: Column, run_at: Column) -> Transition:
    """Restore unlinked rows that reappear in the listing, preserving billing history and incrementing `link_count`."""
    updates = {
        "unlinked_at": None,
        "relinked_at": run_at,
        "link_count": link["link_count"] + 1,
    }
    return Transition(is_listed & (link["status"] == UNLINKED), updates, "relinked")


def update_changed_links(
    link: Fields, listing_row: Fields, is_listed: Column
) -> Transition:
    """Mark an existing link as updated only if its name or one of its flags changed."""
    is_still_linked = is_listed & (link["status"] != UNLINKED)
    return Transition(
        is_still_linked & detect_change(link, listing_row, LISTED_ATTRIBUTES),
        {},
        "updated",
    )


def unlink_missing(link: Fields, is_missing: Column, run_at: Column) -> Transition:
    """Soft-delete missing links, unless they are already unlinked or were last fetched at or after `run_at`."""
    should_unlink = (
        is_missing & (link["status"] != UNLINKED) & (link["last_fetched_at"] < run_at)
    )
    return Transition(
        should_unlink, {"status": UNLINKED, "unlinked_at": run_at}, "unlinked"
    )


def build_billing_transitions(
    link: Fields, is_billed: Column, first_month: Column, should_alert: Column
) -> list[Transition]:
    """Build the transitions that apply cost history to a row. `is_billed` means the link's total cost is positive."""
    return [
        mark_first_billing(link, is_billed, first_month, should_alert),
        backdate_first_billing(link, is_billed, first_month),
    ]


def mark_first_billing(
    link: Fields, is_billed: Column, first_month: Column, should_alert: Column
) -> Transition:
    """Permanently mark a link as billed. Unlinked rows are not flagged for alerting, as sales cannot act on them."""
    is_newly_started = should_alert & (link["status"] != UNLINKED)
    updates = {
        "ever_billed": True,
        "first_billed_month": first_month,
        "billing_newly_started": is_newly_started,
    }
    return Transition(is_billed & ~link["ever_billed"], updates, "latched")


def backdate_first_billing(
    link: Fields, is_billed: Column, first_month: Column
) -> Transition:
    """Backdate `first_billed_month` for late-arriving cost lines without triggering an alert."""
    should_backdate = (
        is_billed & link["ever_billed"] & (first_month < link["first_billed_month"])
    )
    return Transition(should_backdate, {"first_billed_month": first_month}, "backdated")


def restate_cost(link: Fields, cost_fields: Fields) -> Transition:
    """Overwrite the stored monthly cost and currency, recording a change only if either differs."""
    return Transition(
        link["status"].isNotNull() & detect_change(link, cost_fields, cost_fields),
        cost_fields,
        "restated",
    )
