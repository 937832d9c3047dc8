"""Monthly batch: aggregate the previous month's cost per link and write it to the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from spend_ledger.errors import NoCostCoverageError
from spend_ledger.functions.dates import previous_month_key
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import MONTHLY, Batch
from spend_ledger.operators.costs import filter_by_invoice_months, compute_monthly_cost
from spend_ledger.operators.ledger import apply_monthly_cost, count_cost_matches
from spend_ledger.runlog import RunLog
from spend_ledger.sources.published import Version


def run_monthly(
    site: Installation, base: Version, run_at: datetime, log: RunLog
) -> None:
    """Apply the costs for the month before `run_at` to ledger version `base` and publish the result."""
    ledger = site.store.scan_ledger(base)
    costs = stage_costs(site, ledger, run_at, log)
    site.store.publish(
        apply_monthly_cost(ledger, costs, run_at), base, Batch(run_at, MONTHLY).bookmark
    )
    log.step("merge_costs")


def stage_costs(
    site: Installation, links: DataFrame, run_at: datetime, log: RunLog
) -> DataFrame:
    """Aggregate, validate and stage the previous month's costs, and check that they match `links`.

    Links without cost lines are set to zero, so an empty or unrelated export would wipe every stored
    cost. To prevent this, `NoCostCoverageError` is raised if links exist but none has a matching cost.
    """
    site.require_export()
    month = previous_month_key(run_at)
    observation = Observation()
    totals = compute_monthly_cost(
        filter_by_invoice_months(site.lines_for(run_at), month)
    )
    costs = site.store.stage_monthly_cost(
        totals.observe(
            observation,
            expr("count(*) AS projects"),
            expr("count_if(currency_count > 1) AS mixed"),
        )
    )
    cost_count = observation.get["projects"]
    mixed_currency_count = observation.get["mixed"]
    if mixed_currency_count:
        log.warning(
            "some totals mix currencies",
            operation="sum_costs",
            affected_count=mixed_currency_count,
        )
    log.step("sum_costs", month=month, project_count=cost_count)

    link_count, matched_count = count_cost_matches(links, costs).first()
    if link_count and not matched_count:
        raise NoCostCoverageError(
            f"the {cost_count} costs of {month} belong to none of the {link_count} links"
        )
    log.step(
        "check_coverage",
        link_count=link_count,
        cost_count=cost_count,
        matched_count=matched_count,
    )
    return costs
