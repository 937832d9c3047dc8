"""Data quality checks for each ingested listing, to be reviewed before it is merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, least, lit, nullif, when

from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.presence import build_presence_masks, masks_to_intervals
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.sources.tables import Listings
from spend_ledger.sources.workspace import materialize

_LISTING_KEY = ["account_name", "project_id"]


def compute_listing_quality(listings: Listings) -> DataFrame:
    """Return row counts, defect counts and the number of links a merge would unlink, for every attempted run."""
    runs = RunCalendar.attempted(listings.runs)
    completed_runs = RunCalendar.completed(listings.runs)
    links = materialize(build_presence_masks(listings.projects, _LISTING_KEY, runs))
    accounts = build_presence_masks(listings.accounts, ["account_name"], runs)
    with_accounts = lookup_join(
        links,
        accounts.withColumnRenamed("seen", "account_seen"),
        ["account_name", "page"],
    )

    # Each metric is computed by counting the intervals that contain the run.
    metric_intervals = {
        "accounts": masks_to_intervals(accounts),
        "links": masks_to_intervals(links),
        "empty_ids": masks_to_intervals(links.filter("project_id = ''")),
        "orphan_links": masks_to_intervals(
            with_accounts.selectExpr(
                "page", "seen & ~coalesce(account_seen, 0) AS seen"
            )
        ),
        "shared_projects": _find_multi_account_intervals(masks_to_intervals(links)),
        "vanished_links": _find_missing_link_intervals(
            masks_to_intervals(links), runs, completed_runs
        ),
    }
    counts = listings.projects.groupBy("run_at").agg(expr("count(*) AS listed_rows"))
    for name, intervals in metric_intervals.items():
        counts = counts.unionByName(
            _count_intervals_per_run(intervals, runs, name), allowMissingColumns=True
        )
    totals = counts.groupBy("run_at").agg(
        *(F.sum(name).alias(name) for name in ["listed_rows", *metric_intervals])
    )
    has_baseline = completed_runs.first_to_see("run_at") > 1
    return (
        listings.runs.join(totals, "run_at", "left")
        .fillna(0)
        .select(
            "run_at",
            "completed",
            "accounts",
            "links",
            expr("listed_rows - links AS repeated_rows"),
            "empty_ids",
            "orphan_links",
            "shared_projects",
            when(has_baseline, col("vanished_links")).alias("vanished_links"),
        )
    )


def _count_intervals_per_run(
    intervals: DataFrame, runs: RunCalendar, metric_name: str
) -> DataFrame:
    """Return partial counts in `metric_name` that sum, per `run_at`, to the number of intervals containing the run."""
    return (
        intervals.groupBy("first_run", "last_run")
        .agg(count("*").alias(metric_name))
        .withColumn("run_no", expr("explode(sequence(first_run, last_run))"))
        .select(runs.time("run_no").alias("run_at"), metric_name)
    )


def _find_multi_account_intervals(link_intervals: DataFrame) -> DataFrame:
    """Return the run intervals in which a project is listed under more than one account."""
    project_window = Window.partitionBy("project_id").orderBy("first_run")
    return (
        link_intervals.filter("project_id != ''")
        .selectExpr(
            "project_id",
            "stack(2, first_run, 1, last_run + 1, -1) AS (first_run, change)",
        )
        .groupBy("project_id", "first_run")
        .agg(expr("sum(change) AS change"))
        .withColumns(
            {
                "holders": F.sum("change").over(project_window),
                "last_run": lead("first_run").over(project_window) - 1,
            }
        )
        .filter("holders > 1")
    )


def _find_missing_link_intervals(
    link_intervals: DataFrame, runs: RunCalendar, completed_runs: RunCalendar
) -> DataFrame:
    """Return the run intervals in which a link is missing but was present in the preceding completed run.

    An interval ends when the link reappears or a completed run confirms its absence.
    `baseline` is the last completed run before the link goes missing, and `confirmed` is the
    last completed run that listed it. Both are run numbers in `completed_runs`.
    """
    link_window = Window.partitionBy(*_LISTING_KEY).orderBy("first_run")
    last_completed_run = completed_runs.number_as_of(runs.time("last_run"))
    next_completed_run = nullif(
        runs.number_as_of(completed_runs.time(expr("baseline + 1"))), lit(0)
    )
    return (
        link_intervals.withColumn("baseline", last_completed_run)
        .withColumn(
            "in_baseline",
            completed_runs.first_to_see(runs.time("first_run")) <= col("baseline"),
        )
        .withColumns(
            {
                "confirmed": F.max(expr("IF(in_baseline, baseline, NULL)")).over(
                    link_window
                ),
                "back_at": lead("first_run", 1, len(runs) + 1).over(link_window),
            }
        )
        .filter("confirmed = baseline AND back_at > last_run + 1")
        .select(
            expr("last_run + 1 AS first_run"),
            least(expr("back_at - 1"), next_completed_run).alias("last_run"),
        )
    )
