"""Error rates, incidents and run start/end events. The streaming jobs update the same results as logs arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, session_window, when, window

from spend_ledger.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from spend_ledger.functions.json_values import (
    json_integer,
    json_string,
    with_json_object,
)
from spend_ledger.operators.logs import IS_MONITORED, RESOURCE_KEY, with_json_fields
from spend_ledger.runlog import RUN_ABORTED, RUN_FINISHED, RUN_STARTED

# Log severities at or above ERROR.
ERROR_SEVERITIES = ("ERROR", "CRITICAL", "ALERT", "EMERGENCY")

WINDOW_SECONDS = 300
INCIDENT_GAP_SECONDS = 86_400

# Maximum run durations, in seconds.
BATCH_TIME_LIMIT = 600
ALERT_TIME_LIMIT = 120

WINDOW_KEY = [*RESOURCE_KEY, "window_start"]
INCIDENT_KEY = [*RESOURCE_KEY, "opened_at"]
MONITORED_RUN_KEY = [*RESOURCE_KEY, "run_id"]


def filter_error_logs(logs: DataFrame) -> DataFrame:
    """Filter batch or streaming logs to errors from monitored resources, without deduplicating."""
    return logs.filter(IS_MONITORED).filter(col("severity").isin(*ERROR_SEVERITIES))


def extract_error_details(logs: DataFrame) -> DataFrame:
    """Return deduplicated error logs with their `error_type` and `error_detail`, if present."""
    log_columns = [
        "log_id",
        "deployment_id",
        "ts",
        "resource_name",
        "severity",
        "message",
        "run_id",
    ]
    error_fields = ["error_type", "error_detail"]
    return (
        with_json_fields(filter_error_logs(logs), *error_fields)
        .select(*log_columns, *error_fields)
        .distinct()
    )


def find_high_error_rate_windows(
    errors: DataFrame, period: int = WINDOW_SECONDS, threshold: float = 0.0
) -> DataFrame:
    """Return the tumbling windows of `period` seconds in which a resource exceeded `threshold` errors per second.

    If `errors` is a stream, a watermark on `ts` bounds both the deduplication and the aggregation state.
    """
    return (
        errors.select("log_id", *RESOURCE_KEY, "ts")
        .dropDuplicates()
        .groupBy(*RESOURCE_KEY, window("ts", f"{period:d} seconds"))
        .agg(expr("count(*) AS error_count"))
        .selectExpr(
            *RESOURCE_KEY,
            "window.start AS window_start",
            "window.end AS window_end",
            "error_count",
            f"error_count / {period:d} AS errors_per_second",
        )
        .filter(col("errors_per_second") > threshold)
    )


def sessionize_incidents(
    windows: DataFrame, quiet: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Group each resource's high-error-rate windows into incidents, using a session gap of `quiet` seconds."""
    return (
        windows.groupBy(
            *RESOURCE_KEY, session_window("window_start", f"{quiet:d} seconds")
        )
        .agg(
            expr("min(window_start) AS opened_at"),
            expr(
                f"timestamp_seconds(unix_seconds(max(window_end)) + {quiet:d}) AS closes_at"
            ),
            expr("count(*) AS window_count"),
            expr("sum(error_count) AS error_count"),
        )
        .drop("session_window")
    )


def build_run_reports(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each monitored run's outcome and the incident that contains its first error.

    `outcome` is `failed`, `nothing_to_send`, `succeeded` or `unfinished`.
    Alert runs also include their rule, channel and result count.
    """
    started, finished, aborted = (
        col("message") == event for event in (RUN_STARTED, RUN_FINISHED, RUN_ABORTED)
    )
    run_logs = with_json_object(
        logs.filter(f"{IS_MONITORED} AND run_id IS NOT NULL"),
        when(started | finished, col("json_fields")),
        ["rule_name", "channel", "result_count"],
    )
    runs = run_logs.groupBy(*MONITORED_RUN_KEY).agg(
        F.min(when(started, col("ts"))).alias("started_at"),
        F.min(json_string("json.rule_name")).alias("rule_name"),
        F.min(json_string("json.channel")).alias("channel"),
        F.max(when(finished, json_integer("json.result_count"))).alias("result_count"),
        bool_or(finished).alias("finished"),
        bool_or(aborted).alias("aborted"),
        F.min(when(col("severity").isin(*ERROR_SEVERITIES), col("ts"))).alias(
            "error_at"
        ),
    )
    # Bin the range join by day, so a run is only compared with incidents open on the day of its error.
    day_bin = f"unix_seconds({{}}) DIV {SECONDS_PER_DAY}".format
    incident_days = incidents.selectExpr(
        "*", f"explode(sequence({day_bin('opened_at')}, {day_bin('closes_at')})) AS day"
    )
    same_resource = " AND ".join(f"run.{key} = incident.{key}" for key in RESOURCE_KEY)
    join_condition = f"{same_resource} AND {day_bin('error_at')} = day AND error_at >= opened_at AND error_at < closes_at"
    return (
        runs.alias("run")
        .join(incident_days.alias("incident"), expr(join_condition), "left")
        .selectExpr(
            *(f"run.{key}" for key in RESOURCE_KEY),
            "started_at",
            "rule_name",
            "run_id",
            """CASE WHEN aborted THEN 'failed' WHEN result_count = 0 THEN 'nothing_to_send'
                    WHEN finished THEN 'succeeded' ELSE 'unfinished' END AS outcome""",
            "channel",
            "result_count",
            "opened_at",
            "closes_at",
        )
    )


def extract_run_boundaries(logs: DataFrame) -> DataFrame:
    """Return the start and end events of monitored runs, with `is_start`, `time` and `deadline`.

    Times are in epoch microseconds. `deadline` only applies to start events.
    """
    time_limit_micros = f"IF(resource_type = 'job', {BATCH_TIME_LIMIT}, {ALERT_TIME_LIMIT}) * {MICROS_PER_SECOND}L"
    return logs.filter(
        f"{IS_MONITORED} AND run_id IS NOT NULL AND message IN ('{RUN_STARTED}', '{RUN_FINISHED}', '{RUN_ABORTED}')"
    ).selectExpr(
        *MONITORED_RUN_KEY,
        f"message = '{RUN_STARTED}' AS is_start",
        "unix_micros(ts) AS time",
        f"unix_micros(ts) + {time_limit_micros} AS deadline",
    )
