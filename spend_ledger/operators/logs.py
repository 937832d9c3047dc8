"""Reports on the job logs of all deployments.

Log lines can be delivered more than once. Each report parses the fields it needs and drops the raw
JSON before deduplicating, so that long stack traces are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    isnotnull,
    lead,
    lit,
    when,
)

from spend_ledger.functions.dates import (
    MILLISECOND,
    SECOND,
    elapsed,
    local_date,
    local_month_number,
    month_text,
)
from spend_ledger.functions.json_values import (
    json_integer,
    json_string,
    may_contain_field,
    with_json_object,
)
from spend_ledger.operators.running import (
    OrderedGroups,
    WindowFrame,
    running_max,
    running_min,
    running_sum,
)
from spend_ledger.runlog import RUN_ABORTED, RUN_FINISHED, RUN_STARTED, STEP_FINISHED

RUN_KEY = ["deployment_id", "run_id"]
RESOURCE_KEY = ["deployment_id", "resource_name"]

IS_DAILY_JOB = "(resource_type = 'job' AND resource_name = 'daily')"
IS_BATCH_JOB = "(resource_type = 'job' AND resource_name IN ('daily', 'monthly'))"
IS_ALERT_SERVICE = "(resource_type = 'service' AND resource_name = 'alerts')"
IS_MONITORED = f"({IS_BATCH_JOB} OR {IS_ALERT_SERVICE})"

_LINE_ORDER = ["ts", "log_id"]


def with_json_fields(
    logs: DataFrame, *names: str, only_if: Column | None = None
) -> DataFrame:
    """Extract top-level string fields of `json_fields` into columns. Rows not matching `only_if` get null."""
    raw_json = "json_fields" if only_if is None else when(only_if, col("json_fields"))
    return with_json_object(logs, raw_json, names).withColumns(
        {name: json_string(f"json.{name}") for name in names}
    )


def build_run_log_trace(
    logs: DataFrame, run_id: str | None = None, message: str | None = None
) -> DataFrame:
    """Return numbered log lines for all runs, or just `run_id`, with a flag for whether the run finished.

    `message` is an exact-match filter applied after numbering, so line numbers still refer to the full run.
    """
    run_logs = logs.filter(
        isnotnull("run_id") if run_id is None else col("run_id") == run_id
    )
    deduplicated = (
        with_json_fields(
            run_logs, "operation", only_if=may_contain_field("json_fields", "operation")
        )
        .select("log_id", *RUN_KEY, "ts", "severity", "message", "operation")
        .distinct()
    )
    numbered = OrderedGroups(run_logs, RUN_KEY, _LINE_ORDER).with_running(
        deduplicated,
        line_no=running_sum(lit(1)),
        first_ts=running_min("ts"),
        run_finished=running_max(
            expr(f"message <=> '{RUN_FINISHED}'"), WindowFrame.WHOLE_GROUP
        ),
    )
    filtered = (
        numbered if message is None else numbered.filter(col("message") == message)
    )
    return filtered.select(
        "log_id",
        *RUN_KEY,
        expr("int(line_no) AS line_no"),
        "ts",
        elapsed("first_ts", "ts", MILLISECOND).alias("elapsed_ms"),
        "severity",
        "message",
        "operation",
        "run_finished",
    )


def find_logs_by_message(
    logs: DataFrame, message: str, resource_type: str
) -> DataFrame:
    """Return deduplicated log lines that exactly match `message` and `resource_type`, with `batch_name` if present."""
    filtered = logs.filter(
        (col("message") == message) & (col("resource_type") == resource_type)
    )
    output_columns = [
        "log_id",
        "deployment_id",
        "ts",
        "resource_name",
        "severity",
        "run_id",
        "batch_name",
    ]
    return with_json_fields(filtered, "batch_name").select(output_columns).distinct()


def summarize_run_outcomes(logs: DataFrame) -> DataFrame:
    """Return one row per run with its start time, end time and outcome (failed, succeeded or unfinished)."""
    runs = (
        logs.filter("run_id IS NOT NULL")
        .select("log_id", *RUN_KEY, "resource_name", "ts", "severity", "message")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            expr("min(resource_name) AS resource_name"),
            expr(f"min(IF(message = '{RUN_STARTED}', ts, NULL)) AS started_at"),
            expr(
                f"max(IF(message IN ('{RUN_FINISHED}', '{RUN_ABORTED}'), ts, NULL)) AS ended_at"
            ),
            expr(f"""CASE WHEN bool_or(message = '{RUN_ABORTED}') THEN 'failed'
                         WHEN bool_or(message = '{RUN_FINISHED}') THEN 'succeeded'
                         ELSE 'unfinished' END AS outcome"""),
            expr(f"count_if(message = '{STEP_FINISHED}') AS steps_done"),
            expr("count_if(severity = 'WARNING') AS warnings"),
        )
    )
    duration = elapsed("started_at", "ended_at", MILLISECOND).alias("duration_ms")
    return runs.select(
        *RUN_KEY,
        "resource_name",
        "started_at",
        "ended_at",
        duration,
        "outcome",
        "steps_done",
        "warnings",
    )


def step_durations(logs: DataFrame, zone: str) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum step duration per business date and operation.

    A step's duration is the time since the previous log line in its run. Percentiles are computed from
    a histogram with one row per distinct millisecond value, regardless of the number of steps.
    """
    run_logs = logs.filter("run_id IS NOT NULL")
    deduplicated = (
        with_json_fields(run_logs, "operation", only_if=col("message") == STEP_FINISHED)
        .select("log_id", *RUN_KEY, "ts", "operation")
        .distinct()
    )
    histogram = (
        OrderedGroups(run_logs, RUN_KEY, _LINE_ORDER)
        .with_running(deduplicated, previous_ts=running_max("ts", WindowFrame.BEFORE))
        .filter("operation IS NOT NULL AND previous_ts IS NOT NULL")
        .groupBy(
            local_date("ts", zone).alias("log_date"),
            "operation",
            elapsed("previous_ts", "ts", MILLISECOND).alias("ms"),
        )
        .agg(expr("count(*) AS steps"))
    )
    window = Window.partitionBy("log_date", "operation")
    return (
        histogram.withColumns(
            {
                "reached": F.sum("steps").over(window.orderBy("ms")),
                "total": F.sum("steps").over(window),
            }
        )
        .groupBy("log_date", "operation")
        .agg(
            expr("sum(steps) AS step_count"),
            expr("min(IF(reached * 2 >= total, ms, NULL)) AS median_ms"),
            expr("min(IF(reached * 100 >= total * 95, ms, NULL)) AS p95_ms"),
            expr("max(ms) AS max_ms"),
        )
    )


def audit_log_format(logs: DataFrame) -> DataFrame:
    """Count the log lines that violate each structured logging requirement, per monitored resource."""
    violations = {
        "no_severity": "coalesce(severity, '') = ''",
        "no_message": "coalesce(message, '') = ''",
        "no_run_id": "coalesce(run_id, '') = ''",
        "bad_json": "json IS NULL",
        "no_batch_name": "json IS NOT NULL AND coalesce(batch_name, '') = ''",
    }
    return (
        with_json_fields(logs.filter(IS_MONITORED), "batch_name")
        .groupBy(
            "log_id",
            *RESOURCE_KEY,
            *(expr(f"{condition} AS {name}") for name, condition in violations.items()),
        )
        .agg(expr("count(*) AS copies"))
        .groupBy(*RESOURCE_KEY)
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(copies - 1) AS repeated_rows"),
            *(expr(f"count_if({name}) AS {name}") for name in violations),
            expr(f"count_if(NOT ({' OR '.join(violations)})) AS sound_lines"),
        )
    )


def rank_failure_causes(logs: DataFrame) -> DataFrame:
    """Rank the error types of aborted runs by frequency within each resource."""
    return (
        with_json_fields(logs.filter(col("message") == RUN_ABORTED), "error_type")
        .select("log_id", *RESOURCE_KEY, "ts", "error_type")
        .distinct()
        .groupBy("resource_name", "error_type")
        .agg(
            expr("count(*) AS failures"),
            expr("count(DISTINCT deployment_id) AS deployments"),
            expr("min(ts) AS first_seen"),
            expr("max(ts) AS last_seen"),
        )
        .withColumn(
            "cause_rank",
            expr("rank() OVER (PARTITION BY resource_name ORDER BY failures DESC)"),
        )
    )


def compute_failure_recovery(logs: DataFrame) -> DataFrame:
    """Return each aborted batch run with the time of the same job's next success, if any."""
    # Sort newest first. Failures sort first on timestamp ties, because a recovery must be strictly later.
    end_events = logs.filter(
        f"{IS_BATCH_JOB} AND message IN ('{RUN_FINISHED}', '{RUN_ABORTED}')"
    ).selectExpr(
        "log_id",
        *RESOURCE_KEY,
        "run_id",
        "ts",
        "-unix_micros(ts) AS age",
        f"message = '{RUN_FINISHED}' AS succeeded",
    )
    return (
        OrderedGroups(end_events, RESOURCE_KEY, ["age", "succeeded", "log_id"])
        .with_running(
            end_events.distinct(),
            recovered_at=running_min(expr("IF(succeeded, ts, NULL)")),
        )
        .filter("NOT succeeded")
        .selectExpr(
            "log_id", *RESOURCE_KEY, "run_id", "ts AS failed_at", "recovered_at"
        )
        .withColumn("recovery_seconds", elapsed("failed_at", "recovered_at", SECOND))
    )


def missed_daily_runs(logs: DataFrame, zone: str) -> DataFrame:
    """Return the business dates on which a deployment's daily job did not finish, with the reason.

    Each deployment is checked from its first daily job log to the latest one across all deployments,
    so a deployment that stops logging is still reported.
    """
    daily_status = (
        logs.filter(IS_DAILY_JOB)
        .groupBy("deployment_id", local_date("ts", zone).alias("day"))
        .agg(
            expr(f"count_if(message = '{RUN_FINISHED}') > 0 AS finished"),
            expr(f"count_if(message = '{RUN_ABORTED}') > 0 AS aborted"),
        )
    )
    last_log_date = (
        logs.filter(IS_DAILY_JOB).select(local_date(F.max("ts"), zone)).scalar()
    )
    next_log_date = lead("day").over(Window.partitionBy("deployment_id").orderBy("day"))
    return (
        daily_status.withColumn(
            "until", coalesce(date_sub(next_log_date, 1), last_log_date)
        )
        .withColumn("run_date", expr("explode(sequence(day, until))"))
        .filter("run_date > day OR NOT finished")
        .selectExpr(
            "deployment_id",
            "run_date",
            "CASE WHEN run_date > day THEN 'silent' WHEN aborted THEN 'aborted' ELSE 'unfinished' END AS reason",
        )
    )


def compute_scan_volume_trend(
    logs: DataFrame, zone: str, large_scan_bytes: int
) -> DataFrame:
    """Aggregate the bytes reported by export scans per deployment and business month."""
    return (
        with_json_object(
            logs.filter(may_contain_field("json_fields", "scanned_bytes")),
            "json_fields",
            ["scanned_bytes"],
        )
        .select(
            "log_id",
            "deployment_id",
            "ts",
            json_integer("json.scanned_bytes").alias("bytes"),
        )
        .filter("bytes >= 0")
        .distinct()
        .groupBy(
            "deployment_id",
            month_text(local_month_number("ts", zone)).alias("scan_month"),
        )
        .agg(
            expr("count(*) AS scans"),
            expr("sum(bytes) AS total_bytes"),
            expr("max(bytes) AS max_bytes"),
            expr(f"count_if(bytes > {large_scan_bytes:d}) AS large_scans"),
        )
    )
