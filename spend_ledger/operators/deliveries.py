"""Delivery tracking for messages posted to the chat service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from spend_ledger.functions.json_values import (
    is_truthy,
    is_zero,
    json_string,
    may_contain_field,
    with_json_object,
)
from spend_ledger.operators.joins import lookup_join
from spend_ledger.operators.logs import IS_ALERT_SERVICE, RUN_KEY
from spend_ledger.operators.running import (
    OrderedGroups,
    WindowFrame,
    running_max,
    running_min,
)
from spend_ledger.runlog import RUN_FINISHED, RUN_STARTED

RECEIPT_WAIT_SECONDS = 120


def classify_deliveries(receipts: DataFrame) -> DataFrame:
    """Return one row per receipt with its `outcome` and, for refused messages, the service's `error_code`.

    The service returns HTTP 200 even for refused messages, so the status code alone does not confirm delivery.
    """
    outcome = (
        when(isnull("status_code"), "no_answer")
        .when(expr("status_code BETWEEN 400 AND 599"), "http_error")
        .when(isnull("json"), "bad_body")
        .when(is_truthy("json.ok"), "delivered")
        .otherwise("refused")
    )
    return (
        with_json_object(receipts, "body", ["ok", "error"])
        .withColumn("outcome", outcome)
        .withColumn(
            "error_code", when(expr("outcome = 'refused'"), json_string("json.error"))
        )
        .select(
            "receipt_id",
            "deployment_id",
            "channel",
            "posted_at",
            "outcome",
            "error_code",
        )
        .distinct()
    )


def failing_channels(deliveries: DataFrame) -> DataFrame:
    """Find the channels in `classify_deliveries` output where every post since the last delivery has failed."""
    channel_keys = ["deployment_id", "channel"]
    last_delivered = (
        deliveries.filter("outcome = 'delivered'")
        .groupBy(*channel_keys)
        .agg(expr("max(posted_at) AS last_delivered_at"))
    )
    return (
        lookup_join(
            deliveries.filter("outcome != 'delivered'"), last_delivered, channel_keys
        )
        .filter("last_delivered_at IS NULL OR posted_at > last_delivered_at")
        .groupBy(*channel_keys, "last_delivered_at")
        .agg(
            expr("min(posted_at) AS failing_since"),
            expr("count(*) AS failures"),
            expr("max_by(outcome, struct(posted_at, receipt_id)) AS last_outcome"),
        )
    )


def build_delivery_events(logs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union delivery-related log lines and receipts into a common schema. Inputs may be batch or streaming.

    The `kind` of an event is `start` for an alert run's start, `no_hits` for a run that ended with
    nothing to send, or `receipt`.
    """
    is_start = f"message = '{RUN_STARTED}' AND {IS_ALERT_SERVICE}"
    may_have_count = expr(f"message = '{RUN_FINISHED}'") & may_contain_field(
        "json_fields", "result_count"
    )
    candidate_logs = logs.filter(expr(is_start) | may_have_count)
    event_kind = when(expr(is_start), "start").when(
        is_zero("json.result_count"), "no_hits"
    )
    log_events = (
        with_json_object(
            candidate_logs, when(may_have_count, col("json_fields")), ["result_count"]
        )
        .withColumn("kind", event_kind)
        .filter("kind IS NOT NULL")
        .selectExpr(
            *RUN_KEY, "kind", "log_id AS event_id", "ts", "int(NULL) AS status_code"
        )
    )
    receipt_events = receipts.selectExpr(
        *RUN_KEY,
        "'receipt' AS kind",
        "receipt_id AS event_id",
        "posted_at AS ts",
        "status_code",
    )
    return log_events.unionByName(receipt_events).filter("run_id IS NOT NULL")


def match_receipts(
    events: DataFrame, wait_seconds: int = RECEIPT_WAIT_SECONDS
) -> DataFrame:
    """Match each start event to its run's first receipt within `wait_seconds`, or report why there is none.

    `events` is the output of `build_delivery_events`. A running minimum in reverse time order
    backward-fills the next receipt onto each start, which avoids joining starts to receipts.
    """
    events_with_sort_keys = events.withColumns(
        {"age": expr("-unix_micros(ts)"), "is_start": expr("kind = 'start'")}
    )
    events_with_next_receipt = OrderedGroups(
        events_with_sort_keys, RUN_KEY, ["age", "is_start", "event_id"]
    ).with_running(
        events_with_sort_keys.distinct(),
        receipt=running_min(
            expr("IF(kind = 'receipt', struct(ts, event_id, status_code), NULL)")
        ),
        had_no_hits=running_max(expr("kind = 'no_hits'"), WindowFrame.WHOLE_GROUP),
    )
    return (
        events_with_next_receipt.filter("is_start")
        .withColumn(
            "receipt",
            expr(
                f"IF(receipt.ts <= ts + INTERVAL {wait_seconds:d} SECONDS, receipt, NULL)"
            ),
        )
        .selectExpr(
            "event_id AS log_id",
            *RUN_KEY,
            "ts AS started_at",
            "receipt.event_id AS receipt_id",
            "receipt.status_code",
            """CASE WHEN receipt IS NOT NULL THEN 'attempted'
                    WHEN had_no_hits THEN 'nothing_to_send'
                    ELSE 'no_receipt' END AS result_state""",
        )
    )
