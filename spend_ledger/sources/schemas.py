"""Schemas for every table that the jobs read or stage.

Spark reads every file column as nullable, so `validation.check_required` enforces the NOT NULL constraints.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type, nullable=True)


def _string_struct(*names: str) -> StructType:
    return StructType([optional(name, STRING) for name in names])


SNAPSHOT = StructType(
    [
        required("parent_account_id", STRING),
        required("sub_account_id", STRING),
        optional("sub_account_name", STRING),
        required("project_id", STRING),
        required("billing_enabled", BOOLEAN),
        required("sub_account_open", BOOLEAN),
    ]
)

LEDGER = StructType(
    [
        *SNAPSHOT,
        required("status", STRING),
        required("linked_at", TIMESTAMP),
        optional("unlinked_at", TIMESTAMP),
        optional("relinked_at", TIMESTAMP),
        required("link_count", LONG),
        required("last_fetched_at", TIMESTAMP),
        required("updated_at", TIMESTAMP),
        optional("prev_month_cost", DOUBLE),
        optional("cost_currency", STRING),
        required("ever_billed", BOOLEAN),
        optional("first_billed_month", STRING),
        required("billing_newly_started", BOOLEAN),
    ]
)

MONTHLY_COST = StructType(
    [
        required("sub_account_id", STRING),
        required("project_id", STRING),
        required("month_cost", DOUBLE),
        optional("cost_currency", STRING),
        required("currency_count", LONG),
    ]
)

COST_EXPORT = StructType(
    [
        required("billing_account_id", STRING),
        optional("project", _string_struct("id", "name")),
        optional("service", _string_struct("id", "description")),
        optional("sku", _string_struct("description")),
        optional("invoice", _string_struct("month")),
        optional("cost", DOUBLE),
        optional("currency", STRING),
        optional("cost_type", STRING),
        optional("labels", ArrayType(_string_struct("key", "value"))),
        optional("usage_start_time", TIMESTAMP),
        required("export_time", TIMESTAMP),
    ]
)

LISTING_RUNS = StructType(
    [required("run_at", TIMESTAMP), required("completed", BOOLEAN)]
)

ACCOUNT_LISTINGS = StructType(
    [
        required("account_name", STRING),
        required("run_at", TIMESTAMP),
        optional("display_name", STRING),
        required("is_open", BOOLEAN),
        optional("master_billing_account", STRING),
    ]
)

PROJECT_LISTINGS = StructType(
    [
        required("project_id", STRING),
        required("account_name", STRING),
        required("run_at", TIMESTAMP),
        required("billing_enabled", BOOLEAN),
    ]
)

SNAPSHOT_UPLOADS = StructType(
    [
        required("upload_id", LONG),
        required("line_no", INT),
        required("deployment_id", LONG),
        required("uploaded_at", TIMESTAMP),
        optional("json_line", STRING),
    ]
)

JOB_LOGS = StructType(
    [
        required("log_id", LONG),
        required("deployment_id", LONG),
        required("ts", TIMESTAMP),
        required("received_at", TIMESTAMP),
        optional("resource_type", STRING),
        optional("resource_name", STRING),
        optional("severity", STRING),
        optional("message", STRING),
        optional("run_id", STRING),
        optional("json_fields", STRING),
    ]
)

DELIVERY_RECEIPTS = StructType(
    [
        required("receipt_id", LONG),
        required("deployment_id", LONG),
        optional("run_id", STRING),
        required("posted_at", TIMESTAMP),
        required("channel", STRING),
        optional("status_code", INT),
        optional("body", STRING),
    ]
)

ALERT_RULES = StructType(
    [
        required("rule_name", STRING),
        optional("description", STRING),
        required("cron", STRING),
        required("query_text", STRING),
        required("channel", STRING),
        required("message", STRING),
        required("enabled", BOOLEAN),
    ]
)

CHANNEL_OVERRIDES = StructType(
    [required("rule_name", STRING), required("channel", STRING)]
)

OUTBOX_MESSAGE = StructType([required("channel", STRING), required("text", STRING)])

INPUT_TABLES = {
    "cost_export": COST_EXPORT,
    "listing_runs": LISTING_RUNS,
    "account_listings": ACCOUNT_LISTINGS,
    "project_listings": PROJECT_LISTINGS,
    "link_ledger": LEDGER,
    "snapshot_uploads": SNAPSHOT_UPLOADS,
    "job_logs": JOB_LOGS,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "alert_rules": ALERT_RULES,
    "channel_overrides": CHANNEL_OVERRIDES,
}
