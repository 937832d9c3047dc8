"""Validate and stage JSON Lines snapshots from other deployments. Any invalid line rejects the whole file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, struct, when

from spend_ledger.functions.json_values import is_mistyped, json_value, with_json_object
from spend_ledger.operators.joins import lookup_join
from spend_ledger.sources.schemas import SNAPSHOT

UPLOAD_KEY = ["deployment_id", "uploaded_at", "upload_id"]


def with_first_validation_error(uploads: DataFrame) -> DataFrame:
    """Add each line's first validation error as a `fault` struct (`reason`, `field_name`), or null if valid."""
    fields = sorted(SNAPSHOT, key=lambda field: field.nullable)
    checks = [
        (isnull("json"), "not_object", None),
        *(
            (isnull(f"json.{field.name}"), "missing_required", field.name)
            for field in fields
            if not field.nullable
        ),
        *(
            (
                is_mistyped(f"json.{field.name}", field.dataType),
                "wrong_type",
                field.name,
            )
            for field in fields
        ),
    ]
    error_exprs = (
        when(
            is_invalid,
            struct(lit(reason).alias("reason"), lit(field_name).alias("field_name")),
        )
        for is_invalid, reason, field_name in checks
    )
    return with_json_object(uploads, "json_line", SNAPSHOT.names).withColumn(
        "fault", coalesce(*error_exprs)
    )


def get_rejected_lines(uploads: DataFrame) -> DataFrame:
    """Return invalid lines with their first validation error and raw text."""
    return (
        with_first_validation_error(uploads)
        .filter("fault IS NOT NULL")
        .select("upload_id", "line_no", "deployment_id", "fault.*", "json_line")
    )


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Return `line_count` and `invalid_lines` per upload. Only uploads with no invalid lines are accepted."""
    return (
        with_first_validation_error(uploads)
        .groupBy(*UPLOAD_KEY)
        .agg(expr("count(*) AS line_count"), expr("count(fault) AS invalid_lines"))
    )


def stage_uploads(
    uploads: DataFrame,
    validation_results: DataFrame,
    staged_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of each deployment's latest accepted upload across `uploads` and `staged_rows`."""
    accepted_keys = validation_results.filter("invalid_lines = 0").select(UPLOAD_KEY)
    if staged_rows is not None:
        accepted_keys = accepted_keys.unionByName(
            staged_rows.select(UPLOAD_KEY).distinct()
        )
    latest_keys = (
        accepted_keys.groupBy("deployment_id")
        .agg(expr("max(struct(uploaded_at, upload_id)) AS latest"))
        .select("deployment_id", "latest.*")
    )
    parsed_lines = with_json_object(
        lookup_join(uploads, latest_keys, UPLOAD_KEY, "left_semi"),
        "json_line",
        SNAPSHOT.names,
    )
    snapshot_columns = (
        json_value(f"json.{field.name}", field.dataType).alias(field.name)
        for field in SNAPSHOT
    )
    incoming_rows = parsed_lines.select(*UPLOAD_KEY, "line_no", *snapshot_columns)
    if staged_rows is None:
        return incoming_rows
    retained_rows = lookup_join(staged_rows, latest_keys, UPLOAD_KEY, "left_semi")
    return retained_rows.unionByName(
        lookup_join(
            incoming_rows,
            staged_rows.select(UPLOAD_KEY).distinct(),
            UPLOAD_KEY,
            "left_anti",
        )
    )
