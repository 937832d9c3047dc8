"""Approximate dashboard queries, and models that report their performance on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.models import error_causes, forecast, segments, unlink_risk
from spend_ledger.operators import sketches
from spend_ledger.operators.runs import RunCalendar
from spend_ledger.operators.snapshots import build_snapshot
from spend_ledger.runlog import RunLog
from spend_ledger.settings import DEFAULTS, Settings
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.tables import Tables
from spend_ledger.sources.workspace import (
    materialize,
    resolve_output_folder,
    create_literal_df,
)


def approx_billed_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed projects and customers for each service, per month and overall."""
    return sketches.estimate_billed_project_counts(Tables(spark, data_dir).cost_lines())


def approx_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the export lag of cost lines per usage month."""
    return sketches.estimate_export_lag(Tables(spark, data_dir).cost_lines())


def approx_project_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate project cost quantiles per month and currency."""
    return sketches.estimate_project_cost_quantiles(
        Tables(spark, data_dir).cost_lines()
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 1% of a month's export lines."""
    return sketches.find_heavy_hitter_accounts(Tables(spark, data_dir).cost_lines())


def unlink_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the churn risk of each link in the opening ledger and report the held-out AUC."""
    tables = Tables(spark, data_dir)
    parent = settings.parent
    with RunLog("unlink_risk") as log:
        listings = tables.listings()
        snapshot = build_snapshot(
            listings, RunCalendar.last_completed(listings.runs), parent
        )
        features = unlink_risk.build_link_features(
            tables.opening_ledger(), tables.cost_lines(), parent
        )
        predictions = materialize(
            unlink_risk.predict_out_of_fold_risk(
                unlink_risk.add_churn_labels(features, snapshot)
            )
        )
        _report_model_metrics(
            spark, settings, log, held_out_auc=unlink_risk.area_under_roc(predictions)
        )
        return predictions


def project_spend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast last month's cost per project from earlier months and report the forecast error."""
    with RunLog("spend_forecast") as log:
        forecasts = materialize(
            forecast.forecast_next_month(
                Tables(spark, data_dir).cost_lines(), settings.base_month
            )
        )
        _report_model_metrics(
            spark,
            settings,
            log,
            **forecast.compute_forecast_errors(forecasts).first().asDict(),
        )
        return forecasts


def customer_usage_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers into five segments by service mix and publish the segment profiles."""
    result = segments.segment_customers(Tables(spark, data_dir).cost_lines())
    PublishedTable(
        spark, f"{resolve_output_folder(spark, settings)}/segment_profiles"
    ).replace(result.profiles)
    return result.customers


def error_detail_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster error messages from all deployments by cause, publish the assignments and return a summary."""
    assignments = error_causes.assign_error_causes(Tables(spark, data_dir).logs())
    published = PublishedTable(
        spark, f"{resolve_output_folder(spark, settings)}/error_causes"
    ).replace(assignments)
    return error_causes.summarize_error_causes(published)


def _report_model_metrics(
    spark: SparkSession, settings: Settings, log: RunLog, **measures: float | None
) -> None:
    """Log a model's evaluation metrics and publish them to the `<model>_quality` table."""
    log.step("evaluate", **measures)
    rows = [{"measure": name, "value": value} for name, value in measures.items()]
    table = PublishedTable(
        spark,
        f"{resolve_output_folder(spark, settings)}/{log.batch_name}_quality",
        file_format="json",
    )
    table.replace(create_literal_df(spark, rows, "measure string, value double"))
