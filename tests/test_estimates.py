"""Test that approximate queries stay within their error bounds and that models generalize to unseen data."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spend_ledger.models import error_causes, forecast, segments, unlink_risk
from spend_ledger.plans.estimates import queries
from spend_ledger.plans.plain_sql import load_plain_sql
from spend_ledger.settings import Settings
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.schemas import JOB_LOGS, LEDGER
from tests.support import (
    LAST_RUN_AT,
    PARENT_ACCOUNT_ID,
    at,
    by,
    charge,
    cost_lines,
    make_dataframe,
    make_ledger_row,
    make_log_line,
    records,
    run_sql,
)

COST_LINES_SQL = f"({load_plain_sql('cost_lines')})"
POSITIVE_COST_LINES_SQL = (
    f"{COST_LINES_SQL} WHERE cost > 0 AND project_id <> '' AND service_name IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, *key_columns):
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_quantile(estimate, sorted_values, quantile):
    size = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.005) * size), 1)
    max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = f"""SELECT service_name, coalesce(invoice_month, 'all') AS invoice_month, count(*) AS line_count,
                     count(DISTINCT project_id) AS projects, count(DISTINCT sub_account_id) AS accounts
              FROM {POSITIVE_COST_LINES_SQL} AND invoice_month IS NOT NULL GROUP BY service_name, ROLLUP (invoice_month)"""
    exact = index_by_key(
        run_sql(sql, folder), "service_name", "invoice_month", "line_count"
    )
    estimates = index_by_key(
        records(queries.approx_billed_projects(spark, folder)),
        "service_name",
        "invoice_month",
        "line_count",
    )
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        for name in ("projects", "accounts"):
            assert estimates[group][name] == pytest.approx(row[name], rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""SELECT strftime(timezone('UTC', usage_start_time), '%Y%m') AS usage_month,
                     list_sort(list(floor((epoch_us(export_time) - epoch_us(usage_start_time)) / 1e6))) AS lags
              FROM {COST_LINES_SQL} WHERE usage_start_time IS NOT NULL GROUP BY ALL"""
    exact = {row["usage_month"]: row["lags"] for row in run_sql(sql, folder)}
    estimates = by("usage_month", queries.approx_export_lag(spark, folder))
    assert estimates.keys() == exact.keys()
    for month, lags in exact.items():
        counts = [
            sum(lag > threshold for lag in lags)
            for threshold in (-math.inf, 86_400, 259_200)
        ]
        assert [
            estimates[month][name] for name in ("line_count", "over_24h", "over_72h")
        ] == counts
        for percentile in (50, 95, 99):
            assert_quantile(
                estimates[month][f"p{percentile}_seconds"], lags, percentile / 100
            )


def test_cost_band_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""SELECT invoice_month, currency, count(*) AS projects, list_sort(list(total)) AS totals
              FROM (SELECT invoice_month, currency, sub_account_id, project_id, sum(cost)::DOUBLE AS total FROM {COST_LINES_SQL}
                    WHERE project_id <> '' AND invoice_month || currency IS NOT NULL GROUP BY ALL)
              WHERE total > 0 GROUP BY ALL"""
    key_columns = ("invoice_month", "currency", "projects")
    exact = index_by_key(run_sql(sql, folder), *key_columns)
    estimates = index_by_key(
        records(queries.approx_project_cost_bands(spark, folder)), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        for percentile in (10, 50, 90):
            assert_quantile(
                estimates[group][f"p{percentile}_cost"], row["totals"], percentile / 100
            )


def test_heavy_hitters_include_all_frequent_accounts_and_exclude_rare_ones(
    spark, folder
):
    sql = f"""SELECT invoice_month, sub_account_id, count(*) AS lines,
                     sum(count(*)) OVER (PARTITION BY invoice_month) AS month_lines
              FROM {COST_LINES_SQL} WHERE invoice_month IS NOT NULL GROUP BY invoice_month, sub_account_id"""
    key_columns = ("invoice_month", "sub_account_id", "month_lines")
    exact = index_by_key(run_sql(sql, folder), *key_columns)
    estimates = index_by_key(
        records(queries.approx_heavy_accounts(spark, folder)), *key_columns
    )
    assert {
        group
        for group, row in exact.items()
        if row["lines"] >= 0.01 * row["month_lines"]
    } <= estimates.keys()
    for group, row in estimates.items():
        assert exact[group]["lines"] >= 0.005 * row["month_lines"]
        assert row["estimated_lines"] == pytest.approx(
            exact[group]["lines"], abs=0.005 * row["month_lines"]
        )


def test_unlink_risk_meets_auc_threshold_on_held_out_links(spark, sample_dir, landing):
    scored_df = queries.unlink_risk_model(spark, sample_dir, landing.settings)
    risks = index_by_key(records(scored_df), "sub_account_id", "project_id", "departed")
    sql = f"""SELECT sub_account_id, project_id, change_type = 'unlinked' AS departed
              FROM ({load_plain_sql('link_reconcile')}) SEMI JOIN (FROM link_ledger WHERE status <> 'UNLINKED')
              USING (parent_account_id, sub_account_id, project_id)
              WHERE parent_account_id = '{PARENT_ACCOUNT_ID}'"""
    assert (
        risks.keys()
        == index_by_key(
            run_sql(sql, sample_dir), "sub_account_id", "project_id", "departed"
        ).keys()
    )
    assert all(0 <= row["risk"] <= 1 for row in risks.values())

    positive_scores, negative_scores = (
        [row["risk"] for row in risks.values() if row["departed"] is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.70
    reported_metrics = by(
        "measure",
        PublishedTable(spark, f"{landing.out}/unlink_risk_quality").read(),
        "value",
    )
    assert reported_metrics == {"held_out_auc": pytest.approx(auc)}


def test_unlink_risk_has_low_auc_on_random_labels(spark):
    random_labels_df = spark.range(300).selectExpr(
        "'A1' AS sub_account_id",
        "string(id) AS project_id",
        "array(double(id)) AS features",
        "hash(id) % 2 = 0 AS departed",
    )
    assert (
        unlink_risk.area_under_roc(
            unlink_risk.predict_out_of_fold_risk(random_labels_df)
        )
        < 0.6
    )


def test_unlink_risk_scores_single_link_without_costs(spark):
    features_df = unlink_risk.build_link_features(
        make_dataframe(spark, [make_ledger_row()], LEDGER),
        cost_lines(spark, []),
        PARENT_ACCOUNT_ID,
    )
    assert by(
        "project_id",
        unlink_risk.predict_out_of_fold_risk(
            features_df.withColumn("departed", lit(True))
        ),
        "risk",
    ) == {"p1": 0.5}


def test_risk_features_exclude_lines_exported_after_ledger_cutoff(spark):
    def collect_features(*lines):
        return records(
            unlink_risk.build_link_features(
                make_dataframe(spark, [make_ledger_row()], LEDGER),
                cost_lines(spark, lines),
                PARENT_ACCOUNT_ID,
            )
        )

    known_charge = charge(5, "202512")
    assert (
        collect_features(
            known_charge, charge(90, "202512", export_time=at("2025-12-29"))
        )
        == collect_features(known_charge)
        != collect_features()
    )


def test_forecast_outperforms_last_month_baseline(spark, sample_dir, job_log):
    sql = f"""SELECT sub_account_id, project_id, (sum(cost) FILTER (invoice_month = '202512'))::DOUBLE AS last_cost,
                     coalesce(sum(cost) FILTER (invoice_month = '202601'), 0)::DOUBLE AS actual_cost
              FROM {COST_LINES_SQL} WHERE project_id <> '' GROUP BY ALL HAVING last_cost > 0"""
    key_columns = ("sub_account_id", "project_id", "last_cost", "actual_cost")
    rows = records(queries.project_spend_forecast(spark, sample_dir))
    assert (
        index_by_key(rows, *key_columns).keys()
        == index_by_key(run_sql(sql, sample_dir), *key_columns).keys()
    )

    def mean_absolute_log_error(column):
        return np.mean(
            [
                abs(math.log1p(row[column]) - math.log1p(max(row["actual_cost"], 0)))
                for row in rows
            ]
        )

    assert mean_absolute_log_error("forecast_cost") < mean_absolute_log_error(
        "last_cost"
    )
    [report] = job_log.lines(operation="evaluate")
    assert report["model_error"] == pytest.approx(
        mean_absolute_log_error("forecast_cost")
    )
    assert report["repeat_error"] == pytest.approx(mean_absolute_log_error("last_cost"))


def test_forecast_does_not_train_on_future_data(spark):
    history = [
        charge(cost, month, f"p{n}")
        for n in range(40)
        for cost, month in [(9, "202510"), (99, "202511")]
    ]
    new_project_lines = [
        charge(cost, month, f"new{n}")
        for n in range(90)
        for cost, month in [(9, "202512"), (5000, "202601")]
    ]
    forecasts_df = forecast.forecast_next_month(
        cost_lines(spark, history + new_project_lines), "202512"
    )
    # Forty training examples of tenfold growth are smoothed by a prior worth ten examples of no growth.
    assert by("project_id", forecasts_df, "forecast_cost") == {
        f"new{n}": pytest.approx(10**1.8 - 1) for n in range(90)
    }


def test_forecast_trains_on_single_example(spark):
    lines = [charge(9, "202510"), charge(99, "202511"), charge(9, "202512", "new")]
    forecasts_df = forecast.forecast_next_month(cost_lines(spark, lines), "202512")
    assert by("project_id", forecasts_df, "forecast_cost") == {
        "new": pytest.approx(10 ** (1 + 1 / 11) - 1)
    }


def test_segments_have_low_variance_and_exact_centroid_distances(
    spark, folder, tmp_path
):
    spend = defaultdict(dict)
    for row in run_sql(
        f"SELECT sub_account_id, service_name, sum(cost) AS cost FROM {POSITIVE_COST_LINES_SQL} GROUP BY ALL",
        folder,
    ):
        spend[row["sub_account_id"]][row["service_name"]] = row["cost"]
    services = sorted(
        {service for service_costs in spend.values() for service in service_costs}
    )
    amounts = np.array(
        [
            [service_costs.get(service, 0) for service in services]
            for service_costs in spend.values()
        ],
        dtype=float,
    )
    profiles = amounts / amounts.sum(axis=1, keepdims=True)

    actual = by(
        "sub_account_id",
        queries.customer_usage_segments(
            spark, folder, Settings(output_dir=str(tmp_path))
        ),
    )
    assert actual.keys() == spend.keys()
    labels, distances, top_services = (
        np.array([actual[account][name] for account in spend])
        for name in ("segment", "distance", "top_service")
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    assert set(labels) <= set(range(5))
    assert list(top_services) == [services[index] for index in profiles.argmax(axis=1)]
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    published_df = (
        PublishedTable(spark, f"{tmp_path}/segment_profiles")
        .read()
        .select("segment", "customers")
        .distinct()
    )
    assert by("segment", published_df, "customers") == {
        label: (labels == label).sum() for label in labels
    }


def test_identical_profiles_share_a_segment_with_few_customers(spark):
    service_costs = {"Compute": 0.1, "Storage": 0.2}
    lines = [
        charge(cost * scale, account=f"A{scale}", service=name)
        for scale in (1, 3, 70)
        for name, cost in service_costs.items()
    ]
    actual = records(segments.segment_customers(cost_lines(spark, lines)).customers)
    assert len({row["segment"] for row in actual}) == 1
    assert [row["distance"] for row in actual] == pytest.approx([0, 0, 0], abs=1e-12)


@pytest.mark.parametrize(
    ("customers", "profiles"), [(1, 1), (100, 1), (2, 2), (100, 2)]
)
def test_segmentation_handles_few_distinct_profiles(spark, customers, profiles):
    lines = [
        charge(1, account=f"A{n}", service=f"S{min(n, profiles - 1)}")
        for n in range(customers)
    ]
    actual = records(segments.segment_customers(cost_lines(spark, lines)).customers)
    assert (len(actual), len({row["segment"] for row in actual})) == (
        customers,
        profiles,
    )


def test_segmentation_separates_groups_by_rarest_of_300_services(spark):
    lines = [
        charge(10, account=f"A{n}", service=f"common {service}")
        for n in range(100)
        for service in range(295)
    ]
    lines += [charge(40, account=f"A{n}", service=f"rare {n % 5}") for n in range(100)]
    actual = by(
        "sub_account_id",
        segments.segment_customers(cost_lines(spark, lines)).customers,
        "segment",
    )
    assert (
        len({(n % 5, actual[f"A{n}"]) for n in range(100)})
        == len(set(actual.values()))
        == 5
    )


def test_errors_are_clustered_by_cause(spark):
    # These errors and stack traces are synthetic. Each inner list holds the errors for one cause.
    long_text = "the request could not be served " * 300
    causes = [
        [
            ("Timeout", "no answer after 12 ms", None),
            ("Timeout", "no  answer after 90210 ms", "at a.b line 1"),
        ],
        [("Denied", "no answer after 12 ms", None)],
        [
            ("Denied", f"caller may not read table {name} in zone 7", None)
            for name in ("links", "costs", "t_2026")
        ],
        [("Denied", "disk full", None)],
        [("Denied", "disk missing", None)],
        [
            (None, None, "at io.read line 3\nat job.run line 9"),
            (None, "", "at io.read line 4\nat job.run line 12"),
        ],
        [("Busy", long_text + "because of quota", None)],
        [("Busy", long_text + "while shutting down", None)],
        *(
            [("Failed", f"request failed because {reason}", None)]
            for reason in (
                "quota exceeded",
                "deadline exceeded",
                "deadline expired",
                "token expired",
            )
        ),
        [
            ("Closed", "stream closed", f"at net.send line 3\nat {caller} line 9")
            for caller in ("job.run", "job.retry")
        ],
        [("Closed", "stream closed", "at disk.write line 3\nat job.run line 9")],
        *(
            [("Closed", "gone", f'File "job.py", line 1\n  File "{module}.py", line 2')]
            for module in ("net", "disk")
        ),
    ]
    errors = [
        (cause, error) for cause, members in enumerate(causes) for error in members
    ]
    payloads = (
        json.dumps(dict(zip(("error_type", "error_detail", "stack_trace"), error)))
        for _, error in errors
    )
    lines = [
        make_log_line(log_id, LAST_RUN_AT, json_fields=payload)
        for log_id, payload in enumerate([*payloads, "{}", None])
    ]
    actual = by(
        "log_id",
        error_causes.assign_error_causes(make_dataframe(spark, lines * 2, JOB_LOGS)),
        "cause_id",
    )
    assert sorted(actual) == list(range(len(errors)))
    cause_pairs = {(cause, actual[log_id]) for log_id, (cause, _) in enumerate(errors)}
    assert len(cause_pairs) == len(set(actual.values())) == len(causes)


def test_all_reported_errors_fall_into_few_clusters(spark, sample_dir):
    sql = f"SELECT count(fields ->> 'error_detail') AS lines FROM ({load_plain_sql('log_lines')})"
    [reported] = run_sql(sql, sample_dir)
    causes = by("cause", queries.error_detail_clusters(spark, sample_dir))
    assert sum(row["occurrences"] for row in causes.values()) == reported["lines"]
    assert len(causes) <= 12
    expected = {
        "post ended as <*> after <*> ms",
        "row <*> lacks a required field",
        "rule would read <*> GiB",
    }
    assert expected <= causes.keys()
