"""Test log reports and delivery receipt matching."""

from datetime import timedelta

from spend_ledger.operators import deliveries, logs, monitoring
from spend_ledger.sources.schemas import DELIVERY_RECEIPTS, JOB_LOGS
from tests.support import at, by, make_dataframe, make_log_line, receipt

NOON = at("2026-02-01 12:00")


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_log_trace_filters_by_run_id(spark):
    lines = [
        make_log_line(2, NOON),
        make_log_line(1, NOON),
        make_log_line(1, NOON),
        make_log_line(3, NOON, run_id="other"),
    ]
    assert by(
        "log_id",
        logs.build_run_log_trace(make_dataframe(spark, lines, JOB_LOGS), run_id="r1"),
        "line_no",
    ) == {1: 1, 2: 2}


def test_log_trace_filters_by_message(spark):
    lines = [
        make_log_line(1, NOON, "run started"),
        make_log_line(2, seconds_after_noon(1), "run finished"),
        make_log_line(3, NOON, run_id="other"),
    ]
    assert by(
        "log_id",
        logs.build_run_log_trace(
            make_dataframe(spark, lines, JOB_LOGS), message="run finished"
        ),
        "line_no",
    ) == {2: 2}


def test_message_search_matches_exactly_and_allows_null_run_id(spark):
    # The invalid payloads are synthetic.
    payloads = [
        '{"batch_name": "d\\u0061ily"}',
        '{"batch_name": 7}',
        '{"batch_name": "daily"',
        None,
    ]
    lines = [
        make_log_line(n, NOON, "done", run_id=None, json_fields=payload)
        for n, payload in enumerate(payloads)
    ] * 2
    lines += [
        make_log_line(n, NOON, message)
        for n, message in enumerate(["Done", "done ", None], start=10)
    ]
    lines += [make_log_line(20, NOON, "done", resource_type="service")]
    matched_df = logs.find_logs_by_message(
        make_dataframe(spark, lines, JOB_LOGS), "done", "job"
    )
    assert by("log_id", matched_df, "batch_name") == {
        0: "daily",
        1: None,
        2: None,
        3: None,
    }


def test_window_is_flagged_only_above_error_rate_threshold(spark):
    errors_df = make_dataframe(
        spark,
        [
            make_log_line(n, seconds_after_noon(offset))
            for n, offset in enumerate([0, 9, 9.9, 10, 19])
        ],
        JOB_LOGS,
    )
    windows_df = monitoring.find_high_error_rate_windows(
        errors_df, period=10, threshold=0.2
    )
    assert by("window_start", windows_df, "error_count") == {NOON: 3}


def test_incidents_split_only_when_gap_exceeds_quiet_period(spark):
    errors_df = make_dataframe(
        spark,
        [
            make_log_line(n, seconds_after_noon(offset))
            for n, offset in enumerate([0, 3600, 7500])
        ],
        JOB_LOGS,
    )
    incidents_df = monitoring.sessionize_incidents(
        monitoring.find_high_error_rate_windows(errors_df), quiet=3600
    )
    assert by("opened_at", incidents_df, "closes_at") == {
        NOON: seconds_after_noon(7500),
        seconds_after_noon(7500): seconds_after_noon(11_400),
    }


def test_recovery_is_first_strictly_later_success_of_same_job(spark):
    lines = [
        make_log_line(1, NOON),
        make_log_line(2, NOON, "run finished"),
        make_log_line(
            3, seconds_after_noon(5), "run finished", resource_name="monthly"
        ),
        make_log_line(4, seconds_after_noon(10)),
        make_log_line(5, seconds_after_noon(60.9), "run finished"),
        make_log_line(6, seconds_after_noon(70)),
    ]
    recoveries_df = logs.compute_failure_recovery(
        make_dataframe(spark, lines, JOB_LOGS)
    )
    assert by("log_id", recoveries_df, "recovery_seconds") == {1: 60, 4: 50, 6: None}


def test_receipt_matches_within_two_minutes_after_run_start(spark):
    receipt_offsets = {
        "early": -0.001,
        "at once": 0,
        "just in time": 120,
        "late": 120.001,
    }
    alert_fields = {"resource_type": "service", "resource_name": "alerts"}
    lines = [
        make_log_line(n, NOON, "run started", run_id=run_id, **alert_fields)
        for n, run_id in enumerate([*receipt_offsets, "no hits"])
    ]
    lines.append(
        make_log_line(
            9,
            seconds_after_noon(1),
            "run finished",
            run_id="no hits",
            json_fields='{"result_count": 0}',
        )
    )
    receipts = [
        receipt(n, seconds_after_noon(offset), run_id=run_id)
        for n, (run_id, offset) in enumerate(receipt_offsets.items())
    ]
    events_df = deliveries.build_delivery_events(
        make_dataframe(spark, lines, JOB_LOGS),
        make_dataframe(spark, receipts, DELIVERY_RECEIPTS),
    )
    assert by("run_id", deliveries.match_receipts(events_df), "result_state") == {
        "early": "no_receipt",
        "at once": "attempted",
        "just in time": "attempted",
        "late": "no_receipt",
        "no hits": "nothing_to_send",
    }


def test_delivery_outcome_depends_on_status_code_and_body(spark):
    # The malformed response bodies are synthetic.
    cases = [
        (None, '{"ok": true}', "no_answer"),
        (503, '{"ok": true}', "http_error"),
        (200, '{"ok": tr', "bad_body"),
        (200, '{"inner": {"ok": true}}', "refused"),
        (200, ' {"ok": 1} ', "delivered"),
        (200, '{"ok": "false"}', "delivered"),
        (200, '{"ok": [ ]}', "refused"),
        (200, '{"ok": -0.0e3}', "refused"),
        (200, '{"ok":true},{"end of text":true}]} junk', "bad_body"),
        (200, '{"ok":true,"end of text":"x"}', "delivered"),
        (200, '{"ok":true,"error":{"a":1,"a":2}}', "delivered"),
    ]
    receipts = [
        receipt(n, status_code=status, body=body)
        for n, (status, body, _) in enumerate(cases)
    ]
    classified_df = deliveries.classify_deliveries(
        make_dataframe(spark, receipts * 2, DELIVERY_RECEIPTS)
    )
    assert by("receipt_id", classified_df, "outcome") == {
        n: outcome for n, (*_, outcome) in enumerate(cases)
    }
