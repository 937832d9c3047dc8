"""Edge-case input tables, sampled from small value sets to produce ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed JSON.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from spend_ledger.sources.schemas import INPUT_TABLES
from tests.support import (
    LAST_RUN_AT,
    PARENT_ACCOUNT_ID,
    make_arrow_table,
    at,
    charge,
    make_ledger_row,
    listed,
    make_log_line,
    receipt,
)

ACCOUNTS = [f"A{number}" for number in range(9)]
PROJECTS = [
    "",
    "P1",
    "p1",
    "p1 ",
    "é",
    "😀",
    "￮",
    *(f"p{number}" for number in range(2, 22)),
]
DISPLAY_NAMES = [
    None,
    "",
    "Acme",
    " acme ",
    'A, "B"\\',
    "two\r\nlines\n",
    "株式会社 🛰",
    "￮",
    "#null",
    "\\N",
]
MONTHS = [
    None,
    "202412",
    "202505",
    "202507",
    "202508",
    "202509",
    "202511",
    *["202512", "202601"] * 2,
    "202602",
]
COSTS = [
    0.0,
    0.1,
    0.2,
    -0.3,
    0.7,
    0.91,
    1.005,
    -0.004,
    0.000001,
    5.0,
    -5.0,
    100.0,
    -100.0,
    130.0,
    130.000001,
]
COST_INCREASES = [
    (0.7, 0.91),
    (100.0, 130.000001),
    (1.005, 400.0),
    (0.0, 5.0),
    (200.0, 260.1),
]
CURRENCIES = [None, "USD", "USD", "USD", "JPY", "usd"]
LABELS = [
    None,
    *(
        {"key": key, "value": value}
        for key in (None, "team", "Team")
        for value in (None, "web")
    ),
]
STATUSES = ["ACTIVE", "ACTIVE", "ACTIVE", "BILLING_DISABLED", "SUB_CLOSED", "UNLINKED"]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"ok": true}]',
    "ok",
    '{"ok": true',
    '{"ok": true} x',
    "{}{}",
    "{'ok': true}",
]

MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    for name, rows in generate_edge_case_rows(seed).items():
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLES[name]), output_dir / f"{name}.parquet"
        )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    # More runs than fit in one presence mask; some share a business day, and one has the same timestamp as a monthly batch.
    run_times = sorted(
        {at("2025-12-29 15:00") + timedelta(hours=12 * n) for n in range(80)}
        | {at("2026-01-04 18:00")}
    )
    account_project_pairs = sorted(
        {(rng.choice(ACCOUNTS), rng.choice(PROJECTS)) for _ in range(60)}
    )
    log_times = [
        at("2026-01-29 14:55")
        + timedelta(days=day, seconds=second)
        + MICROSECOND * micros
        for day in (0, 1, 2, 3, 6)
        for second in (0, 120, 300, 600, 720)
        for micros in (0, 0, 1, -1, 1500)
    ]
    return {
        "listing_runs": [
            {
                "run_at": run_at,
                "completed": run_at != run_times[0] and rng.random() < 0.87,
            }
            for run_at in run_times
        ],
        "account_listings": _add_duplicates(rng, _generate_accounts(rng, run_times)),
        "project_listings": _add_duplicates(
            rng, _generate_projects(rng, run_times, account_project_pairs)
        ),
        "link_ledger": list(_generate_ledger(rng, run_times, account_project_pairs)),
        "cost_export": _add_duplicates(
            rng, _generate_charges(rng, run_times, account_project_pairs)
        ),
        "snapshot_uploads": list(_generate_uploads(rng)),
        "job_logs": _add_duplicates(rng, _generate_logs(rng, log_times)),
        "delivery_receipts": _add_duplicates(rng, _generate_receipts(rng, log_times)),
        "alert_rules": [],
        "channel_overrides": [],
    }


def _add_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    rows_with_duplicates = [
        row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_changing_values(
    rng: Random, values: list, resample_probability: float
) -> Iterator:
    value = rng.choice(values)
    while True:
        yield value
        if rng.random() < resample_probability:
            value = rng.choice(values)


def _generate_accounts(rng: Random, run_times: list[datetime]) -> Iterator[dict]:
    master_accounts = [f"billingAccounts/{PARENT_ACCOUNT_ID}"] * 9 + [
        "billingAccounts/OTHER",
        "",
        None,
    ]
    for account in ACCOUNTS[:-1]:
        states = zip(
            _generate_changing_values(rng, DISPLAY_NAMES, 0.04),
            _generate_changing_values(rng, [True, False], 0.05),
            _generate_changing_values(rng, master_accounts, 0.04),
        )
        for run_at, (display_name, is_open, master_account) in zip(run_times, states):
            if rng.random() < 0.99:
                yield {
                    "account_name": f"billingAccounts/{account}",
                    "run_at": run_at,
                    "display_name": display_name,
                    "is_open": is_open,
                    "master_billing_account": master_account,
                }


def _generate_projects(
    rng: Random, run_times: list[datetime], account_project_pairs: list[tuple]
) -> Iterator[dict]:
    for account, project in account_project_pairs:
        for run_at, enabled in zip(
            run_times,
            _generate_changing_values(
                rng, [True, False, None], rng.choice([0.01, 0.05, 0.5])
            ),
        ):
            if enabled is not None:
                account_name = f"billingAccounts/{account}"
                yield {
                    "project_id": project,
                    "account_name": account_name,
                    "run_at": run_at,
                    "billing_enabled": enabled,
                }


def _generate_ledger(
    rng: Random, run_times: list[datetime], account_project_pairs: list[tuple]
) -> Iterator[dict]:
    past_times = [
        at("2025-03-31 15:00"),
        at("2025-03-31 15:00") - MICROSECOND,
        at("2025-08-01 15:00"),
        LAST_RUN_AT,
    ]
    for account, project in account_project_pairs:
        for parent_account in rng.choice(
            [
                [],
                [PARENT_ACCOUNT_ID],
                [PARENT_ACCOUNT_ID],
                [PARENT_ACCOUNT_ID, "OTHER"],
                ["FORMER"],
            ]
        ):
            yield make_ledger_row(
                project,
                parent_account_id=parent_account,
                sub_account_id=account,
                sub_account_name=rng.choice(DISPLAY_NAMES),
                billing_enabled=rng.random() < 0.8,
                sub_account_open=rng.random() < 0.8,
                status=rng.choice(STATUSES),
                linked_at=rng.choice(past_times),
                unlinked_at=rng.choice([None, *past_times]),
                relinked_at=rng.choice([None, LAST_RUN_AT]),
                link_count=rng.choice([0, 1, 1, 2]),
                last_fetched_at=rng.choice(
                    [LAST_RUN_AT] * 5
                    + [run_times[1], run_times[9], run_times[-1] + timedelta(days=9)]
                ),
                prev_month_cost=rng.choice(
                    [None, 0.0, -0.0, 0.0, 12_345_678.905, *COSTS]
                ),
                cost_currency=rng.choice(CURRENCIES),
                ever_billed=rng.random() < 0.5,
                first_billed_month=rng.choice(
                    [None, "202508", "202601", "2025-11", "202513", "202512\n"]
                ),
                billing_newly_started=rng.random() < 0.3,
            )


def _generate_charges(
    rng: Random, run_times: list[datetime], account_project_pairs: list[tuple]
) -> Iterator[dict]:
    timestamps = [
        at("2025-06-01 14:59"),
        at("2025-12-04 18:00"),
        at("2026-02-04 18:00"),
        *run_times[::3],
        run_times[13],
    ]
    unlisted_pairs = [(account, None) for account in ACCOUNTS] + [
        ("unknown", "p2"),
        ("unknown", "new"),
        ("A1", "new"),
    ]
    for account, project in [*account_project_pairs, *unlisted_pairs]:
        if account == "A2":
            continue
        months = MONTHS[: rng.choice([6, 12, 12])]
        if "202601" in months:
            baseline_cost, latest_cost = rng.choice(COST_INCREASES)
            yield from (
                charge(baseline_cost, "202512", project, account),
                charge(latest_cost, "202601", project, account),
            )
        for month in rng.choices(months, k=rng.choice([0, 2, 8, 40])):
            line_item = charge(
                # A null cost in a month that a batch aggregates would make the batch reject that month.
                rng.choice(COSTS if month == "202601" else [None, *COSTS]),
                month,
                project,
                account,
                service=rng.choice(
                    [None, "Compute", "compute", "Storage", "Mail", "Maps"]
                ),
                currency=rng.choice(CURRENCIES),
                labels=rng.choice([None, rng.choices(LABELS, k=rng.randrange(4))]),
                usage_start_time=rng.choice([None, *timestamps]),
                export_time=rng.choice(timestamps)
                + MICROSECOND * rng.choice([0, 0, 1]),
            )
            yield line_item | (
                {rng.choice(["project", "service", "invoice"]): None}
                if rng.random() < 0.03
                else {}
            )


def _generate_uploads(rng: Random) -> Iterator[dict]:
    for upload_id in range(90):
        upload = {
            "upload_id": upload_id,
            "deployment_id": rng.randrange(30),
            "uploaded_at": LAST_RUN_AT + timedelta(days=rng.randrange(2)),
        }
        for line_no in range(rng.randint(1, 3)):
            fields = listed(
                rng.choice(PROJECTS),
                sub_account_name=rng.choice(DISPLAY_NAMES),
                Project_Id=7,
            )
            for name in rng.sample(sorted(fields), rng.choice([0, 0, 0, 0, 1, 2])):
                fields[name] = rng.choice(
                    [None, None, 1, "true", True, {"id": "p"}, []]
                )
            payload = {
                name: value
                for name, value in fields.items()
                if value is not None or rng.random() < 0.5
            }
            json_line = (
                rng.choice(INVALID_JSON_OBJECTS)
                if rng.random() < 0.1
                else f" {json.dumps(payload)}\n"
            )
            yield upload | {"line_no": line_no, "json_line": json_line}


def _generate_json_text(rng: Random, field_choices: dict[str, list]) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(INVALID_JSON_OBJECTS)
    text = json.dumps(
        {
            name: rng.choice(values)
            for name, values in field_choices.items()
            if rng.random() < 0.8
        }
    )
    return (
        text.replace("_", "\\u005f").replace("op", "\\u006fp")
        if rng.random() < 0.1
        else text
    )


def _generate_logs(rng: Random, timestamps: list[datetime]) -> Iterator[dict]:
    resources = [("job", "daily"), ("job", "monthly"), ("service", "alerts")] * 3
    resources += [
        ("service", "daily"),
        (None, "daily"),
        ("job", None),
        ("job", "Daily"),
    ]
    field_choices = {
        "batch_name": ["daily", "daily", "", None, 3],
        "operation": ["merge", "scan", "", None, {"name": "merge"}],
        "error_type": ["Timeout", "timeout", "Denied", None, 500],
        "error_detail": ['no "answer"\n', "é", None, ["x"]],
        "scanned_bytes": [
            0,
            5,
            -1,
            10 * 2**30,
            10 * 2**30 + 1,
            2**53 + 1,
            5.0,
            "5",
            True,
            None,
        ],
        "result_count": [0, 0.0, "0", False, None, 3, 3, 3],
    }
    messages = [
        "run started",
        "run finished",
        "run aborted",
        *["step finished"] * 2,
        "Run finished",
        "",
        None,
    ]
    for log_id in range(900):
        resource_type, resource_name = rng.choice(resources)
        yield make_log_line(
            log_id,
            rng.choice(timestamps),
            rng.choice(messages),
            deployment_id=rng.choice([1, 1, 1, 1, 2, 2, rng.randrange(3, 12)]),
            resource_type=resource_type,
            resource_name=resource_name,
            severity=rng.choice(
                [
                    "INFO",
                    "WARNING",
                    "ERROR",
                    "CRITICAL",
                    "ALERT",
                    "EMERGENCY",
                    "error",
                    "",
                    None,
                ]
            ),
            run_id=rng.choice([None, "", *(f"r{number}" for number in range(12))]),
            json_fields=_generate_json_text(rng, field_choices),
        )


def _generate_receipts(rng: Random, timestamps: list[datetime]) -> Iterator[dict]:
    field_choices = {
        "ok": [
            True,
            True,
            False,
            None,
            0,
            0.0,
            2,
            "",
            "0",
            "false",
            [],
            [0],
            {},
            {"ok": True},
        ],
        "OK": [True],
        "error": ["slow_down", "", None, 429],
    }
    for receipt_id in range(250):
        yield receipt(
            receipt_id,
            rng.choice(timestamps),
            deployment_id=rng.choice([1, 1, 2]),
            run_id=rng.choice([None, "", *(f"r{number}" for number in range(9))]),
            channel=f"#room-{receipt_id % 20}",
            status_code=rng.choice([None, 200, 200, 200, 200, 399, 400, 599, 600]),
            body=_generate_json_text(rng, field_choices),
        )
