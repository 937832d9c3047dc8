"""Run the ledger's batches and the named queries from a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from spend_ledger.errors import JobError
from spend_ledger.jobs.batches import run_batches
from spend_ledger.jobs.installation import Installation
from spend_ledger.jobs.schedule import DAILY, MONTHLY, Batch
from spend_ledger.plans.catalogue import get_queries_by_name, get_queries_by_area
from spend_ledger.runlog import JsonLineFormatter, logger
from spend_ledger.session import build_session
from spend_ledger.settings import Settings
from spend_ledger.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, log JSON lines to stderr, and return the exit code."""
    args = _build_parser().parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLineFormatter(args.deployment_id))
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        return args.command(args)
    except JobError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    finally:
        logger.removeHandler(handler)


def _list_queries(_: argparse.Namespace) -> int:
    lines = []
    for area, queries in get_queries_by_area().items():
        lines.append(f"{area}:")
        lines.extend(
            f"  {name:<29}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in queries.items()
        )
    print("\n".join(lines))
    return 0


def _run_batch(args: argparse.Namespace) -> int:
    site = Installation.open(
        Tables(_get_or_create_session(), args.data_dir),
        _build_settings(args),
        quiet_bootstrap=args.quiet_bootstrap,
        refuse_empty_snapshot=args.refuse_empty_snapshot,
    )
    run_times = args.run_at or [
        site.last_attempts().latest if args.batch_type == DAILY else args.as_of
    ]
    results = run_batches(
        site, *(Batch(run_at, args.batch_type) for run_at in run_times)
    )
    return 0 if all(result.succeeded for result in results) else 1


def _run_query(args: argparse.Namespace) -> int:
    query = get_queries_by_name()[args.name]
    kwargs = (
        {"settings": _build_settings(args)}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(_get_or_create_session(), args.data_dir, **kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_settings(args: argparse.Namespace) -> Settings:
    cli_values = {
        setting.name: getattr(args, setting.name) for setting in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in cli_values.items() if value is not None}
    )


def _parse_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _add_settings_arguments(
    parser: argparse.ArgumentParser, changes_ledger: bool
) -> None:
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output-dir",
        required=changes_ledger,
        help="the folder in which jobs keep their tables",
    )
    parser.add_argument(
        "--parent-account-id",
        required=changes_ledger,
        help="the reseller's own billing account",
    )
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time, UTC by default",
    )
    parser.add_argument(
        "--time-zone", help="the zone in which the business reads dates"
    )
    parser.add_argument(
        "--ledger-cost-month", help="the yyyyMM month of the opening ledger's costs"
    )
    parser.add_argument(
        "--surge-ratio",
        type=Decimal,
        help="the month-on-month ratio above which cost surges",
    )
    parser.add_argument(
        "--only-alerts",
        nargs="+",
        metavar="NAME",
        help="the rules or signals that are due",
    )
    parser.add_argument("--digest-rows", type=int, help="hits shown in one message")
    parser.add_argument(
        "--scan-budget-bytes", type=int, help="the most that one rule may read"
    )
    parser.add_argument(
        "--micro-batch-bytes",
        type=int,
        help="the most input that a stream takes on at a time",
    )
    parser.add_argument(
        "--deployment-id",
        type=int,
        default=0,
        help="names this installation in its log lines",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spend-ledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries, deployment_id=0
    )

    batch_parser = subparsers.add_parser(
        "batch", help="advance the ledger; exits with 1 if a batch is refused"
    )
    batch_parser.add_argument(
        "batch_type",
        nargs="?",
        default=DAILY,
        help=f"{DAILY} (the default) or {MONTHLY}",
    )
    batch_parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        nargs="+",
        help="by default the latest listing's time, or --as-of if monthly",
    )
    batch_parser.add_argument(
        "--quiet-bootstrap",
        action="store_true",
        help="announce no billing in a new ledger",
    )
    batch_parser.add_argument(
        "--refuse-empty-snapshot",
        action="store_true",
        help="fail rather than unlink everything",
    )
    _add_settings_arguments(batch_parser, changes_ledger=True)
    batch_parser.set_defaults(command=_run_batch)

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.add_argument("name", choices=get_queries_by_name(), metavar="name")
    query_parser.add_argument(
        "--save",
        help="a new folder for the whole result as Parquet, instead of printing it",
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to print")
    _add_settings_arguments(query_parser, changes_ledger=False)
    query_parser.set_defaults(command=_run_query)
    return parser
