"""Alert jobs that evaluate SQL rules or built-in signals and write their digests to the outbox."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from functools import reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, create_map, expr, format_string, lit

from spend_ledger.errors import (
    InvalidTemplateError,
    ConfigurationError,
    JobError,
    ScanTooLarge,
)
from spend_ledger.functions.links import COST_KEY, UNLINKED
from spend_ledger.operators.digests import (
    overflow,
    render_digest,
    drop_empty_digests,
    with_message_text,
)
from spend_ledger.operators.rules import (
    route_rules,
    run_sql_rule,
    summarize_hits,
    table_views,
)
from spend_ledger.operators.signals import (
    CARE_CHANNEL,
    SALES_CHANNEL,
    Signal,
    get_built_in_signals,
)
from spend_ledger.parallel import map_concurrently
from spend_ledger.runlog import ALERT_SERVICE, LogSink, RunLog
from spend_ledger.session import session_defaults
from spend_ledger.settings import Settings
from spend_ledger.sources.outbox import write_outbox
from spend_ledger.sources.plan_inspection import enforce_scan_budget
from spend_ledger.sources.workspace import materialize, create_literal_df

Alert = TypeVar("Alert", Row, Signal)

# Route new and relinked projects to sales, and unlinked or updated ones to customer care.
CHANGE_CHANNELS = {
    "inserted": SALES_CHANNEL,
    "relinked": SALES_CHANNEL,
    "unlinked": CARE_CHANNEL,
    "updated": CARE_CHANNEL,
}

# Rules often join and then group the export by project. Unless forced, AQE leaves a skewed project in one task
# to avoid a second shuffle. Cost lines also compress so well that the default skew threshold is too high.
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

_RULE_EXCEPTIONS = (JobError, PySparkException, Py4JJavaError)
_FAILURE_OUTCOMES = {InvalidTemplateError: "bad_template", ScanTooLarge: "too_large"}
_RULE_RESULT_SCHEMA = """rule_name string, enabled boolean, channel string, message string,
                  outcome string, result_count bigint, hit_lines string"""


def run_alerts(
    rules: DataFrame,
    overrides: DataFrame,
    tables: Mapping[str, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Run the enabled rules within the scan budget and send one digest per rule with hits.

    `tables` maps each table placeholder to its DataFrame. Returns the digests that were sent.
    """
    with RunLog("alerts", ALERT_SERVICE) as log:
        results = _evaluate_rules(
            rules.sparkSession,
            _get_enabled_rules(rules, overrides, settings),
            tables,
            settings,
            log,
        )
        return _send_rule_digests(results, settings, log)


def run_each_alert(
    rules: DataFrame,
    overrides: DataFrame,
    tables: Mapping[str, DataFrame],
    settings: Settings,
    sink: LogSink,
) -> None:
    """Like `run_alerts`, but execute each rule as a separate run, as if it were selected with `only_alerts`.

    A rejected or failed rule aborts only its own run.
    """
    spark = rules.sparkSession
    with _template_bindings(spark, tables, settings) as bindings:

        def run_rule(rule: Row) -> None:
            with suppress(*_RULE_EXCEPTIONS), RunLog(
                "alerts", ALERT_SERVICE, sink, **_get_route_fields(rule)
            ) as log:
                result = create_literal_df(
                    spark,
                    [_evaluate_rule(spark, rule, bindings, settings, log)],
                    _RULE_RESULT_SCHEMA,
                )
                _send_rule_digests(
                    result, replace(settings, only_alerts=[rule.rule_name]), log
                )
                log.report(**_get_route_fields(rule))

        map_concurrently(
            spark, run_rule, _get_enabled_rules(rules, overrides, settings)
        )


def dry_run_rules(
    rules: DataFrame,
    overrides: DataFrame,
    tables: Mapping[str, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Evaluate all rules, including disabled ones, and return each rule's route, `outcome` and hit count.

    The outcome is `firing`, `empty`, `bad_template`, `invalid` or `too_large` (over the scan budget).
    Rules are evaluated as in `run_alerts`, but no digests are sent.
    """
    with RunLog("rule_dry_run") as log:
        return _evaluate_rules(
            rules.sparkSession,
            _collect_routed_rules(rules, overrides),
            tables,
            settings,
            log,
        )


def send_signal_digests(
    ledger: DataFrame, costs: DataFrame, settings: Settings
) -> DataFrame:
    """Send and return one digest per built-in signal with hits."""
    with RunLog("signals", ALERT_SERVICE) as log:
        signals = _select_alerts(
            {
                signal.name: signal
                for signal in get_built_in_signals(ledger, costs, settings)
            },
            settings,
        )
        return _write_outbox(
            signal_digests(signals, settings.digest_rows), "signals", settings, log
        )


def signal_digests(
    signals: Sequence[Signal], max_rows: int, per: Sequence[str] = ()
) -> DataFrame:
    """Build one routed message per signal with hits, or one per signal and group if `per` columns are given."""

    def build_digest(signal: Signal) -> DataFrame:
        hits = signal.hits.withColumn("signal_name", lit(signal.name))
        digest = render_digest(
            hits, [*per, "signal_name"], signal.shown, signal.order, max_rows
        )
        return materialize(
            digest.withColumns(
                {"title": lit(signal.title), "channel": lit(signal.channel)}
            )
        )

    digests = map_concurrently(signals[0].hits.sparkSession, build_digest, signals)
    return with_message_text(reduce(DataFrame.unionByName, digests), "title")


def send_customer_digests(
    ledger: DataFrame, settings: Settings, channel: str = CARE_CHANNEL
) -> DataFrame:
    """Send and return one digest per customer, listing its linked projects by descending cost."""
    with RunLog("customer_digests", ALERT_SERVICE) as log:
        digests = render_digest(
            ledger.filter(col("status") != UNLINKED),
            groups=["parent_account_id", "sub_account_id"],
            shown=["project_id", "status", "prev_month_cost", "cost_currency"],
            order=["prev_month_cost DESC", "project_id"],
            rows=settings.digest_rows,
        )
        title = format_string(
            "Linked projects of %s under %s", "sub_account_id", "parent_account_id"
        )
        routed_digests = materialize(digests).withColumn("channel", lit(channel))
        return _write_outbox(
            with_message_text(routed_digests, title), "customers", settings, log
        )


def send_change_digests(events: DataFrame, settings: Settings) -> DataFrame:
    """Send and return one digest per change type in the `link_history.change_feed` events."""
    channel_map = create_map(
        *(lit(item) for route in CHANGE_CHANNELS.items() for item in route)
    )
    with RunLog("change_digests", ALERT_SERVICE) as log:
        digests = render_digest(
            events,
            ["change_type"],
            [*COST_KEY, "status"],
            COST_KEY,
            settings.digest_rows,
        )
        routed_digests = materialize(digests).withColumn(
            "channel", channel_map[col("change_type")]
        )
        title = format_string("Links %s by the latest listing", "change_type")
        return _write_outbox(
            with_message_text(routed_digests, title), "link_changes", settings, log
        )


def _collect_routed_rules(rules: DataFrame, overrides: DataFrame) -> list[Row]:
    """Collect the routed rules to the driver. They are configuration, and each one runs as its own Spark query."""
    return route_rules(rules, overrides).collect()


def _select_alerts(alerts: Mapping[str, Alert], settings: Settings) -> list[Alert]:
    unknown_names = sorted(set(settings.only_alerts) - alerts.keys())
    if unknown_names:
        raise ConfigurationError(f"no such alert: {', '.join(unknown_names)}")
    return [
        alert
        for name, alert in alerts.items()
        if not settings.only_alerts or name in settings.only_alerts
    ]


def _get_enabled_rules(
    rules: DataFrame, overrides: DataFrame, settings: Settings
) -> list[Row]:
    selected = _select_alerts(
        {rule.rule_name: rule for rule in _collect_routed_rules(rules, overrides)},
        settings,
    )
    return [rule for rule in selected if rule.enabled]


def _get_route_fields(rule: Row) -> dict[str, str]:
    return {"rule_name": rule.rule_name, "channel": rule.channel}


@contextmanager
def _template_bindings(
    spark: SparkSession, tables: Mapping[str, DataFrame], settings: Settings
) -> Iterator[dict[str, str]]:
    with table_views(spark, tables) as views, session_defaults(spark, _SKEW_JOIN_CONF):
        yield views | {
            "last_month": settings.last_month,
            "base_month": settings.base_month,
        }


def _evaluate_rules(
    spark: SparkSession,
    rules: Sequence[Row],
    tables: Mapping[str, DataFrame],
    settings: Settings,
    log: RunLog,
) -> DataFrame:
    """Return one row per rule with its `outcome` and hits. Failures are logged and do not affect other rules."""
    with _template_bindings(spark, tables, settings) as bindings:

        def evaluate(rule: Row) -> dict:
            try:
                return _evaluate_rule(spark, rule, bindings, settings, log)
            except _RULE_EXCEPTIONS as error:
                log.error("rule failed", error, **_get_route_fields(rule))
                return rule.asDict() | {
                    "outcome": _FAILURE_OUTCOMES.get(type(error), "invalid")
                }

        return create_literal_df(
            spark, map_concurrently(spark, evaluate, rules), _RULE_RESULT_SCHEMA
        )


def _evaluate_rule(
    spark: SparkSession,
    rule: Row,
    bindings: Mapping[str, str],
    settings: Settings,
    log: RunLog,
) -> dict:
    hits = run_sql_rule(spark, rule.query_text, bindings)
    enforce_scan_budget(hits, settings.scan_budget_bytes)
    hit_count, hit_lines = summarize_hits(hits, settings.digest_rows)
    log.step(
        "run_rule",
        **_get_route_fields(rule),
        result_count=hit_count,
        truncated=hit_count > len(hit_lines),
    )
    outcome = "firing" if hit_count else "empty"
    return rule.asDict() | {
        "outcome": outcome,
        "result_count": hit_count,
        "hit_lines": "\n".join(hit_lines),
    }


def _send_rule_digests(
    results: DataFrame, settings: Settings, log: RunLog
) -> DataFrame:
    digests = drop_empty_digests(results).select("*", overflow(settings.digest_rows))
    return _write_outbox(with_message_text(digests, "message"), "rules", settings, log)


def _write_outbox(
    messages: DataFrame, job_name: str, settings: Settings, log: RunLog
) -> DataFrame:
    """Write messages to the outbox and report the run's total hit count (0 if there are no messages)."""
    metrics = Observation()
    aggs = (
        "coalesce(sum(result_count), 0) AS hits",
        "array_join(sort_array(collect_set(channel)), ',') AS channels",
    )
    write_outbox(messages.observe(metrics, *map(expr, aggs)), job_name, settings)
    log.step("write_outbox", channel=metrics.get["channels"])
    log.report(result_count=metrics.get["hits"])
    return messages
