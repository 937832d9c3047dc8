"""Filter URLs with allow/block rules, falling back to host reputation when no rule matches.

Reputation consists of two personalised PageRank scores over the host link graph. Trust propagates forward
from trusted hosts (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, VLDB 2004). Distrust propagates backward
from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, AIRWeb 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from spend_ledger.llm.frames import wrap_row, salted_lookup, materialize, unwrap_row
from spend_ledger.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path. The matching rule with the longest name takes precedence."""
        return self.host + self.path


def classify_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    reputation: DataFrame,
    threshold: float = 0.05,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to each row with a `url`.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a URL is blocked
    when its host's distrust in `reputation` exceeds its trust by more than `threshold`. Unknown hosts score
    zero on both and are allowed, as are null URLs and URLs without `://`, which get an empty host and path.
    Duplicate rows get the same verdict. Other columns pass through unless they collide with an added column.
    """
    parsed_urls = wrap_row(
        urls, host=_extract_host("url"), path=_extract_url_part("url", 2)
    )
    scored_urls = salted_lookup(
        parsed_urls,
        reputation.select("host", "trust", "distrust"),
        ["host"],
        col("path"),
    )
    trust, distrust = (coalesce(score, lit(0.0)) for score in ("trust", "distrust"))
    reputation_verdict = when(distrust - trust > threshold, BLOCK).otherwise(ALLOW)
    return unwrap_row(
        scored_urls.withColumn("rule", _best_matching_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", reputation_verdict),
        trust=trust,
        distrust=distrust,
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (`source`, `target`) from `pages` (`url`, `html`)."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _extract_host("url").alias("source"), explode(targets).alias("target")
    )
    normalized_links = links.withColumn(
        "target", translate("target", ascii_uppercase, ascii_lowercase)
    )
    return normalized_links.filter("source != '' AND source != target").distinct()


def select_seed_hosts(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the hosts (`host`, `verdict`) where the rules assign the same verdict to more than half of the URLs."""
    parsed_urls = urls.select(
        _extract_host("url").alias("host"), _extract_url_part("url", 2).alias("path")
    ).filter("host != ''")
    rule_verdicts = parsed_urls.select(
        "host", _best_matching_rule(rules)["verdict"].alias("verdict")
    )
    majority_verdicts = (
        when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    )
    return (
        rule_verdicts.groupBy("host")
        .agg(coalesce(*majority_verdicts).alias("verdict"))
        .dropna()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `verdict`) via `links`.

    Each seed starts with a score of 1. In each iteration, a host's latest score delta is scaled by `damping`
    and split evenly among its neighbours, until the total residual mass is below `tolerance`. A host's final
    score is the sum of its deltas: its personalised PageRank in units of one seed, so the same threshold
    works for any graph size.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(_build_propagation_edges(links))
    deltas = [
        materialize(
            seeds.select("verdict", "host")
            .dropna()
            .distinct()
            .withColumn("score", lit(1.0))
        )
    ]
    # Each iteration's mass is at most `damping` times the previous one, so a geometric series bounds the residual.
    while (mass := deltas[-1].agg(F.sum("score")).first()[0]) and mass * damping / (
        1 - damping
    ) >= tolerance:
        contributions = edges.join(deltas[-1], ["verdict", "host"])
        incoming_score = (damping * F.sum(col("score") / col("degree"))).alias("score")
        deltas.append(
            materialize(
                contributions.groupBy("verdict", col("receiver").alias("host")).agg(
                    incoming_score
                )
            )
        )

    def sum_scores(verdict: str) -> Column:
        return F.round(
            F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0)), 9
        )

    scores = reduce(DataFrame.unionByName, deltas).groupBy("host")
    return scores.agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build a forward trust edge and a reverse distrust edge per link, each with its host's out-degree."""
    directions = [
        struct(
            lit(verdict).alias("verdict"),
            col(src_col).alias("host"),
            col(dst_col).alias("receiver"),
        )
        for verdict, src_col, dst_col in (
            (ALLOW, "source", "target"),
            (BLOCK, "target", "source"),
        )
    ]
    edges = materialize(links.select("source", "target").dropna()).select(
        inline(array(*directions))
    )
    out_degrees = edges.groupBy("verdict", "host").agg(count("*").alias("degree"))
    return lookup_join(edges, out_degrees, ["verdict", "host"], "inner")


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the highest-priority rule matching a row's `host` and `path`, or null."""
    rule_matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_host(url_col: str) -> Column:
    return translate(_extract_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def _extract_url_part(url_col: str, group: int) -> Column:
    return coalesce(regexp_extract(url_col, _URL_PATTERN, group), lit(""))
