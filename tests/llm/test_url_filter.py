"""Tests for URL filtering, where explicit rules take precedence over link-graph host reputation."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spend_ledger.llm.queries import URL_RULES, url_verdicts
from spend_ledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    select_seed_hosts,
)
from tests.llm.support import get_physical_plan
from tests.support import by, make_dataframe, records

PAGES_SCHEMA = "page_id long, url string, html string"

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x=/fr/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://blog.example.com/en/1": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    "ftp://net/es/a://b": ("net", "/es/a://b", "net/es/", BLOCK),
    "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", BLOCK),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def empty_reputation(spark):
    return make_dataframe(spark, [], "host string, trust double, distrust double")


def page(url, *targets):
    return {
        "url": url,
        "html": "".join(
            f"<p><A class=x HREF='https://{target}/a'>see</a>" for target in targets
        ),
    }


def test_longest_matching_rule_takes_precedence(spark):
    urls_df = make_dataframe(spark, [{"url": url} for url in CASES], "url string")
    rows_by_url = by("url", classify_urls(urls_df, URL_RULES, empty_reputation(spark)))
    assert {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in rows_by_url.items()
    } == CASES


def test_block_rule_wins_ties_and_existing_output_columns_are_overwritten(spark):
    urls_df = make_dataframe(spark, [{"url": "http://a.org/"}] * 2, "url string")
    colliding_df = urls_df.withColumns(
        {name: lit(7) for name in ("Host", "verdict", "row", "salt")}
    )
    actual = records(
        classify_urls(
            colliding_df,
            [Rule(ALLOW, "org"), Rule(BLOCK, "org")],
            empty_reputation(spark),
        )
    )
    assert [
        (row["host"], row["verdict"], row["row"], row["salt"]) for row in actual
    ] == [("a.org", BLOCK, 7, 7)] * 2


def test_extracts_only_cross_host_links(spark):
    rows = [
        page("http://a.org/", "B.org", "b.org", "a.org"),
        page(None, "c.org"),
        {"url": "http://d.org/"},
    ]
    rows.append(
        {
            "url": "http://e.org/",
            "html": '<a href="/home">x</a><img src="//f.org/i"><a href=//g.org>y</a>',
        }
    )
    assert sorted(
        extract_host_links(make_dataframe(spark, rows, PAGES_SCHEMA)).collect()
    ) == [("a.org", "b.org"), ("e.org", "g.org")]


def test_scores_match_exact_pagerank_solution(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((30, 30)) < 0.1) & ~np.eye(30, dtype=bool)
    edges = [
        {"source": str(source), "target": str(target)}
        for source, target in zip(*np.nonzero(adjacency))
    ]
    seeds = [
        {"host": "0", "verdict": ALLOW},
        {"host": "1", "verdict": ALLOW},
        {"host": "2", "verdict": BLOCK},
    ]
    links_df = make_dataframe(spark, edges, "source string, target string")
    seeds = make_dataframe(spark, seeds, "host string, verdict string")
    actual = by(
        "host", compute_host_reputation(links_df, seeds, damping=0.5, tolerance=1e-4)
    )

    for score_column, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.isin(np.arange(30), seed_hosts)
        )
        assert [
            actual.get(str(host), {score_column: 0})[score_column] for host in range(30)
        ] == pytest.approx(expected, abs=5e-4)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    rows = [
        page("http://spam.net/es/"),
        page("http://farm.org/", "spam.net"),
        page("http://feeder.org/", "farm.org"),
        page("http://good.com/", "vouched.org"),
        page("http://vouched.org/", "spam.net"),
        page("http://spam.net/fr/", "victim.org"),
        page("http://victim.org/"),
    ]
    pages_df = make_dataframe(spark, rows, PAGES_SCHEMA)
    classified_df = classify_urls(
        pages_df,
        URL_RULES,
        compute_host_reputation(
            extract_host_links(pages_df), select_seed_hosts(pages_df, URL_RULES)
        ),
    )
    assert {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    } == {"spam.net", "farm.org", "feeder.org"}


def test_small_distrust_scores_accumulate_at_hub(spark):
    link_farm_hosts = [f"farm{n}.org" for n in range(1_000)]
    rows = [page(f"http://{host}/", "spam.net") for host in link_farm_hosts]
    pages_df = make_dataframe(
        spark,
        [*rows, page("http://spam.net/es/"), page("http://hub.org/", *link_farm_hosts)],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        URL_RULES,
        compute_host_reputation(
            extract_host_links(pages_df), select_seed_hosts(pages_df, URL_RULES)
        ),
    )
    hub = classified_df.filter("host = 'hub.org'").first()
    assert (hub.distrust, hub.verdict) == (pytest.approx(0.85**2), BLOCK)


def test_classifies_every_page_without_python_udfs(spark, sample_dir):
    classified_df = url_verdicts(spark, sample_dir)
    assert (
        by("page_id", classified_df).keys()
        == by("page_id", spark.read.parquet(f"{sample_dir}/pages.parquet")).keys()
    )
    assert "Python" not in get_physical_plan(classified_df)
