"""Tests for per-site boilerplate line removal."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from spend_ledger.llm.line_dedup import drop_boilerplate_lines
from spend_ledger.llm.plain_sql import TEXTS_WITHOUT_BOILERPLATE_SQL
from spend_ledger.llm.queries import texts_without_boilerplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, by, records, run_sql


def make_source_documents(source, *texts):
    return [{"source": source, "text": text} for text in texts]


def run_line_dedup(spark, rows, **options):
    texts_by_id = by(
        "doc_id", drop_boilerplate_lines(documents(spark, rows), **options), "text"
    )
    return [texts_by_id[doc_id] for doc_id in range(len(rows))]


def test_drops_line_only_when_site_frequency_exceeds_ratio(spark):
    above_ratio = make_source_documents(
        "above", "menu\na", " menu\r\nb\n\nmenu", "menu", "c", "d"
    )
    at_ratio = make_source_documents(
        "exactly", "menu\na", "menu\nb", "menu\nmenu\nmenu", "c", "", None
    )
    assert run_line_dedup(spark, above_ratio + at_ratio, ratio=0.5) == [
        "a",
        "b\n",
        "",
        "c",
        "d",
        *(row["text"] for row in at_ratio),
    ]


def test_drops_rare_footer_on_large_site_and_preserves_duplicate_articles(spark):
    articles = [generate_text(seed, 60, line_words=10) for seed in range(4_000)]
    articles += [articles[-1]] * 20 + [
        replace_random_words(articles[-2], seed, 1) for seed in range(20)
    ]
    footer_doc_ids = {*range(5), 4_000, 4_020}
    texts = [
        text + "\nfooter" * (n in footer_doc_ids) for n, text in enumerate(articles)
    ]
    assert run_line_dedup(spark, texts) == articles


def test_pages_sharing_long_template_are_not_treated_as_duplicates(spark):
    articles = [generate_text(seed, 10) for seed in range(100)]
    menu = generate_text(100, 200)
    assert (
        run_line_dedup(
            spark,
            [
                f"{menu}\n{text}" + "\nadvert" * (n < 4)
                for n, text in enumerate(articles)
            ],
        )
        == articles
    )


def test_skips_small_sites_and_groups_null_hosts_as_one_site(spark):
    rows = make_source_documents("small", "menu\na", "menu\nb") + make_source_documents(
        None, "menu\na", "menu\nb", "menu\nc"
    )
    assert run_line_dedup(spark, rows) == ["menu\na", "menu\nb", "a", "b", "c"]


def test_preserves_content_of_edge_case_and_long_texts(spark):
    long_text = generate_text(1, 300_000, line_words=6)
    assert run_line_dedup(
        spark, [*EDGE_CASE_TEXTS, f"menu\n{long_text}", "menu", "menu"]
    ) == [*EDGE_CASE_TEXTS, long_text, "", ""]


def test_handles_site_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    assert run_line_dedup(
        spark, [f"{content}\n{boilerplate}\n{content}" for content in "abc"]
    ) == ["a\na", "b\nb", "c\nc"]


def test_counts_duplicate_rows_as_pages_and_handles_column_name_collisions(spark):
    docs = documents(spark, [{"doc_id": None, "text": "same"}] * 3)
    passthrough_columns = ("host", "lines", "boilerplate", "kept", "row", "salt")
    actual = records(
        drop_boilerplate_lines(
            docs.withColumns(
                {name: lit(7) for name in (*passthrough_columns, "n_dropped_lines")}
            )
        )
    )
    assert [
        (
            row["text"],
            row["n_dropped_lines"],
            {row[name] for name in passthrough_columns},
        )
        for row in actual
    ] == [("", 1, {7})] * 3


def test_skewed_site_is_distributed_across_partitions(large):
    columns = (
        "id AS doc_id",
        "'menu\\n' || id AS text",
        "IF(id < 2000, 0, id % 20) AS source",
    )
    docs = large.range(3_000).selectExpr(*columns)
    partition_counts_df = (
        drop_boilerplate_lines(docs)
        .groupBy(spark_partition_id())
        .agg(F.sum("n_dropped_lines").alias("lines"))
    )
    total, max_per_partition = partition_counts_df.agg(
        F.sum("lines"), F.max("lines")
    ).first()
    assert total == 3_000
    assert max_per_partition < 600


def test_sample_table_matches_plain_sql(spark, sample_dir):
    expected = run_sql(TEXTS_WITHOUT_BOILERPLATE_SQL, sample_dir)
    assert any(row["n_dropped_lines"] for row in expected)
    assert_same_rows(records(texts_without_boilerplate(spark, sample_dir)), expected)
