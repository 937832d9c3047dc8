"""Test that each pipeline stage is applied and clean documents are unchanged. The email address is synthetic."""

import inspect

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spend_ledger.llm import queries
from spend_ledger.parallel import map_concurrently
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import by, make_dataframe, records

FOOTER = "\nAll rights reserved."
OTHER_TABLE_SCHEMAS = {
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def clean():
    return [generate_text(seed, 150) for seed in range(80)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, clean):
    low_quality_texts = [
        generate_text(seed, 150).replace(" ", "### ") for seed in range(100, 130)
    ]
    texts = [text + FOOTER * (n < 20) for n, text in enumerate(clean)]
    texts += [
        *low_quality_texts,
        None,
        "too short",
        clean[0],
        replace_random_words(clean[50], 0, 1),
        generate_text(200, 150) + " ann@example.org",
    ]
    labels = [{"doc_id": n, "quality": int(n < 80)} for n in range(20, 105)]
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, texts).withColumn("kept", lit(False)).write.parquet(
        f"{path}/documents.parquet"
    )
    make_dataframe(spark, labels, OTHER_TABLE_SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stages_produce_expected_output_and_match_end_to_end_run(
    spark, folder, clean, tmp_path
):
    docs, stage_outputs = queries.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == documents(spark, []).dtypes
        stage_outputs[name] = by("doc_id", docs, "text")

    assert sorted(stage_outputs["quality_rules"]) == [*range(80), 112, 113, 114]
    assert [stage_outputs["line_dedup"][n] for n in range(80)] == clean
    assert sorted(stage_outputs["minhash_near_dedup"]) == [*range(80), 114]
    assert stage_outputs["pii"] == dict(enumerate(clean)) | {
        114: generate_text(200, 150) + " [EMAIL]"
    }
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    stepwise_rows, end_to_end_rows = (
        sorted(map(str, records(pieces_df)))
        for pieces_df in (
            corpus_pipeline.pack(spark, docs, folder),
            corpus_pipeline.run(spark, folder),
        )
    )
    assert stepwise_rows == end_to_end_rows


def test_empty_tables_return_empty_results(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    for name, schema in OTHER_TABLE_SCHEMAS.items():
        make_dataframe(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    query_functions = [
        query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if "data_dir" in inspect.signature(query).parameters
        and name[0] != "_"
        and query is not queries.read_table
    ]
    query_functions.append(corpus_pipeline.run)
    assert (
        map_concurrently(
            spark, lambda query: query(spark, str(tmp_path)).collect(), query_functions
        )
        == [[]] * 11
    )
