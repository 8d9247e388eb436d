"""Test the pipeline stages in order on a synthetic corpus with one test case per stage."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from playmart.scratch import materialize
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    make_documents,
    random_text,
)
from tests.support import collect_rows, collect_values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(50, 30)
TEXTS = {
    0: random_text(0, 80),
    1: random_text(1, 3000),
    2: None,
    3: "12345 !!!",
    4: f"{random_text(0, 80)} again",
    5: f"{random_text(5, 80)} {BENCHMARK_ITEM}",
    # The password is fake.
    6: f"{random_text(6, 80)} password: nothing-real",
}


def write_dataset(spark, data_dir, texts):
    rows = [
        (n, text, None if n == 6 else "aa", None, len(text or "")) for n, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return write_dataset(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (0, TEXTS[0])]
    )


def test_each_stage_produces_expected_output(spark, dataset):
    docs = input_df = spark.read.parquet(f"{dataset}/documents.parquet")
    ids_by_stage = [[0, 0, 1, 4, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1, 6]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        docs = materialize(stage(spark, docs, dataset))
        assert (
            docs.dtypes == input_df.dtypes
            and collect_values(docs, "doc_id") == expected_ids
        )
    rows = collect_by_id(docs)
    assert (
        rows[6]["text"] == f"{random_text(6, 80)} [REDACTED]"
        and rows[1]["text"] == TEXTS[1]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())

    packed_df = corpus_pipeline.run(spark, dataset)
    assert collect_rows(packed_df) == collect_rows(
        corpus_pipeline.pack(spark, docs, dataset)
    )
    assert packed_df.filter("doc_id = 1").count() > 1


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("language_id", [None, 0, 0, 1]),
        ("near_dedup", [None, 0, 1, 2, 3]),
        ("decontamination", [None, 0, 0, 1, 2, 3]),
        ("secret_scan", [None, 0, 0, 1, 2, 3]),
        ("packing", [None, 0, 0, 1, 2, 3]),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, dataset, name, remaining
):
    texts = [TEXTS[0], TEXTS[0], TEXTS[0], random_text(7, 100_000), None, ""]
    docs = make_documents(spark, texts, [None, 0, 0, 1, 2, 3])
    docs = docs.withColumn("lang", when(col("doc_id") == 0, "aa"))
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, dataset))
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert_preserves_columns(result_df, docs)
        assert collect_by_id(result_df)[1]["text"] == texts[3]
    assert collect_values(result_df, "doc_id") == remaining


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).isEmpty()
