"""The corpus pipeline on rows made up for the test."""

import random

import corpus_pipeline
from tests.llm.conftest import make


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    pick = random.Random(2)
    words = ["the", "and", "ing", "other", "when", "shore", "river", "stone", "wheel", "amber", "north", "cloud"]
    texts = [" ".join(pick.choices(words, k=80)) for _ in range(30)]
    item = " ".join(pick.choices(words, k=20))
    docs = make(spark, texts + texts[:3] + [item, "1 2 3", None], ("a",))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now, sizes = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns
        sizes.append(now.count())
    assert sizes[:3] == [34, 31, 30]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == sizes[3]
    assert {"doc_id", "text", "shard", "slot"} <= set(result.columns)


def test_documents_stay_without_any_language_and_with_clashing_columns(spark, tmp_path):
    texts = ["one text of words", "another text, unlike it", "1 2 3", None, ""]
    docs = make(spark, texts).drop("lang").selectExpr("*", "CAST(NULL AS STRING) AS lang", "7 AS slot")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns.count("slot") == 1 and {r["doc_id"] for r in result.collect()} <= {0, 1}


def test_no_documents_give_no_rows(spark, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
