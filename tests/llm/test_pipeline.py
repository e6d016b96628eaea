import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_drops_what_it_should(spark, tmp_path):
    texts = [prose(k, 60) for k in range(10)] + [None, "...", prose(1, 60), prose(2, 60).replace(" ", "  "), prose(3, 60).upper(),
                                                 prose(50, 30) + " " + prose(77, 20)]
    docs = documents(spark, texts)
    docs.union(docs.where("doc_id = 5")).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [prose(77, 20)]).selectExpr("doc_id AS item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in got.collect()) == list(range(10))


def test_stages_keep_columns_and_take_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).selectExpr("doc_id AS item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_without_known_languages(spark, tmp_path, label):
    texts = [prose(1, 20), "\u0436", None, "", "12 \u00b2 ..."]
    documents(spark, texts).withColumn("lang", F.lit(label).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()) == [0, 1]


def test_clashing_columns_and_chosen_languages(spark, tmp_path):
    texts = [prose(k, 40) for k in range(12)] + ["\u0436\u0448 " * 40 + prose(k, 1) for k in range(12)]
    lang = F.when(F.col("doc_id") < 12, "en").otherwise("ru")
    docs = documents(spark, texts).withColumns({"lang": lang, "key": F.lit(1), "marked": F.lit(2), "Key_": F.lit(3)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [prose(77, 20)]).selectExpr("doc_id AS item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.where("doc_id < 12").count() == 12
    chosen = corpus_pipeline.known_languages(spark, docs, str(tmp_path), languages=["en"])
    assert chosen.columns == docs.columns and sorted(r.doc_id for r in chosen.collect()) == list(range(12))
