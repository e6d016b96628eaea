"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes what the one before kept. All but the last return documents with their
columns; the last returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillcast.llm.common import sized, stored
from tillcast.llm.decontamination import leaks
from tillcast.llm.exact_dedup import exact_groups
from tillcast.llm.language_id import identified, piece_model
from tillcast.llm.packing import packed
from tillcast.llm.simhash import near_groups


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from Parquet files, with a key that tells apart rows of equal content too, and its name.

    Keys are in the order of ``doc_id``. The name is one that no column has.
    """
    name = "key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.select("*", F.struct(
        "doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(name)), name


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in the only column of ``dropped``."""
    return docs.join(sized(dropped.toDF(key).distinct().checkpoint()), key, "left_anti").drop(key)


def known_languages(spark: SparkSession, docs: DataFrame, tables: str, languages: Collection[str] | None = None) -> DataFrame:
    """Drop documents that are null or have no letter, and those predicted to be in none of ``languages``, if given.

    Without that choice, texts with letters stay whatever their prediction: it is ``und`` for
    all if no row is labelled, and can be if ``und`` is itself a label.
    """
    own, key = keyed(docs)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = identified(own.select(F.struct(F.col(key).alias("key"), letters).alias("marked"), "text", "lang"), F.lit(True), piece_model(), id_column="marked")
    rejected = (F.col("lang_pred") == "und") & ~F.col("marked.letters")
    if languages is not None:
        rejected = rejected | ~F.col("lang_pred").isin(*languages)
    return without(own, key, found.where(rejected).select("marked.key"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest doc_id."""
    own, key = keyed(docs)
    return without(own, key, exact_groups(own, id_column=key).where("not kept").select(key))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest doc_id."""
    own, key = keyed(docs)
    return without(own, key, near_groups(own, id_column=key, shingle=3, max_bits=2).where(F.col(key) != F.col("component_id")).select(key))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    own, key = keyed(docs)
    return without(own, key, leaks(own, spark.read.parquet(f"{tables}/benchmark.parquet"), id_column=key).select(key))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark", clean_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, with a written table between any two."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
