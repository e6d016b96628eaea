"""Exact duplicates by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8) -> DataFrame:
    """Group rows whose texts are equal once each run of white space is one space.

    Every input partition forms a run: its distinct digests in order, each with the
    smallest identifier and the number of its rows. Rounds then merge ``fan_in``
    neighbouring runs at a time until one is left, so P partitions need log(P) rounds.
    A digest occurs once in a run, however many copies a partition holds, and every run
    is spread over tasks by digest. An identifier only replaces another under the same
    SHA-256 and the same length.

    Returns one row per input row: the identifier, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null text counts as empty. Of rows that share text and
    identifier exactly one is kept; a row without identifier is only kept if none in its
    group has one. Other columns of ``docs`` are not read.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ")
    rows = (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size"),
                F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"))
        .checkpoint()
    )
    left = rows.rdd.getNumPartitions()
    runs = rows.select("run", "digest", "size", F.struct(F.col("id").isNull().alias("no_id"), "id", "row").alias("first"),
                       F.lit(1).cast("long").alias("copies"))
    while True:
        runs = (
            runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "size")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
        left = -(-left // fan_in)
        if left <= 1:
            break
    repeated = runs.where("copies > 1").select("digest", "size", "first", "copies")
    return rows.join(repeated, ["digest", "size"], "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among the texts of ``documents``."""
    return exact_groups(spark.read.parquet(f"{tables}/documents.parquet"))


#: The same result in DuckDB, for doc_ids that are unique.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
