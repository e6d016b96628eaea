"""Benchmark passages in training documents, found by spaced seeds and checked word by word."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillcast.llm.common import sized


def masks(length: int, replaced: int) -> list[list[int]]:
    """Positions to compare, so that texts with ``length`` words in a row that agree but for ``replaced`` share a seed.

    Cut into two parts more than there are replaced words, such a window has two parts that
    agree. There is one mask for each distance between two parts, as it is laid everywhere.
    """
    part = length // (replaced + 2)
    if not replaced or not part:
        return [list(range(length - replaced))]
    return [[*range(part), *range(far * part, far * part + part)] for far in range(1, replaced + 2)]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(own: Column, under: list[list[int]]) -> Column:
    """For each mask, the hashes of the words that it shows at every place where it fits."""
    hashes = F.transform(own, lambda w: F.xxhash64(w))
    keys = lambda h, mask: F.when(F.size(h) > mask[-1], F.transform(
        F.sequence(F.lit(0), F.size(h) - mask[-1] - 1), lambda at: F.xxhash64(*(F.get(h, at + k) for k in mask))))
    # The hashes are bound to a name once, so that they are not computed again for every window.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.array(*(keys(h, mask) for mask in under))))


def replaceable(length: int, window: int, least_equal: int) -> int:
    """How many of an item's ``length`` words in a row may differ, at the share that holds for a whole window."""
    return length - math.ceil(length * (least_equal / window))


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
          item_text_column: str = "text", window: int = 12, least_equal: int = 10) -> DataFrame:
    """Documents that hold a passage of a benchmark item, but for some replaced words.

    Windows of words are hashed under a few masks in both tables, such that every passage to
    be found has a hash in common with its item. Where one is shared, the item is laid over the document at that place, and the pair is returned if
    ``least_equal`` of any ``window`` words in a row agree (of a shorter item: the same
    share of its words).

    Returns distinct (identifier, item, ``equal_words``, ``item_words``), the latter for the
    best place. Case, punctuation and white space don't matter. Null texts hold no words.
    Items of any length are found; at up to five words, ten of twelve leave none to replace.
    Rows that share an identifier are checked each and reported together; a missing identifier
    of a document or an item is reported as null. Very long texts are read whole; an empty table
    on either side gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # Items go by a number of their own, as identifiers can be missing or shared.
    items = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item_column).alias("name"), words(F.col(item_text_column)).alias("item_own")).checkpoint()
    # An item shorter than the window has masks of its own length, so texts are hashed under those that some item needs.
    length = F.least(F.lit(window), F.size("item_own"))
    lengths = sorted(r.length for r in items.select(length.alias("length")).distinct().collect() if r.length) or [window]
    needed = {n: masks(n, replaceable(n, window, least_equal)) for n in lengths}
    under = [list(m) for m in sorted({tuple(m) for own in needed.values() for m in own})]
    of_length = spark.createDataFrame([(n, under.index(m), replaceable(n, window, least_equal) == 0) for n, own in needed.items() for m in own],
                                      "length int, mask int, exact boolean")
    item_seeds = (
        items.select("item", length.alias("length"), F.posexplode(seeds(F.col("item_own"), under)).alias("mask", "own"))
        .join(F.broadcast(of_length), ["length", "mask"])
        .select("item", "length", "mask", "exact", F.posexplode("own").alias("item_at", "seed")).distinct().checkpoint()
    )
    # Where all words have to agree, one place says as much as all of them.
    place = F.col("at") - F.col("item_at")
    places = (
        texts.select("doc", F.posexplode(seeds(words(F.col("text")), under)).alias("mask", "own"))
        .select("doc", "mask", F.posexplode("own").alias("at", "seed")).join(sized(item_seeds), ["mask", "seed"])
        .groupBy("doc", "item", "length", F.when(~F.col("exact"), place).alias("apart")).agg(F.min(place).alias("shift"))
        .select("doc", "item", "shift").checkpoint()
    )
    laid = (
        texts.withColumnRenamed("doc", "own").join(sized(places), F.col("own").eqNullSafe(F.col("doc")))
        .select("doc", "item", "shift", words(F.col("text")).alias("doc_own")).join(items, "item")
        .select("doc", "name", F.size("item_own").alias("item_words"), F.transform(
            "item_own", lambda w, k: F.when(F.get("doc_own", k + F.col("shift")) == w, 1).otherwise(0)).alias("same"))
    )
    width = F.least(F.lit(window), "item_words")
    most = F.array_max(F.transform(F.sequence(F.lit(1), F.col("item_words") - width + 1), lambda k: F.aggregate(
        F.slice("same", k, width), F.lit(0), lambda a, b: a + b)))
    return (
        laid.where(most >= F.ceil(width * (least_equal / window)))
        .groupBy("doc", "name").agg(F.max(F.aggregate("same", F.lit(0), lambda a, b: a + b)).alias("equal_words"), F.max("item_words").alias("item_words"))
        .withColumnsRenamed({"doc": id_column, "name": item_column})
    )


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` that holds a passage of ``benchmark``, with the item."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
