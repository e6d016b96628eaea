"""Hard negatives for contrastive training, scored with the method of the Four Russians."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillcast.llm.whitening import complete, matrix
from tillcast.session import checkpoint_dir

#: Anchors whose tables are used together, and rows that look up in them at a time.
TOGETHER, ROWS = 128, 512


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of each anchor's entries over every subset of eight dimensions: (group, subset, anchor)."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[bit::8][:, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Each bit of all entries in two's complement, packed into bytes of eight dimensions: (bit, row, group)."""
    bits = int(np.abs(vectors).max(initial=1)).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows and anchors: a lookup for every byte, and a shift for every plane."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for b in range(len(planes) - 1, -1, -1):
        total += total
        for group, table in enumerate(sums):
            if b == len(planes) - 1:  # The highest bit of two's complement counts negative.
                total -= table.take(planes[b][:, group], axis=0)
            else:
                total += table.take(planes[b][:, group], axis=0)
    return total


class Best:
    """The ``most`` highest scores of every slot, ties by the smaller identifier."""

    def __init__(self, slots: int, most: int) -> None:
        self.most, self.slot, self.score, self.name = most, *(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def add(self, slot: np.ndarray, score: np.ndarray, name: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, name = (np.append(a, b) for a, b in ((self.slot, slot), (self.score, score), (self.name, name)))
        order = np.lexsort((name, -score, slot))
        place = slot[order]
        nth = np.arange(len(order)) - np.searchsorted(place, place)
        order = order[nth < self.most]
        self.slot, self.score, self.name = slot[order], score[order], name[order]
        full = nth[nth < self.most] == self.most - 1
        self.least[self.slot[full]] = self.score[full]


def hard_negatives(df: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, anchor_block: int = 16_384) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels that score clearly less.

    Entries become whole numbers, floor(``scale`` * entry), and a score is an exact inner
    product. Tables hold the sums of an anchor's entries over all subsets of eight dimensions;
    a row's bit planes, packed into bytes, index them. An anchor's positives are its first
    ``positives`` other rows of the same label. A negative scores from ``least`` to ``most``
    percent of the positive. All rows are scored for ``anchor_block`` anchors at a time; a task
    keeps only the best of each anchor, and each block's result is written to the shared
    checkpoint folder.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller identifier. Rows without identifier, label or
    vector, with null or non-finite entries, or of another length than most take no part.
    Rows that repeat an identifier are all candidates, but an anchor is asked once. Anchors
    without positives and empty tables give no rows. Scores must fit a long. Other columns of
    ``df`` are not read.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
                     F.coalesce(anchors, F.lit(False)).alias("asked")).where("id IS NOT NULL AND label IS NOT NULL")
    sizes = rows.where(complete("vector")).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).where("size > 0")
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(complete("vector", usual["size"])).withColumn("label", F.xxhash64("label"))
    blocks = -(-usual["asked"] // anchor_block)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(folder)

    def best(block: tuple, slots: int, keep: int, fitting: Callable) -> DataFrame:
        """The best rows of every slot; ``fitting`` tells which rows fit slot s of the anchors from a to b."""
        shared = spark.sparkContext.broadcast(block)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vector = shared.value[2]
            held = [Best(slots * TOGETHER, keep) for _ in range(0, len(vector), TOGETHER)]
            for batch in (b for b in batches if len(b)):
                name, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                own = np.floor(scale * matrix(batch.column(2)))
                reach = np.abs(own).max() * max(1, np.abs(vector).max()) * own.shape[1]
                if reach >= 2**61:
                    raise ArithmeticError("scores exceed a long")
                planes = bit_planes(own.astype(np.int64))
                for part, a in zip(held, range(0, len(vector), TOGETHER)):
                    b = min(len(vector), a + TOGETHER)
                    sums = subset_sums(vector[a:b].astype(np.int32 if reach < 2**29 else np.int64))
                    for at in range(0, len(own), ROWS):
                        score = inner_products(sums, planes[:, at:at + ROWS])
                        for s in range(slots):
                            fits = fitting(shared.value, a, b, s, name[at:at + ROWS, None], label[at:at + ROWS, None], score)
                            row, anchor = np.nonzero(fits & (score >= part.least[s * TOGETHER:s * TOGETHER + b - a]))
                            part.add(anchor + s * TOGETHER, score[row, anchor].astype(np.int64), name[at + row])
            for k, part in enumerate(held):
                s, anchor = np.divmod(part.slot, TOGETHER)
                yield pa.RecordBatch.from_arrays([pa.array(anchor + k * TOGETHER), pa.array(s), pa.array(part.score), pa.array(part.name)],
                                                 ["anchor", "slot", "score", "id"])

        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        found = rows.select("id", "label", "vector").mapInArrow(scored, "anchor long, slot long, score long, id long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    def same_label(block, a, b, s, name, label, score):
        return (label == block[1][a:b]) & (name != block[0][a:b])

    def in_range(block, a, b, s, name, label, score):
        return (label != block[1][a:b]) & (score >= block[3][a:b, s]) & (score <= block[4][a:b, s])

    for k in range(blocks):
        asked = rows.where(F.col("asked") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)).dropDuplicates(["id"]).select("id", "label", "vector").toArrow()
        if not len(asked):
            continue
        table = asked.combine_chunks()
        own = [table.column(c).combine_chunks() for c in ("id", "label", "vector")]
        block = (own[0].to_numpy(), own[1].to_numpy(), np.floor(scale * matrix(own[2])).astype(np.int64))
        nearest = best(block, 1, positives, same_label).toPandas()
        # Scores from the first to the last that fit each positive; slots without a positive stay empty.
        low, high = np.ones((2, len(table), positives), np.int64)
        high[:] = 0
        at, slot, score = nearest["anchor"].to_numpy(int), nearest["rank"].to_numpy(int) - 1, nearest["score"].to_numpy(np.int64)
        low[at, slot], high[at, slot] = -(-least * score // 100), most * score // 100
        positive = spark.createDataFrame(
            [(int(a), int(s), int(block[0][a]), int(i), int(v)) for a, s, i, v in zip(at, slot, nearest["id"], score)],
            "anchor long, slot long, anchor_id long, positive_id long, positive_score long")
        best((*block, low, high), positives, negatives, in_range).join(F.broadcast(positive), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
