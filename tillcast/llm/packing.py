"""Best-fit packing of tokenized documents into sequences, planned over a length histogram."""

from __future__ import annotations

import base64
import bisect
import functools
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

#: How the vocabulary's merges split a text into words first.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The word pattern runs out of stack on much longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")


@functools.cache
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file, with the added tokens of the JSON file of the same name beside it."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as whole:
        added = {t["content"]: t["id"] for t in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """Text to ids; the tokenizers library takes texts with very long runs of white space, with equal ids."""
    usual = functools.partial(tokenizer(ranks_path).encode, allowed_special="all")

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            whole = tokenizers.Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
            return whole.encode(text, add_special_tokens=False).ids
        return usual(text)

    return encode


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces: full ones, but for a first that takes what is left over."""
    start = 0
    while start < len(ids):
        end = start + ((len(ids) - start) % capacity or capacity)
        yield start, ids[start:end]
        start = end


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces by best-fit decreasing, many equal sequences at a time.

    Each row (length, from, until, each, sequence, offset) places the pieces that rank from
    ``from`` up to ``until`` among those of their length: ``each`` in one sequence, side by
    side from ``offset`` on, starting with ``sequence``. The number of rows follows from the
    capacity, not from the number of pieces.
    """
    plan, made = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # tokens left -> (first sequence, how many)
    sizes: list[int] = []  # keys of room, in order
    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                left = sizes[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], sizes[at]
            else:
                left, first, many = capacity, made, -(-(count - rank) // (capacity // length))
                made += many
            each = min(left // length, count - rank)
            used = min(many, (count - rank) // each)
            plan.append((length, rank, rank + used * each, each, first, capacity - left))
            rank += used * each
            for rest, start, n in ((left - each * length, first, used), (left, first + used, many - used)):
                if rest and n:
                    if rest not in room:
                        bisect.insort(sizes, rest)
                    room.setdefault(rest, []).append((start, n))
    return plan


def packed(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id",
           text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all into sequences of ``capacity`` tokens.

    Added tokens of the vocabulary, such as ``<|endoftext|>``, keep their own id inside texts.
    Only documents longer than a sequence are cut. The driver sees nothing but the number
    of pieces of each length; a piece finds its place by its rank within its length, which
    comes from its rank in its input partition and the counts of the partitions before.

    Returns per piece: the identifier, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``; with ``keep_ids``
    also ``ids``, those bytes. Null text counts as empty, so it gives one end token. Repeated
    rows are packed as often as they occur. Very long texts are tokenized whole, and an empty
    table gives no rows. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    numbers = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids_crc32", LongType()),
               ("run", IntegerType()), ("rank", LongType())] + [("ids", BinaryType())] * keep_ids
    schema = StructType([rows.schema["id"], *(StructField(*x) for x in numbers)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, run, seen = encoder(ranks_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for number, (start, own) in enumerate(pieces(ids, capacity)):
                    found.append((row, number, start, len(own), zlib.crc32(own.tobytes()), run, int(seen[len(own)]),
                                  *[own.tobytes()] * keep_ids))
                    seen[len(own)] += 1
            if found:
                row, *columns = zip(*found)
                columns = [pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], schema.names)

    cuts = rows.mapInArrow(cut, schema).checkpoint()
    runs = cuts.groupBy("length", "run").agg(F.count("*").alias("n")).checkpoint()
    before = runs.selectExpr("length", "run", "sum(n) OVER (PARTITION BY length ORDER BY run) - n AS before")
    counts = {r.length: r.n for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity), "length long, low long, high long, each long, first long, place long")
    rank = F.col("before") + F.col("rank")
    nth = rank - F.col("low")
    return (
        cuts.join(before, ["length", "run"])
        .join(F.broadcast(plan).withColumnRenamed("length", "of"), (F.col("length") == F.col("of")) & (rank >= F.col("low")) & (rank < F.col("high")))
        .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
                (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"), *["ids"] * keep_ids)
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` in sequences of 2048 tokens of the vocabulary ``byte_bpe_50k`` in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
