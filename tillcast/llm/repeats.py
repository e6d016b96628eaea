"""Long repeated passages, found by grouping text windows by content hashes and removed byte by byte."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tillcast.llm.common import stored, utf8
from tillcast.session import checkpoint_dir

#: Windows of a cell in each pass; the last pass looks at single windows.
GRIDS = (256, 16, 1)
#: Bytes of text worked on at a time.
BLOCK = 1 << 20
GRAM = 8
CELLS = "row long, at int, low int, high int, witness boolean, core long, hull binary"


def anchors(text: bytes, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, where its eight bytes with the smallest hash begin.

    That place depends on the window's content alone, so equal windows have it at the same distance.
    """
    data = np.frombuffer(text, np.uint8)
    grams = np.empty(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        part = data[k:k + (len(data) - k) // GRAM * GRAM].view("<u8")
        grams[k::GRAM] = part
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, done = length - GRAM + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cells_of(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, least and greatest distance from a window's start to it) for all windows, cut by the first grid."""
    for begin in range(0, max(0, len(text) - length + 1), BLOCK):
        at = anchors(text[begin:begin + BLOCK + length - 1], length)
        far = at - np.arange(len(at))
        new = np.flatnonzero((np.diff(at) != 0) | (np.diff(far // GRIDS[0]) != 0)) + 1
        first, last = np.append(0, new), np.append(new, len(at)) - 1
        yield from zip((at[first] + begin).tolist(), far[last].tolist(), far[first].tolist())


def keyed(text: memoryview, at: int, low: int, high: int, grid: int, length: int) -> tuple[int, bytes]:
    """Hashes of what all windows of a grid cell share, and of all that this cell's windows cover.

    Cells that have a window in common agree in the first. Cells that agree in the second
    have all their windows in common.
    """
    near = low // grid * grid
    core = xxhash.xxh3_64_intdigest(text[at - near:at - min(near + grid, length - GRAM + 1) + 1 + length], near)
    return core - (1 << 63), xxhash.xxh3_128_digest(text[at - high:at - low + length], low * length + high)


def table_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in CELLS.split(", ")])


def without_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", keep_bytes: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which starts anywhere else too.

    Nothing is sorted: windows of ``length`` bytes are grouped by hashes of their content. A
    window belongs to the anchor in it, its eight bytes with the smallest hash, and neighbours
    with the same anchor form a cell. Each pass groups the cells by a hash of the
    bytes that their windows share. A cell alone in its group has no repeats. Cells with equal
    bytes throughout consist of repeats, and one of them stands for all from then on. What is
    left, mostly the ends of repeated passages, is cut into smaller cells for the next pass,
    down to single windows. So few of the windows are ever moved, and a passage that a third
    of all documents share is counted before the shuffle, not gathered.

    Texts are UTF-8 bytes; strings never cross documents, overlap counts, and all is judged on
    the input. Returns per row: the identifier, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256``; with ``keep_bytes`` also ``kept``, the remaining bytes. Null text counts as empty. Rows
    that share an identifier or text are documents of their own. Other columns aren't read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    # Bucketed by row, so that the passes and the last join never move the texts again.
    (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .repartition(parts, "row").write.bucketBy(parts, "row").option("path", f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}").saveAsTable(name)
    )
    texts = spark.table(name)

    def first_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                view = memoryview(text)
                for at, low, high in cells_of(text, length):
                    found.append((row, at, low, high, False, *keyed(view, at, low, high, GRIDS[0], length)))
                if len(found) > 50_000:
                    yield table_of(found)
                    found = []
            if found:
                yield table_of(found)

    def finer_cells(grid: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for row, text, cells in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                    view = memoryview(text)
                    for c in cells:
                        for near in range(c["low"] // grid * grid, c["high"] + 1, grid):
                            low, high = max(near, c["low"]), min(near + grid - 1, c["high"])
                            found.append((row, c["at"], low, high, c["witness"], *keyed(view, c["at"], low, high, grid, length)))
                    if len(found) > 50_000:
                        yield table_of(found)
                        found = []
                if found:
                    yield table_of(found)
        return cut

    spans = None
    cells = texts.select("row", "text").mapInArrow(first_cells, CELLS)
    for grid, finer in zip(GRIDS, (*GRIDS[1:], 0)):
        cells = stored(cells)
        hulls = stored(
            cells.groupBy("core", "hull")
            .agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "low", "high", "witness")).alias("one"))
        )
        repeated = cells.where("not witness").join(hulls.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi").select(
            "row", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))
        spans = spans.union(repeated) if spans else repeated
        if finer:
            mixed = hulls.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("core")
            open_cells = hulls.join(mixed, "core", "left_semi").select("one.row", F.struct(
                "one.at", "one.low", "one.high", (F.col("one.witness") | (F.col("n") > 1)).alias("witness")).alias("cell"))
            by_row = open_cells.groupBy("row").agg(F.collect_list("cell").alias("cells"))  # as many as the text has at most
            cells = texts.select("row", "text").join(by_row.hint("merge"), "row").select("row", "text", "cells").mapInArrow(finer_cells(finer), CELLS)

    of_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = texts.join(of_row.hint("merge"), "row", "left").select("id", "text", "spans")
    kept = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_sha256", StringType())]
    kept += [StructField("kept", BinaryType())] * keep_bytes

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, own in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                left, end, gone, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["end"]) for s in own or ()):
                    if start > end or not runs:
                        left.append(text[end:start])
                        runs += 1
                    gone += max(0, stop - max(start, end))
                    end = max(end, stop)
                rest = b"".join([*left, text[end:]])
                found.append((len(text), gone, runs, hashlib.sha256(rest).hexdigest(), *[rest] * keep_bytes))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found))], ["id", *(f.name for f in kept)])

    return whole.mapInArrow(removed, StructType([texts.schema["id"], *kept])).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` without the passages of 400 bytes or more that occur more than once."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
