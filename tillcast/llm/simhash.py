"""Near-duplicates by SimHash fingerprints, searched through vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillcast.llm.common import utf8
from tillcast.llm.components import connected

#: Shingles hashed at a time, and keys sorted at a time.
BLOCK = 1 << 16
KEYS = 1 << 22
#: Sets of at most so many fingerprints are compared pair by pair.
LEAF = 400
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of the hashes."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        part = words[at:min(at + BLOCK, last) + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits as a signed long."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def ball_radius(distances: np.ndarray, reach: int) -> tuple[int, int]:
    """The radius that splits a set best, and the size of its larger side.

    The inner side also takes what lies up to ``reach`` beyond the radius: by the
    triangle inequality, no fingerprint inside has a partner further out.
    """
    within = np.cumsum(np.bincount(distances, minlength=65 + reach))
    sides = np.maximum(within[reach:reach + 65], len(distances) - within[:65])
    radius = int(np.argmin(sides))
    return radius, int(sides[radius])


def plant(sample: np.ndarray, depth: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full tree of ``depth`` levels, children of k at 2k+1 and 2k+2.

    The sample only decides how even the shards are, not which pairs are found.
    """
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 32)
    held = {0: sample}
    for node in range(2**depth - 1):
        own = held.pop(node)
        if len(own):
            points[node] = own[len(own) // 2]
            far = np.bitwise_count(own ^ points[node])
            radii[node] = ball_radius(far, reach)[0]
            held[2 * node + 1], held[2 * node + 2] = own[far <= radii[node] + reach], own[far > radii[node]]
        else:
            held[2 * node + 1] = held[2 * node + 2] = own
    return points, radii


def shards(prints: np.ndarray, points: np.ndarray, radii: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``prints`` and leaf of every shard that a fingerprint has to be in."""
    at, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    for _ in range(int(math.log2(len(points) + 1))):
        far = np.bitwise_count(prints[at] ^ points[node])
        inner, outer = far <= radii[node] + reach, far > radii[node]
        at, node = np.concatenate([at[inner], at[outer]]), np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
    return at, node


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of n positions is linked to, given links a-b."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root != root[root]).any():
            root = root[root]


def shared_neighbours(prints: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a set too dense to split: two fingerprints differ in two bits or fewer
    exactly if flipping one bit or none in each gives a value that both share."""
    a, b = [], []
    masks, own = np.append(BITS, np.uint64(0)), prints[at]
    slices = max(1, 65 * len(at) // KEYS)
    for part in range(slices):
        values, who = [], []
        for mask in masks:
            value = own ^ mask
            mine = np.flatnonzero(value % np.uint64(slices) == part)
            values.append(value[mine])
            who.append(at[mine])
        value, who = np.concatenate(values), np.concatenate(who)
        order = np.argsort(value, kind="stable")
        same = np.flatnonzero(value[order][1:] == value[order][:-1])
        a.append(who[order[same]])
        b.append(who[order[same + 1]])
    return np.concatenate(a), np.concatenate(b)


def near_pairs(prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that differ in ``reach`` bits or fewer, enough to connect all such pairs."""
    waiting = [np.arange(len(prints))]
    while waiting:
        at = waiting.pop()
        own = prints[at]
        if len(at) > LEAF:
            far = np.bitwise_count(own ^ own[len(own) // 2])
            radius, larger = ball_radius(far, reach)
            if larger < 0.9 * len(at):
                waiting += [at[far <= radius + reach], at[far > radius]]
                continue
            if reach == 2:
                yield shared_neighbours(prints, at)
                continue
        for k in range(0, len(at), LEAF):
            x, y = np.nonzero(np.bitwise_count(own[k:k + LEAF, None] ^ own[None, :]) <= reach)
            yield at[x + k], at[y]


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                max_bits: int = 2, shard_size: int = 4096, sample_size: int = 100_000) -> DataFrame:
    """Group rows whose fingerprints are linked by steps of ``max_bits`` or fewer differing bits.

    Distinct fingerprints are dealt out by a vantage-point tree whose depth follows their
    number. A fingerprint near a border is copied to the inner side, so every close pair
    meets in a shard. Each shard splits its own set further in the same way and returns
    the smallest fingerprint that each one is linked to; joining these links over all
    shards gives the groups. The tree is planted from at most about ``sample_size``
    fingerprints, which only decides how even the shards are.

    Returns the identifier, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest identifier in the group. Null text counts as empty; texts without words have
    fingerprint zero. Rows without identifier get their group's component too, null if the
    whole group has none. Other columns of ``docs`` are not read.
    """
    rows = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    count = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / shard_size)))
    some = prints.where(F.rand(7) < sample_size / max(1, count)).select("fingerprint").toPandas() if depth else None
    points, radii = plant(some["fingerprint"].to_numpy(np.int64).view(np.uint64), depth, max_bits) if depth else (np.zeros(0, np.uint64), np.zeros(0, int))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            at, shard = shards(own, points, radii, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[at].view(np.int64))], ["shard", "fingerprint"])

    def linked(shard: pa.Table) -> pa.Table:
        own = np.sort(shard.column("fingerprint").to_numpy())
        found = list(near_pairs(own.view(np.uint64), max_bits))
        root = roots(len(own), np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
        moved = root != np.arange(len(own))
        return pa.table({"a": own[moved], "b": own[root[moved]]})

    links = (
        prints.select("fingerprint").mapInArrow(dealt, "shard long, fingerprint long")
        .groupBy("shard").applyInArrow(linked, "a long, b long")
    )
    group = connected(links)
    first = (
        prints.join(group, prints.fingerprint == group.node, "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    ).checkpoint()
    lowest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, two differing bits."""
    return near_groups(spark.read.parquet(f"{tables}/documents.parquet"))
