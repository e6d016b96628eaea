"""Documents that share most of their word n-grams, by a blocked sparse matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillcast.llm.common import BROADCAST_ROWS, sized, stored, utf8
from tillcast.llm.components import connected
from tillcast.llm.simhash import roots

#: Words whose hashes a task remembers, and sets whose parts it has handed on.
REMEMBERED = 1 << 20
#: Products added up at a time.
STEP = 1 << 22
#: Bits that tell the cuts of one set apart.
CUT_BITS = 16
ODD_FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a different permutation for each seed."""
    x = x + np.uint64((seed + 1) * ODD_FACTOR % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Hashes of the distinct word n-grams of a text, in ascending order."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}

    def __call__(self, text: bytes) -> np.ndarray:
        own = text.lower().split()
        if not own:
            return np.zeros(0, np.uint64)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        get, known = self.known.get, self.known
        hashes = [get(w) for w in own]
        if None in hashes:
            for w in set(own):
                if w not in known:
                    known[w] = xxhash.xxh64_intdigest(w)
            hashes = [known[w] for w in own]
        word = np.array(hashes, np.uint64)
        long = min(self.words, len(own))
        total = np.full(len(own) - long + 1, long, np.uint64)
        for k in range(long):
            total = total * np.uint64(ODD_FACTOR) + word[k:len(own) - long + 1 + k]
        return np.unique(mixed(total))


def fingerprint(grams: np.ndarray) -> int:
    """One 64-bit number for a set of n-grams."""
    return int(mixed(grams, 1).sum(dtype=np.uint64).view(np.int64))


def largest_sizes(percent: int, most: int) -> np.ndarray:
    """The largest set of each size class. Two sets that may be linked lie in the same or in neighbouring classes."""
    sizes = [0, 1]
    while sizes[-1] < most:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 100 // percent))
    return np.array(sizes + [max(sizes[-1] + 1, sizes[-1] * 100 // percent)])


def part_keys(grams: np.ndarray, percent: int, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two linked sets share at least one, and the cut that each key is from.

    Linked sets of at most s n-grams differ in at most d = 2s(100-percent)/(100+percent).
    With d+e+1 parts by hash, more than e parts are equal in both. One of those holds
    n-grams, unless both sets leave more than e parts empty; such sets are cut once more.
    A set with f < e empty parts shares more than e-f keys of that cut, so it can spare e-f
    of them. The upper bits of a cut's number (:data:`CUT_BITS`) say how many.
    """
    keys, cuts = [], []
    own = int(np.searchsorted(largest, len(grams)))
    for size_class in (own, own + 1):
        differ = 2 * int(largest[size_class]) * (100 - percent) // (100 + percent)
        empty = 1 + differ // 8
        parts = differ + empty + 1
        seed, left = 2, parts
        while left > empty:
            cut = np.sort(mixed(grams, seed))
            part = ((cut >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums = np.add.reduceat(mixed(cut), begin)
            keys.append(mixed(sums ^ mixed(part[begin] + np.uint64(size_class << 32), seed)))
            left = parts - len(begin)
            cuts.append(np.full(len(begin), max(0, empty - left) << CUT_BITS | 2 * seed | size_class % 2))
            seed += 1
    return np.concatenate(keys), np.concatenate(cuts)


def linked_rows(grams: list[np.ndarray], asked: np.ndarray, family: np.ndarray, percent: int, joined: np.ndarray | None = None) -> np.ndarray:
    """The smallest row that each row is connected to, by links of the asked rows to all rows.

    Rows times n-grams is a sparse matrix of ones. Its product with its transpose is added up
    for a block of asked rows at a time, and entries below the overlap that the two sizes
    require are discarded. Rows of a family's largest component need no product of their own
    if all rows are asked: whatever lies outside is. They wait until the end, as another
    component may become larger. If other tasks ask some rows, ``joined`` marks those that are
    known to be connected; only rows connected to these need no product then.
    """
    count = np.array([len(g) for g in grams])
    row = np.repeat(np.arange(len(grams)), count)
    begin = np.append(0, np.cumsum(count))
    _, column = np.unique(np.concatenate(grams), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders, width = row[order], np.bincount(column)
    first = np.append(0, np.cumsum(width))
    cost = np.add.reduceat(width[column], begin[:-1])
    known = np.flatnonzero(joined) if joined is not None else np.zeros(0, np.int64)
    lead = np.full(family.max() + 1, len(grams))
    np.minimum.at(lead, family[known], known)
    a, b = [known], [lead[family[known]]]
    left, taken = asked.copy(), STEP // 64
    while True:
        root = roots(len(grams), np.concatenate(a), np.concatenate(b))
        if joined is None:
            size = np.bincount(root, minlength=len(grams))[root]
            largest = np.zeros(len(lead), np.int64)
            np.maximum.at(largest, family, size)
            main = np.full(len(lead), len(grams))
            top = size == largest[family]
            np.minimum.at(main, family[top], root[top])
        else:
            main = np.append(root, len(grams))[lead]
        waiting = left & (root != main[family])
        if not waiting.any():
            return root
        # Rows of all families in turn, so that large components show early.
        at = np.flatnonzero(waiting)
        at = at[:max(1, int(np.searchsorted(np.cumsum(cost[at]), taken)))]
        taken = min(STEP, 2 * taken)
        left[at] = False
        own = np.concatenate([column[begin[k]:begin[k + 1]] for k in at])
        who = np.repeat(np.arange(len(at)), count[at])
        for some in range(0, len(at), max(1, STEP // len(grams))):
            until = min(len(at), some + max(1, STEP // len(grams)))
            mine = (who >= some) & (who < until)
            many = width[own[mine]]
            place = np.repeat(first[own[mine]] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
            overlap = np.bincount(np.repeat(who[mine] - some, many) * len(grams) + holders[place], minlength=(until - some) * len(grams))
            x, y = np.divmod(np.flatnonzero(overlap), len(grams))
            overlap, x = overlap[overlap > 0], at[x + some]
            enough = (100 + percent) * overlap >= percent * (count[x] + count[y])
            a.append(x[enough])
            b.append(y[enough])


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80,
                   task_grams: int = 2_000_000, pivots: int = 200) -> DataFrame:
    """Group rows that are linked by steps between texts whose n-gram sets have a high Jaccard index.

    Texts are cut at white space, with A-Z in lower case; a set holds the distinct runs of
    ``words`` words, or the whole text if it is shorter. Two sets are linked if their common
    n-grams are at least ``percent`` (80 or more) of all in either. Equal sets count as one. Sets that
    share a key (:func:`part_keys`) form families; no link leaves a family. Families are
    multiplied in blocks of about ``task_grams`` n-grams. A family of several blocks lends
    ``pivots`` of its sets to each, which joins most of it; what stays outside its largest
    component is then multiplied with every block.

    Returns the identifier, ``n_shingles`` and ``component_id``, the smallest identifier
    reachable by links. Null, empty and blank texts have no n-grams and are linked with
    nothing. Very long texts are read whole. Repeated rows share a component; rows without
    identifier get their group's, null if nobody in it has one. An empty table gives no
    rows. Other columns of ``docs`` are not read.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("wording"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            found = [shingles(t) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(g) for g in found], pa.int64()),
                                              pa.array([fingerprint(g) for g in found], pa.int64())], ["id", "wording", "n_shingles", "grams"])

    rows = texts.mapInArrow(measured, StructType([texts.schema["id"], *(StructField(n, LongType()) for n in ("wording", "n_shingles", "grams"))])).checkpoint()
    most = rows.agg(F.max("n_shingles")).first()[0] or 0
    largest = largest_sizes(percent, most)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        shingles, seen = Shingles(words), set()
        for batch in batches:
            for grams in map(shingles, utf8(batch.column(0))):
                name = fingerprint(grams)
                if len(grams) and name not in seen:
                    if len(seen) > REMEMBERED:
                        seen.clear()
                    seen.add(name)
                    yield name, grams

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, keys, cuts, held = [], [], [], 0
        def ready():
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(names, list(map(len, keys)))),
                                               pa.array(np.concatenate(cuts))], ["key", "grams", "cut"])
        for name, grams in distinct(batches):
            names.append(name)
            own = part_keys(grams, percent, largest)
            keys.append(own[0])
            cuts.append(own[1])
            held += len(own[0])
            if held > REMEMBERED:
                yield ready()
                names, keys, cuts, held = [], [], [], 0
        if names:
            yield ready()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets that share a key, the first one of a key once for each other; rows come in the order of keys."""
        last, head = None, (0, 0)
        for batch in (b for b in batches if len(b)):
            key, name, cut = (batch.column(k).to_numpy() for k in range(3))
            fresh = np.append(key[0] != last, key[1:] != key[:-1])
            lead = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), -1))
            heads, head_cuts = (np.where(lead >= 0, own[lead], first) for own, first in zip((name, cut), head))
            other = heads != name
            both = ((key, key), (heads, name), (head_cuts, cut))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(a[other], b[other])) for a, b in both], ["key", "grams", "cut"])
            last, head = key[-1], (heads[-1], head_cuts[-1])

    shared = (
        texts.select("text").mapInArrow(keyed, "key long, grams long, cut long").repartition("key").sortWithinPartitions("key")
        .mapInArrow(neighbours, "key long, grams long, cut long").distinct().checkpoint()
    )
    # Every set spares its most frequent keys: common phrases tie no families together.
    frequent = Window.partitionBy("grams", "cut").orderBy(F.desc("holders"), "key")
    telling = (
        shared.join(shared.groupBy("key").agg(F.count("*").alias("holders")), "key").withColumn("place", F.row_number().over(frequent))
        .where(F.col("place") > F.shiftright("cut", CUT_BITS)).select("key", "grams").checkpoint()
    )
    edges = telling.join(telling.groupBy("key").agg(F.min("grams").alias("a")), "key").select("a", F.col("grams").alias("b"))
    family = connected(edges).select(F.col("node").alias("grams"), F.col("component").alias("family")).checkpoint()

    families = rows.select("grams", "n_shingles").distinct().join(family, "grams").groupBy("family").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("sets"))
    total = families.agg(F.sum("weight")).first()[0] or 0
    families = families.withColumn("blocks", F.ceil(F.col("weight") / task_grams)).checkpoint()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, grams in distinct(batches):
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([grams.tobytes()], pa.binary())], ["grams", "content"])

    def contents(chosen: DataFrame) -> DataFrame:
        """The n-grams of the chosen families' sets; equal ones come once from each task."""
        wanted, own = family.join(chosen, "family"), texts
        wordings = rows.join(wanted, "grams", "left_semi").select("wording").distinct()
        if wordings.count() <= BROADCAST_ROWS:  # Spares the work on other texts; the join below decides.
            own = own.join(F.broadcast(wordings), "wording", "left_semi")
        return own.select("text").mapInArrow(written, "grams long, content binary").join(sized(wanted), "grams")

    columns = ["family", "grams", "content"]

    def product(task: pa.Table) -> pa.Table:
        task = task.take(np.unique(task.column("grams").to_numpy(), return_index=True)[1])
        name = task.column("grams").to_numpy()
        content = [np.frombuffer(c, np.uint64) for c in task.column("content").to_pylist()]
        _, own = np.unique(task.column("family").to_numpy(), return_inverse=True)
        joined = task.column("joined").to_numpy() if "joined" in task.column_names else None
        root = linked_rows(content, task.column("asked").to_numpy(), own, percent, joined)
        moved = root != np.arange(len(name))
        return pa.table({"a": name[moved], "b": name[root[moved]]})

    def multiplied(tasks: DataFrame, *keys: str) -> DataFrame:
        return tasks.groupBy(*keys).applyInArrow(product, "a long, b long").checkpoint()

    # Small families share tasks.
    together = F.pmod(F.xxhash64("family"), F.lit(max(1, int(total // task_grams))))
    links = multiplied(contents(families.where("blocks = 1")).select(*columns, F.lit(True).alias("asked"), together.alias("task")), "task")
    if families.where("blocks > 1").count():
        large = stored(contents(families.where("blocks > 1")).dropDuplicates(["grams"]))
        block, blocks = F.pmod("grams", "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        pivot = F.pmod(F.xxhash64("grams"), F.lit(1 << 30)) * F.col("sets") < F.lit(pivots << 30)
        links = links.union(multiplied(
            large.select(*columns, pivot.alias("asked"), F.explode(F.when(pivot, blocks).otherwise(F.array(block))).alias("block")), "family", "block"))
        joined = large.join(connected(links), F.col("grams") == F.col("node"), "left").withColumn("component", F.coalesce("component", "grams"))
        main = joined.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        outside = joined.join(sized(main), "family").withColumn("outside", F.col("component") != F.col("main"))
        parts = outside.where("outside").groupBy("family").agg(F.ceil(F.sum(F.octet_length("content")) / 8 / task_grams).alias("parts"))
        pairs = outside.join(sized(parts), "family").withColumn("part", F.when(F.col("outside"), F.pmod(F.xxhash64("grams"), F.col("parts"))))
        asked = pairs.where("outside").select(*columns, F.lit(True).alias("asked"), F.lit(False).alias("joined"), "part", F.explode(blocks).alias("block"))
        others = pairs.select(*columns, F.lit(False).alias("asked"), (~F.col("outside")).alias("joined"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("to"), block.alias("block"), "part")
        others = others.where("part IS NULL OR part <> to").select(*columns, "asked", "joined", F.col("to").alias("part"), "block")
        links = links.union(multiplied(asked.unionByName(others), "family", "part", "block"))

    group = connected(links).withColumnsRenamed({"node": "grams"})
    named = rows.join(group, "grams", "left").withColumn("component", F.coalesce("component", "grams"))
    lowest = named.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def document_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Groups among ``documents`` whose sets of four-word shingles overlap by 85% or more."""
    return jaccard_groups(spark.read.parquet(f"{tables}/documents.parquet"), words=4, percent=85)
