"""A class-based bigram model: words in Brown classes found by exchange clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillcast.llm.common import fold, stored, utf8

#: Ends every text; white space can't be part of a word.
END = b"\n"
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000


#: Words whose neighbour counts are added up together.
PART = 256


def squeezed(counts: np.ndarray) -> bytes:
    """Counts, most of them zero, in compressed form after their number."""
    return len(counts).to_bytes(8, "little") + pa.compress(counts.astype("<i8").tobytes(), "zstd", asbytes=True)


def unsqueezed(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], 8 * int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), "<i8")


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """All words from the lowest count on that leaves at most ``most`` of them, most frequent first.

    Counts are looked at in steps of an eighth of a power of two.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    total, least = 0, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r.step):
        total += r["count"]
        if total > most:
            break
        least = r.step
    if least is None:
        return []
    found = counts.where(step >= least).toPandas()
    return sorted(((bytes(w), int(n)) for w, n in zip(found.word, found.n)), key=lambda x: (-x[1], x[0]))


def exchanged(group: np.ndarray, before: np.ndarray, after: np.ndarray, classes: int, block: int = 256) -> np.ndarray:
    """Move every word to the class under which its neighbours' classes are likeliest.

    ``before`` and ``after`` count, for each word, the classes of its neighbours on either
    side. Words are taken in blocks, and the counts between classes follow after each.
    """
    group = group.copy()
    onto = np.zeros((classes, classes))  # from the class of a neighbour to that of a word
    into = np.zeros((classes, classes))  # from the class of a word to that of a neighbour
    known = np.flatnonzero(group >= 0)
    np.add.at(onto.T, group[known], before[known])
    np.add.at(into, group[known], after[known])
    for at in range(0, len(group), block):
        own = slice(at, at + block)
        size = into.sum(axis=1) + 1
        likely = before[own] @ np.log((onto + 0.1) / (onto.sum(axis=1, keepdims=True) + 0.1 * classes))
        likely += after[own] @ np.log((into + 0.1) / (into.sum(axis=1, keepdims=True) + 0.1 * classes)).T
        new = (likely - after[own].sum(axis=1, keepdims=True) * np.log(size)).argmax(axis=1)
        old = group[own]
        there = old >= 0
        np.add.at(onto.T, old[there], -before[own][there])
        np.add.at(into, old[there], -after[own][there])
        np.add.at(onto.T, new, before[own])
        np.add.at(into, new, after[own])
        group[own] = new
    return group


def text_scores(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text", most_words: int = 65_000,
                classes: int = 32, rounds: int = 4, class_share: float = 0.95) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows that ``train`` selects.

    Tokens are words between white space with A-Z in lower case, then one end. The
    ``most_words`` most frequent words are clustered: each round counts, over all training
    texts, the classes next to every word and moves it to the best one. Every other word then
    gets the class that is likeliest by its clustered neighbours. A token's probability is that
    of its class after the last word's, times that of the word within the class, mixed with
    ``1 - class_share`` of its add-one unigram probability. Words that are new or have no
    clustered neighbour share a class of their own. Rare words are joined where they are
    needed, and only the counts of frequent words reach the driver.

    Returns per row: the identifier, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the add-one unigram model alone) and ``score``. Null
    text is empty and consists of its end. Without training rows every token is unknown.
    Repeated rows count and are scored each; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"), F.col(id_column).alias("id"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(text.lower().split())
                seen[END] += 1
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = stored(texts.where("train").select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    words = frequent_words(counts, most_words)
    number = spark.sparkContext.broadcast({w: k for k, (w, _) in enumerate(words)})
    amount = np.array([n for _, n in words], np.int64)
    other = len(words)  # stands for every other word
    end = next((k for k, (w, _) in enumerate(words) if w == END), other)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = number.value.get
        for batch in batches:
            ids, rare, which = [], [], []
            for text in utf8(batch.column(0)):
                own = [*text.lower().split(), END]
                found = [get(w, other) for w in own]
                ids.append(np.array(found, "<u2").tobytes())
                kinds: dict[bytes, int] = {}
                which.append(np.array([kinds.setdefault(w, len(kinds)) for w, k in zip(own, found) if k == other], "<u4").tobytes())
                rare.append(list(kinds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(1), pa.array(ids, pa.binary()), pa.array(rare, pa.list_(pa.binary())), pa.array(which, pa.binary())],
                ["id", "train", "ids", "rare", "which"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(numbered, f"id {kind}, train boolean, ids binary, rare array<binary>, which binary").withColumn("row", F.monotonically_increasing_id()))

    def contexts(group: np.ndarray):
        """Counts, for each word, of the classes of its neighbours: those before, then those after."""
        def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((other + 1) * 2 * classes, np.int64)
            for batch in batches:
                # An end before the first text too, so that results don't depend on how texts are dealt out.
                ids = np.append(end, np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2").astype(np.int64))
                left, right = ids[:-1], ids[1:]
                for word, near, side in ((right, group[left], 0), (left, group[right], classes)):
                    fine = (near >= 0) & (word < other)
                    total += np.bincount(word[fine] * 2 * classes + side + near[fine], minlength=len(total))
            parts = range(0, len(total), PART * 2 * classes)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([squeezed(total[k:k + PART * 2 * classes]) for k in parts], pa.binary())], ["part", "n"])

        def added(part: pa.Table) -> pa.Table:
            total = sum(map(unsqueezed, part.column("n").to_pylist()))
            return pa.table({"part": part.column("part")[:1], "n": pa.array([squeezed(total)], pa.binary())})

        sums = rows.where("train").select("ids").mapInArrow(seen, "part long, n binary").groupBy("part").applyInArrow(added, "part long, n binary")
        table = np.zeros((other + 1) * 2 * classes)
        for found in sums.toLocalIterator():
            own = unsqueezed(found.n)
            table[found.part:found.part + len(own)] = own
        table = table.reshape(-1, 2 * classes)[:other]
        return table[:, :classes], table[:, classes:]

    group = np.append(np.where(np.arange(other) < classes, np.arange(other), -1), -1)
    for _ in range(rounds if other else 0):
        group[:-1] = exchanged(group[:-1], *contexts(group), classes)

    def before(own: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The class of the last word with a class before each token; the text's start has the number ``classes``."""
        last = np.append(-1, np.maximum.accumulate(np.where(own < classes, np.arange(len(own)), -1))[:-1])
        begin = np.append(0, ends[:-1])
        return np.where(last >= np.repeat(begin, ends - begin), own[last], classes)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes + 1) ** 2, np.int64)
        for batch in (b for b in batches if len(b)):
            texts = batch.column(0).to_pylist()
            own = np.append(group[:-1], classes)[np.frombuffer(b"".join(texts), "<u2")]
            total += np.bincount(before(own, np.cumsum([len(x) // 2 for x in texts])) * (classes + 1) + own, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["step", "n"])

    seen = rows.where("train").select("ids").mapInArrow(moved, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    change = np.full((classes + 1) ** 2, 0.1)
    change[seen.step.to_numpy(int)] += seen.n
    change = change.reshape(classes + 1, -1)[:, :classes]
    change /= change.sum(axis=1, keepdims=True)
    size = np.bincount(group[:-1], amount, classes) if other else np.zeros(classes)
    # How much likelier each class becomes by a neighbour's class: those before, then those after.
    likelier = np.log(np.concatenate([change[:-1], (change[:-1] / np.maximum(size, 1)[:, None]).T]))

    def in_batch(rare: pa.Array | np.ndarray, which: pa.Array) -> np.ndarray:
        """Where the word of each rare token stands among the distinct rare words of all texts in the batch."""
        kinds = rare if isinstance(rare, np.ndarray) else pc.list_value_length(rare).to_numpy()
        own = which.to_pylist()
        return np.repeat(np.cumsum(kinds) - kinds, [len(x) // 4 for x in own]) + np.frombuffer(b"".join(own), "<u4")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            ids = np.concatenate([[end], np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2").astype(np.int64), [other]])
            at = np.flatnonzero(ids[1:-1] == other) + 1
            word = batch.column(1).flatten().take(pa.array(in_batch(batch.column(1), batch.column(2))))
            coded = word.dictionary_encode()
            kind, near = coded.indices.to_numpy().astype(np.int64), np.stack([group[ids[at - 1]], group[ids[at + 1]]])
            step, n = np.unique((kind * 2 * classes + near + np.array([[0], [classes]]))[near >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(step // (2 * classes))), pa.array((step % (2 * classes)).astype(np.int32)), pa.array(n)],
                                             ["word", "near", "n"])

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            begin = np.append(0, np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())[:-1])
            near, n = (c.to_numpy() for c in batch.column(1).flatten().flatten())
            best = np.add.reduceat(likelier[near] * n[:, None], begin).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32))], ["word", "class"])

    # A word that isn't clustered is rare, so its neighbours fit in one task.
    placed = (
        rows.where("train").select("ids", "rare", "which").mapInArrow(neighbours, "word binary, near int, n long").repartition("word")
        .groupBy("word", "near").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near"))
        .mapInArrow(likeliest, "word binary, class int")
    )
    known = stored(counts.join(placed, "word", "left"))
    kinds, left = distinct - other, tokens - int(amount.sum())
    for r in known.where("class IS NOT NULL").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        size[r["class"]] += r.n
        kinds, left = kinds - r.kinds, left - r.n
    # The last class is for words that are new or have no clustered neighbour.
    new = (left + 1) / (tokens + 1)
    change = np.column_stack([change * (1 - new), np.full(classes + 1, new)])
    in_class = np.append(amount / size[group[:-1]] if other else [], 1 / (left + kinds + 1))
    unseen = 1 / (tokens + distinct + 1)
    plain = np.append((amount + 1) * unseen, unseen)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            texts = batch.column(2).to_pylist()
            ids, ends = np.frombuffer(b"".join(texts), "<u2").astype(np.int64), np.cumsum([len(x) // 2 for x in texts], dtype=np.int64)
            begin = np.append(0, ends[:-1])
            own, within, alone, seen = np.append(group[:-1], classes)[ids], in_class[ids], plain[ids], (ids < other).astype(np.int64)
            # Rare words are numbered within their text; those without a spot are new.
            kinds, many = batch.column(5).to_numpy(), pc.fill_null(pc.list_value_length(batch.column(3)), 0).to_numpy()
            nth, code = (c.to_numpy() for c in batch.column(3).flatten().flatten())
            table = np.full((2, kinds.sum()), -1, np.int64)
            table[:, np.repeat(np.cumsum(kinds) - kinds, many) + nth] = code % (classes + 1), code // (classes + 1)
            kind, n = table[:, in_batch(kinds, batch.column(4))]
            at, kind, n = np.flatnonzero(ids == other)[kind >= 0], kind[kind >= 0], n[kind >= 0]
            own[at], seen[at], alone[at] = kind, 1, (n + 1) * unseen
            within[at] = np.where(kind < classes, n / np.append(size, 1)[kind], (n + 1) * in_class[-1])
            score = np.log10(class_share * change[before(own, ends), own] * within + (1 - class_share) * alone)
            total = lambda values: pa.array(np.add.reduceat(values, begin))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - begin), total(seen), pa.array(np.full(len(batch), tokens)), total(np.log10(alone)), total(score)],
                [id_column, *results])

    # Words travel as 64-bit hashes, and a word's count and class as one number.
    coded = known.select(F.xxhash64("word").alias("word"), (F.col("n") * (classes + 1) + F.coalesce("class", F.lit(classes))).alias("code"))
    spots = (
        rows.select("row", F.posexplode(F.transform("rare", lambda w: F.xxhash64(w))).alias("nth", "word"))
        .join(coded.hint("merge"), "word")  # Compressed files look small enough to broadcast when they aren't.
        .groupBy("row").agg(F.collect_list(F.struct("nth", "code")).alias("spots"))
    )
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = StructType([StructField(id_column, texts.schema["id"].dataType), *(StructField(n, DoubleType() if "score" in n else LongType()) for n in results)])
    own = rows.select("id", "row", "ids", "which", F.size("rare").alias("kinds"))
    return own.join(spots, "row", "left").select("id", "row", "ids", "spots", "which", "kinds").mapInArrow(summed, schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of ``documents``; a seventh of them is held out from learning."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return text_scores(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
