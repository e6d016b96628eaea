"""Language identification by unigram pieces, summed over all segmentations of a word."""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillcast.llm.common import fold

LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts.
PART = 24
#: Words that a task remembers at most.
REMEMBERED = 400_000
#: Words whose segmentations are held at a time, and texts cut into words at a time.
WORDS = 10_000
TEXTS = 500


@functools.cache
def vocabulary(model_path: str) -> tuple[dict[str, int], int]:
    """Numbers of the pieces that begin and continue a word, and how many there are.

    The beginnings of longer pieces are in it too, as -1 if they are no pieces themselves.

    A piece that begins a word starts with U+2581 in the model file, and here with a space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(k).replace("▁", " "): k for k in range(model.get_piece_size()) if not model.is_control(k) and not model.is_byte(k)}
    return {p[:k]: -1 for p in pieces for k in range(1, len(p))} | pieces, model.get_piece_size() + 1


def parts(text: str) -> list[str]:
    """The text's words in lower case, in parts of bounded length."""
    found = LETTERS.findall(text.lower())
    return found if max(map(len, found), default=0) <= PART else [w[k:k + PART] for w in found for k in range(0, len(w), PART)]


class Lattice:
    """All ways to cut words into pieces: an arc for each piece that fits somewhere."""

    def __init__(self, words: list[str], model_path: str):
        pieces, self.size = vocabulary(model_path)
        get, arcs, self.ends = pieces.get, [], np.array([len(w) + 1 for w in words], np.int64)
        for row, word in enumerate(words):
            word = " " + word
            for start in range(len(word)):
                at = row << 32 | start << 26
                piece = get(word[start])
                # A character can always stand alone, whether it is a piece or not.
                arcs.append(at | start + 1 << 20 | (self.size - 1 if piece is None or piece < 0 else piece))
                end = start + 2
                while piece is not None and end <= len(word):
                    piece = get(word[start:end])
                    if piece is not None and piece >= 0:
                        arcs.append(at | end << 20 | piece)
                    end += 1
        packed = np.array(arcs, np.int64)
        self.row, self.start, self.end, self.piece = packed >> 32, packed >> 26 & 63, packed >> 20 & 63, packed & (1 << 20) - 1

    def _passed(self, chance: np.ndarray, source: np.ndarray, target: np.ndarray, first: np.ndarray, order: range) -> np.ndarray:
        total = np.zeros((PART + 2, chance.shape[1], len(self.ends)))
        total[first, :, np.arange(len(first))] = 1
        by = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[by], np.arange(PART + 3))
        for at in order:
            arcs = by[cuts[at]:cuts[at + 1]]
            row, start, piece = self.row[arcs], source[arcs], self.piece[arcs]
            for lang in range(chance.shape[1]):
                total[at, lang] += np.bincount(row, total[start, lang, row] * chance[piece, lang], len(self.ends))
        return total.transpose(2, 0, 1)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """By word, position and language: the summed chance of all ways to get there."""
        return self._passed(chance, self.start, self.end, np.zeros(len(self.ends), int), range(PART + 2))

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations, by piece and language."""
        before = self.forward(chance)
        after = self._passed(chance, self.end, self.start, self.ends, range(PART + 1, -1, -1))
        whole = before[np.arange(len(self.ends)), self.ends]
        used = before[self.row, self.start] * chance[self.piece] * after[self.row, self.end] * (counts / whole)[self.row]
        return np.stack([np.bincount(self.piece, used[:, k], self.size) for k in range(chance.shape[1])], axis=1)


def level(counts: list[int], total: int) -> float:
    """The most that each may give, so that all together give ``total`` if they have as much."""
    for done, count in enumerate(sorted(counts)):
        each = total / (len(counts) - done)
        if count > each:
            return each
        total -= count
    return max(counts, default=0)


def learned(docs: DataFrame, model_path: str, text_column: str, lang_column: str, sample_documents: int, rounds: int) -> tuple[list[str], np.ndarray]:
    """Languages, and the chance of each piece in each of them, by expectation maximisation.

    Fitted on about ``sample_documents`` distinct labelled texts. Every language gives the same
    number, or all it has if these are fewer, and one at least.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("lang", "text"))
    found = known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"), F.min("draw").alias("least")).collect()
    each = level([r.n for r in found], sample_documents)
    # Hashes are spread evenly over all 64-bit numbers; the smallest is always drawn.
    last = [(r.lang, max(r.least, min((1 << 63) - 1, int(each / max(1, r.n) * (1 << 64)) - (1 << 63)))) for r in found]
    some = known.join(F.broadcast(spark.createDataFrame(last, "lang string, last long")), "lang").where(
        "draw <= last").select("lang", "text").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((lang, word) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) for word in parts(text or ""))
            if found:
                langs, words = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    words = some.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    langs = sorted(r.lang for r in words.select("lang").distinct().collect())
    size = vocabulary(model_path)[1]
    chance = np.full((size, len(langs)), 1 / size)
    for _ in range(rounds if langs else 0):
        def used(batches: Iterator[pa.RecordBatch], chance: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            total = np.zeros(chance.shape)
            for batch in batches:
                counts = np.zeros((len(batch), len(langs)))
                counts[np.arange(len(batch)), np.searchsorted(langs, batch.column(0).to_pylist())] = batch.column(2)
                for k in range(0, len(batch), WORDS):
                    total += Lattice(batch.column(1)[k:k + WORDS].to_pylist(), model_path).expected(chance, counts[k:k + WORDS])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        seen = words.mapInArrow(used, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        total = np.full(chance.shape, 0.1)
        total[seen.piece, seen.lang] += seen.n
        chance = total / total.sum(axis=0)
    return langs, chance


def identified(docs: DataFrame, train: Column, model_path: str, id_column: str = "doc_id", text_column: str = "text",
               lang_column: str = "lang", sample_documents: int = 5_000, rounds: int = 3) -> DataFrame:
    """Predict the language of every text from the labelled rows that ``train`` selects.

    A word's chance in a language is the sum over all ways to cut it into pieces of a fixed
    vocabulary (a SentencePiece model file), by the forward algorithm; a text's is the
    product over its words. Returns the identifier, ``lang_pred`` and ``score``, the
    prediction's probability among the learned languages.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if no
    row is labelled. Languages other than ``und`` tie in favour of the first in order.
    Repeated rows are judged each; other columns of ``docs`` are not read.
    """
    langs, chance = learned(docs.where(train), model_path, text_column, lang_column, sample_documents, rounds)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(chance)  # pieces of the vocabulary x languages

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table, used = np.zeros((REMEMBERED, len(langs))), 0
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, len(b), TEXTS)):
            texts = [parts(t or "") for t in batch.column(1).to_pylist()]
            own = {w for words in texts for w in words}
            if used + len(own) > len(table):
                known, used = {}, 0
                table = np.zeros((max(REMEMBERED, len(own)), len(langs)))
            new = [w for w in own if w not in known]
            for k in range(0, len(new), WORDS):
                some = new[k:k + WORDS]
                lattice = Lattice(some, model_path)
                table[used:used + len(some)] = np.log(lattice.forward(sent.value)[np.arange(len(some)), lattice.ends])
                known.update(zip(some, range(used, used + len(some))))
                used += len(some)
            best, score = [], []
            for words in texts:
                if langs and any(c.isalpha() for w in words for c in w):
                    total = table[[known[w] for w in words]].sum(axis=0)
                    share = np.exp(total - total.max())
                    best.append(langs[int(share.argmax())])
                    score.append(float(share.max() / share.sum()))
                else:
                    best.append("und")
                    score.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    schema = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", id_column)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of ``documents``; a quarter of them is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    return identified(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out, piece_model()).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
