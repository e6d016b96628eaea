"""Toxicity scores from confirmed toxic texts and unlabelled ones, by non-negative PU learning."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.llm.common import fold

LETTERS = re.compile(r"[^\W\d_]+")
#: Hashed features.
SIZE = 1 << 18
#: Words that a task remembers at most.
REMEMBERED = 1_000_000


def word_features(word: str) -> tuple[int, ...]:
    """A word, and its first letters, which many inflected and compound forms share."""
    return tuple(zlib.crc32(f"{n}:{word[:n]}".encode()) % SIZE for n in (4, 5, 64))


def text_features(text: str | None) -> list[int]:
    """The distinct features of a text's words."""
    return list({f for w in set(LETTERS.findall((text or "").lower())) for f in word_features(w)})


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray], least_z: float = 4.0) -> np.ndarray:
    """Features whose share of texts differs between both samples by more than chance allows."""
    a, b = (np.bincount(np.concatenate(rows), minlength=SIZE) / len(rows) for rows in (toxic, unlabelled))
    both = (a * len(toxic) + b * len(unlabelled)) / (len(toxic) + len(unlabelled))
    error = np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    return np.flatnonzero(np.abs(a - b) > least_z * np.maximum(error, 1e-9))


def fitted(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear classifier that minimises the non-negative PU risk.

    ``prior`` is the share of toxic texts among the unlabelled ones. The risk of calling
    unlabelled texts toxic is corrected by what toxic ones among them contribute; where that
    turns negative, which only overfitting can do, the step goes the other way.
    """
    weights, bias = np.zeros(SIZE), float(np.log(prior / (1 - prior)))
    toxic, unlabelled = [r for r in toxic if len(r)], [r for r in unlabelled if len(r)]
    if not toxic or not unlabelled:
        return weights, bias
    kept = telling(toxic, unlabelled)
    number = np.full(SIZE, -1)
    number[kept] = np.arange(len(kept))
    rows = [own[own >= 0] for own in (number[r] for r in [*toxic, *unlabelled])]
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    is_toxic = np.arange(len(rows)) < len(toxic)
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))
    own, mean, spread = np.append(np.zeros(len(kept)), bias), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(own[-1] + np.bincount(row, own[at], len(rows)), -30, 30)))
        clean_risk = -np.log1p(-np.minimum(chance, 1 - 1e-12)) * share
        if clean_risk[~is_toxic].sum() >= clean_risk[is_toxic].sum():
            slope = np.where(is_toxic, -share, chance * share)
        else:
            slope = np.where(is_toxic, chance * share, -chance * share)
        slope = np.append(np.bincount(at, slope[row], len(kept)) + decay * own[:-1], slope.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        own -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights[kept] = own[:-1]
    return weights, float(own[-1])


def scored(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
           sample_documents: int = 6000) -> DataFrame:
    """Score every text by a classifier learned from the toxic rows of ``labels``.

    It learns from a random sample of at most about ``sample_documents`` texts: confirmed
    toxic ones, and twice as many drawn from all documents whether labelled or not. The share
    of toxic rows in ``labels`` serves as the class prior.

    Returns the identifier and ``score`` (0 to 1). Null and empty texts get a score too, as
    texts without any word. Without toxic labels every text gets the prior. Null labels are
    ignored; repeated rows are scored each. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("toxic"))
    total, bad = marks.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(0.99, max(0.001, bad / total if total else 0.001))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000))
    part = lambda wanted, there: int(1e6 * min(1, wanted / max(1, there)))
    toxic_ids = marks.where("toxic = 1").where(draw < part(sample_documents // 3, bad)).select("id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_features(t) for t in batch.column(0).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([found], ["features"])

    # Both samples are bounded, so the ids of the first one can go to all executors.
    first = rows.join(F.broadcast(toxic_ids), "id", "left_semi").select("text")
    other = rows.where(draw < part(2 * sample_documents // 3, rows.count())).select("text")
    gather = lambda df: [np.asarray(r) for r in df.mapInArrow(features, "features array<int>").toPandas()["features"]]
    weights, bias = fitted(gather(first), gather(other), prior)
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = sent.value, {}
        for batch in batches:
            if len(known) > REMEMBERED:
                known = {}
            logit = np.empty(len(batch))
            for k, text in enumerate(batch.column(1).to_pylist()):
                words = set(LETTERS.findall((text or "").lower()))
                for word in words:
                    if word not in known:
                        known[word] = tuple(f for f in word_features(word) if table[f])
                logit[k] = bias + float(table[list({f for w in words for f in known[w]})].sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["id", "score"])

    schema = StructType([rows.schema["id"], StructField("score", DoubleType())])
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of ``documents``; the labels of a quarter of them are held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return scored(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
