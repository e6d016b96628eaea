import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA
from tillcast.llm import language_id

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_forward_algorithm_sums_all_segmentations():
    model = language_id.piece_model()
    pieces, size = language_id.vocabulary(model)
    chance = np.random.default_rng(2).random((size, 2))
    words = ["the", "a", "straße", "ж"]
    lattice = language_id.Lattice(words, model)
    total = lattice.forward(chance)[np.arange(4), lattice.ends]
    for word, got in zip(words, total):
        word, expected = " " + word, np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(at)]
            numbers = [size - 1 if len(p) == 1 and pieces.get(p, -1) < 0 else pieces.get(p, -1) for p in parts]
            if min(numbers) >= 0:
                expected += np.prod(chance[numbers], axis=0)
        assert np.allclose(got, expected)


def test_held_out_accuracy_on_documents(spark, sf_mid):
    got = language_id.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id").toPandas()
    held = got[got.held_out & got.lang.notna()]
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog " * 5, "en"), (2, "der Hund und die Katze " * 5, "de"), (3, None, None), (4, "12 ²³ !?", "en"), (5, "", None),
            (6, "und " * 20_000, None), (6, "x" * 30_000, None), (None, "the dog", None)]
    df = spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], SCHEMA)
    got = {r.doc_id: r for r in language_id.identified(df, F.lit(True), language_id.piece_model()).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = language_id.identified(df, F.lit(False), language_id.piece_model()).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
    assert language_id.identified(df.limit(0), F.lit(True), language_id.piece_model()).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(k, f"the cat and the dog number {k % 3000}", "en", None, None) for k in range(6000)]
    rows += [(k, "der Hund und die Katze", "de", None, None) for k in (6000, 6001)] + [(6002, "le chien et le chat", "fr", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = language_id.identified(df, F.lit(True), language_id.piece_model(), sample_documents=30).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {r[0]: r[2] for r in rows}


def test_a_level_shares_out_the_sample():
    assert language_id.level([1000, 1, 10], 101) == 90
    assert language_id.level([3, 2], 100) == 3
    assert language_id.level([], 100) == 0
