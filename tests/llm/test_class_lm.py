import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import class_lm


def test_unigram_part_against_counting(spark):
    texts = ODD + [prose(k, 40) for k in range(30)] + ["One rareword " + prose(3, 5), "İ unseen"]
    train = F.col("doc_id") % 3 != 0
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    seen = Counter(w for k, own in enumerate(tokens) if k % 3 for w in own)
    n, v = seen.total(), len(seen)
    for most in (0, 40, 32_000):
        got = {r.doc_id: r for r in class_lm.text_scores(documents(spark, texts), train, most_words=most, classes=4).collect()}
        for k, own in enumerate(tokens):
            r = got[k]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
            assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)


def test_without_classes_the_model_is_the_unigram_model(spark):
    docs = documents(spark, ODD + [prose(k, 30) for k in range(20)])
    for r in class_lm.text_scores(docs, F.col("doc_id") % 2 == 0, classes=4, class_share=0.0).collect():
        assert math.isclose(r.score, r.base_score, rel_tol=1e-9)


def test_clusters_separate_languages():
    pick = np.random.default_rng(0)
    before = np.zeros((60, 4))
    group = np.append(np.arange(4), np.full(56, -1))
    for _ in range(6):
        before[:] = 0
        for w in range(60):
            for other in pick.choice(np.arange(w % 2, 60, 2), 300):
                if group[other] >= 0:
                    before[w, group[other]] += 1
        group = class_lm.exchanged(group, before, before, 4, block=8)
    assert not set(group[::2]) & set(group[1::2])


def test_held_out_texts_are_likelier_than_under_unigrams(spark, sf_mid):
    held = class_lm.document_scores(spark, sf_mid).where("held_out").toPandas()
    assert held.score.sum() > 0.97 * held.base_score.sum() and (held.score > held.base_score).mean() > 0.9


def test_no_training_rows_and_empty_table(spark):
    docs = documents(spark, ODD)
    assert {r.n_known for r in class_lm.text_scores(docs, F.lit(False)).collect()} == {0}
    assert class_lm.text_scores(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    docs = documents(spark, ODD + [prose(k, 60) for k in range(60)])
    few, many = ({r.doc_id: r.score for r in class_lm.text_scores(docs.repartition(n), F.col("doc_id") % 3 != 0, most_words=300, classes=4).collect()} for n in (2, 9))
    assert all(math.isclose(few[k], many[k], rel_tol=1e-9) for k in few)


def test_rare_words_get_the_class_of_their_neighbours(spark):
    pick = np.random.default_rng(5)
    texts = []
    for k in range(400):
        own = [f"{'ab'[k % 2]}{n}" for n in pick.integers(0, 6, 21)]
        own[10] = f"rare{k % 2}{k // 2 % 40}"
        texts.append(" ".join(own))
    held = [f"{x}1 rare{n}7 {x}2" for x in "ab" for n in (0, 1)]
    got = class_lm.text_scores(documents(spark, texts + held), F.col("doc_id") < len(texts), most_words=13, classes=4).collect()
    a0, a1, b0, b1 = (r.score for r in sorted(got, key=lambda r: r.doc_id)[len(texts):])
    assert a0 > a1 + 0.5 and b1 > b0 + 0.5
