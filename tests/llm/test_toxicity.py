import numpy as np

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import toxicity


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    held = got[got.held_out]
    bad, good = held[held.toxic == 1].score.to_numpy(), held[held.toxic == 0].score.to_numpy()
    assert (bad[:, None] > good[None, :]).mean() > 0.9
    assert (bad >= 0.3).mean() > 0.85 and (good >= 0.3).mean() < 0.1


def test_positive_and_unlabelled_texts_are_enough():
    pick = np.random.default_rng(1)
    clean = lambda: pick.choice(np.arange(50, 500), 30, False)
    toxic = lambda: np.append(clean(), pick.choice(50, 4, False))
    weights, bias = toxicity.fitted([toxic() for _ in range(200)], [toxic() if k % 10 == 0 else clean() for k in range(1000)], 0.1)
    chance = lambda row: 1 / (1 + np.exp(-bias - weights[row].sum()))
    assert np.mean([chance(toxic()) > 0.3 for _ in range(200)]) > 0.95
    assert np.mean([chance(clean()) > 0.3 for _ in range(200)]) < 0.05


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD + [prose(1, 10)])
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        got = toxicity.scored(docs, own).collect()
        assert len(got) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.scored(docs.limit(0), labels).count() == 0
