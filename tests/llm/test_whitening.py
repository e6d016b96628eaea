import os

import numpy as np
import pytest

from tillcast.llm import whitening


def expected(vectors, scale=64, most=16):
    x = np.floor(scale * np.array(vectors, float))
    fit = np.unique(x, axis=0)
    v = np.cov(fit.T, bias=True)
    e, axes = np.linalg.eigh(np.atleast_2d(v))
    order = np.argsort(-e)[:most]
    return x, fit, e[order], axes[:, order]


def check(rows, ids, vectors):
    x, fit, e, axes = expected(vectors)
    count = len({r.component for r in rows})
    assert count == min(16, np.linalg.matrix_rank(fit - fit.mean(axis=0))) and len(rows) == len(ids) * count
    table = np.zeros((len(ids), count))
    place = {i: k for k, i in enumerate(ids)}
    n, total = len(fit), fit.sum(axis=0)
    for r in rows:
        k = place[r.vec_id]
        table[k, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[k] - total) ** 2).sum()) and r.identity_error < 1e-9
        assert np.isclose(r.explained, e[r.component - 1] / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)
    plain = (x - fit.mean(axis=0)) @ axes[:, :count] / np.sqrt(e[:count])
    assert np.allclose(np.abs(table), np.abs(plain), atol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_vectors_against_numpy(spark, data_root, scale):
    table = spark.read.parquet(os.path.join(data_root, scale, "embeddings.parquet")).toPandas()
    table = table[[v is not None and np.isfinite(np.array(v, float)).all() for v in table.embedding]].drop_duplicates("vec_id")
    rows = whitening.whitened_embeddings(spark, os.path.join(data_root, scale)).collect()
    check(list({(r.vec_id, r.component): r for r in rows}.values()), list(table.vec_id), list(table.embedding))


def test_missing_entries_repeats_and_rank(spark):
    base = [[0.5, 1.0, 2.0], [1.5, 0.25, 2.0], [0.0, 3.0, 2.0], [0.0, 3.0, 2.0]]
    odd = [None, [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [1.0], []]
    df = spark.createDataFrame([(k, v, k) for k, v in enumerate(base + odd)], "vec_id long, embedding array<float>, component long").repartition(4)
    check(whitening.whitened(df).collect(), range(4), base)
    for some in (df.where("vec_id = 0"), df.where("vec_id >= 4 AND vec_id <> 8"), df.limit(0)):
        assert whitening.whitened(some).count() == 0


def test_polynomial_and_repeated_roots(spark):
    pick = np.random.default_rng(1)
    a = pick.integers(-9, 9, (6, 4))
    square = (a @ a.T).tolist()
    polynomial = whitening.characteristic_polynomial(spark, square)
    assert np.allclose(polynomial[::-1], np.poly(np.array(square, float)), atol=1e-3 * abs(max(polynomial, key=abs))) and polynomial[:2] == [0, 0]
    same = whitening.characteristic_polynomial(spark, [[7, 0, 0], [0, 7, 0], [0, 0, 3]])
    assert same == [-147, 91, -17, 1]
    roots = [x / 2**s for x, s in whitening.largest_roots(same, 3, 18)]
    assert np.allclose(roots, [7, 7, 3], rtol=1e-15)
    axes = whitening.components([[7, 0, 0], [0, 7, 0], [0, 0, 3]], whitening.largest_roots(same, 3, 18))
    assert np.allclose(axes @ axes.T, np.eye(3)) and np.allclose(np.abs(axes[2]), [0, 0, 1])
