import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import hard_negatives as hn


def plain(rows, asked):
    """All pairs, for (id, label, vector) rows that take part."""
    whole = [(i, y, [int(np.floor(256 * float(np.float32(v)))) for v in x]) for i, y, x in rows]
    out = []
    for i, y, x in whole:
        if not asked(i):
            continue
        scored = sorted(((-sum(a * b for a, b in zip(x, other)), j, z) for j, z, other in whole if j != i))
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            fits = [s for s in scored if s[2] != y and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits[:10])]
    return sorted(out)


def test_against_all_pairs(spark):
    pick = np.random.default_rng(2)
    base = pick.normal(size=(6, 19))
    rows = [(k, k % 4, (base[k % 6] + pick.normal(size=19) * 0.7).round(1).tolist()) for k in range(400)]
    rows += [(400 + k, k % 4, rows[k][2]) for k in range(60)]  # Equal vectors: ties.
    odd = [(900, 1, None), (901, None, rows[0][2]), (902, 1, [None] * 19), (910, 1, [float("nan")] * 19), (None, 1, rows[0][2]), (920, 1, [1.0])]
    df = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, label int, embedding array<float>, score double").repartition(5)
    for block in (16_384, 20):
        got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, anchor_block=block)
        assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert hn.hard_negatives(df, F.lit(False)).count() == 0
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_lookups_give_exact_products():
    pick = np.random.default_rng(4)
    for reach in (1, 200, 10**7):
        a, b = pick.integers(-reach, reach + 1, (2, 30, 21))
        assert (hn.inner_products(hn.subset_sums(a), hn.bit_planes(b)) == b @ a.T).all()
    assert (hn.inner_products(hn.subset_sums(np.array([[1, 1]])), hn.bit_planes(np.array([[-256, 3]]))) == -253).all()
