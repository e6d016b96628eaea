"""Dense positions, row lags and forward fill against plain Python on small tables."""

import random

from pyspark.sql import functions as F

from tillcast.operators.ordering import dense_index, forward_fill, in_ranges, range_fill, range_lags, row_lags, trailing_mean


def _table(spark, rows, partitions):
    return spark.createDataFrame(rows, "item string, t int, qty double").repartition(partitions)


def _rows():
    rnd = random.Random(7)
    rows = []
    for t in range(300):
        item = rnd.choice(["A", "B", "C", "hot", "hot", "hot"])
        qty = None if rnd.random() < 0.1 else float(rnd.randint(-4, 30))
        rows.append((item, t, qty))
    rows.append(("A", 5, 1.0))  # a repeated key with a different quantity
    return rows


def test_dense_index_is_dense_and_partition_independent(spark):
    rows = _rows()
    got = []
    for parts in (1, 3, 7):
        df = dense_index(_table(spark, rows, parts), ["t", "item", "qty"], partitions=parts + 1)
        got.append(sorted((r.seq, r.t, r.item, r.qty if r.qty is not None else -999.0) for r in df.collect()))
    assert got[0] == got[1] == got[2]
    assert [g[0] for g in got[0]] == list(range(len(rows)))


def test_keyed_lags_and_forward_fill_match_python(spark):
    rows = _rows()
    df = dense_index(_table(spark, rows, 4), ["item", "t", "qty"], name="seq", partitions=5)
    lagged = row_lags(df, "qty", [1, 2, 3], key="item", chunk_rows=16)
    rolled = lagged.withColumn("rm", trailing_mean(["lag_1", "lag_2", "lag_3"]))
    filled = forward_fill(rolled, {"rm": "rm_filled"}, key="item", chunk_rows=16)
    got = {r.seq: (r.lag_1, r.lag_2, r.rm, r.rm_filled) for r in filled.collect()}

    ordered = sorted(rows, key=lambda r: (r[0], r[1], -1e9 if r[2] is None else r[2]))
    expected, last_item, hist, carry = {}, None, [], None
    for seq, (item, _, qty) in enumerate(ordered):
        if item != last_item:
            hist, carry, last_item = [], None, item
        l1 = hist[-1] if len(hist) >= 1 else None
        l2 = hist[-2] if len(hist) >= 2 else None
        prev3 = hist[-3:] if len(hist) >= 3 else None
        rm = sum(prev3) / 3 if prev3 and all(v is not None for v in prev3) else None
        carry = rm if rm is not None else carry
        expected[seq] = (l1, l2, rm, carry)
        hist.append(qty)
    assert set(got) == set(expected)
    for k in expected:
        for a, b in zip(got[k], expected[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-9, (k, got[k], expected[k])


def test_unkeyed_forward_fill_crosses_chunks(spark):
    vals = [None, None, 1.0, None, None, None, 2.0, None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "seq long, v double")
    out = forward_fill(df, {"v": "f"}, chunk_rows=2)
    assert [r.f for r in out.orderBy("seq").collect()] == [None, None, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0]


def test_lags_reach_both_ways_across_chunks(spark):
    df = spark.createDataFrame([(i, None if i == 4 else i * 10) for i in range(11)], "seq long, v long")
    out = row_lags(df, "v", [2, -1], chunk_rows=3, names={2: "before", -1: "after"}).orderBy("seq").collect()
    value = {i: None if i == 4 else i * 10 for i in range(11)}
    assert [(r.seq, r.before, r.after) for r in out] == [(i, value.get(i - 2), value.get(i + 1)) for i in range(11)]


def test_missing_keys_count_as_one_key_and_columns_fill_together(spark):
    rows = [(0, None, 1, None), (1, None, None, "x"), (2, None, None, None), (3, "a", None, None), (4, "a", 5, "y")]
    df = spark.createDataFrame(rows, "seq long, item string, n int, t string")
    out = forward_fill(row_lags(df, "n", [1], key="item", chunk_rows=2), {"n": "n_fill", "t": "t_fill"}, key="item", chunk_rows=2)
    assert [(r.lag_1, r.n_fill, r.t_fill) for r in out.orderBy("seq").collect()] == [
        (None, 1, None), (1, 1, "x"), (None, 1, "x"), (None, None, None), (None, 5, "y")]


def test_lags_and_fill_in_ranges_match_those_in_chunks(spark):
    """One key spans many ranges, some ranges hold less than three rows, and quantities are missing in long runs."""
    rows = _rows()[:40] + [("hot", t, None) for t in range(400, 420)] + [(None, t, 2.0 * t) for t in range(6)]
    order = ["item", "t", "qty"]
    dense = dense_index(_table(spark, rows, 4), order, partitions=5)
    lagged = row_lags(dense, "qty", [1, 2, 3], key="item", chunk_rows=16)
    rolled = lagged.withColumn("rm", trailing_mean(["lag_1", "lag_2", "lag_3"]))
    columns = [*order, "lag_1", "lag_2", "lag_3", "filled"]
    expected = forward_fill(rolled, {"rm": "filled"}, key="item", chunk_rows=16).orderBy("seq").select(columns).collect()
    for parts in (1, 5, 40):
        stored = range_lags(in_ranges(_table(spark, rows, 4), order, partitions=parts), "qty", [1, 2, 3], key="item")
        rolled = stored.withColumn("rm", trailing_mean(["lag_1", "lag_2", "lag_3"]))
        assert range_fill(rolled, "rm", "filled", key="item").orderBy("_place").select(columns).collect() == expected
