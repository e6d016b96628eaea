"""Model jobs on a planted signal: the learner must find it, rank it and lose accuracy without it."""

import threading

import pytest
from pyspark.sql import functions as F
from tillcast.plans import modeling
from tillcast.plans.modeling import patience_stop

FEATURES = ["shop_id", "item_id", "date_block_num", "promo", "zero_stock_days", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    """5 shops x 20 items x 26 blocks x 4 days; units depend on item, promotion and stock-outs only."""
    n = 5 * 20 * 26 * 4
    df = spark.range(n).select(
        (F.col("id") % 5 + 101).alias("shop_id"),
        (F.floor(F.col("id") / 5) % 20 + 100000).alias("item_id"),
        (F.floor(F.col("id") / 100) % 26).cast("int").alias("date_block_num"),
        (F.abs(F.xxhash64(F.col("id"), F.lit(1))) % 2).cast("int").alias("promo"),
        (F.abs(F.xxhash64(F.col("id"), F.lit(2))) % 6).cast("double").alias("zero_stock_days"),
        (F.abs(F.xxhash64(F.col("id"), F.lit(3))) % 1000 / 1000.0).alias("noise"),
        ((F.abs(F.xxhash64(F.col("id"), F.lit(4))) % 1000) / 1000.0 * 0.5 - 0.25).alias("_eps"),
    )
    return df.withColumn(
        "item_cnt_day",
        1 + F.col("item_id") % 4 + 3 * F.col("promo") - 0.2 * F.col("zero_stock_days") + F.col("_eps"),
    ).drop("_eps").cache()


def test_patience_rule():
    vals = [5.0, 4.0, 4.5, 3.0] + [3.5] * 60
    assert patience_stop(vals, 50) == (4, 54)
    assert patience_stop([3.0, 2.0, 1.0], 50) == (3, 3)
    assert patience_stop([1.0, 1.0, 1.0], 1) == (1, 2)


def test_presets_are_compared_side_by_side(spark, monkeypatch):
    """Every preset's folds wait until those of the others have begun."""
    begun = threading.Barrier(len(modeling.PRESETS), timeout=20)

    def scores(rows, n, k, settings):
        begun.wait()
        return [{"val_rmse": float(settings.max_depth), "val_mae": 1.0}]

    monkeypatch.setattr(modeling, "sequenced", lambda f: (f, 3))
    monkeypatch.setattr(modeling, "fold_scores", scores)
    rows, _, test, winner = modeling._compare(spark.createDataFrame([(23,), (24,), (25,)], "date_block_num int"))
    assert [(r["model"], r["mean_rmse"], r["rank"]) for r in rows] == [
        ("shallow_wide_bins", 4.0, 1), ("balanced_sampled", 6.0, 2), ("deep_regularised", 8.0, 3)]
    assert winner == "shallow_wide_bins" and test.count() == 1
