"""Folds of whole months: the forecast's track record, and searches that stop stalled fits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tillcast.plans import modeling
from tillcast.sources.tables import read_sales


def test_track_record(spark, sf_small):
    rows = {r.date_block_num: r for r in modeling.forecast_track_record(spark, sf_small).collect()}
    grid = modeling.monthly_training(read_sales(spark, sf_small)).toPandas()
    size = grid.groupby("date_block_num").size()
    assert set(rows) == {b for b in size.index if b >= 6}
    squares = mean_squares = 0.0
    for block, r in rows.items():
        own, start = grid[grid.date_block_num == block], 6 + 4 * r.fold
        assert r.fold == (block - 6) // 4 and r.train_rows == size[size.index < start].sum() and r.n == len(own)
        assert r.units == pytest.approx(own.units.sum()) and 0 <= r.forecast_units <= 20 * r.n and r.mae <= r.rmse
        assert r.naive_rmse == pytest.approx(((own.units - own.lag_1) ** 2).mean() ** 0.5)
        squares += r.n * r.rmse ** 2
        mean_squares += ((own.units - grid[grid.date_block_num < start].units.mean()) ** 2).sum()
    assert squares ** 0.5 <= 1.05 * mean_squares ** 0.5


def planted(spark):
    """26 months of 40 rows whose label follows one of two columns."""
    noise = lambda k: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(100)) / 100.0
    df = spark.range(26 * 40).withColumns({"date_block_num": (F.col("id") % 26).cast("int"), "a": noise(1), "b": noise(2)})
    return df.withColumn("y", 4 * (F.col("a") > 0.5).cast("double") + noise(3)).coalesce(2).cache()
