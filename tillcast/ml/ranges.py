"""Forecast quantiles from a tree: rows with similar history share a leaf, and its units give the range.

One regression tree groups the months to train on; the quantiles of the units in
each leaf are the forecasts of all rows that fall into it. They can't cross,
and they minimise the quantile loss within the leaf.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import clip
from tillcast.operators.quantiles import exact_quantiles

QUANTILES = {"low": 0.1, "mid": 0.5, "high": 0.9}
INPUTS = ["lag_1", "lag_2", "mean_3", "usual", "age"]
LARGEST = 20.0


def with_usual_units(rows: DataFrame) -> DataFrame:
    """Add each row's ``age``, the pair's months before it, and ``usual``, its mean units in them.

    Each month's lag_1 holds the units of the month before as far as they were
    known, so the lags up to a row add up to the history known by then.
    """
    months = Window.partitionBy("shop_id", "item_id").orderBy("date_block_num")
    age = (F.row_number().over(months) - 1).cast("double")
    usual = F.try_divide(F.sum("lag_1").over(months), F.col("age"))
    return rows.withColumn("age", age).withColumn("usual", F.coalesce(usual, F.lit(0.0)))


def demand_ranges(rows: DataFrame, block: int, depth: int = 6, leaf_rows: int = 200, seed: int = 42) -> DataFrame:
    """Low, middle and high forecast of the rows of ``block``, learned from the months before it.

    A pair's first month is no example: it is in the table only because
    something sold. Units are clipped to the range of forecasts before the tree
    is fitted, so a few huge orders don't shape it.
    """
    table = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows)
    known = table.where((F.col("date_block_num") < block) & (F.col("age") > 0)).withColumn(
        "value", clip("units", 0.0, LARGEST))
    tree = DecisionTreeRegressor(labelCol="value", maxDepth=depth, minInstancesPerNode=leaf_rows, leafCol="leaf", seed=seed)
    model = tree.fit(known)
    spread = exact_quantiles(model.transform(known).select("leaf", "value"), ["leaf"], list(QUANTILES.values()))
    # At most two to the power of the depth leaves.
    placed = model.transform(table.where(F.col("date_block_num") == block)).join(F.broadcast(spread), "leaf", "left")
    return placed.select("shop_id", "item_id", "date_block_num", "units",
                         *[F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)])
