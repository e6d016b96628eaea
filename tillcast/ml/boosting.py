"""Boosting one tree at a time, so that a fit can stop early and resume after a break.

The rows carry their own predictions: each round fits one MLlib tree to what is left of the
label, adds it to every row's running prediction and measures both errors in the same pass.
Rows to be forecast travel along, so no model has to be kept or applied afterwards. The trees
and their weights are those of ``GBTRegressor``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, functions as F

from tillcast.ml.settings import ModelSettings, min_info_gain
from tillcast.ml.training import FEATURES_COL, require_columns, smallest_leaf_share
from tillcast.session import cut_lineage

CURVE = "round int, train_rmse double, val_rmse double"


@dataclass
class Boosted:
    """``rows`` with ``prediction`` after the last round and ``best_prediction`` after the best one."""

    rows: DataFrame
    curve: list[tuple[int, float, float | None]]
    best_round: int


def best_so_far(curve: Sequence[tuple[int, float, float | None]]) -> int:
    """The earliest round with the lowest validation error, or the last round without validation rows."""
    scored = [(v, r) for r, _, v in curve if v is not None]
    return min(scored)[1] if scored else len(curve)


def prepared(rows: DataFrame, features: Sequence[str], label: str, part: str) -> DataFrame:
    """Rows with a feature vector; those to learn or validate from need a label, others don't."""
    require_columns(rows, [*features, label, part])
    kept = rows.where(F.col(label).isNotNull() | ~F.coalesce(F.col(part).isin("train", "validation"), F.lit(False)))
    filled = kept.withColumns({f"_x_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    vectors = VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol=FEATURES_COL).transform(filled)
    return vectors.drop(*(f"_x_{c}" for c in features)).withColumns({"prediction": F.lit(0.0), "best_prediction": F.lit(0.0)})


def one_tree(s: ModelSettings, round_: int, weight: str | None, leaf_share: float) -> RandomForestRegressor:
    """The estimator of a round's tree, drawn with the seed that boosting gives to this round."""
    tree = RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol="_left", predictionCol="_step", numTrees=1, bootstrap=False, maxDepth=s.max_depth,
        minInstancesPerNode=s.min_leaf_rows, subsamplingRate=s.subsample, minInfoGain=min_info_gain(s), maxBins=s.max_bins,
        featureSubsetStrategy="all" if s.feature_fraction >= 1 else repr(s.feature_fraction), seed=s.seed + round_ - 1, maxMemoryInMB=1024)
    return tree.setWeightCol(weight).setMinInstancesPerNode(1).setMinWeightFractionPerNode(leaf_share) if weight else tree


def boost(rows: DataFrame, features: Sequence[str], label: str, settings: ModelSettings, part: str = "part", patience: int | None = None,
          folder: str | None = None, save_every: int = 25, weight: str | None = None) -> Boosted:
    """Boost on the rows whose ``part`` is 'train', and predict every row.

    With ``patience``, the fit ends that many rounds after the best error on 'validation'
    rows. Every ``save_every`` rounds the rows go to ``folder`` with the errors so far; a
    later call with the same folder goes on from there, with the same result as an unbroken
    fit. Without a folder they go to the session's checkpoint folder. ``weight`` names a
    column that counts how many equal rows one stands for.
    """
    spark = rows.sparkSession
    curve: list[tuple[int, float, float | None]] = []
    if folder:
        try:
            curve = sorted(tuple(r) for r in spark.read.schema(CURVE).parquet(os.path.join(folder, "curve")).collect())
        except AnalysisException:
            pass  # Nothing saved yet.
    saved = len(curve)
    table = spark.read.parquet(os.path.join(folder, f"rows-{saved}")) if saved else cut_lineage(prepared(rows, features, label, part))
    amount = F.col(weight) if weight else F.lit(1.0)
    square = amount * (F.col(label) - F.col("prediction")) ** 2
    leaf_share = smallest_leaf_share(table.where(F.col(part) == "train"), settings, weight) if weight else 0.0
    held = None

    def error(name: str) -> F.Column:
        own = F.col(part) == name
        return F.sqrt(F.sum(F.when(own, square)) / F.sum(F.when(own, amount))).alias(name)

    for round_ in range(saved + 1, settings.rounds + 1):
        if patience and curve and round_ - 1 - best_so_far(curve) >= patience:
            break
        first = round_ == 1
        left = F.col(label).cast("double") if first else 2 * (F.col(label) - F.col("prediction"))
        tree = one_tree(settings, round_, weight, leaf_share).fit(table.where(F.col(part) == "train").withColumn("_left", left))
        if curve and best_so_far(curve) == round_ - 1:
            table = table.withColumn("best_prediction", F.col("prediction"))
        step = F.col("_step") * (1.0 if first else settings.learning_rate)
        table = tree.transform(table).withColumn("prediction", F.col("prediction") + step).drop("_step").persist()
        errors = table.agg(error("train"), error("validation")).first()
        curve.append((round_, errors["train"], errors["validation"]))
        if held is not None:
            held.unpersist()
        held = table
        if round_ % save_every == 0:
            if folder:
                # The errors come last: rows without them don't count as saved.
                table.write.mode("overwrite").parquet(os.path.join(folder, f"rows-{round_}"))
                spark.createDataFrame(curve[saved:], CURVE).write.mode("append").parquet(os.path.join(folder, "curve"))
                table = spark.read.parquet(os.path.join(folder, f"rows-{round_}"))
            else:
                table = cut_lineage(table)
            saved = round_
            held.unpersist()
            held = None
    best = best_so_far(curve)
    if best == len(curve):
        table = table.withColumn("best_prediction", F.col("prediction"))
    return Boosted(table.drop(FEATURES_COL), curve, best)
