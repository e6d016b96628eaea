"""Model jobs: fit, score, cross-validate, compare, tune, backtest and forecast.

Every fit is a distributed MLlib job over a feature table that was
materialised once (checkpoint) so that fold and trial loops do not recompute
it. Only metrics, trees and settings come back to the driver; result tables
are small summaries built from them.

Run as a job::

    python -m tillcast.plans.modeling <job> --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import json
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import clip, epoch_nanos
from tillcast.llm.common import sized, stored
from tillcast.ml import training as tr
from tillcast.ml.boosting import boost
from tillcast.ml.settings import (
    DEFAULT, PRESETS, TUNED, ModelSettings, draw_settings,
)
from tillcast.operators import aggregates as agg
from tillcast.operators import splits
from tillcast.operators.encode import apply_dictionary, dictionary_from_values
from tillcast.operators.joins import attach_group_stats
from tillcast.operators.ordering import dense_index
from tillcast.operators.profile import histogram
from tillcast.operators.windows import month_grid, period_lags
from tillcast.plans import features as feat
from tillcast.plans import prepare as prep
from tillcast.plans.evaluation import error_report, residual_bins
from tillcast.session import cut_lineage
from tillcast.sources.tables import read_catalog, read_requests, read_sales, read_stock

LABEL = "item_cnt_day"
FEATURES = [c for c in feat.FEATURE_COLUMNS if c != LABEL]
FOLD_ORDER = ["date_block_num", "day", "shop_id", "item_id"] + [
    c for c in feat.FEATURE_COLUMNS if c not in ("date_block_num", "day", "shop_id", "item_id")]
GROUP_STATS = ["unique_items_per_shop", "total_sales_per_shop", "unique_items_per_brand",
               "total_sales_per_brand", "avg_price_per_brand", "avg_discount_per_brand"]


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The final feature table, materialised once for the fits that follow."""
    return cut_lineage(feat.build_features(spark, root))


def group_stats(fitted_on: DataFrame, before_block: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Shop and brand statistics of ``fitted_on``, computed once; rows that take them stay in place if the statistics are few."""
    return tuple(sized(cut_lineage(stats(fitted_on, before_block))) for stats in (agg.shop_stats, agg.brand_stats))


def with_group_stats(df: DataFrame, fitted_on: DataFrame) -> DataFrame:
    """Attach shop and brand statistics fitted on ``fitted_on`` (unseen keys get 0)."""
    return attach_group_stats(df, *group_stats(fitted_on))


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- fit and score

def fit_regressor(spark: SparkSession, root: str, tuned: bool = False, model_path: str | None = None) -> DataFrame:
    """Fit boosted trees on blocks before 25 to predict daily units from the other 20 columns."""
    f = feature_table(spark, root)
    train = f.where(F.col("date_block_num") < 25)
    settings = TUNED if tuned else DEFAULT
    model = tr.fit(train, FEATURES, LABEL, settings)
    if model_path:
        model.pipeline.write().overwrite().save(model_path)
    m = tr.metrics(model.score(train), LABEL)
    return _frame(spark, [{
        "n_train": m["n"], "n_features": len(FEATURES), "trees": len(model.gbt.trees),
        "train_rmse": m["rmse"], "mean_rmse": tr.mean_baseline_rmse(train, train, LABEL),
    }], "n_train bigint, n_features int, trees int, train_rmse double, mean_rmse double")


def _default_model(f: DataFrame) -> tuple[tr.FittedModel, DataFrame]:
    train = f.where(F.col("date_block_num") < 25)
    return tr.fit(train, FEATURES, LABEL, DEFAULT), train


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every block-25 feature row with the prediction of a model fitted on earlier blocks."""
    f = feature_table(spark, root)
    model, _ = _default_model(f)
    return model.score(f.where(F.col("date_block_num") == 25)).select(*feat.FEATURE_COLUMNS, "prediction")


def model_error_report(spark: SparkSession, root: str) -> DataFrame:
    """The default model's errors on block 25: overall, per shop, per brand and per size of sale."""
    return scored_errors(spark, root)[0]


def scored_errors(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The error report, with the residual of each row and their distribution."""
    scored = cut_lineage(score_rows(spark, root))
    residuals = scored.select("shop_id", "item_id", LABEL, "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))
    return error_report(scored), {"residuals": residuals, "residual_bins": residual_bins(scored)}


def build_training_splits(spark: SparkSession, root: str) -> DataFrame:
    """Training, validation and test rows; fences and group statistics are learned from training months only."""
    return training_splits(spark, root)[0]


def training_splits(spark: SparkSession, root: str, val_block: int = 24) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The split rows, and what was learned from those before ``val_block``: fences, shop and brand statistics."""
    history = feat.history_features(prep.prepare_sales(spark, root))
    kept, fences = feat.fit_fences(history, learn_from=F.col("date_block_num") < val_block)
    rows = cut_lineage(feat.finish(kept))
    shops, brands = group_stats(rows, val_block)
    split = F.when(F.col("date_block_num") < val_block, "train").when(
        F.col("date_block_num") == val_block, "validation").otherwise("test")
    out = attach_group_stats(rows, shops, brands, fill=None).select(
        split.alias("split"), *feat.FEATURE_COLUMNS, *GROUP_STATS)
    return out, {"fences": fences, "shop_stats": shops, "brand_stats": brands}


BUILD_TRAINING_SPLITS_SQL = f"""
WITH f AS ({feat.features_sql("date_block_num < 24")}),
s AS (SELECT shop_id, COUNT(DISTINCT item_id) AS unique_items_per_shop,
             COALESCE(SUM(item_cnt_day), 0.0) AS total_sales_per_shop
      FROM f WHERE date_block_num < 24 GROUP BY 1),
b AS (SELECT brand_id, COUNT(DISTINCT item_id) AS unique_items_per_brand,
             COALESCE(SUM(item_cnt_day), 0.0) AS total_sales_per_brand,
             AVG(item_price) AS avg_price_per_brand, AVG(discamount) AS avg_discount_per_brand
      FROM f WHERE date_block_num < 24 AND brand_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN date_block_num < 24 THEN 'train' WHEN date_block_num = 24 THEN 'validation' ELSE 'test' END AS split,
       f.*, s.* EXCLUDE (shop_id), b.* EXCLUDE (brand_id)
FROM f LEFT JOIN s ON s.shop_id = f.shop_id LEFT JOIN b ON b.brand_id = f.brand_id
"""


def gain_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by their share of total split gain in the default model."""
    model, _ = _default_model(feature_table(spark, root))
    shares = tr.gain_shares(model)
    order = sorted(shares, key=lambda k: (-shares[k], k))
    return _frame(spark, [{"feature": k, "importance": shares[k], "rank": i + 1} for i, k in enumerate(order)],
                  "feature string, importance double, rank int")


def split_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by how many tree splits use them in the default model."""
    model, _ = _default_model(feature_table(spark, root))
    counts = tr.split_counts(model)
    if sum(counts.values()) != tr.internal_nodes(model):
        raise RuntimeError("split counts do not add up to the model's internal nodes")
    order = sorted(counts, key=lambda k: (-counts[k], k))
    return _frame(spark, [{"feature": k, "splits": counts[k], "rank": i + 1} for i, k in enumerate(order)],
                  "feature string, splits bigint, rank int")


# ---------------------------------------------------------------- folds

def sequenced(df: DataFrame, order=FOLD_ORDER) -> tuple[DataFrame, int]:
    s = cut_lineage(dense_index(df, order))
    return s, s.count()


def fold_scores(df: DataFrame, n: int, k: int, settings: ModelSettings, features=FEATURES,
                label: str = LABEL) -> list[dict]:
    """Refit on each expanding fold and score its training and validation rows."""
    out = []
    for i, start, t in splits.fold_bounds(n, k):
        train = df.where(F.col("seq") < start)
        val = df.where((F.col("seq") >= start) & (F.col("seq") < start + t))
        model = tr.fit(train, features, label, settings)
        mt, mv = tr.metrics(model.score(train), label), tr.metrics(model.score(val), label)
        out.append({"fold": i, "train_rows": start, "val_rows": t, "train_rmse": mt["rmse"],
                    "val_rmse": mv["rmse"], "val_mae": mv["mae"],
                    "mean_val_rmse": tr.mean_baseline_rmse(train, val, label)})
    return out


def cross_validate(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Default model refitted on k expanding folds of blocks before 25, with the fold means."""
    f = feature_table(spark, root).where(F.col("date_block_num") < 25)
    s, n = sequenced(f)
    rows = fold_scores(s, n, k, DEFAULT)
    mean = {"fold": None, "train_rows": None, "val_rows": None,
            **{c: float(np.mean([r[c] for r in rows])) for c in ("train_rmse", "val_rmse", "val_mae")}}
    return _frame(spark, [{c: r[c] for c in mean} for r in rows] + [mean],
                  "fold int, train_rows bigint, val_rows bigint, train_rmse double, val_rmse double, val_mae double")


def _compare(f: DataFrame) -> tuple[list[dict], DataFrame, DataFrame, str]:
    test_block = f.agg(F.max("date_block_num")).first()[0]
    rest, test = f.where(F.col("date_block_num") < test_block), f.where(F.col("date_block_num") == test_block)
    s, n = sequenced(rest)
    rows = []
    # Presets don't depend on each other; they run side by side to keep the cluster busy.
    with ThreadPoolExecutor(max_workers=len(PRESETS)) as pool:
        scored = list(pool.map(lambda preset: fold_scores(s, n, 3, preset), PRESETS.values()))
    for pos, (name, scores) in enumerate(zip(PRESETS, scored)):
        rows.append({"model": name, "pos": pos,
                     "mean_rmse": float(np.mean([r["val_rmse"] for r in scores])),
                     "mean_mae": float(np.mean([r["val_mae"] for r in scores]))})
    ranked = sorted(rows, key=lambda r: (r["mean_rmse"], r["pos"]))
    for i, r in enumerate(ranked):
        r["rank"] = i + 1
    return rows, rest, test, ranked[0]["model"]


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Three presets by mean RMSE and MAE over three expanding folds; the winner refitted and tested."""
    f = feature_table(spark, root)
    rows, rest, test, winner = _compare(f)
    model = tr.fit(rest, FEATURES, LABEL, PRESETS[winner])
    m = tr.metrics(model.score(test), LABEL)
    out = [{"model": r["model"], "mean_rmse": r["mean_rmse"], "mean_mae": r["mean_mae"], "rank": r["rank"],
            "test_rmse": m["rmse"] if r["rank"] == 1 else None,
            "test_mae": m["mae"] if r["rank"] == 1 else None} for r in rows]
    return _frame(spark, out, "model string, mean_rmse double, mean_mae double, rank int, "
                              "test_rmse double, test_mae double")


def evaluate_best(spark: SparkSession, root: str) -> DataFrame:
    """Refit the comparison winner, score the last block and bin its residuals (30 bins)."""
    f = feature_table(spark, root)
    _, rest, test, winner = _compare(f)
    model = tr.fit(rest, FEATURES, LABEL, PRESETS[winner])
    scored = model.score(test).where(F.col(LABEL).isNotNull())
    m = tr.metrics(scored, LABEL)
    resid = scored.select(F.lit("residual").alias("measure"), (F.col(LABEL) - F.col("prediction")).alias("value"))
    return histogram(resid, 30).select(
        F.lit(winner).alias("model"), "bin", "lower", "upper", F.col("count").alias("n"),
        F.lit(m["rmse"]).alias("rmse"), F.lit(m["mae"]).alias("mae"))


# ---------------------------------------------------------------- tuning

def tune(f: DataFrame, trials: int, seed: int, workers: int = 4) -> tuple[list[dict], float]:
    """Seeded random search scored by mean 3-fold validation RMSE; the best refitted on the holdout split."""
    s, n = sequenced(f)
    cut = splits.ordered_cut(n, 0.2)
    fit_part, holdout = s.where(F.col("seq") < cut), s.where(F.col("seq") >= cut)
    rng = np.random.default_rng(seed)
    drawn = [draw_settings(rng, seed) for _ in range(trials)]

    def score(i: int) -> dict:
        cv = fold_scores(fit_part, cut, 3, drawn[i])
        return {"trial": i, "cv_rmse": float(np.mean([r["val_rmse"] for r in cv]))}

    # Trials are independent Spark jobs; a few run side by side to keep the cluster busy.
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        scored = sorted(pool.map(score, range(trials)), key=lambda r: r["trial"])
    best = min(scored, key=lambda r: (r["cv_rmse"], r["trial"]))["trial"]
    model = tr.fit(fit_part, FEATURES, LABEL, drawn[best])
    holdout_rmse = tr.metrics(model.score(holdout), LABEL)["rmse"]
    rows = []
    for r in scored:
        d = drawn[r["trial"]]
        rows.append({"trial": r["trial"], "max_depth": d.max_depth, "learning_rate": d.learning_rate,
                     "rounds": d.rounds, "min_leaf_rows": d.min_leaf_rows, "subsample": d.subsample,
                     "feature_fraction": d.feature_fraction, "min_split_gain": d.min_split_gain,
                     "max_bins": d.max_bins, "cv_rmse": r["cv_rmse"], "is_best": r["trial"] == best,
                     "holdout_rmse": holdout_rmse if r["trial"] == best else None})
    return rows, holdout_rmse


TRIALS_SCHEMA = ("trial int, max_depth int, learning_rate double, rounds int, min_leaf_rows int, "
                 "subsample double, feature_fraction double, min_split_gain double, max_bins int, "
                 "cv_rmse double, is_best boolean, holdout_rmse double")

def tune_model(spark: SparkSession, root: str, trials: int = 100, seed: int = 42) -> DataFrame:
    """Seeded random search over tree settings; one row per trial, the best marked and holdout-scored."""
    rows, _ = tune(feature_table(spark, root), trials, seed)
    return _frame(spark, rows, TRIALS_SCHEMA)


# ---------------------------------------------------------------- backtest and curves

def backtest(f: DataFrame, settings: ModelSettings, test_block: int = 25, folder: str | None = None) -> dict:
    """Errors on ``test_block`` of a fit on earlier blocks; with a ``folder``, a stopped fit is resumed from it."""
    train, test = f.where(F.col("date_block_num") < test_block), f.where(F.col("date_block_num") == test_block)
    rows = with_group_stats(f.where(F.col("date_block_num") <= test_block), train)
    part = F.when(F.col("date_block_num") < test_block, "train").otherwise("test")
    scored = boost(rows.withColumn("part", part), FEATURES + GROUP_STATS, LABEL, settings, folder=folder).rows.where("part = 'test'")
    m = tr.metrics(scored, LABEL)
    naive = tr.metrics(test.withColumn("prediction", F.col("lag_1_months")), LABEL)
    return {"n_train": train.where(F.col(LABEL).isNotNull()).count(), "n_test": m["n"], "rmse": m["rmse"],
            "mae": m["mae"], "naive_rmse": naive["rmse"]}


def backtest_last_month(spark: SparkSession, root: str,
                        settings: ModelSettings = TUNED, folder: str | None = None) -> DataFrame:
    """Tuned settings trained before block 25 with train-only shop and brand statistics; scored on 25."""
    row = backtest(feature_table(spark, root), settings, folder=folder)
    return _frame(spark, [row], "n_train bigint, n_test bigint, rmse double, mae double, naive_rmse double")


def validated_on_month(f: DataFrame, settings: ModelSettings, block: int = 24, patience: int | None = None, folder: str | None = None):
    """Boost on the blocks before ``block`` and measure every round on it."""
    part = F.when(F.col("date_block_num") < block, "train").otherwise("validation")
    return boost(f.where(F.col("date_block_num") <= block).withColumn("part", part), FEATURES, LABEL, settings, patience=patience, folder=folder)


def learning_curve(spark: SparkSession, root: str, rounds: int = 1000, folder: str | None = None) -> DataFrame:
    """Training and validation RMSE after each boosting round (train before 24, validate on 24)."""
    points = validated_on_month(feature_table(spark, root), TUNED.replace(rounds=rounds), folder=folder).curve
    return _frame(spark, [{"round": r, "train_rmse": a, "val_rmse": b} for r, a, b in points],
                  "round int, train_rmse double, val_rmse double")


def patience_stop(val: list[float], patience: int = 50) -> tuple[int, int]:
    """(best_round, stopped_round), 1-based: stop at the first round ``patience`` past the best so far."""
    best, best_val = 1, val[0]
    for r in range(1, len(val) + 1):
        if val[r - 1] < best_val:
            best, best_val = r, val[r - 1]
        if r - best == patience:
            return best, r
    return best, len(val)


def stopped_fit(f: DataFrame, settings: ModelSettings, patience: int, folder: str | None = None) -> dict:
    """Where a fit on the blocks before 24 ended itself, and its best round.

    A refit with the best number of rounds and the same seed grows the same trees, so its
    error is that of the predictions kept at the best round.
    """
    run = validated_on_month(f, settings, patience=patience, folder=folder)
    val = [v for _, _, v in run.curve]
    best, stopped = patience_stop(val, patience)
    refit = tr.metrics(run.rows.where("part = 'validation'"), LABEL, "best_prediction")["rmse"]
    return {"rounds_run": len(val), "best_round": best, "stopped_round": stopped, "best_val_rmse": val[best - 1], "refit_val_rmse": refit}


def early_stopping(spark: SparkSession, root: str, rounds: int = 1000, patience: int = 50, folder: str | None = None) -> DataFrame:
    """The fit that ends itself after ``patience`` rounds without a better validation RMSE, and its best round."""
    row = stopped_fit(feature_table(spark, root), TUNED.replace(rounds=rounds), patience, folder)
    return _frame(spark, [row], "rounds_run int, best_round int, stopped_round int, best_val_rmse double, refit_val_rmse double")


# ---------------------------------------------------------------- search on whole months

MONTH_TRIALS_SCHEMA = ("trial int, fold int, max_depth int, learning_rate double, rounds int, min_leaf_rows int, subsample double, "
                       "feature_fraction double, min_split_gain double, max_bins int, train_rows bigint, val_rows bigint, "
                       "best_round int, val_rmse double, cv_rmse double, is_best boolean, test_rmse double")


def search_by_month(f: DataFrame, drawn: list[ModelSettings], features: list[str] = FEATURES, label: str = LABEL, patience: int = 50,
                    folds=splits.month_folds(7, 6, 3), test_block: int = 25, workers: int = 4, folder: str | None = None) -> list[dict]:
    """Score settings on folds of whole months, ending each fit when validation stalls; test the best on ``test_block``.

    With a ``folder``, every fit keeps its progress there, so that a stopped search goes on where it was.
    """
    block = F.col("date_block_num")
    known = f.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy("date_block_num").count().collect()}
    kept = lambda name: os.path.join(folder, name) if folder else None

    def score(task: tuple[int, tuple[int, int, int]]) -> dict:
        trial, (fold, start, end) = task
        rows = known.where(block < end).withColumn("part", F.when(block < start, "train").otherwise("validation"))
        run = boost(rows, features, label, drawn[trial], patience=patience, folder=kept(f"trial-{trial}-fold-{fold}"))
        return {"trial": trial, "fold": fold, "best_round": run.best_round, "val_rmse": run.curve[run.best_round - 1][2],
                "train_rows": sum(n for b, n in sizes.items() if b < start), "val_rows": sum(n for b, n in sizes.items() if start <= b < end)}

    # Fits are independent; a few run side by side to keep the cluster busy.
    with ThreadPoolExecutor(max_workers=workers) as pool:
        scored = list(pool.map(score, [(t, fold) for t in range(len(drawn)) for fold in folds]))
    of_trial = lambda t, c: float(np.mean([r[c] for r in scored if r["trial"] == t]))
    mean = [of_trial(t, "val_rmse") for t in range(len(drawn))]
    best = mean.index(min(mean))
    rounds = max(1, round(of_trial(best, "best_round")))
    rows = known.where(block <= test_block).withColumn("part", F.when(block < test_block, "train").otherwise("test"))
    final = boost(rows, features, label, drawn[best].replace(rounds=rounds), folder=kept("best")).rows
    test_rmse = tr.metrics(final.where("part = 'test'"), label)["rmse"]
    return [{**{c: getattr(drawn[r["trial"]], c) for c in SETTINGS_FIELDS}, **r, "cv_rmse": mean[r["trial"]], "is_best": r["trial"] == best,
             "test_rmse": test_rmse if r["trial"] == best else None} for r in scored]


def select_model_by_month(spark: SparkSession, root: str, trials: int = 100, seed: int = 42, folder: str | None = None) -> DataFrame:
    """Random search over tree settings on folds of whole months; one row per trial and fold."""
    rng = np.random.default_rng(seed)
    rows = search_by_month(feature_table(spark, root), [draw_settings(rng, seed) for _ in range(trials)], folder=folder)
    return _frame(spark, rows, MONTH_TRIALS_SCHEMA)


# ---------------------------------------------------------------- reports

def baseline_model_report(spark: SparkSession, root: str,
                          tolerance: float = 0.05) -> DataFrame:
    """Default model with train-fitted group statistics: validation, test and a 5-fold overfit check."""
    f = feature_table(spark, root)
    train = f.where(F.col("date_block_num") < 24)
    cols = FEATURES + GROUP_STATS
    settings = DEFAULT
    model = tr.fit(with_group_stats(train, train), cols, LABEL, settings)
    out = []
    for stage, block in (("validation", 24), ("test", 25)):
        m = tr.metrics(model.score(with_group_stats(f.where(F.col("date_block_num") == block), train)), LABEL)
        out.append({"stage": stage, "n_rows": m["n"], "rmse": m["rmse"], "mae": m["mae"], "overfit": None})
    s, n = sequenced(with_group_stats(train, train), ["date_block_num", "day", "shop_id", "item_id"]
                     + [c for c in FOLD_ORDER if c not in ("date_block_num", "day", "shop_id", "item_id")])
    folds = []
    for i, start, t in splits.fold_bounds(n, 5):
        ftrain = s.where(F.col("seq") < start)
        fval = s.where((F.col("seq") >= start) & (F.col("seq") < start + t))
        fm = tr.fit(ftrain, cols, LABEL, settings)
        folds.append((tr.metrics(fm.score(ftrain), LABEL), tr.metrics(fm.score(fval), LABEL)))
    cv_t = {k: float(np.mean([a[k] for a, _ in folds])) for k in ("n", "rmse", "mae")}
    cv_v = {k: float(np.mean([b[k] for _, b in folds])) for k in ("n", "rmse", "mae")}
    over = cv_v["rmse"] - cv_t["rmse"] >= tolerance
    out.append({"stage": "cv_train", "n_rows": int(round(cv_t["n"])), "rmse": cv_t["rmse"], "mae": cv_t["mae"],
                "overfit": over})
    out.append({"stage": "cv_validation", "n_rows": int(round(cv_v["n"])), "rmse": cv_v["rmse"],
                "mae": cv_v["mae"], "overfit": over})
    return _frame(spark, out, "stage string, n_rows bigint, rmse double, mae double, overfit boolean")


def feature_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE before and after adding train-fitted shop and brand statistics."""
    f = feature_table(spark, root)
    train, val = f.where(F.col("date_block_num") < 24), f.where(F.col("date_block_num") == 24)
    settings = DEFAULT
    out = []
    for name, cols, tx, vx in (
        ("base", FEATURES, train, val),
        ("with_group_stats", FEATURES + GROUP_STATS, with_group_stats(train, train), with_group_stats(val, train)),
    ):
        model = tr.fit(tx, cols, LABEL, settings)
        m = tr.metrics(model.score(vx), LABEL)
        out.append({"feature_set": name, "n_train": tx.where(F.col(LABEL).isNotNull()).count(),
                    "n_val": m["n"], "rmse": m["rmse"]})
    return _frame(spark, out, "feature_set string, n_train bigint, n_val bigint, rmse double")


ABLATION_CODED = ["shop_id", "item_id", "brand_id", "item_category_id"]


def ablation_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleared rows with label-coded ids, stock-out nulls as 0 and the date as epoch nanoseconds."""
    sales, stock, catalog = read_sales(spark, root), read_stock(spark, root), read_catalog(spark, root)
    rows = prep.filled(prep.joined_sales(sales, stock, catalog))
    dictionary = dictionary_from_values(prep.cleared_values(sales, catalog, ABLATION_CODED + ["item_category"]))
    for c in ABLATION_CODED + ["item_category"]:
        rows = apply_dictionary(rows, c, dictionary)
    return rows.withColumns({
        "zero_stock_days": F.coalesce("zero_stock_days", F.lit(0.0)),
        "date": epoch_nanos("date"),
    })


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Holdout RMSE with and without the stock-out days column on the same ordered 80/20 split."""
    rows = ablation_table(spark, root)
    order = ["date", "loaded_at"] + [c for c in prep.CLEARED_COLUMNS if c not in ("date", "loaded_at")]
    s, n = sequenced(rows, order)
    cut = splits.ordered_cut(n, 0.2)
    train, test = s.where(F.col("seq") < cut), s.where(F.col("seq") >= cut)
    base = [c for c in prep.CLEARED_COLUMNS if c not in (LABEL, "loaded_at")]
    out = []
    for name, cols in (("with", base), ("without", [c for c in base if c != "zero_stock_days"])):
        model = tr.fit(train, cols, LABEL, DEFAULT)
        m = tr.metrics(model.score(test), LABEL)
        out.append({"feature_set": name, "n_train": train.where(F.col(LABEL).isNotNull()).count(),
                    "n_test": m["n"], "rmse": m["rmse"]})
    return _frame(spark, out, "feature_set string, n_train bigint, n_test bigint, rmse double")


# ---------------------------------------------------------------- forecasts

MONTHLY_FEATURES = ["lag_1", "lag_2", "mean_3", "month_of_year"]


def monthly_training(sales: DataFrame, last_block: int = 25) -> DataFrame:
    """Per shop and item, units of each month from the first sale through ``last_block``, with
    features from earlier months only."""
    monthly = agg.units_by(sales, ["shop_id", "item_id", "date_block_num"], with_rows=False)
    grid = period_lags(month_grid(monthly, ["shop_id", "item_id"], last_block), ["shop_id", "item_id"])
    return grid.withColumn("month_of_year", (F.pmod("date_block_num", F.lit(12)) + 1).cast("double"))


def request_features(requests: DataFrame, monthly: DataFrame, block: int = 26) -> DataFrame:
    """Month features of each request from the three months before ``block``; no history gives 0."""
    hist = monthly.where(F.col("date_block_num").between(block - 3, block - 1)).groupBy("shop_id", "item_id").agg(
        F.sum(F.when(F.col("date_block_num") == block - 1, F.col("units"))).alias("lag_1"),
        F.sum(F.when(F.col("date_block_num") == block - 2, F.col("units"))).alias("lag_2"),
        (F.sum("units") / F.lit(3.0)).alias("mean_3"),
    )
    out = requests.join(hist, ["shop_id", "item_id"], "left")
    return out.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("lag_1", "lag_2", "mean_3")}).withColumn(
        "month_of_year", (F.pmod(F.col("date_block_num"), F.lit(12)) + 1).cast("double"))


def forecast_march(spark: SparkSession, root: str,
                   settings: ModelSettings = TUNED, folder: str | None = None) -> DataFrame:
    """March 2020 units per request from a monthly model on all history, clipped to [0, 20].

    With a ``folder``, a stopped fit is resumed from it.
    """
    sales = read_sales(spark, root)
    train = tr.condensed(monthly_training(sales), MONTHLY_FEATURES, "units").withColumn("part", F.lit("train"))
    monthly = agg.units_by(sales, ["shop_id", "item_id", "date_block_num"], with_rows=False)
    requests = request_features(read_requests(spark, root), monthly).select("ID", *MONTHLY_FEATURES, F.lit("request").alias("part"))
    run = boost(train.unionByName(requests, allowMissingColumns=True), MONTHLY_FEATURES, "units", settings, folder=folder, weight="rows")
    return run.rows.where("part = 'request'").select("ID", clip("prediction", 0.0, 20.0).alias("item_cnt_month"))


def forecast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """How the monthly forecast would have done in blocks 6 to 25, refitted for every four of them.

    Each fold fits on all whole months before its own; ``naive_rmse`` is that of repeating the month before.
    """
    block, rows = F.col("date_block_num"), F.col("rows")
    # Equal rows of a month get equal forecasts, so each is stored and forecast once, with their number.
    grid = stored(monthly_training(read_sales(spark, root)).groupBy("date_block_num", "units", *MONTHLY_FEATURES).agg(
        F.count(F.lit(1)).alias("rows")))
    sizes = {r[0]: r[1] for r in grid.groupBy("date_block_num").agg(F.sum("rows")).collect()}
    scored = None
    for fold, start, end in splits.month_folds(6, 4, 5):
        train = cut_lineage(tr.condensed(grid.where(block < start), MONTHLY_FEATURES, "units", weight="rows"))
        model = tr.fit(train, MONTHLY_FEATURES, "units", DEFAULT, weight="rows")
        own = model.score(grid.where((block >= start) & (block < end))).select(
            F.lit(fold).alias("fold"), "date_block_num", F.lit(sum(n for b, n in sizes.items() if b < start)).cast("long").alias("train_rows"),
            "rows", "units", "lag_1", clip("prediction", 0.0, 20.0).alias("forecast"))
        scored = own if scored is None else scored.union(own)
    miss, naive = F.col("units") - F.col("forecast"), F.col("units") - F.col("lag_1")
    total = lambda c: F.sum(c * rows)
    return scored.groupBy("fold", "date_block_num", "train_rows").agg(
        F.sum("rows").alias("n"), total(F.col("units")).alias("units"), total(F.col("forecast")).alias("forecast_units"),
        F.sqrt(total(miss * miss) / F.sum("rows")).alias("rmse"), (total(F.abs(miss)) / F.sum("rows")).alias("mae"),
        F.sqrt(total(naive * naive) / F.sum("rows")).alias("naive_rmse"),
    ).select("fold", "date_block_num", "train_rows", "n", "units", "forecast_units", "rmse", "mae", "naive_rmse")


def forecast_holdout_check(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT, tolerance: float = 1.05) -> DataFrame:
    """The monthly forecast model trained before block 25, scored on block 25 against last month's value.

    ``acceptable`` is true when its RMSE is at most ``tolerance`` times that
    of predicting each pair's block-24 units.
    """
    sales = read_sales(spark, root)
    grid = cut_lineage(monthly_training(sales))
    train, test = grid.where(F.col("date_block_num") < 25), grid.where(F.col("date_block_num") == 25)
    model = tr.fit(tr.condensed(train, MONTHLY_FEATURES, "units"), MONTHLY_FEATURES, "units", settings, weight="rows")
    m = tr.metrics(model.score(test), "units")
    naive = tr.metrics(test.withColumn("prediction", F.col("lag_1")), "units")
    return _frame(spark, [{"n_test": m["n"], "rmse": m["rmse"], "mae": m["mae"], "naive_rmse": naive["rmse"],
                           "acceptable": m["rmse"] <= tolerance * naive["rmse"]}],
                  "n_test bigint, rmse double, mae double, naive_rmse double, acceptable boolean")


# The literal constants the original forecast filled request rows with.
CONSTANT_FEATURES = {"month": 3, "item_price": 1.0, "day": 15, "day_of_week": 3, "week_of_year": 12,
                     "brand_id": 0, "discamount": 0.0, "promo": 0, "size_disc": 0.0, "spec_promo": 0,
                     "zero_stock_days": 0.0, "item_category_id": 0, "item_category": 0, "lag_1_months": 0.0,
                     "lag_2_months": 0.0, "rolling_mean_3_months": 0.0, "log_item_price": 0.0}


def forecast_constant_features(spark: SparkSession, root: str,
                               settings: ModelSettings = TUNED) -> DataFrame:
    """The daily model on all history scored on request rows completed with fixed constants."""
    f = feature_table(spark, root)
    model = tr.fit(f, FEATURES, LABEL, settings)
    req = read_requests(spark, root).withColumns({k: F.lit(v) for k, v in CONSTANT_FEATURES.items()})
    return model.score(req).select("ID", clip("prediction", 0.0, 20.0).alias("item_cnt_month"))


def write_forecast(df: DataFrame, path: str) -> None:
    """ID,item_cnt_month as headed comma-separated text, ordered by ID."""
    df.select("ID", "item_cnt_month").orderBy("ID").write.mode("overwrite").option("header", True).csv(path)


# ---------------------------------------------------------------- entry point

SETTINGS_FIELDS = ["max_depth", "learning_rate", "rounds", "min_leaf_rows", "subsample", "feature_fraction",
                   "min_split_gain", "max_bins"]


def load_settings(path: str | None) -> ModelSettings:
    """Settings kept by a search (``best_settings.json``), or the tuned defaults."""
    if not path:
        return TUNED
    best = SparkSession.active().read.json(path).first().asDict()
    return TUNED.replace(**{k: best[k] for k in SETTINGS_FIELDS})


def _with_tables(result: tuple[DataFrame, dict[str, DataFrame]], folder: str) -> DataFrame:
    """Write the tables that go with a result; returns the result."""
    for name, table in result[1].items():
        table.write.mode("overwrite").parquet(os.path.join(folder, name))
    return result[0]


def main(argv=None) -> None:
    jobs = {
        "build_training_splits": lambda s, a: _with_tables(training_splits(s, a.input), a.output),
        "model_error_report": lambda s, a: _with_tables(scored_errors(s, a.input), a.output),
        "fit_regressor": lambda s, a: fit_regressor(s, a.input, model_path=os.path.join(a.output, "model")),
        "compare_models": lambda s, a: compare_models(s, a.input),
        "baseline_model_report": lambda s, a: baseline_model_report(s, a.input),
        "backtest_last_month": lambda s, a: backtest_last_month(
            s, a.input, settings=load_settings(a.settings), folder=a.progress),
        "tune_model": lambda s, a: tune_model(s, a.input, trials=a.trials),
        "select_model_by_month": lambda s, a: select_model_by_month(s, a.input, trials=a.trials, folder=a.progress),
        "learning_curve": lambda s, a: learning_curve(s, a.input, folder=a.progress),
        "early_stopping": lambda s, a: early_stopping(s, a.input, folder=a.progress),
        "forecast_track_record": lambda s, a: forecast_track_record(s, a.input),
        "forecast_march": lambda s, a: forecast_march(s, a.input, settings=load_settings(a.settings), folder=a.progress),
        "forecast_constant_features": lambda s, a: forecast_constant_features(
            s, a.input, settings=load_settings(a.settings)),
    }
    parser = argparse.ArgumentParser(description="tillcast model jobs")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--trials", type=int, default=100)
    parser.add_argument("--settings", default=None, help="best_settings.json kept by tune_model")
    parser.add_argument("--progress", default=None, help="shared folder that keeps a long fit's progress; the same folder resumes it")
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    spark = get_session(f"tillcast-{args.job}")
    result = jobs[args.job](spark, args)
    if args.job in ("forecast_march", "forecast_constant_features"):
        write_forecast(result, os.path.join(args.output, args.job))
    else:
        result.write.mode("overwrite").parquet(os.path.join(args.output, args.job))
        if args.job in ("tune_model", "select_model_by_month"):
            # Kept for the backtest and forecast jobs (--settings). Read back, so that the search doesn't run again.
            best = spark.read.parquet(os.path.join(args.output, args.job)).where("is_best")
            if args.job == "select_model_by_month":
                best = best.groupBy(*(c for c in SETTINGS_FIELDS if c != "rounds")).agg(F.round(F.avg("best_round")).cast("int").alias("rounds"))
            best.coalesce(1).write.mode("overwrite").json(os.path.join(args.output, "best_settings.json"))
    print(json.dumps({"job": args.job, "output": args.output}))


if __name__ == "__main__":
    main()
