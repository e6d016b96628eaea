"""Month-ahead tables and rule-based forecast evaluation.

The monthly grid (one row per shop, item and month from the pair's first sale)
is the training table of the month-ahead forecast; simple rules on it - zero,
last month, trailing mean, training mean - are the yardstick every learned
forecast has to beat. The same metric, residual and split helpers serve the
model jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import block_of
from tillcast.operators import aggregates as agg
from tillcast.operators import splits
from tillcast.operators.ordering import dense_index
from tillcast.operators.windows import month_grid, period_lags as add_period_lags
from tillcast.plans import features as feat
from tillcast.plans import prepare as prep
from tillcast.sources.tables import read_sales, read_stock

LAST_FULL_BLOCK = 25


def pair_monthly(sales: DataFrame) -> DataFrame:
    """Units per shop, item and month block; every stored row counts."""
    return agg.units_by(sales, ["shop_id", "item_id", "date_block_num"], with_rows=False)


def period_lags(spark: SparkSession, root: str) -> DataFrame:
    """Each shop and item's units one and two months before, and the trailing 3-month mean."""
    monthly = pair_monthly(read_sales(spark, root))
    return add_period_lags(monthly, ["shop_id", "item_id"]).select(
        "shop_id", "item_id", "date_block_num", "units", "lag_1", "lag_2", "mean_3")


_MONTHLY_SQL = """SELECT shop_id, item_id, date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units
                  FROM sales_daily GROUP BY 1, 2, 3"""


def _lags_sql(source: str) -> str:
    return f"""
SELECT a.*,
  COALESCE((SELECT SUM(b.units) FROM {source} b WHERE b.shop_id = a.shop_id AND b.item_id = a.item_id
            AND b.date_block_num = a.date_block_num - 1), 0.0) AS lag_1,
  COALESCE((SELECT SUM(b.units) FROM {source} b WHERE b.shop_id = a.shop_id AND b.item_id = a.item_id
            AND b.date_block_num = a.date_block_num - 2), 0.0) AS lag_2,
  COALESCE((SELECT SUM(b.units) FROM {source} b WHERE b.shop_id = a.shop_id AND b.item_id = a.item_id
            AND b.date_block_num BETWEEN a.date_block_num - 3 AND a.date_block_num - 1), 0.0) / 3.0 AS mean_3
FROM {source} a"""


PERIOD_LAGS_SQL = f"WITH m AS ({_MONTHLY_SQL}) {_lags_sql('m')}"


def monthly_grid(sales: DataFrame, stock: DataFrame, last_block: int = LAST_FULL_BLOCK) -> DataFrame:
    """The month-ahead training table: zero-filled monthly history with month lags and stock-outs."""
    grid = month_grid(pair_monthly(sales), ["shop_id", "item_id"], last_block)
    grid = add_period_lags(grid, ["shop_id", "item_id"])
    # A pair's days of all months come as one map, so that the grid stays in place for the join.
    days = agg.stock_month_days(stock).where(
        F.col("stock_month").between(1, 12) & F.col("stock_year").isNotNull()).groupBy("store", "itemid").agg(
        F.map_from_entries(F.collect_list(F.struct(block_of("stock_year", "stock_month"), "zero_stock_days"))).alias("_days"))
    with_stock = grid.join(days, (grid.shop_id == days.store) & (grid.item_id == days.itemid), "left").withColumn(
        "zero_stock_days", F.try_element_at("_days", F.col("date_block_num")))
    return with_stock.select("shop_id", "item_id", "date_block_num", "units", "lag_1", "lag_2", "mean_3",
                             "zero_stock_days", "age")


def shop_item_month_grid(spark: SparkSession, root: str) -> DataFrame:
    """Complete monthly history per shop and item through block 25, with month lags."""
    return monthly_grid(read_sales(spark, root), read_stock(spark, root))


_GRID_SQL = f"""
WITH m AS ({_MONTHLY_SQL}),
p AS (SELECT shop_id, item_id, MIN(date_block_num) AS first FROM m GROUP BY 1, 2),
g0 AS (SELECT p.shop_id, p.item_id, CAST(b AS INTEGER) AS date_block_num, p.first
       FROM p, range(0, 26) r(b) WHERE b >= p.first),
g AS (SELECT g0.shop_id, g0.item_id, g0.date_block_num, COALESCE(m.units, 0.0) AS units,
             CAST(g0.date_block_num - g0.first AS INTEGER) AS age
      FROM g0 LEFT JOIN m USING (shop_id, item_id, date_block_num)),
d AS (SELECT store, itemid, stock_year, stock_month, MAX({prep.numeric_text_sql('zero_balance_days')}) AS z
      FROM stock_balance GROUP BY 1, 2, 3, 4),
l AS ({_lags_sql('g')})
SELECT l.shop_id, l.item_id, l.date_block_num, l.units, l.lag_1, l.lag_2, l.mean_3, d.z AS zero_stock_days, l.age
FROM l LEFT JOIN d ON l.shop_id = d.store AND l.item_id = d.itemid
  AND 2018 + l.date_block_num // 12 = d.stock_year AND l.date_block_num % 12 + 1 = d.stock_month
"""

SHOP_ITEM_MONTH_GRID_SQL = _GRID_SQL


def error_stats(residual: Column) -> list[Column]:
    """n, rmse, mae and bias of a residual column (nulls ignored in the means)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.avg(F.abs(residual)).alias("mae"),
        F.avg(residual).alias("bias"),
    ]


PREDICTORS = ["zero", "last_month", "mean_3", "train_mean"]


def naive_scores(grid: DataFrame, test_block: int = LAST_FULL_BLOCK) -> DataFrame:
    """Score the naive month-ahead rules on the test block, one row per rule in listed order."""
    train_mean = grid.where(F.col("date_block_num") < test_block).agg(F.avg("units").alias("_tm"))
    test = grid.where(F.col("date_block_num") == test_block).crossJoin(train_mean)
    preds = {
        "zero": F.lit(0.0),
        "last_month": F.col("lag_1"),
        "mean_3": F.col("mean_3"),
        "train_mean": F.col("_tm"),
    }
    long = test.select(
        "units",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(k).alias("predictor"), v.alias("p"))
                            for i, (k, v) in enumerate(preds.items())])).alias("r"),
    )
    resid = F.col("units") - F.col("r.p")
    return long.groupBy(F.col("r.pos").alias("position"), F.col("r.predictor").alias("predictor")).agg(
        *error_stats(resid))


def naive_forecast_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Naive month-ahead rules scored on block 25: the yardstick for learned forecasts."""
    grid = shop_item_month_grid(spark, root)
    return naive_scores(grid).select("predictor", "n", "rmse", "mae", "bias")


NAIVE_FORECAST_BASELINE_SQL = f"""
WITH g AS ({_GRID_SQL}),
tm AS (SELECT AVG(units) AS tm FROM g WHERE date_block_num < 25),
t AS (SELECT g.*, tm.tm FROM g, tm WHERE date_block_num = 25),
l AS (SELECT 'zero' AS predictor, units - 0.0 AS r FROM t
      UNION ALL SELECT 'last_month', units - lag_1 FROM t
      UNION ALL SELECT 'mean_3', units - mean_3 FROM t
      UNION ALL SELECT 'train_mean', units - tm FROM t)
SELECT predictor, COUNT(*) AS n, sqrt(AVG(r * r)) AS rmse, AVG(abs(r)) AS mae, AVG(r) AS bias
FROM l GROUP BY predictor
"""


def pick_best(scored: DataFrame, metric: str = "rmse", position: str = "position") -> DataFrame:
    """The candidate with the lowest metric, the earliest listed winning a tie, and its margin."""
    w = Window.orderBy(F.col(metric).asc_nulls_last(), F.col(position))
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    runner = ranked.where(F.col("_rank") == 2).select(F.col(metric).alias("_second"))
    best = ranked.where(F.col("_rank") == 1)
    return best.crossJoin(runner).withColumn("margin", F.col("_second") - F.col(metric)).drop("_second", "_rank")


def best_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """The naive rule with the lowest RMSE on block 25, with its margin over the runner-up."""
    scored = naive_scores(shop_item_month_grid(spark, root))
    # Four candidate rows: the single-partition ranking window is bounded by the rule list.
    return pick_best(scored).select("predictor", "rmse", "mae", "margin")


BEST_BY_METRIC_SQL = f"""
WITH s AS ({NAIVE_FORECAST_BASELINE_SQL}),
o AS (SELECT s.*, CASE predictor WHEN 'zero' THEN 0 WHEN 'last_month' THEN 1 WHEN 'mean_3' THEN 2 ELSE 3 END AS pos
      FROM s),
r AS (SELECT *, row_number() OVER (ORDER BY rmse, pos) AS k FROM o)
SELECT a.predictor, a.rmse, a.mae, b.rmse - a.rmse AS margin FROM r a, r b WHERE a.k = 1 AND b.k = 2
"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAE of the last-month rule per month block 1-25 of the grid."""
    grid = shop_item_month_grid(spark, root).where(F.col("date_block_num").between(1, LAST_FULL_BLOCK))
    resid = F.col("units") - F.col("lag_1")
    return grid.groupBy("date_block_num").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(F.abs(resid)).alias("mae"),
    )


REGRESSION_METRICS_SQL = f"""
WITH g AS ({_GRID_SQL})
SELECT date_block_num, COUNT(*) AS n, sqrt(AVG((units - lag_1) * (units - lag_1))) AS rmse,
       AVG(abs(units - lag_1)) AS mae
FROM g WHERE date_block_num BETWEEN 1 AND 25 GROUP BY date_block_num
"""


def fold_mean_scores(df: DataFrame, label: str, n: int, k: int, seq: str = "seq") -> DataFrame:
    """Per expanding fold, RMSE on training and validation rows of predicting the training mean."""
    bounds = splits.fold_bounds(n, k)
    means = df.agg(*[F.avg(F.when(F.col(seq) < start, F.col(label))).alias(f"m{i}") for i, start, _ in bounds])
    scored = df.crossJoin(means)
    aggs = []
    for i, start, t in bounds:
        r = F.col(label) - F.col(f"m{i}")
        train = F.col(seq) < start
        val = (F.col(seq) >= start) & (F.col(seq) < start + t)
        aggs += [F.sqrt(F.avg(F.when(train, r * r))).alias(f"tr{i}"),
                 F.sqrt(F.avg(F.when(val, r * r))).alias(f"va{i}")]
    wide = scored.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("fold"), F.col(f"tr{i}").alias("train_rmse"),
                     F.col(f"va{i}").alias("val_rmse")) for i, _, _ in bounds]
    return wide.select(F.explode(F.array(*rows)).alias("f")).select("f.*")


def overfit_check(spark: SparkSession, root: str, k: int = 3, tolerance: float = 0.05) -> DataFrame:
    """Mean training against validation RMSE over expanding folds of the grid; flags overfitting."""
    grid = dense_index(shop_item_month_grid(spark, root).select("date_block_num", "shop_id", "item_id", "units"),
                       ["date_block_num", "shop_id", "item_id"])
    n = grid.count()
    folds = fold_mean_scores(grid, "units", n, k)
    return folds.agg(F.avg("train_rmse").alias("mean_train_rmse"), F.avg("val_rmse").alias("mean_val_rmse")).select(
        "mean_train_rmse", "mean_val_rmse", (F.col("mean_val_rmse") - F.col("mean_train_rmse")).alias("gap"),
        ((F.col("mean_val_rmse") - F.col("mean_train_rmse")) >= tolerance).alias("overfit"))


OVERFIT_CHECK_SQL = f"""
WITH g AS (SELECT row_number() OVER (ORDER BY date_block_num, shop_id, item_id) - 1 AS seq, units
           FROM ({_GRID_SQL})),
n AS (SELECT COUNT(*) AS n, COUNT(*) // 4 AS t FROM g),
f AS (SELECT i, n - (3 - i) * t AS s, t FROM n, range(3) r(i)),
m AS (SELECT f.i, f.s, f.t, AVG(g.units) AS mu FROM f, g WHERE g.seq < f.s GROUP BY 1, 2, 3),
e AS (SELECT m.i, sqrt(AVG((g.units - m.mu) ^ 2) FILTER (WHERE g.seq < m.s)) AS tr,
             sqrt(AVG((g.units - m.mu) ^ 2) FILTER (WHERE g.seq >= m.s AND g.seq < m.s + m.t)) AS va
      FROM m, g GROUP BY m.i)
SELECT AVG(tr) AS mean_train_rmse, AVG(va) AS mean_val_rmse, AVG(va) - AVG(tr) AS gap,
       AVG(va) - AVG(tr) >= 0.05 AS overfit FROM e
"""


def _test_rows(spark: SparkSession, root: str, block: int = LAST_FULL_BLOCK) -> DataFrame:
    f = feat.build_features(spark, root).where(F.col("date_block_num") == block)
    return f.withColumns({"prediction": F.col("rolling_mean_3_months"),
                          "residual": F.col("item_cnt_day") - F.col("rolling_mean_3_months")})


def error_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Mean signed error of the rolling-mean forecast on block 25, per shop and per brand."""
    rows = _test_rows(spark, root)
    both = rows.select(
        "residual",
        F.explode(F.array(F.struct(F.lit("shop").alias("t"), F.col("shop_id").alias("g")),
                          F.struct(F.lit("brand").alias("t"), F.col("brand_id").alias("g")))).alias("k"),
    ).where(F.col("k.g").isNotNull())
    r = F.col("residual")
    return both.groupBy(F.col("k.t").alias("group_type"), F.col("k.g").alias("group_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_residual"), F.sqrt(F.avg(r * r)).alias("rmse"))


def error_report(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count, mean quantity, mean residual and RMSE over all rows, per shop, per brand and per size of sale.

    ``scored`` is any table with shop_id, brand_id, item_cnt_day and prediction; rows
    without a quantity are left out. A positive residual means too low a forecast. Sizes are
    equal-width bins of the quantity, empty ones included.
    """
    actual = F.col("item_cnt_day")
    rows = scored.where(actual.isNotNull()).withColumn("residual", actual - F.col("prediction"))
    low, high = F.col("_min"), F.col("_max")
    same = low == high
    edges = rows.agg(F.min(actual).alias("_min"), F.max(actual).alias("_max")).select(
        F.when(same, low - 0.5).otherwise(low).alias("_lo"), F.when(same, F.lit(1.0)).otherwise(high - low).alias("_range"))
    size = F.least(F.floor((actual - F.col("_lo")) / (F.col("_range") / bins)), F.lit(bins - 1))
    views = {"all": F.lit(None), "shop": F.col("shop_id"), "brand": F.col("brand_id"), "actual": size}
    member = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), g.cast("long").alias("group_id"))
                                 for v, g in views.items()]))
    found = (rows.join(F.broadcast(edges), how="cross").select(actual, "residual", member.alias("m"))
             .where("m.view = 'all' or m.group_id is not null")
             .groupBy("m.view", "m.group_id").agg(
                 F.count(F.lit(1)).alias("n"), F.avg(actual).alias("mean_actual"), F.avg("residual").alias("mean_residual"),
                 F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse")))
    always = scored.sparkSession.createDataFrame(
        [("all", None), *(("actual", b) for b in range(bins))], "view string, group_id long")
    both = (found["view"] == always["view"]) & found["group_id"].eqNullSafe(always["group_id"])
    missing = always.join(found, both, "left_anti").withColumn("n", F.lit(0).cast("long"))
    return found.unionByName(missing, allowMissingColumns=True)


_TEST_ROWS_SQL = f"""SELECT *, rolling_mean_3_months AS prediction, item_cnt_day - rolling_mean_3_months AS residual
                     FROM ({feat.BUILD_FEATURES_SQL}) WHERE date_block_num = 25"""

ERROR_BY_GROUP_SQL = f"""
WITH t AS ({_TEST_ROWS_SQL}),
l AS (SELECT 'shop' AS group_type, shop_id AS group_id, residual FROM t
      UNION ALL SELECT 'brand', brand_id, residual FROM t WHERE brand_id IS NOT NULL)
SELECT group_type, group_id, COUNT(*) AS n, AVG(residual) AS mean_residual, sqrt(AVG(residual * residual)) AS rmse
FROM l GROUP BY 1, 2
"""

_PROFILE_VIEWS = [("residual", "residual", 30), ("by_predicted", "prediction", 10), ("by_actual", "item_cnt_day", 10)]


def residual_profile(spark: SparkSession, root: str) -> DataFrame:
    """Residual bins of the rolling-mean forecast on block 25."""
    return residual_bins(_test_rows(spark, root))


def residual_bins(scored: DataFrame) -> DataFrame:
    """Residual distribution, and residual mean and spread across bins of prediction and of actual.

    ``scored`` is any table with item_cnt_day and prediction; rows without a quantity are left out.
    """
    rows = scored.withColumn("residual", F.col("item_cnt_day") - F.col("prediction")).where("residual is not null")
    long = rows.select("residual", F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"), F.col(c).cast("double").alias("value"), F.lit(b).alias("bins"))
        for v, c, b in _PROFILE_VIEWS])).alias("v")).select("residual", "v.*")
    stats = long.groupBy("view", "bins").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    edges = stats.withColumns({
        "_same": F.col("_min") == F.col("_max"),
    }).withColumns({
        "_lo": F.when(F.col("_same"), F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi": F.when(F.col("_same"), F.col("_max") + 0.5).otherwise(F.col("_max")),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("bins"))
    binned = long.join(F.broadcast(edges.select("view", "_lo", "_w", "bins")), ["view", "bins"]).withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"), F.col("bins") - 1))
    counts = binned.groupBy("view", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"))
    grid = edges.select("view", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, ["view", "bin"], "left").select(
        "view", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean_residual",
        F.when(F.col("n") >= 2, F.col("std_residual")).alias("std_residual"),
    )


RESIDUAL_PROFILE_SQL = f"""
WITH t AS ({_TEST_ROWS_SQL}),
l AS (SELECT 'residual' AS view, residual AS value, residual, 30 AS bins FROM t WHERE residual IS NOT NULL
      UNION ALL SELECT 'by_predicted', prediction, residual, 10 FROM t WHERE residual IS NOT NULL
      UNION ALL SELECT 'by_actual', item_cnt_day, residual, 10 FROM t WHERE residual IS NOT NULL),
s AS (SELECT view, bins, CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
             CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
      FROM l GROUP BY 1, 2),
e AS (SELECT view, bins, lo, (hi - lo) / bins AS w FROM s),
c AS (SELECT l.view, LEAST(CAST(floor((value - lo) / w) AS INTEGER), e.bins - 1) AS bin, COUNT(*) AS n,
             AVG(residual) AS m, stddev_samp(residual) AS sd
      FROM l JOIN e USING (view) GROUP BY 1, 2),
g AS (SELECT view, lo, w, CAST(b AS INTEGER) AS bin FROM e, range(0, 30) r(b) WHERE b < e.bins)
SELECT g.view, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, COALESCE(c.n, 0) AS n,
       c.m AS mean_residual, CASE WHEN c.n >= 2 THEN c.sd END AS std_residual
FROM g LEFT JOIN c ON g.view = c.view AND g.bin = c.bin
"""


def split_latest(spark: SparkSession, root: str, with_validation: bool = True) -> DataFrame:
    """Latest block as test, optionally the one before as validation, the rest training."""
    blocks = agg.monthly_sales(read_sales(spark, root)).select("date_block_num", "rows")
    marked = splits.latest_split(blocks, with_validation)
    present = {r.split for r in marked.select("split").distinct().collect()}
    needed = {"train", "test"} | ({"validation"} if with_validation else set())
    if needed - present:
        raise ValueError(f"empty split(s): {sorted(needed - present)}")
    return marked.select("date_block_num", "split", "rows")


SPLIT_LATEST_SQL = """
WITH b AS (SELECT date_block_num, COUNT(*) AS rows FROM sales_daily GROUP BY 1),
m AS (SELECT MAX(date_block_num) AS m FROM b)
SELECT date_block_num, CASE WHEN date_block_num = m THEN 'test' WHEN date_block_num = m - 1 THEN 'validation'
                            ELSE 'train' END AS split, rows
FROM b, m
"""


def split_audit(spark: SparkSession, root: str, val_block: int = 24, test_block: int = 25) -> DataFrame:
    """Block range and row count of train, validation and test, with a leakage flag."""
    f = feat.build_features(spark, root)
    per = f.select("date_block_num", splits.split_by_period(val_block=val_block, test_block=test_block).alias("split")) \
        .where(F.col("split").isNotNull()) \
        .groupBy("split").agg(F.min("date_block_num").alias("min_block"), F.max("date_block_num").alias("max_block"),
                              F.count(F.lit(1)).alias("rows"))
    a, b = per.alias("a"), per.alias("b")
    # At most three rows per side: the pairwise overlap test is bounded by the split names.
    overlap = a.join(b, (F.col("a.split") < F.col("b.split")) & (F.col("a.min_block") <= F.col("b.max_block"))
                     & (F.col("b.min_block") <= F.col("a.max_block"))).agg((F.count(F.lit(1)) > 0).alias("overlap"))
    return per.crossJoin(overlap)


SPLIT_AUDIT_SQL = f"""
WITH f AS ({feat.BUILD_FEATURES_SQL}),
s AS (SELECT CASE WHEN date_block_num = 25 THEN 'test' WHEN date_block_num = 24 THEN 'validation'
                  WHEN date_block_num < 24 THEN 'train' END AS split, date_block_num FROM f),
p AS (SELECT split, MIN(date_block_num) AS min_block, MAX(date_block_num) AS max_block, COUNT(*) AS rows
      FROM s WHERE split IS NOT NULL GROUP BY 1),
o AS (SELECT COUNT(*) > 0 AS overlap FROM p a, p b WHERE a.split < b.split AND a.min_block <= b.max_block
      AND b.min_block <= a.max_block)
SELECT p.*, o.overlap FROM p, o
"""
