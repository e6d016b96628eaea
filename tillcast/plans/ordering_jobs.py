"""Jobs on the explicit row order of the sales table: positions, splits, folds, rolling means.

The sales table has no natural order, so these jobs state one: date,
loaded_at, shop_id, item_id, then the remaining columns, ascending with nulls
first. Rows equal in every column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import splits
from tillcast.operators.ordering import dense_index, forward_fill, row_lags, trailing_mean
from tillcast.sources.schemas import SALES_DAILY
from tillcast.sources.tables import read_sales

LEAD_ORDER = ["date", "loaded_at", "shop_id", "item_id"]
SALES_ORDER = LEAD_ORDER + [f.name for f in SALES_DAILY.fields if f.name not in LEAD_ORDER]

_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SALES_ORDER)


def sequenced_sales(spark: SparkSession, root: str) -> DataFrame:
    return dense_index(read_sales(spark, root), SALES_ORDER)


def row_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with its dense 0-based position in the stated total order."""
    df = sequenced_sales(spark, root)
    return df.select("seq", *[f.name for f in SALES_DAILY.fields])


ROW_SEQUENCE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) - 1 AS seq, *
FROM sales_daily
"""


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` sales rows in the stated order (a top-k, not a full sort)."""
    df = read_sales(spark, root)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in SALES_ORDER]).limit(n)


PREVIEW_SQL = f"SELECT * FROM sales_daily ORDER BY {_ORDER_SQL} LIMIT 5"


def split_ordered(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """Hold out the last ceil(fraction * n) rows in time order; rows and bounds per split."""
    df = sequenced_sales(spark, root).select("seq")
    n = df.count()
    cut = splits.ordered_cut(n, fraction)
    return (
        df.withColumn("split", F.when(F.col("seq") >= cut, "test").otherwise("train"))
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"),
             F.max("seq").alias("last_seq"))
    )


SPLIT_ORDERED_SQL = """
WITH s AS (SELECT row_number() OVER () - 1 AS seq FROM sales_daily),
n AS (SELECT COUNT(*) AS n FROM sales_daily)
SELECT CASE WHEN seq >= n - CAST(ceil(0.2 * n) AS BIGINT) THEN 'test' ELSE 'train' END AS split,
       COUNT(*) AS rows, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM s, n GROUP BY 1
"""


def split_random(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split; exactly ceil(fraction * n) test rows, members fixed by seed and position."""
    df = sequenced_sales(spark, root).select("seq")
    n = df.count()
    return (
        splits.random_split(df, n, fraction, seed)
        .groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    )


SPLIT_RANDOM_SQL = """
WITH n AS (SELECT COUNT(*) AS n FROM sales_daily)
SELECT 'test' AS split, CAST(ceil(0.2 * n) AS BIGINT) AS rows FROM n
UNION ALL
SELECT 'train', n - CAST(ceil(0.2 * n) AS BIGINT) FROM n
"""


def expanding_folds(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Expanding time folds over the ordered rows: training and validation sizes and bounds."""
    df = sequenced_sales(spark, root).select("seq")
    n = df.count()
    bounds = splits.fold_bounds(n, k)
    aggs = []
    for i, start, t in bounds:
        val = (F.col("seq") >= start) & (F.col("seq") < start + t)
        aggs += [
            F.count_if(F.col("seq") < start).alias(f"train_{i}"),
            F.count_if(val).alias(f"val_{i}"),
            F.min(F.when(val, F.col("seq"))).alias(f"first_{i}"),
            F.max(F.when(val, F.col("seq"))).alias(f"last_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("fold"),
            F.col(f"train_{i}").alias("train_rows"),
            F.col(f"val_{i}").alias("val_rows"),
            F.col(f"first_{i}").cast("long").alias("val_first_seq"),
            F.col(f"last_{i}").cast("long").alias("val_last_seq"),
        )
        for i, _, _ in bounds
    ]
    return wide.select(F.explode(F.array(*rows)).alias("f")).select("f.*")


EXPANDING_FOLDS_SQL = """
WITH n AS (SELECT COUNT(*) AS n, COUNT(*) // 4 AS t FROM sales_daily),
f AS (SELECT CAST(i AS INTEGER) AS fold FROM range(3) r(i))
SELECT fold, n - (3 - fold) * t AS train_rows, t AS val_rows,
       n - (3 - fold) * t AS val_first_seq, n - (3 - fold) * t + t - 1 AS val_last_seq
FROM f, n
"""


def rolling_mean_table(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean as coded in the original analysis: per-item previous quantity,
    averaged over the last three rows of the whole table, then carried forward."""
    df = sequenced_sales(spark, root).select("seq", "item_id", "item_cnt_day")
    # Item-contiguous positions for the per-item lag, in the same table order.
    by_item = dense_index(df, ["item_id", "seq"], name="iseq")
    with_lag = row_lags(by_item, "item_cnt_day", [1], seq="iseq", key="item_id",
                        names={1: "lag_1"}).drop("iseq")
    table_lags = row_lags(with_lag, "lag_1", [1, 2], seq="seq", names={1: "_p1", 2: "_p2"})
    rolled = table_lags.withColumn("rolling_mean_3", trailing_mean(["lag_1", "_p1", "_p2"]))
    filled = forward_fill(rolled, {"rolling_mean_3": "rolling_mean_3_filled"})
    return filled.select(
        "seq", "item_id", "item_cnt_day", "lag_1", "rolling_mean_3",
        F.coalesce("rolling_mean_3_filled", F.lit(0.0)).alias("rolling_mean_3_filled"),
    )


ROLLING_MEAN_TABLE_SQL = f"""
WITH s AS (SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) - 1 AS seq, item_id, item_cnt_day
           FROM sales_daily),
l AS (SELECT *, lag(item_cnt_day) OVER (PARTITION BY item_id ORDER BY seq) AS lag_1 FROM s),
r AS (SELECT *, CASE WHEN COUNT(lag_1) OVER w = 3 THEN AVG(lag_1) OVER w END AS rolling_mean_3
      FROM l WINDOW w AS (ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT seq, item_id, item_cnt_day, lag_1, rolling_mean_3,
       COALESCE(last_value(rolling_mean_3 IGNORE NULLS) OVER (ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS rolling_mean_3_filled
FROM r
"""
