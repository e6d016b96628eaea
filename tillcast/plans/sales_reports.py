"""Sales reports: totals by day, brand, shop and month, lookups and trends.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same result in plain
SQL over tables named as the inputs; the test suite checks the jobs against
them with DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import aggregates as agg
from tillcast.operators.windows import period_lags
from tillcast.sources.tables import read_sales, read_stock


def sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day, net of returns, with the day's row count."""
    return agg.sales_by_date(read_sales(spark, root))


SALES_BY_DATE_SQL = """
SELECT date, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS rows
FROM sales_daily GROUP BY date
"""


def sales_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per brand over the whole history; rows without a brand are left out."""
    return agg.sales_by_brand(read_sales(spark, root))


SALES_BY_BRAND_SQL = """
SELECT brand_id, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS rows
FROM sales_daily WHERE brand_id IS NOT NULL GROUP BY brand_id
"""


def promo_sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day on promoted lines only."""
    return agg.promo_sales_by_date(read_sales(spark, root))


PROMO_SALES_BY_DATE_SQL = """
SELECT date, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS rows
FROM sales_daily WHERE promo = 1 GROUP BY date
"""


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and rows per month block."""
    return agg.monthly_sales(read_sales(spark, root))


MONTHLY_SALES_SQL = """
SELECT date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS rows
FROM sales_daily GROUP BY date_block_num
"""


def brand_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per brand and month block."""
    return agg.brand_monthly_sales(read_sales(spark, root))


BRAND_MONTHLY_SALES_SQL = """
SELECT brand_id, date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units
FROM sales_daily WHERE brand_id IS NOT NULL GROUP BY brand_id, date_block_num
"""


def shop_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per shop and month block."""
    return agg.shop_monthly_sales(read_sales(spark, root))


SHOP_MONTHLY_SALES_SQL = """
SELECT shop_id, date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units
FROM sales_daily GROUP BY shop_id, date_block_num
"""


def shop_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: distinct items and total units, the shop lookup of the models."""
    return agg.shop_stats(read_sales(spark, root))


SHOP_STATS_SQL = """
SELECT shop_id, COUNT(DISTINCT item_id) AS unique_items_per_shop,
       COALESCE(SUM(item_cnt_day), 0.0) AS total_sales_per_shop
FROM sales_daily GROUP BY shop_id
"""


def brand_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: distinct items, total units, row means of price and discount."""
    return agg.brand_stats(read_sales(spark, root))


BRAND_STATS_SQL = """
SELECT brand_id, COUNT(DISTINCT item_id) AS unique_items_per_brand,
       COALESCE(SUM(item_cnt_day), 0.0) AS total_sales_per_brand,
       AVG(item_price) AS avg_price_per_brand, AVG(discamount) AS avg_discount_per_brand
FROM sales_daily WHERE brand_id IS NOT NULL GROUP BY brand_id
"""


def returns_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: returned units against sold units."""
    return agg.returns_summary(read_sales(spark, root))


RETURNS_SUMMARY_SQL = """
SELECT shop_id,
       COUNT(*) FILTER (WHERE item_cnt_day < 0) AS return_rows,
       COALESCE(SUM(-item_cnt_day) FILTER (WHERE item_cnt_day < 0), 0.0) AS returned_units,
       COALESCE(SUM(item_cnt_day) FILTER (WHERE item_cnt_day > 0), 0.0) AS sold_units,
       COALESCE(SUM(-item_cnt_day) FILTER (WHERE item_cnt_day < 0), 0.0)
         / NULLIF(COALESCE(SUM(item_cnt_day) FILTER (WHERE item_cnt_day > 0), 0.0), 0.0) AS return_share
FROM sales_daily GROUP BY shop_id
"""


def promo_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: mean units per line on and off promotion, and their ratio."""
    return agg.promo_uplift(read_sales(spark, root))


PROMO_UPLIFT_SQL = """
SELECT brand_id,
       COUNT(*) FILTER (WHERE promo = 1) AS promo_rows,
       COUNT(*) FILTER (WHERE promo = 0) AS plain_rows,
       AVG(item_cnt_day) FILTER (WHERE promo = 1) AS promo_mean,
       AVG(item_cnt_day) FILTER (WHERE promo = 0) AS plain_mean,
       AVG(item_cnt_day) FILTER (WHERE promo = 1)
         / NULLIF(AVG(item_cnt_day) FILTER (WHERE promo = 0), 0.0) AS uplift
FROM sales_daily WHERE brand_id IS NOT NULL AND item_cnt_day IS NOT NULL
GROUP BY brand_id
"""


def brand_month_trend(spark: SparkSession, root: str) -> DataFrame:
    """What each brand sold each month, against the month before and its trailing 3-month mean."""
    monthly = agg.brand_monthly_sales(read_sales(spark, root))
    out = period_lags(monthly, ["brand_id"], lags=(1,), lag_names={1: "prev_units"},
                      mean_window=3, mean_name="trailing_mean_3")
    return out.select(
        "brand_id", "date_block_num", "units", "prev_units", "trailing_mean_3",
        (F.col("units") - F.col("prev_units")).alias("change"),
    )


BRAND_MONTH_TREND_SQL = """
WITH m AS (
  SELECT brand_id, date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units
  FROM sales_daily WHERE brand_id IS NOT NULL GROUP BY brand_id, date_block_num
)
SELECT a.brand_id, a.date_block_num, a.units,
       COALESCE((SELECT SUM(b.units) FROM m b WHERE b.brand_id = a.brand_id
                 AND b.date_block_num = a.date_block_num - 1), 0.0) AS prev_units,
       COALESCE((SELECT SUM(b.units) FROM m b WHERE b.brand_id = a.brand_id
                 AND b.date_block_num BETWEEN a.date_block_num - 3 AND a.date_block_num - 1), 0.0) / 3.0
         AS trailing_mean_3,
       a.units - COALESCE((SELECT SUM(b.units) FROM m b WHERE b.brand_id = a.brand_id
                 AND b.date_block_num = a.date_block_num - 1), 0.0) AS change
FROM m a
"""


def stockout_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly units per shop and item, grouped by that month's stock-out days."""
    return agg.stockout_impact(read_sales(spark, root), read_stock(spark, root))


STOCKOUT_IMPACT_SQL = """
WITH monthly AS (
  SELECT shop_id, item_id, Year, Month, COALESCE(SUM(item_cnt_day), 0.0) AS units
  FROM sales_daily GROUP BY shop_id, item_id, Year, Month
), days AS (
  SELECT store, itemid, stock_year, stock_month,
         MAX(CASE WHEN regexp_full_match(trim(zero_balance_days, ' '),
                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(zero_balance_days, ' ') AS DOUBLE) END) AS d
  FROM stock_balance GROUP BY ALL
), j AS (
  SELECT m.units, d.d FROM monthly m LEFT JOIN days d
    ON m.shop_id = d.store AND m.item_id = d.itemid AND m.Year = d.stock_year AND m.Month = d.stock_month
)
SELECT CASE WHEN d IS NULL THEN 'unknown' WHEN ceil(d) <= 0 THEN 'none'
            WHEN ceil(d) <= 7 THEN '1-7' WHEN ceil(d) <= 14 THEN '8-14' ELSE '15+' END AS band,
       COUNT(*) AS months, AVG(units) AS mean_units, SUM(units) AS total_units
FROM j GROUP BY 1
"""


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per month block: how many lines arrived late and how late."""
    return agg.late_row_audit(read_sales(spark, root))


LATE_ROW_AUDIT_SQL = """
WITH d AS (
  SELECT date_block_num,
         CAST(datediff('day', date, CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days,
         CAST(loaded_at AS DATE) >= make_date(
             CAST(2018 + floor((date_block_num + 2) / 12) AS INTEGER),
             CAST((date_block_num + 2) % 12 + 1 AS INTEGER), 1) AS after_close
  FROM sales_daily
)
SELECT date_block_num, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE delay_days >= 8) AS late_rows,
       COUNT(*) FILTER (WHERE after_close) AS after_close_rows,
       MAX(delay_days) AS max_delay_days,
       quantile_cont(delay_days, 0.99) AS p99_delay_days
FROM d GROUP BY date_block_num
"""
