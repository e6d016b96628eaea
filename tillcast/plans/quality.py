"""Data-quality and coverage jobs: rule violations, repeats, key overlap, parsing, coverage.

They run before cleaning, on the tables as delivered, to size the problems
the cleaning steps and joins have to absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import block_of, block_month, block_year, coerce_numeric, delay_days, epoch_nanos
from tillcast.operators.encode import dictionary_from_values
from tillcast.operators.profile import null_profile as null_shares
from tillcast.plans import prepare as prep
from tillcast.sources.schemas import SALES_DAILY
from tillcast.sources.tables import (
    conform_stock, read_catalog, read_requests, read_sales, read_stock,
)

_NUM = prep.numeric_text_sql


def sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each data-quality rule, all eight rules always reported."""
    s = read_sales(spark, root)
    q, price = F.col("item_cnt_day"), F.col("item_price")
    rules = {
        "null_label": q.isNull(),
        "return": q < 0,
        "fractional_quantity": q != F.floor(q),
        "calendar_mismatch": _any_mismatch(),
        "promo_time_without_promo": (F.col("promo") == 0) & (F.col("promo_time") > 0),
        "null_price": price.isNull(),
        "non_positive_price": price <= 0,
        "late_arrival": delay_days("date", "loaded_at") >= 8,
    }
    wide = s.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_r{i}") for i, c in enumerate(rules.values())])
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("failing_rows"))
            for i, name in enumerate(rules)]
    return wide.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        "r.*", F.col("_rows").alias("total_rows"))


def _any_mismatch():
    """Each calendar comparison on its own, so a null in one column does not hide another."""
    checks = [
        F.col("Month") != F.month("date"),
        F.col("Year") != F.year("date"),
        F.col("date_block_num") != block_of(F.year("date"), F.month("date")),
        F.col("week") != F.weekofyear("date"),
    ]
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


SALES_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM sales_daily), n AS (SELECT COUNT(*) AS n FROM s)
SELECT 'null_label' AS rule, (SELECT COUNT(*) FROM s WHERE item_cnt_day IS NULL) AS failing_rows, n AS total_rows FROM n
UNION ALL SELECT 'return', (SELECT COUNT(*) FROM s WHERE item_cnt_day < 0), n FROM n
UNION ALL SELECT 'fractional_quantity', (SELECT COUNT(*) FROM s WHERE item_cnt_day <> floor(item_cnt_day)), n FROM n
UNION ALL SELECT 'calendar_mismatch', (SELECT COUNT(*) FROM s WHERE
    COALESCE(Month <> month(date), false) OR COALESCE(Year <> year(date), false)
    OR COALESCE(date_block_num <> (year(date) - 2018) * 12 + month(date) - 1, false)
    OR COALESCE(week <> weekofyear(date), false)), n FROM n
UNION ALL SELECT 'promo_time_without_promo', (SELECT COUNT(*) FROM s WHERE promo = 0 AND promo_time > 0), n FROM n
UNION ALL SELECT 'null_price', (SELECT COUNT(*) FROM s WHERE item_price IS NULL), n FROM n
UNION ALL SELECT 'non_positive_price', (SELECT COUNT(*) FROM s WHERE item_price <= 0), n FROM n
UNION ALL SELECT 'late_arrival', (SELECT COUNT(*) FROM s WHERE loaded_at >= date + INTERVAL 8 DAY), n FROM n
"""

_SALES_BUT_LOADED = [f.name for f in SALES_DAILY.fields if f.name != "loaded_at"]


def dedupe_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per repeatedly delivered sales line, with its delivery count and first/last arrival.

    Grouping treats nulls as equal. Most lines arrive once, so lines are dealt out before
    they are grouped: combining them in the tasks that read the table would hold almost
    every line of a file in memory and make the shuffle no smaller.
    """
    s = read_sales(spark, root)
    out = s.repartition(*_SALES_BUT_LOADED).groupBy(*_SALES_BUT_LOADED).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return out.withColumnsRenamed({"Month": "month", "Year": "year"})


DEDUPE_SALES_SQL = f"""
SELECT {', '.join(c if c not in ('Month', 'Year') else f'{c} AS {c.lower()}' for c in _SALES_BUT_LOADED)},
       COUNT(*) AS copies, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM sales_daily GROUP BY ALL
"""


def stock_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Stock keys present more than once, with how their stock-out values conflict."""
    st = read_stock(spark, root)
    parsed = coerce_numeric("zero_balance_days")
    out = st.groupBy("store", "itemid", "stock_month", "stock_year").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("zero_balance_days")
         + F.max(F.col("zero_balance_days").isNull().cast("int"))).cast("long").alias("distinct_texts"),
        F.min(parsed).alias("min_days"),
        F.max(parsed).alias("max_days"),
        F.count(parsed).alias("_parsed"),
    ).where(F.col("copies") >= 2)
    conflicting = (F.col("min_days") != F.col("max_days")) | (
        (F.col("_parsed") > 0) & (F.col("_parsed") < F.col("copies")))
    return out.withColumn("conflicting", F.coalesce(conflicting, F.lit(False))).drop("_parsed")


STOCK_KEY_DUPLICATES_SQL = f"""
SELECT store, itemid, stock_month, stock_year, COUNT(*) AS copies,
       COUNT(DISTINCT zero_balance_days) + MAX(CASE WHEN zero_balance_days IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
       MIN({_NUM('zero_balance_days')}) AS min_days, MAX({_NUM('zero_balance_days')}) AS max_days,
       COALESCE(MIN({_NUM('zero_balance_days')}) <> MAX({_NUM('zero_balance_days')})
         OR (COUNT({_NUM('zero_balance_days')}) > 0 AND COUNT({_NUM('zero_balance_days')}) < COUNT(*)), false)
         AS conflicting
FROM stock_balance GROUP BY ALL HAVING COUNT(*) >= 2
"""


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Item ids present both in stock balances and in sales."""
    sales_items = read_sales(spark, root).select("item_id")
    stock_items = read_stock(spark, root).select(F.col("itemid").alias("item_id"))
    # Repeats go before the shuffle, or a popular item's sales would all meet in one task.
    return sales_items.distinct().intersect(stock_items.distinct())


KEY_OVERLAP_SQL = """
SELECT item_id FROM sales_daily INTERSECT SELECT itemid FROM stock_balance
"""


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many sales lines find stock and item data, and how many lookup keys repeat."""
    return prep.coverage_counts(read_sales(spark, root), read_stock(spark, root), read_catalog(spark, root))


JOIN_COVERAGE_SQL = f"""
SELECT (SELECT COUNT(*) FROM sales_daily) AS sales_rows,
       (SELECT COUNT(*) FROM ({prep.CLEARED_BEFORE_FILLS_SQL}) j) AS joined_rows,
       (SELECT COUNT(*) FROM sales_daily s WHERE NOT EXISTS (SELECT 1 FROM stock_balance st
          WHERE s.shop_id = st.store AND s.item_id = st.itemid AND s.Month = st.stock_month
            AND s.Year = st.stock_year)) AS rows_without_stock,
       (SELECT COUNT(*) FROM sales_daily s WHERE NOT EXISTS (SELECT 1 FROM item_catalog c
          WHERE CAST(s.item_id AS VARCHAR) = c.item_id)) AS rows_without_item,
       (SELECT COUNT(*) FROM (SELECT 1 FROM stock_balance GROUP BY store, itemid, stock_month, stock_year
          HAVING COUNT(*) > 1)) AS repeated_stock_keys,
       (SELECT COUNT(*) FROM (SELECT 1 FROM item_catalog GROUP BY item_id HAVING COUNT(*) > 1))
          AS repeated_item_ids
"""


def coerce_numeric_days(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out day counts parsed from text; text that is not a number becomes null."""
    st = conform_stock(read_stock(spark, root))
    return st.select(
        "shop_id", "item_id", "month", "year",
        F.col("zero_balance_days").alias("zero_stock_text"),
        coerce_numeric("zero_balance_days").alias("zero_stock_days"),
    )


COERCE_NUMERIC_DAYS_SQL = f"""
SELECT store AS shop_id, itemid AS item_id, stock_month AS month, stock_year AS year,
       zero_balance_days AS zero_stock_text, {_NUM('zero_balance_days')} AS zero_stock_days
FROM stock_balance
"""


def epoch_feature(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale date as integer nanoseconds since 1970-01-01, independent of time zone."""
    return read_sales(spark, root).select("date").distinct().select("date", epoch_nanos("date").alias("epoch_ns"))


EPOCH_FEATURE_SQL = """
SELECT DISTINCT date, CAST(epoch(date) AS BIGINT) * 1000000000 AS epoch_ns FROM sales_daily
"""


def period_calendar(spark: SparkSession, root: str, base_year: int = 2018) -> DataFrame:
    """Calendar month and year of each forecast request from its month block."""
    r = read_requests(spark, root)
    return r.select("ID", "date_block_num", block_month("date_block_num").alias("month"),
                    block_year("date_block_num", base_year).alias("year"))


PERIOD_CALENDAR_SQL = """
SELECT ID, date_block_num, CAST(date_block_num % 12 + 1 AS INTEGER) AS month,
       CAST(floor(date_block_num / 12) + 2018 AS INTEGER) AS year
FROM forecast_requests
"""


def forecast_request_coverage(spark: SparkSession, root: str, active_from: int = 23) -> DataFrame:
    """Classify each forecast request by its sales history: active, dormant, item elsewhere or new."""
    req = read_requests(spark, root)
    sales = read_sales(spark, root)
    pair_last = sales.groupBy("shop_id", "item_id").agg(F.max("date_block_num").alias("last_block"))
    item_shops = sales.groupBy("item_id").agg(F.count_distinct("shop_id").alias("item_sales_shops"))
    catalog_ids = read_catalog(spark, root).select(F.col("item_id").alias("_cat")).distinct()
    repeats = req.groupBy("shop_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    out = (
        req.join(pair_last, ["shop_id", "item_id"], "left")
        .join(item_shops, "item_id", "left")
        .join(catalog_ids, F.col("item_id").cast("string") == F.col("_cat"), "left")
        .join(repeats, ["shop_id", "item_id"], "left")
    )
    status = (
        F.when(F.col("last_block") >= active_from, "active")
        .when(F.col("last_block").isNotNull(), "dormant")
        .when(F.coalesce("item_sales_shops", F.lit(0)) > 0, "item_elsewhere")
        .otherwise("new")
    )
    return out.select(
        "ID", "shop_id", "item_id", "last_block",
        F.coalesce("item_sales_shops", F.lit(0)).cast("long").alias("item_sales_shops"),
        F.col("_cat").isNotNull().alias("in_catalog"),
        status.alias("status"),
        (F.col("_n") > 1).alias("repeated"),
    )


FORECAST_REQUEST_COVERAGE_SQL = """
WITH p AS (SELECT shop_id, item_id, MAX(date_block_num) AS last_block FROM sales_daily GROUP BY 1, 2),
i AS (SELECT item_id, COUNT(DISTINCT shop_id) AS n FROM sales_daily GROUP BY 1),
c AS (SELECT DISTINCT item_id FROM item_catalog),
r AS (SELECT shop_id, item_id, COUNT(*) AS n FROM forecast_requests GROUP BY 1, 2)
SELECT q.ID, q.shop_id, q.item_id, p.last_block, COALESCE(i.n, 0) AS item_sales_shops,
       c.item_id IS NOT NULL AS in_catalog,
       CASE WHEN p.last_block >= 23 THEN 'active' WHEN p.last_block IS NOT NULL THEN 'dormant'
            WHEN COALESCE(i.n, 0) > 0 THEN 'item_elsewhere' ELSE 'new' END AS status,
       r.n > 1 AS repeated
FROM forecast_requests q
LEFT JOIN p ON q.shop_id = p.shop_id AND q.item_id = p.item_id
LEFT JOIN i ON q.item_id = i.item_id
LEFT JOIN c ON CAST(q.item_id AS VARCHAR) = c.item_id
LEFT JOIN r ON q.shop_id = r.shop_id AND q.item_id = r.item_id
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values per column of the raw sales and of the joined sales before fills."""
    sales, stock, catalog = read_sales(spark, root), read_stock(spark, root), read_catalog(spark, root)
    return null_shares(sales, "sales_daily").unionByName(
        null_shares(prep.joined_sales(sales, stock, catalog), "cleared"))


def _null_sql(table_sql: str, name: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
        f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL OR isnan(TRY_CAST({c} AS DOUBLE))) / COUNT(*) AS null_pct "
        f"FROM ({table_sql}) t"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = (
    _null_sql("SELECT * FROM sales_daily", "sales_daily", [f.name for f in SALES_DAILY.fields])
    + "\nUNION ALL\n"
    + _null_sql(prep.CLEARED_BEFORE_FILLS_SQL, "cleared", prep.CLEARED_COLUMNS)
)

_ENCODED = ["shop_id", "item_id", "brand_id", "item_category_id", "item_category"]


def label_encode_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Codes 0..k-1 in text order for the id and category columns of the cleared rows."""
    sales, catalog = read_sales(spark, root), read_catalog(spark, root)
    return dictionary_from_values(prep.cleared_values(sales, catalog, _ENCODED))


LABEL_ENCODE_DICTIONARY_SQL = f"""
WITH f AS (SELECT * REPLACE (COALESCE(item_category_id, -1) AS item_category_id,
                             COALESCE(item_category, 'unknown') AS item_category)
           FROM ({prep.CLEARED_BEFORE_FILLS_SQL}) j),
v AS ({' UNION '.join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM f WHERE {c} IS NOT NULL" for c in _ENCODED)})
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""
