"""Forecast requests completed with the history, price, brand and category of their shop and item.

Run as a job, which writes the table ``completed_requests``::

    python -m tillcast.plans.requests --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.requests import completed
from tillcast.plans.catalog_jobs import upsert_item_catalog
from tillcast.sources.tables import read_requests, read_sales, read_stock


def complete_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast request with what is known of its shop and item before the month asked for."""
    return completed(read_requests(spark, root), read_sales(spark, root), read_stock(spark, root),
                     upsert_item_catalog(spark, root))


# The same over the input tables and current_items, the table that upsert_item_catalog returns.
REQUEST_FACTS_SQL = r"""
WITH f AS (
  SELECT r.ID, r.date_block_num, r.shop_id, r.item_id, r.date_block_num % 12 + 1 AS month,
    (SELECT s.brand_id FROM sales_daily s WHERE s.item_id = r.item_id AND s.date_block_num < r.date_block_num
       AND s.brand_id IS NOT NULL ORDER BY s.date DESC, s.loaded_at DESC, s.brand_id DESC LIMIT 1) AS sold_brand,
    (SELECT s.item_price FROM sales_daily s WHERE s.item_id = r.item_id AND s.shop_id = r.shop_id
       AND s.date_block_num < r.date_block_num AND s.item_price IS NOT NULL
       ORDER BY s.date DESC, s.loaded_at DESC, s.item_price DESC LIMIT 1) AS shop_price,
    (SELECT s.item_price FROM sales_daily s WHERE s.item_id = r.item_id
       AND s.date_block_num < r.date_block_num AND s.item_price IS NOT NULL
       ORDER BY s.date DESC, s.loaded_at DESC, s.item_price DESC LIMIT 1) AS any_price,
    (SELECT MAX(CASE WHEN regexp_full_match(trim(b.zero_balance_days, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(b.zero_balance_days, ' ') AS DOUBLE) END)
       FROM stock_balance b WHERE b.store = r.shop_id AND b.itemid = r.item_id
       AND b.stock_month = (r.date_block_num - 1) % 12 + 1
       AND b.stock_year = 2018 + (r.date_block_num - 1) // 12) AS zero_stock_days,
    (SELECT SUM(s.item_cnt_day) FROM sales_daily s WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id
       AND s.date_block_num = r.date_block_num - 1) AS u1,
    (SELECT SUM(s.item_cnt_day) FROM sales_daily s WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id
       AND s.date_block_num = r.date_block_num - 2) AS u2,
    (SELECT SUM(s.item_cnt_day) FROM sales_daily s WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id
       AND s.date_block_num BETWEEN r.date_block_num - 3 AND r.date_block_num - 1) AS u3
  FROM forecast_requests r
)
SELECT f.ID, f.date_block_num, f.shop_id, f.item_id, f.month, COALESCE(f.sold_brand, c.brand_id) AS brand_id,
       COALESCE(c.item_category_id, -1) AS item_category_id, COALESCE(f.shop_price, f.any_price) AS item_price,
       CASE WHEN f.shop_price IS NOT NULL THEN 'shop' WHEN f.any_price IS NOT NULL THEN 'item' ELSE 'none' END
         AS price_source,
       f.zero_stock_days, COALESCE(f.u1, 0.0) AS lag_1, COALESCE(f.u2, 0.0) AS lag_2, COALESCE(f.u3, 0.0) / 3 AS mean_3
FROM f LEFT JOIN current_items c ON c.item_id = f.item_id
"""


def run(spark: SparkSession, input_root: str, output_root: str) -> int:
    """Write the completed requests; returns their number."""
    path = os.path.join(output_root, "completed_requests")
    complete_forecast_requests(spark, input_root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="complete forecast requests")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    print(run(get_session("tillcast-requests"), args.input, args.output))


if __name__ == "__main__":
    main()
