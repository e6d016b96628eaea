"""Jobs that correct delivered data: mistyped prices and item categories.

Run a job, which writes its table, as::

    python -m tillcast.plans.corrections repair_prices --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.corrections import repaired_prices, unified_categories
from tillcast.plans.catalog_jobs import upsert_item_catalog
from tillcast.sources.tables import conform_sales, read_sales


def repair_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with prices mistyped by a factor of 100 or 1000 set right, none of them dropped."""
    return repaired_prices(conform_sales(read_sales(spark, root)))


REPAIR_PRICES_SQL = """
WITH u AS (SELECT item_id, quantile_cont(item_price, 0.5) AS usual_price FROM sales_daily WHERE item_price > 0 GROUP BY 1),
f AS (SELECT * FROM (VALUES (1.0::DOUBLE, 0), (0.01, 1), (100.0, 1), (0.001, 2), (1000.0, 2)) v(factor, far)),
p AS (SELECT DISTINCT item_id, item_price, usual_price FROM sales_daily JOIN u USING (item_id) WHERE item_price > 0),
b AS (SELECT item_id, item_price, arg_min(factor, (round(abs(ln(item_price / factor / usual_price)), 11), far)) AS factor
      FROM p, f GROUP BY 1, 2)
SELECT s.*, u.usual_price, COALESCE(b.factor, 1.0) AS factor, s.item_price / COALESCE(b.factor, 1.0) AS repaired_price
FROM (SELECT date, Month AS month, Year AS year, week, date_block_num, shop_id, item_id, brand_id, item_cnt_day, item_price,
             discamount, promo, promo_time, size_disc, spec_promo, loaded_at FROM sales_daily) s
LEFT JOIN u ON u.item_id = s.item_id LEFT JOIN b ON b.item_id = s.item_id AND b.item_price = s.item_price
"""


def unify_item_categories(spark: SparkSession, root: str) -> DataFrame:
    """One clean category for every item of the merged catalog."""
    return unified_categories(upsert_item_catalog(spark, root))


JOBS = {f.__name__: f for f in (repair_prices, unify_item_categories)}


def run(spark: SparkSession, job: str, input_root: str, output_root: str) -> int:
    """Write the corrected table; returns its number of rows."""
    path = os.path.join(output_root, job)
    JOBS[job](spark, input_root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="write corrected tables")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    print(run(get_session("tillcast-corrections"), args.job, args.input, args.output))


if __name__ == "__main__":
    main()
