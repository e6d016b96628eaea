"""Monthly tables for demand forecasts: lost sales, features known in time, histories from all sources.

Run a job that writes its tables as::

    python -m tillcast.plans.demand features_known_in_time --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.ml.ranges import demand_ranges, with_usual_units
from tillcast.operators import demand
from tillcast.operators.drift import monthly_drift
from tillcast.operators.profile import CORRELATION_MEASURES as MEASURES
from tillcast.plans import evaluation
from tillcast.plans.evaluation import LAST_FULL_BLOCK
from tillcast.session import cut_lineage
from tillcast.sources.tables import read_requests, read_sales, read_stock
from tillcast.sources.workbooks import read_workbooks


def estimate_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units each shop and item missed while out of stock, and the demand behind its sales."""
    return demand.lost_sales(evaluation.shop_item_month_grid(spark, root))


ESTIMATE_LOST_SALES_SQL = f"""
WITH g AS ({evaluation.SHOP_ITEM_MONTH_GRID_SQL}),
d AS (SELECT shop_id, item_id, date_block_num, units,
             day(last_day(make_date(2018 + date_block_num // 12, date_block_num % 12 + 1, 1))) AS days,
             COALESCE(zero_stock_days, 0.0) AS z FROM g),
o AS (SELECT *, CASE WHEN z < 0 THEN 0.0 WHEN z > days THEN days ELSE z END AS out_days FROM d),
r AS (SELECT shop_id, item_id, SUM(units) AS sold, SUM(days - out_days) AS in_stock FROM o GROUP BY 1, 2),
p AS (SELECT shop_id, item_id, CASE WHEN in_stock = 0 THEN NULL WHEN sold < 0 THEN 0.0 ELSE sold / in_stock END
        AS daily_rate FROM r)
SELECT shop_id, item_id, date_block_num, units, out_days, daily_rate, out_days * daily_rate AS lost_units,
       units + out_days * daily_rate AS demand
FROM o JOIN p USING (shop_id, item_id)
"""


def features_known_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rows to train on and to score, whose lags use only lines that had landed when the month began."""
    return demand.features_in_time(read_sales(spark, root), read_requests(spark, root), LAST_FULL_BLOCK)


FEATURES_KNOWN_IN_TIME_SQL = f"""
WITH rows AS (
  SELECT shop_id, item_id, date_block_num, units FROM ({evaluation.SHOP_ITEM_MONTH_GRID_SQL}) g
  UNION ALL SELECT DISTINCT shop_id, item_id, 26, NULL FROM forecast_requests),
l AS (
  SELECT r.shop_id, r.item_id, r.date_block_num, s.item_cnt_day AS q, r.date_block_num - s.date_block_num AS age,
         COALESCE(s.loaded_at < make_date(2018 + r.date_block_num // 12, r.date_block_num % 12 + 1, 1), false) AS known
  FROM rows r JOIN sales_daily s ON s.shop_id = r.shop_id AND s.item_id = r.item_id
    AND s.date_block_num BETWEEN r.date_block_num - 3 AND r.date_block_num - 1),
f AS (
  SELECT shop_id, item_id, date_block_num, SUM(q) FILTER (known AND age = 1) AS lag_1,
         SUM(q) FILTER (known AND age = 2) AS lag_2, SUM(q) FILTER (known) AS known_3, SUM(q) FILTER (NOT known) AS late
  FROM l GROUP BY 1, 2, 3)
SELECT shop_id, item_id, date_block_num, units, COALESCE(lag_1, 0.0) AS lag_1, COALESCE(lag_2, 0.0) AS lag_2,
       COALESCE(known_3, 0.0) / 3 AS mean_3, COALESCE(late, 0.0) AS late_units
FROM rows LEFT JOIN f USING (shop_id, item_id, date_block_num)
"""


def merge_sales_sources(spark: SparkSession, root: str) -> DataFrame:
    """One monthly history of units and stock-out days from the daily tables and the shops' workbooks."""
    return demand.combined_history(read_sales(spark, root), read_stock(spark, root), read_workbooks(spark, root))


def monthly_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's sales measures depart from all months before, to catch bad loads and shifts."""
    return monthly_drift(read_sales(spark, root), MEASURES)


MONTHLY_DRIFT_REPORT_SQL = f"""
WITH v AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, date_block_num AS b, CAST({m} AS DOUBLE) AS x FROM sales_daily"
                               for m in MEASURES)}),
c AS (SELECT measure, b, x, COUNT(*) AS c FROM v GROUP BY ALL),
m AS (SELECT DISTINCT measure, b FROM v WHERE b > (SELECT MIN(b) FROM v)),
p AS (SELECT m.measure, m.b, c.x, SUM(CASE WHEN c.b = m.b THEN c ELSE 0 END) AS h,
             SUM(CASE WHEN c.b < m.b THEN c ELSE 0 END) AS e
      FROM m JOIN c ON c.measure = m.measure AND c.b <= m.b GROUP BY ALL),
t AS (SELECT measure, b, COALESCE(SUM(h) FILTER (x IS NOT NULL), 0) AS n, COALESCE(SUM(e) FILTER (x IS NOT NULL), 0) AS en,
             SUM(h) AS r, SUM(e) AS er FROM p GROUP BY 1, 2),
s AS (SELECT measure, b, SUM(h) OVER w AS h, SUM(e) OVER w AS e FROM p WHERE x IS NOT NULL
      WINDOW w AS (PARTITION BY measure, b ORDER BY x)),
g AS (SELECT s.measure, s.b, MAX(abs(s.h / t.n - s.e / t.en)) AS distance FROM s JOIN t USING (measure, b)
      WHERE t.n > 0 AND t.en > 0 GROUP BY 1, 2)
SELECT measure, b AS date_block_num, n, en AS earlier_n, 1 - n / r AS null_share, 1 - en / er AS earlier_null_share, distance
FROM t LEFT JOIN g USING (measure, b)
"""


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Low, middle and high monthly demand of every requested shop and item, and of the last full month as a check."""
    rows = cut_lineage(with_usual_units(features_known_in_time(spark, root)))
    parts = [demand_ranges(rows, block) for block in (LAST_FULL_BLOCK, LAST_FULL_BLOCK + 1)]
    return parts[0].unionByName(parts[1])


def run(spark: SparkSession, job: str, input_root: str, output_root: str) -> dict[str, int]:
    """Write the tables of a job; returns their row counts."""
    tables = {job: JOBS[job](spark, input_root)}
    if job == "merge_sales_sources":
        problems = read_workbooks(spark, input_root).where(F.col("problem").isNotNull())
        tables["unreadable_workbooks"] = problems.select("file_name", "problem")
    if job == "forecast_ranges":
        tables[job] = tables[job].where(F.col("date_block_num") > LAST_FULL_BLOCK).drop("units")
    counts = {}
    for name, table in tables.items():
        path = os.path.join(output_root, name)
        table.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts


JOBS = {f.__name__: f for f in (
    estimate_lost_sales, features_known_in_time, merge_sales_sources, monthly_drift_report, forecast_ranges)}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="write monthly demand tables")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    print(run(get_session("tillcast-demand"), args.job, args.input, args.output))


if __name__ == "__main__":
    main()
