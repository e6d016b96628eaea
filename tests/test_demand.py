"""Monthly demand tables: written outputs, forecast ranges, and small cases with known results."""

import os

import pandas as pd
import pytest

from tests.oracle import assert_same, duck_frame, spark_frame
from tillcast.operators.demand import features_in_time, lost_sales
from tillcast.operators.drift import monthly_drift
from tillcast.plans import demand, evaluation
from tillcast.sources.workbooks import read_workbooks

# The combined history over the input tables and books, the rows that read_workbooks returns.
COMBINED_SQL = r"""
WITH l AS (
  SELECT shop_id, item_id, date_block_num AS b, item_cnt_day AS q, 0 AS book FROM sales_daily
  UNION ALL SELECT shop_id, item_id, date_block_num, item_cnt_day, 1 FROM books WHERE file_name LIKE 'sales/%'),
z AS (
  SELECT store AS shop_id, itemid AS item_id, stock_month AS m, stock_year AS y, zero_balance_days AS d FROM stock_balance
  UNION ALL SELECT shop_id, item_id, month, year, zero_balance_days FROM books WHERE file_name LIKE 'stock/%'),
s AS (
  SELECT shop_id, item_id, (y - 2018) * 12 + m - 1 AS b,
    MAX(CASE WHEN regexp_full_match(trim(d, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(d, ' ') AS DOUBLE) END) AS zero_stock_days
  FROM z GROUP BY 1, 2, 3),
u AS (SELECT shop_id, item_id, b, COALESCE(SUM(q), 0.0) AS units, COUNT(*) FILTER (book = 0) AS table_rows,
             COUNT(*) FILTER (book = 1) AS workbook_rows
      FROM l WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2, 3)
SELECT shop_id, item_id, b AS date_block_num, units, table_rows, workbook_rows, zero_stock_days
FROM u LEFT JOIN s USING (shop_id, item_id, b)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sources_are_combined(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = [r.asDict() for r in read_workbooks(spark, root).collect()]
    books = pd.DataFrame(rows)[["file_name", "shop_id", "item_id", "date_block_num", "month", "year", "item_cnt_day",
                                "zero_balance_days"]]
    result = spark_frame(demand.merge_sales_sources(spark, root))
    assert result.workbook_rows.sum() > 0
    assert_same(result, duck_frame(COMBINED_SQL, root, books=books))


def test_unreadable_workbooks_are_reported(spark, sf_small, tmp_path):
    counts = demand.run(spark, "merge_sales_sources", sf_small, str(tmp_path))
    broken = read_workbooks(spark, sf_small).where("problem IS NOT NULL").count()
    assert counts["merge_sales_sources"] > 0 and counts["unreadable_workbooks"] == broken


def test_pair_never_in_stock_has_no_rate(spark):
    grid = spark.createDataFrame(
        [(1, 1, 0, 0.0, 40.0), (1, 2, 0, 21.0, 10.0), (1, 2, 1, 7.0, None), (1, 3, 0, -5.0, 1.0)],
        "shop_id long, item_id long, date_block_num int, units double, zero_stock_days double")
    rows = {(r.item_id, r.date_block_num): r for r in lost_sales(grid).collect()}
    assert rows[1, 0].out_days == 31 and rows[1, 0].daily_rate is None and rows[1, 0].demand is None
    assert rows[2, 0].daily_rate == pytest.approx(28 / 49) and rows[2, 1].demand == 7
    assert rows[3, 0].daily_rate == 0 and rows[3, 0].demand == -5


def test_late_lines_are_not_known(spark):
    sales = spark.sql("""SELECT * FROM VALUES
        (1L, 1L, 0, 5D, TIMESTAMP_NTZ'2018-01-31 23:59:59'), (1L, 1L, 0, 2D, TIMESTAMP_NTZ'2018-02-01 00:00:00'),
        (1L, 1L, 0, 1D, NULL) AS t(shop_id, item_id, date_block_num, item_cnt_day, loaded_at)""")
    asked = spark.createDataFrame([(1, 1), (1, 9), (1, 9)], "shop_id long, item_id long")
    rows = {(r.item_id, r.date_block_num): r for r in features_in_time(sales, asked, 2).collect()}
    assert len(rows) == 5
    assert (rows[1, 1].lag_1, rows[1, 1].late_units) == (5, 3)
    assert (rows[1, 2].lag_2, rows[1, 2].late_units) == (7, 1)
    assert rows[1, 3].units is None and 3 * rows[1, 3].mean_3 == pytest.approx(7)
    assert (rows[1, 3].lag_1, rows[9, 3].lag_1, rows[9, 3].units) == (0, 0, None)


def test_known_features_look_back_by_rows(spark):
    sales = spark.sql("""SELECT * FROM VALUES (1L, 1L, 0, 5D, TIMESTAMP_NTZ'2018-01-05 00:00:00'), (1L, 1L, 3, 2D, TIMESTAMP_NTZ'2018-04-05 00:00:00')
        AS t(shop_id, item_id, date_block_num, item_cnt_day, loaded_at)""")
    asked = spark.createDataFrame([(1, 1)], "shop_id long, item_id long")
    found = features_in_time(sales, asked, 3)
    assert "lag(_known_1" in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.lag_1, r.lag_2) for r in found.orderBy("date_block_num").collect()] == [(0, 0), (5, 0), (0, 5), (0, 0), (2, 0)]


def test_drift_of_equal_and_disjoint_months(spark):
    rows = [(0, 1.0), (0, 2.0), (1, 2.0), (1, 1.0), (2, 9.0), (2, None), (3, None)]
    table = spark.createDataFrame(rows, "date_block_num int, price double")
    for scaled in (table, table.selectExpr("date_block_num", "price * 3 AS price")):
        found = {r.date_block_num: r for r in monthly_drift(scaled, ["price"], partitions=3).collect()}
        assert sorted(found) == [1, 2, 3]
        assert [found[b].distance for b in (1, 2, 3)] == [0, 1, None]
        assert (found[2].null_share, found[3].earlier_null_share) == (0.5, pytest.approx(1 / 6))
    assert monthly_drift(table.where("date_block_num = 0"), ["price"]).count() == 0
    assert monthly_drift(table.where("false"), ["price"]).count() == 0


def _loss(units, forecast, q):
    gap = units - forecast
    return (q * gap.clip(lower=0) + (1 - q) * (-gap).clip(lower=0)).mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ranges_beat_constant_quantiles(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    found = spark_frame(demand.forecast_ranges(spark, root))
    assert not found.duplicated(["shop_id", "item_id", "date_block_num"]).any()
    assert ((0 <= found.low) & (found.low <= found.mid) & (found.mid <= found.high) & (found.high <= 20)).all()
    asked = spark.read.parquet(f"{root}/forecast_requests.parquet").select("shop_id", "item_id").distinct().count()
    assert (found.date_block_num == 26).sum() == asked
    check = found[found.date_block_num == 25]
    assert check.high.nunique() > 1
    earlier = duck_frame(f"SELECT units FROM ({evaluation.SHOP_ITEM_MONTH_GRID_SQL}) g WHERE date_block_num < 25", root).units
    for name, q in (("low", 0.1), ("mid", 0.5), ("high", 0.9)):
        assert _loss(check.units, check[name], q) <= 1.05 * _loss(check.units, earlier.quantile(q), q), name
