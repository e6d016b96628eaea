"""Small exact cases for the column functions and the operators built on them."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillcast.functions import columns as C
from tillcast.operators.encode import apply_dictionary, build_dictionaries
from tillcast.operators.profile import fence_filter, iqr_fences
from tillcast.operators.windows import month_grid, period_lags
from tillcast.plans.evaluation import monthly_grid


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2020, 3, 15),)], "d date")
    parts = C.calendar_parts("d")
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert (rows[0].day_of_week, rows[0].week_of_year, rows[0].year) == (0, 1, 2018)
    assert (rows[1].day_of_week, rows[1].week_of_year, rows[1].year) == (6, 11, 2020)


def test_block_calendar(spark):
    df = spark.createDataFrame([(0,), (25,), (26,), (-1,)], "b int")
    rows = df.select(C.block_month("b").alias("m"), C.block_year("b").alias("y")).collect()
    assert [(r.m, r.y) for r in rows] == [(1, 2018), (2, 2020), (3, 2020), (12, 2017)]


def test_log_price_and_clip(spark):
    df = spark.createDataFrame([(-5.0,), (99.0,), (None,)], "p double")
    out = [r[0] for r in df.select(C.log_price("p")).collect()]
    assert math.isclose(out[0], 9.999995e-7, rel_tol=1e-6) and math.isclose(out[1], 4.605170, rel_tol=1e-6)
    assert out[2] is None
    df2 = spark.createDataFrame([(-1.0,), (7.0,), (25.0,), (None,)], "v double")
    assert [r[0] for r in df2.select(C.clip("v", 0, 20)).collect()] == [0.0, 7.0, 20.0, None]


def test_coerce_numeric(spark):
    # Made-up stock-out texts covering the spellings the export produces.
    texts = ["3", " 4 ", "3.0", "3,0", "", "-", "n/a", "нет данных", None, "1e1", "45"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(C.coerce_numeric("t")).collect()]
    assert out == [3.0, 4.0, 3.0, None, None, None, None, None, None, 10.0, 45.0]


def test_coerce_date(spark):
    texts = ["2019-02-28", "28.02.2019", "31.02.2019", "2019-2-28", "", None, "2019-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(C.coerce_date("t")).collect()]
    assert out == [dt.date(2019, 2, 28), dt.date(2019, 2, 28), None, None, None, None, None]


def test_epoch_nanos_ignores_time_zone(spark):
    df = spark.createDataFrame([(dt.date(1970, 1, 2),)], "d date")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(C.epoch_nanos("d")).first()[0] == 86_400_000_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fences_with_outlier_and_null(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]] + [(None,)], "x double")
    f = iqr_fences(df, ["x"]).first()
    assert (f.q1, f.q3, f.lower, f.upper) == (2.75, 6.25, -2.5, 11.5)
    assert (f.kept, f.dropped) == (7, 2)
    kept = sorted(r.x for r in fence_filter(df, "x").collect())
    assert kept == [1, 2, 3, 4, 5, 6, 7]


def test_fence_with_zero_iqr(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (9.0,)], "x double")
    assert [r.x for r in fence_filter(df, "x").collect()] == [0.0] * 4


def test_label_codes_sort_as_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("unknown",), (None,)], "v string")
    d = build_dictionaries(df, ["v"])
    codes = {r.value: r.code for r in d.collect()}
    assert codes == {"10": 0, "2": 1, "unknown": 2}
    new = spark.createDataFrame([("2",), ("7",), (None,)], "v string")
    assert [r.v for r in apply_dictionary(new, "v", d).collect()] == [1, -1, None]


def test_period_lags_absent_month_counts_zero(spark):
    df = spark.createDataFrame([("k", 0, 3.0), ("k", 1, 6.0), ("k", 3, 9.0)], "key string, date_block_num int, units double")
    row = period_lags(df, ["key"]).where("date_block_num = 3").first()
    assert (row.lag_1, row.lag_2, row.mean_3) == (0.0, 6.0, 3.0)


def test_month_grid_moves_only_the_totals(spark):
    df = spark.createDataFrame(
        [(1, 0, 3.0, "a"), (1, 3, None, "b"), (2, 2, 5.0, "c"), (2, 9, 1.0, "d"), (3, 8, 1.0, "e")],
        "key int, date_block_num int, units double, note string")
    grid = month_grid(df, ["key"], 4)
    assert sorted(map(tuple, grid.collect()), key=lambda r: r[:2]) == [
        (1, 0, 3.0, "a", 0), (1, 1, 0.0, None, 1), (1, 2, 0.0, None, 2), (1, 3, 0.0, "b", 3), (1, 4, 0.0, None, 4),
        (2, 2, 5.0, "c", 0), (2, 3, 0.0, None, 1), (2, 4, 0.0, None, 2)]
    plan = period_lags(grid, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_stock_days_join_leaves_the_grid_in_place(spark):
    sales = spark.createDataFrame([(1, 7, 10, 2.0), (2, 7, 13, 1.0)], "shop_id long, item_id long, date_block_num int, item_cnt_day double")
    stock = spark.createDataFrame(
        [(1, 7, 2018, 12, "3"), (1, 7, 2018, 12, "4"), (1, 7, 2018, 13, "9"), (1, 7, None, 1, "9"), (2, 8, 2019, 2, "5")],
        "store long, itemid long, stock_year int, stock_month int, zero_balance_days string")
    grid = monthly_grid(sales, stock, 13)
    # Monthly totals by month and by pair, stock days by month and by pair.
    assert grid._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert {(r.shop_id, r.date_block_num): r.zero_stock_days for r in grid.collect()} == {
        (1, 10): None, (1, 11): 4.0, (1, 12): None, (1, 13): None, (2, 13): None}


def test_quantiles_match_percentile(spark):
    from tillcast.operators.quantiles import exact_quantiles

    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 2, 7]] + [("b", 4.0), ("c", None), ("d", 1.0), ("d", 2.0), (None, 6.0)]
    rows += [("wide", float(v * v % 1009)) for v in range(3000)]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    expected = {r.g: r.q for r in df.dropna(subset=["value"]).groupBy("g").agg(F.percentile("value", probs).alias("q")).collect()}
    for partitions in (1, 7):
        found = {r.g: r for r in exact_quantiles(df, ["g"], probs, partitions=partitions).collect()}
        assert found.keys() == expected.keys() == {"a", "b", "d", "wide", None}
        assert all(found[g].quantiles == pytest.approx(q, rel=1e-12) for g, q in expected.items())
        assert found["a"].n == 7 and found["wide"].n == 3000
    assert exact_quantiles(df.where("false"), ["g"], probs).count() == 0


def test_semicolon_cp1251_text_keeps_cyrillic(spark, tmp_path):
    from tillcast.sources.tables import read_csv

    # A made-up catalog export: semicolons, cp1251 bytes, a quoted field holding the delimiter.
    path = tmp_path / "items.csv"
    path.write_bytes('item_id;item_category\n1;Уход\n2;"Ёж; щётка"\n'.encode("cp1251"))
    rows = read_csv(spark, str(path), "item_id long, item_category string", sep=";",
                    encoding="windows-1251").collect()
    assert [(r.item_id, r.item_category) for r in rows] == [(1, "Уход"), (2, "Ёж; щётка")]


def test_stage_round_trip_ignores_session_time_zone(spark, sf_small):
    from tillcast.plans import prepare

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        back = prepare.stage_csv_roundtrip(spark, sf_small)
        original = prepare.prepare_sales(spark, sf_small)
        assert back.count() == original.count()
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_stage_files_are_compressed(spark, tmp_path):
    from tillcast.sources.stage_files import read_stage, write_stage

    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, 'a, \"b\"') AS name").coalesce(1)
    write_stage(rows, str(tmp_path / "stage"))
    assert [p.name.endswith(".csv.gz") for p in (tmp_path / "stage").glob("part-*")] == [True]
    back = read_stage(spark, str(tmp_path / "stage"), rows.schema)
    assert back.count() == 1000 and back.exceptAll(rows).count() == 0


def test_sales_lines_move_once_per_joined_table(spark, sf_small):
    import re

    from tillcast.plans import prepare

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Stock and catalog as if they were too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = prepare.prepare_sales(spark, sf_small)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*item_cnt_day", plan)
    assert len(moved) == 2
