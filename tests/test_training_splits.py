"""Split rows against SQL, and error reports over made-up scores."""

import os

import pytest

from tests.oracle import assert_same, duck_frame, spark_frame
from tillcast.plans import modeling
from tillcast.plans.evaluation import error_report


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_splits_learn_from_training_months(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(spark_frame(modeling.build_training_splits(spark, root)), duck_frame(modeling.BUILD_TRAINING_SPLITS_SQL, root))


def test_error_report_groups(spark):
    rows = [(1, 7, 0.0, 1.0), (1, None, 10.0, 7.0), (2, 7, 4.0, 4.0), (2, 7, None, 3.0)]
    scored = spark.createDataFrame(rows, "shop_id long, brand_id long, item_cnt_day double, prediction double")
    found = {(r.view, r.group_id): (r.n, r.mean_actual, r.mean_residual) for r in error_report(scored).collect()}
    assert found[("all", None)] == (3, pytest.approx(14 / 3), pytest.approx(2 / 3))
    assert found[("shop", 1)] == (2, 5.0, 1.0) and found[("shop", 2)] == (1, 4.0, 0.0)
    assert found[("brand", 7)] == (2, 2.0, -0.5)
    assert {g: found[("actual", g)][0] for g in range(10)} == {g: int(g in (0, 4, 9)) for g in range(10)}
    assert len(found) == 14


def test_error_report_without_rows(spark):
    scored = spark.createDataFrame([], "shop_id long, brand_id long, item_cnt_day double, prediction double")
    assert {(r.n, r.rmse) for r in error_report(scored).collect()} == {(0, None)}


def test_model_error_report(spark, sf_small, tmp_path):
    modeling.main(["model_error_report", "--input", sf_small, "--output", str(tmp_path)])
    report = spark.read.parquet(str(tmp_path / "model_error_report"))
    total = report.where("view = 'all'").first()
    assert report.where("view = 'shop'").groupBy().sum("n").first()[0] == total.n
    assert spark.read.parquet(str(tmp_path / "residuals")).where("residual is not null").count() == total.n


def test_rows_take_group_statistics_in_place(spark):
    """The statistics are counted to be few and sent to the rows, whatever size the optimizer expects of them."""
    rows = spark.range(40).selectExpr(
        "id % 3 AS shop_id", "id % 5 AS brand_id", "id % 7 AS item_id", "1D AS item_cnt_day", "2D AS item_price", "0D AS discamount")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = modeling.with_group_stats(rows, rows)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
    assert {(r.shop_id, r.total_sales_per_shop) for r in joined.collect()} == {(0, 14.0), (1, 13.0), (2, 13.0)}
