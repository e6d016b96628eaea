"""Approximate profiles against exact ones, and schema profiles against the files."""

import os

import pyarrow.parquet as pq
import pytest

from tillcast.operators import profile
from tillcast.plans import quality

SCALES = ["sf0.001", "odd"]


def _rank_ok(values, q, p, n):
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    target = p * n
    return q in values and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sales_quality_report_has_every_rule(spark, sf_small):
    rules = {r.rule for r in quality.sales_quality_report(spark, sf_small).collect()}
    assert len(rules) == 8


def test_columns_without_values_have_rows(spark):
    from tillcast.operators import profile

    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    for approximate in (False, True):
        rows = {r.column_name: r for r in profile.describe(df, approximate=approximate).collect()}
        assert (rows["b"]["count"], rows["b"]["mean"], rows["a"]["count"]) == (0, None, 2)
        fences = {r.measure: r for r in profile.iqr_fences(df, ["a", "b"], approximate=approximate).collect()}
        assert (fences["b"].lower, fences["b"].kept, fences["b"].dropped, fences["a"].kept) == (None, 0, 2, 2)


def test_whiskers_need_no_join_by_group(spark):
    values = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 90.0)] + [("b", 5.0)], "g string, value double")
    found = profile.box_summary(values, ["g"])
    assert {r.g: (r.median, r.lower_whisker, r.upper_whisker, r.outliers) for r in found.collect()} == {
        "a": (3.0, 1.0, 4.0, 1), "b": (5.0, 5.0, 5.0, 0)}
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_deliveries_are_dealt_out_before_they_are_grouped(spark, sf_small):
    plan = quality.dedupe_sales(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    before, after = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in before and "Aggregate" not in after
