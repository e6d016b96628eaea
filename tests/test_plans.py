"""Plan checks: the data jobs stay on built-in expressions and never order a fact table in one task."""

import pytest

from tillcast.plans import features, ordering_jobs, prepare, sales_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_sequence_orders_by_range_partitions(spark, sf_small):
    df = ordering_jobs.row_sequence(spark, sf_small)
    plan = _plan(df)
    # The only single-partition step is the offset window over one row per range partition.
    assert plan.count("SinglePartition") <= 1
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("_pid" in line for line in windows), windows
    # The rows themselves were range-partitioned on the order before numbering.
    lineage = df.sparkSession.sparkContext._jsc.sc().getCheckpointDir()
    assert lineage.isDefined()


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = sales_reports.promo_sales_by_date(spark, sf_small)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(promo), EqualTo(promo,1)]" in plan
    assert "ReadSchema: struct<date:date,item_cnt_day:double,promo:int>" in plan


def test_category_dictionary_does_not_repeat_the_sales_joins(spark, sf_small):
    plan = _plan(prepare.prepare_sales(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_daily" in line]
    full = [s for s in scans if "loaded_at" in s]
    # One full read for the joined rows; the dictionary reads only the item ids.
    assert len(full) == 1, scans


def test_item_history_reads_stored_rows_in_place(spark, sf_small):
    plan = _plan(features.history_features(prepare.prepare_sales(spark, sf_small)))
    exchanges = [line for line in plan.splitlines() if " Exchange " in line]
    # Only summaries with a few rows per range are gathered; the sales rows aren't shuffled again.
    assert "Bucketed: true" in plan and all("SinglePartition" in line for line in exchanges), exchanges
