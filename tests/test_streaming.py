"""The incremental load and the totals survive a stop and restart without loss or repeats."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillcast.streaming import sales_stream as ss


def _split_source(spark, root, folder, parts):
    """Write the sales rows as ``parts`` files in loaded_at order, the way a feed lands."""
    sales = spark.read.parquet(os.path.join(root, "sales_daily.parquet"))
    # A test-sized table: one ordered window is fine here.
    ranked = sales.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append(os.path.join(path, src))
    return paths


def test_load_resumes_without_loss_or_repeats(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = _split_source(spark, sf_small, os.path.join(work, "parts"), 4)
    target, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    # First run sees two files, the second run the rest plus a re-delivered file.
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(landing, f"sales_daily_{i}.parquet"))
    ss.load_increment(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(landing, f"sales_daily_{i}.parquet"))
    os.link(files[3], os.path.join(landing, "sales_daily_again.parquet"))
    ss.load_increment(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target)
    cols = ["date", "month", "year", "week", "date_block_num", "shop_id", "item_id", "brand_id", "item_cnt_day",
            "item_price", "discamount", "promo", "promo_time", "size_disc", "spec_promo", "loaded_at"]
    expected = spark.read.parquet(os.path.join(sf_small, "sales_daily.parquet")) \
        .withColumnsRenamed({"Month": "month", "Year": "year"}).select(cols).distinct()
    got = got.select(cols)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_daily_totals_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = _split_source(spark, sf_small, os.path.join(work, "parts"), 3)
    target, ckpt = os.path.join(work, "totals"), os.path.join(work, "ckpt")
    os.link(files[0], os.path.join(landing, "sales_daily_0.parquet"))
    ss.daily_totals(spark, landing, target, ckpt).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, os.path.join(landing, f"sales_daily_{i}.parquet"))
    ss.daily_totals(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r.date: (r.units, r.rows) for r in spark.read.parquet(target).collect()}
    table = pq.read_table(os.path.join(sf_small, "sales_daily.parquet")).to_pandas()
    exp = table.groupby("date").agg(units=("item_cnt_day", "sum"), rows=("item_cnt_day", "size"))
    assert len(got) == len(exp)
    for d, r in exp.iterrows():
        u, n = got[d]
        assert n == r["rows"] and abs(u - r["units"]) < 1e-6


def test_shop_month_totals_upsert_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = _split_source(spark, sf_small, os.path.join(work, "parts"), 3)
    target, ckpt = os.path.join(work, "totals"), os.path.join(work, "ckpt")
    os.link(files[0], os.path.join(landing, "sales_daily_0.parquet"))
    ss.shop_month_totals(spark, landing, target, ckpt).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, os.path.join(landing, f"sales_daily_{i}.parquet"))
    os.link(files[1], os.path.join(landing, "sales_daily_again.parquet"))
    ss.shop_month_totals(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r.shop_id, r.date_block_num): (r.units, r.sales) for r in spark.read.parquet(target).collect()}
    table = pq.read_table(os.path.join(sf_small, "sales_daily.parquet")).to_pandas().drop_duplicates()
    exp = table.groupby(["shop_id", "date_block_num"]).agg(units=("item_cnt_day", "sum"),
                                                           sales=("item_cnt_day", "size"))
    assert len(got) == len(exp)
    for k, r in exp.iterrows():
        u, n = got[k]
        assert n == r["sales"] and abs(u - r["units"]) < 1e-6


def test_unsorted_part_files_late_repeats_and_a_repeated_batch(spark, sf_small, tmp_path):
    """A table of part files in no order, one file at a time, with every line delivered again at the end."""
    table = spark.read.parquet(f"{sf_small}/sales_daily.parquet")
    source = f"{tmp_path}/in/sales_daily.parquet"
    table.repartition(4).write.parquet(source)
    table.coalesce(1).write.mode("append").parquet(source)
    expected = table.distinct().count()
    ss.load_increment(spark, source, f"{tmp_path}/t", f"{tmp_path}/c", "*.parquet", 1).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/t").count() == expected
    some = table.limit(50)
    for _ in range(2):  # as if the first attempt had failed after its write
        ss.add_distinct(some.withColumn("shop_id", F.lit(-1).cast("long")), 99, f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == expected + some.drop("shop_id").distinct().count()
    assert ss.load_sales_increment(spark, f"{tmp_path}/in").count() == expected


def test_lost_totals_are_restored(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/sales_daily.parquet")
    table.where("date_block_num < 20").write.parquet(f"{tmp_path}/in")
    ss.shop_month_totals(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/c", "*.parquet").awaitTermination()
    table.where("date_block_num >= 20").write.mode("append").parquet(f"{tmp_path}/in")
    ss.shop_month_totals(spark, f"{tmp_path}/in", f"{tmp_path}/new", f"{tmp_path}/c", "*.parquet").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/new")
    assert got.agg(F.sum("sales")).first()[0] == table.distinct().count()
    assert got.count() == table.select("shop_id", "date_block_num").distinct().count()


def test_sales_table_is_a_file_or_a_folder(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    sales = spark.read.parquet(os.path.join(sf_small, "sales_daily.parquet"))
    sales.repartition(3).write.parquet(os.path.join(root, "sales_daily.parquet"))
    of_folder, of_file = (ss.stream_daily_totals(spark, r) for r in (root, sf_small))
    assert of_file.count() > 0 and of_folder.exceptAll(of_file).count() == 0 and of_file.exceptAll(of_folder).count() == 0
