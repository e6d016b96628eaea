"""Structured Streaming jobs over arriving sales lines.

The source is a folder that receives Parquet files of sales lines (a glob
selects the files of one table). Each job keeps its progress in a checkpoint
folder, so a stopped query resumes at the first unprocessed file and its
sink commits each micro-batch exactly once.

* :func:`load_increment` keeps distinct lines in a table partitioned by month
  block. Each micro-batch is compared with the blocks it touches, so lines may
  arrive in any order and however late, and no state outgrows the memory.
* :func:`daily_totals` keeps running units per sale date; a late line
  updates its own day. State holds one row per calendar date.
* :func:`shop_month_totals` counts each delivery once: it loads the lines in
  the same way and replaces the totals of the touched blocks.

A micro-batch that is repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import checkpoint_dir, cut_lineage
from tillcast.sources.schemas import SALES_DAILY

RENAMED = {"Month": "month", "Year": "year"}


def sales_stream(spark: SparkSession, source: str, pattern: str = "sales_daily*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving sales files under ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SALES_DAILY).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def row_key(columns) -> F.Column:
    """SHA-256 over every column, with a marker that tells null from any value."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def _saved(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table in ``folder``, if there is one yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def _replace_partitions(df: DataFrame, folder: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(folder)


def add_distinct(batch: DataFrame, batch_id: int, target: str) -> list[int | None]:
    """Add the lines of a micro-batch that ``target`` doesn't hold yet; returns the month blocks they may be in.

    Lines lie in ``date_block_num=.../batch=...``, so a repeated batch replaces its own
    lines and is compared with those of earlier ones only.
    """
    columns = [RENAMED.get(f.name, f.name) for f in SALES_DAILY.fields]
    new = batch.withColumnsRenamed(RENAMED).select(*columns).distinct().withColumn("_key", row_key(columns))
    blocks = [r[0] for r in new.select("date_block_num").distinct().collect()]
    held = _saved(batch.sparkSession, target)
    if held is not None and blocks:
        touched = F.col("date_block_num").isin([b for b in blocks if b is not None])
        if None in blocks:
            touched = touched | F.col("date_block_num").isNull()
        held = held.where(touched & (F.col("batch") < batch_id)).withColumn("date_block_num", F.col("date_block_num").cast("int"))
        new = new.join(held.select(row_key(columns).alias("_key")), "_key", "left_anti")
    _replace_partitions(cut_lineage(new.drop("_key").withColumn("batch", F.lit(batch_id).cast("long"))), target, "date_block_num", "batch")
    return blocks


def load_increment(spark: SparkSession, source: str, target: str, checkpoint: str,
                   pattern: str = "sales_daily*.parquet", max_files_per_trigger: int | None = None):
    """Start the incremental load; returns the running query (trigger: all available data)."""
    return (
        sales_stream(spark, source, pattern, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_distinct(batch, batch_id, target) and None)
        .trigger(availableNow=True)
        .start()
    )


def daily_totals_stream(stream: DataFrame, late_days: int = 8) -> DataFrame:
    q = F.col("item_cnt_day")
    late = F.datediff(F.col("loaded_at").cast("date"), F.col("date")) >= late_days
    return stream.groupBy("date").agg(
        F.coalesce(F.sum(q), F.lit(0.0)).alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _overwrite_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def daily_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                 pattern: str = "sales_daily*.parquet", max_files_per_trigger: int | None = None):
    """Start the running daily totals; every micro-batch rewrites the (small) totals table."""
    agg = daily_totals_stream(sales_stream(spark, source, pattern, max_files_per_trigger))
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_batch(target))
        .trigger(availableNow=True)
        .start()
    )


def shop_month_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                      pattern: str = "sales_daily*.parquet", max_files_per_trigger: int | None = None):
    """Start the shop-month totals; every micro-batch replaces the totals of the blocks it touches.

    The distinct lines are kept in ``lines`` inside the checkpoint folder. If the totals are
    lost, the next micro-batch restores all of them.
    """
    lines = f"{checkpoint}/lines"

    def update(batch: DataFrame, batch_id: int) -> None:
        blocks = add_distinct(batch, batch_id, lines)
        held = batch.sparkSession.read.parquet(lines)
        if _saved(batch.sparkSession, target) is not None:
            held = held.where(F.coalesce(F.col("date_block_num"), F.lit(-1)).isin([-1 if b is None else b for b in blocks]))
        totals = held.groupBy("shop_id", "date_block_num").agg(
            F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"),
            F.count(F.lit(1)).alias("sales"),
        )
        _replace_partitions(totals, target, "date_block_num")

    return (
        sales_stream(spark, source, pattern, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )


def _run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder for one run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _sales_table(root: str) -> str:
    """The sales table as a path pattern: a stream accepts a single file only by pattern, and a folder either way."""
    return f"{root}/sales_daily.parque[t]"


def load_sales_increment(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sales table into a block-partitioned table without repeated deliveries."""
    run = _run_folder(spark, "sales-increment")
    query = load_increment(spark, _sales_table(root), os.path.join(run, "table"), os.path.join(run, "checkpoint"), pattern="*.parquet")
    query.awaitTermination()
    cols = [RENAMED.get(f.name, f.name) for f in SALES_DAILY.fields]
    return spark.read.parquet(os.path.join(run, "table")).select(*cols)


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running units, rows and late rows per sale date, from the sales table read as a stream."""
    run = _run_folder(spark, "daily-totals")
    query = daily_totals(spark, _sales_table(root), os.path.join(run, "table"), os.path.join(run, "checkpoint"), pattern="*.parquet")
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "table"))


def stream_shop_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and distinct lines per shop and month block, maintained from the sales stream."""
    run = _run_folder(spark, "shop-month-totals")
    query = shop_month_totals(spark, _sales_table(root), os.path.join(run, "table"), os.path.join(run, "checkpoint"), pattern="*.parquet")
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "table")).select("shop_id", "date_block_num", "units", "sales")


def main(argv=None) -> None:
    """Entry point: ``python -m tillcast.streaming.sales_stream <job> --source --target --checkpoint``."""
    import argparse

    jobs = {"load": load_increment, "daily_totals": daily_totals, "shop_month_totals": shop_month_totals}
    parser = argparse.ArgumentParser(description="sales stream jobs")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--source", required=True, help="folder receiving sales Parquet files")
    parser.add_argument("--target", required=True, help="table folder to write")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    parser.add_argument("--pattern", default="sales_daily*.parquet")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    spark = get_session(f"tillcast-stream-{args.job}")
    jobs[args.job](spark, args.source, args.target, args.checkpoint, args.pattern,
                   args.max_files_per_trigger).awaitTermination()


if __name__ == "__main__":
    main()


_COLS = ", ".join(f"{c} AS {RENAMED[c]}" if c in RENAMED else c for c in (f.name for f in SALES_DAILY.fields))

LOAD_SALES_INCREMENT_SQL = f"SELECT DISTINCT {_COLS} FROM sales_daily"

STREAM_DAILY_TOTALS_SQL = """
SELECT date, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at >= date + INTERVAL 8 DAY) AS late_rows, MAX(loaded_at) AS last_loaded_at
FROM sales_daily GROUP BY date
"""

STREAM_SHOP_MONTH_TOTALS_SQL = """
SELECT shop_id, date_block_num, COALESCE(SUM(item_cnt_day), 0.0) AS units, COUNT(*) AS sales
FROM (SELECT DISTINCT * FROM sales_daily) GROUP BY shop_id, date_block_num
"""
