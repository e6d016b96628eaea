"""How far each month's values depart from those of all months before.

The distance of two samples is the largest gap between their cumulative
shares. Rows are first counted per distinct value and month, and running
sums in value order give the shares, so no measure has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.ordering import running_sums


def monthly_shares(rows: DataFrame, measures: Sequence[str], block: str = "date_block_num") -> DataFrame:
    """Values and null share of every measure and month, beside those of all earlier months."""
    months = rows.where(F.col(block).isNotNull()).groupBy(block).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(m).alias(m) for m in measures])
    long = months.unpivot([block, "_rows"], list(measures), "measure", "n")
    before = Window.partitionBy("measure").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return long.withColumns({"earlier_n": F.sum("n").over(before), "_earlier": F.sum("_rows").over(before)}).where(
        F.col("_earlier").isNotNull()).select(
        "measure", block, "n", "earlier_n", (1 - F.col("n") / F.col("_rows")).alias("null_share"),
        (1 - F.col("earlier_n") / F.col("_earlier")).alias("earlier_null_share"))


def monthly_drift(rows: DataFrame, measures: Sequence[str], block: str = "date_block_num",
                  partitions: int | None = None) -> DataFrame:
    """Null share and distance of every measure and month against all earlier months.

    The earliest month has nothing before it and no row. ``distance`` is null
    where a measure has no value in the month or in all months before.
    """
    shares = monthly_shares(rows, measures, block)
    # One entry per calendar month, so the list stays short however large the table is.
    blocks = [r[0] for r in rows.where(F.col(block).isNotNull()).select(block).distinct().orderBy(block).collect()]
    if len(blocks) < 2:
        return shares.withColumn("distance", F.lit(None).cast("double"))
    upto = [f"n{i}" for i in range(len(blocks))]
    values = rows.select(block, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [block], list(measures), "measure", "value").where(F.col("value").isNotNull())
    # Counted per month first, then as rows of the month and all before it, which gives both sides of each gap.
    counts = values.groupBy("measure", "value", block).agg(F.count(F.lit(1)).alias("_c")).groupBy("measure", "value").agg(
        *[F.sum(F.when(F.col(block) <= b, F.col("_c")).otherwise(0)).alias(c) for b, c in zip(blocks, upto)])
    reached = running_sums(counts, ["measure"], "value", upto, partitions)
    gaps = []
    for i in range(1, len(blocks)):
        now, before, all_now, all_before = (F.col(c) for c in (upto[i], upto[i - 1], f"all_{upto[i]}", f"all_{upto[i - 1]}"))
        gap = F.try_divide(now - before, all_now - all_before) - F.try_divide(before, all_before)
        gaps.append(F.max(F.abs(gap)).alias(f"gap{i}"))
    months = F.array(*[F.struct(F.lit(b).alias(block), F.col(f"gap{i}").alias("distance"))
                       for i, b in enumerate(blocks) if i])
    distances = reached.groupBy("measure").agg(*gaps).select("measure", F.inline(months))
    return shares.join(distances, ["measure", block], "left")
