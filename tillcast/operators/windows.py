"""Month lags and trailing means over monthly totals.

These windows run after a monthly aggregation, so each window partition holds
at most one row per month block of one key: the partition size is bounded by
the calendar, not by the data, and a hot shop or brand cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_lags(monthly: DataFrame, keys: list[str], block: str = "date_block_num",
                value: str = "units", lags: tuple[int, ...] = (1, 2),
                mean_window: int | None = 3, lag_names: dict[int, str] | None = None,
                mean_name: str | None = None) -> DataFrame:
    """Add month lags and a trailing mean of ``value``; an absent month counts 0.

    Uses range frames on the block number, so a gap in a key's history reads as
    zero rather than shifting earlier months forward.
    """
    base = Window.partitionBy(*keys).orderBy(F.col(block))
    cols = {}
    for k in lags:
        name = (lag_names or {}).get(k, f"lag_{k}")
        cols[name] = F.coalesce(
            F.sum(value).over(base.rangeBetween(-k, -k)), F.lit(0.0)
        )
    if mean_window:
        name = mean_name or f"mean_{mean_window}"
        cols[name] = F.coalesce(
            F.sum(value).over(base.rangeBetween(-mean_window, -1)), F.lit(0.0)
        ) / F.lit(float(mean_window))
    return monthly.withColumns(cols)


def month_grid(monthly: DataFrame, keys: list[str], last_block: int, block: str = "date_block_num",
               value: str = "units") -> DataFrame:
    """Complete each key's monthly history from its first block through ``last_block``.

    Blocks without rows get ``value`` 0 and null in other columns; ``age`` counts
    blocks since the key's first block. Each row also makes the rows of the empty
    blocks up to the key's next one, so only the monthly totals are shuffled, and
    windows per key over the result need no further shuffle.
    """
    months = Window.partitionBy(*keys).orderBy(block)
    following = F.coalesce(F.lead(block).over(months), F.lit(last_block + 1))
    others = [c for c in monthly.columns if c not in (*keys, block)]
    grid = monthly.where(F.col(block) <= last_block).withColumns(
        {"_next": following, "_first": F.min(block).over(months)}
    ).select("*", F.explode(F.sequence(F.col(block), F.greatest(F.col(block), F.col("_next") - 1))).alias("_block"))
    own = {c: F.when(F.col("_block") == F.col(block), F.col(c)) for c in others}
    own[value] = F.coalesce(own[value], F.lit(0.0))
    return grid.select(*keys, F.col("_block").alias(block), *[own[c].alias(c) for c in others],
                       (F.col("_block") - F.col("_first")).cast("int").alias("age"))
