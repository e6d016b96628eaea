"""Exact quantiles with linear interpolation, for groups of any width.

``percentile`` keeps every distinct value of a group in one task, which does
not hold for a column with billions of distinct values. Here values are
counted per group and distinct value, and running counts in value order tell
which value stands at a position, so no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.ordering import running_sums


def _at(position: Column, value: str) -> Column:
    """The group's value at a 0-based position."""
    return F.max(F.when((F.col("_n") > position) & (F.col("_n") - F.col("_c") <= position), F.col(value).cast("double")))


def exact_quantiles(values: DataFrame, group: Sequence[str], probabilities: Sequence[float],
                    value: str = "value", partitions: int | None = None) -> DataFrame:
    """One row per group with its number of values ``n`` and ``quantiles``, aligned with ``probabilities``.

    Null values are ignored; a group without values has no row. A quantile lies
    at position p * (n - 1) of the sorted values, between two of them by its distance.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = running_sums(counts.withColumn("_n", F.col("_c")), group, value, ["_n"], partitions)
    places = [F.lit(float(p)) * (F.col("all__n") - 1) for p in probabilities]
    ends = placed.groupBy(*group).agg(
        F.max("all__n").alias("all__n"),
        *[_at(F.floor(place), value).alias(f"_low{i}") for i, place in enumerate(places)],
        *[_at(F.ceil(place), value).alias(f"_high{i}") for i, place in enumerate(places)])
    quantiles = []
    for i, place in enumerate(places):
        low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), place - F.floor(place)
        quantiles.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return ends.select(*group, F.col("all__n").alias("n"), F.array(*quantiles).alias("quantiles"))
