"""Column profiles, distribution summaries and correlations.

Each profile is one or two passes of built-in aggregates. Measures are turned
long with ``unpivot`` so one grouped aggregate covers every column; quantiles
are exact (:mod:`tillcast.operators.quantiles`, distributed over the distinct
values) or approximate (``percentile_approx``) for a quick look at a very
large load.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tillcast.llm.common import sized
from tillcast.operators.quantiles import exact_quantiles
from tillcast.session import cut_lineage

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")

# The five sales measures charted in the original analysis.
SALES_MEASURES = ["item_cnt_day", "item_price", "discamount", "promo_time", "size_disc"]
# The sales measures compared pairwise.
CORRELATION_MEASURES = ["item_cnt_day", "item_price", "discamount", "promo", "promo_time",
                        "size_disc", "spec_promo"]


def long_measures(df: DataFrame, measures: Sequence[str], keep: Sequence[str] = (),
                  name: str = "measure", value: str = "value") -> DataFrame:
    """One row per (row, measure) with the value as double; nulls are dropped."""
    cast = df.select(*keep, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(keep), list(measures), name, value).where(F.col(value).isNotNull())


def is_numeric_field(field) -> bool:
    return isinstance(field.dataType, NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_field(f)]


def non_numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if not is_numeric_field(f)]


def describe(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = long_measures(df, cols, name="column_name")
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approximate:
        stats = long.groupBy("column_name").agg(
            *aggs, F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    else:
        quartiles = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75])
        stats = long.groupBy("column_name").agg(*aggs).join(
            quartiles.select("column_name", F.col("quantiles").alias("_q")), "column_name")
    # A column without any value has a row too.
    named = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    stats = named.join(stats, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return stats.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and non-null count of every column, with row and column counts, per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
        )
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(
            counts.select(F.explode(F.array(*rows)).alias("c"), "_rows").select(
                "c.*", F.col("_rows").alias("row_count"),
                F.lit(len(fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(field) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Percentage of null (or NaN) values per column, in one pass."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows")).alias("null_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def distinct_values(df: DataFrame, column: str, source: str) -> DataFrame:
    """Distinct values of a column as text (null kept as one value) with their row counts."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select(F.lit(source).alias("source"), "value", "n_rows")


def quartile_fences(values: DataFrame, approximate: bool = False, accuracy: int = 10000,
                    group: Sequence[str] = ("measure",)) -> DataFrame:
    """q1, q3, iqr and the 1.5 IQR fences of ``value`` per group."""
    if approximate:
        qs = values.groupBy(*group).agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    else:
        qs = exact_quantiles(values, list(group), [0.25, 0.75]).withColumnRenamed("quantiles", "_q")
    return qs.select(
        *group,
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "lower": F.col("q1") - F.lit(1.5) * F.col("iqr"),
            "upper": F.col("q3") + F.lit(1.5) * F.col("iqr"),
        }
    )


def iqr_fences(df: DataFrame, measures: Sequence[str], approximate: bool = False) -> DataFrame:
    """Fences per measure, each over all rows, and how many rows each keeps.

    Two passes: one for the quartiles, one counting rows inside the fences
    (the fence table has one row per measure and is broadcast).
    """
    fences = quartile_fences(long_measures(df, measures), approximate)
    # A measure without any value has no fences, and all of its rows are outside.
    fences = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string").join(fences, "measure", "left")
    kept_cols = [F.col(m).cast("double").alias(m) for m in measures]
    wide = df.select(*kept_cols)
    per_measure = wide.unpivot([], list(measures), "measure", "value")
    counted = per_measure.join(F.broadcast(fences), "measure").groupBy("measure").agg(
        F.count_if(F.col("value").between(F.col("lower"), F.col("upper"))).alias("kept"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return fences.join(counted, "measure").select(
        "measure", "q1", "q3", "iqr", "lower", "upper", "kept",
        (F.col("_rows") - F.col("kept")).alias("dropped"),
    )


def column_fences(df: DataFrame, column: str, approximate: bool = False) -> DataFrame:
    """One row with the 1.5 IQR fences of ``column``."""
    values = df.select(F.lit(column).alias("measure"), F.col(column).cast("double").alias("value"))
    return quartile_fences(values.where(F.col("value").isNotNull()), approximate)


def fence_filter(df: DataFrame, column: str, fences: DataFrame | None = None) -> DataFrame:
    """Keep rows whose ``column`` lies within the inclusive fences (by default its own); nulls are dropped.

    The one-row fence table is joined as a broadcast, so this is a narrow filter.
    """
    fences = column_fences(df, column) if fences is None else fences
    bounds = fences.select(F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
    return (
        df.join(F.broadcast(bounds), how="cross")
        .where(F.col(column).between(F.col("_lo"), F.col("_hi")))
        .drop("_lo", "_hi")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], pairs_per_pass: int = 7) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    r = covariance / (sd_a * sd_b) with ``try_divide``, so a constant column
    (zero variance) or fewer than two complete rows give null instead of an
    error; the diagonal is exactly 1 otherwise. Pairs are aggregated a few at
    a time so that each aggregate stays narrow enough for code generation.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    parts = []
    for start in range(0, len(pairs), pairs_per_pass):
        chunk = pairs[start:start + pairs_per_pass]
        aggs = []
        for i, j in chunk:
            a, b = cols[i], cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count_if(both).alias(f"n_{i}_{j}"),
                F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                F.var_samp(xa).alias(f"va_{i}_{j}"),
                F.var_samp(xb).alias(f"vb_{i}_{j}"),
            ]
        wide = df.agg(*aggs)
        rows = []
        for i, j in chunk:
            n = F.col(f"n_{i}_{j}")
            r = F.try_divide(F.col(f"c_{i}_{j}"), F.sqrt(F.col(f"va_{i}_{j}") * F.col(f"vb_{i}_{j}")))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            r = F.when(n >= 2, r)
            for a, b in {(cols[i], cols[j]), (cols[j], cols[i])}:
                rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                     r.alias("r"), n.alias("n_pairs")))
        parts.append(wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlated_pairs(matrix: DataFrame, threshold: float = 0.8, absolute: bool = False) -> DataFrame:
    score = F.abs(F.col("r")) if absolute else F.col("r")
    return matrix.where((F.col("col_a") < F.col("col_b")) & (score > threshold)).select(
        "col_a", "col_b", "r"
    )


def _bin_edges(stats: DataFrame, bins: int) -> DataFrame:
    """Lower edge and width per measure; a constant measure spans min +- 0.5."""
    same = F.col("_min") == F.col("_max")
    lo = F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))
    return stats.withColumns({"_lo": lo, "_hi": hi}).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )


def bin_index(value: Column, lo: Column, w: Column, bins: int) -> Column:
    """Equal-width bin of a value, the maximum falling into the last bin."""
    return F.least(F.floor((value - lo) / w).cast("int"), F.lit(bins - 1))


def histogram(values: DataFrame, bins: int = 30, group: str = "measure") -> DataFrame:
    """Equal-width histogram of ``value`` per group, every bin present (empty ones with 0).

    ``values`` is long: one row per (group, non-null value).
    """
    stats = values.groupBy(group).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    edges = _bin_edges(stats, bins)
    counts = (
        values.join(F.broadcast(edges.select(group, "_lo", "_w")), group)
        .groupBy(group, bin_index(F.col("value"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = edges.crossJoin(
        F.broadcast(values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")))
    )
    return (
        grid.join(counts, [group, "bin"], "left")
        .select(
            group, "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def density_curve(values: DataFrame, points: int = 200, group: str = "measure") -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max.

    Bandwidth is the normal reference s * n^(-1/5). Values are first reduced
    to (value, count) pairs, then crossed with the fixed-size grid (broadcast),
    so the work is distinct values x grid points and runs fully in parallel.
    """
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = stats.crossJoin(
        F.broadcast(values.sparkSession.range(points).select(F.col("id").cast("int").alias("point")))
    ).withColumn(
        "x", F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    )
    weights = values.groupBy(group, "value").agg(F.count(F.lit(1)).alias("_c"))
    norm = math.sqrt(2.0 * math.pi)
    z = (F.col("x") - F.col("value")) / F.col("_h")
    return (
        weights.join(F.broadcast(grid.select(group, "point", "x", "_n", "_h")), group)
        .groupBy(group, "point", "x", "_n", "_h")
        .agg(F.sum(F.col("_c") * F.exp(-(z * z) / 2.0)).alias("_k"))
        .select(
            group, "point", "x",
            (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(norm))).alias("density"),
        )
    )


def box_summary(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per group (two passes).

    Few groups, as is usual, are sent to the values: a join by group would put all values
    of a large one into one task.
    """
    stats = exact_quantiles(values, group_cols, [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q").select(
        *group_cols, "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    ).withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    stats = sized(cut_lineage(stats))
    v = F.col("value")
    whiskers = (
        values.join(stats.select(*group_cols, "_lo", "_hi"), list(group_cols), "inner")
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
        )
    )
    return stats.join(whiskers, list(group_cols), "inner").drop("_lo", "_hi")


def ranked(df: DataFrame, score: Column, tie: Sequence[str], name: str = "rank",
           descending: bool = True) -> DataFrame:
    """1-based rank by ``score`` (ties broken by ``tie``) over a small result table."""
    order = [score.desc() if descending else score.asc()] + [F.col(t) for t in tie]
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
