"""Total orders, dense row positions and row-based windows without hot partitions.

A window with ``orderBy`` but no (or a skewed) ``partitionBy`` sends every row
of a partition key to one task. The operators here avoid that:

* :func:`dense_index` range-partitions on the order, numbers rows inside each
  partition and adds the partition's offset from a table with one row per
  partition (broadcast; its size is bounded by the partition count).
* :func:`row_lags` cuts the dense position into fixed-size chunks, copies the
  few rows at a chunk's edge into its neighbour and reads all lags in one
  window per chunk, so tasks are even however large one key's history is.
* :func:`forward_fill` fills inside the same kind of chunks and carries the
  last values across chunk boundaries through a per-chunk summary.
* :func:`in_ranges` stores the ordered rows in even ranges. :func:`range_lags`
  and :func:`range_fill` work inside these and take what lies before a range
  from a summary with a few rows per range, so wide rows are not moved again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import checkpoint_dir, cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits
DEFAULT_CHUNK_ROWS = 1 << 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_first(cols: Sequence) -> list[Column]:
    return [_col(c).asc_nulls_first() for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Range partitions of an ordering: ``spark.sql.shuffle.partitions`` unless given.

    Adaptive execution does not coalesce or split a fixed-count range shuffle,
    so on a large cluster the setting (or ``partitions``) should give
    partitions of a few hundred megabytes.
    """
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(int(conf), 1)
    except ValueError:
        return 200


def dense_index(df: DataFrame, order: Sequence, name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position ``name`` following the total order ``order``.

    ``order`` lists columns or sort expressions; plain names sort ascending
    with nulls first. Rows equal in every order column may take their
    positions in either order, so the order should end with enough columns to
    make such rows identical.
    """
    sort = [o if isinstance(o, Column) else F.col(o).asc_nulls_first() for o in order]
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    # Range boundaries come from a sample whose seed depends on the RDD, so two
    # evaluations of the same plan can cut the rows differently. The numbered
    # rows are therefore materialised once, in the reliable checkpoint folder,
    # and the counts and offsets below are read from that single copy.
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id())).withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per range partition: a proven bound, so the broadcast is safe.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_mid", "_pid", "_local", "_off")
    )


def row_lags(df: DataFrame, value: str, lags: Sequence[int], seq: str = "seq",
             key: str | None = None, names: dict[int, str] | None = None,
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``value`` from k positions earlier (later, if k is negative), for each k in ``lags``.

    ``seq`` must be dense. With ``key``, a lag is taken only from a row of the
    same key (the order must then group each key's rows together, as an order
    starting with the key does); otherwise the previous rows of the whole
    table are used.
    """
    back, ahead = max(0, *lags), -min(0, *lags)
    if max(back, ahead) > chunk_rows:
        raise ValueError(f"lags reach over more than a chunk of {chunk_rows} rows")
    own, place = F.floor(F.col(seq) / chunk_rows), F.col(seq) % chunk_rows
    # Rows at the edge of a chunk also go to the neighbour whose lags reach them.
    chunks = F.array_compact(F.array(
        own, F.when(place >= chunk_rows - back, own + 1), F.when(place < ahead, own - 1)))
    spread = df.select("*", own.alias("_own"), F.explode(chunks).alias("_chunk"))
    in_chunk = Window.partitionBy("_chunk").orderBy(seq)
    cols = {}
    for k in lags:
        val = F.lag(value, k).over(in_chunk)
        same = F.lag(key, k).over(in_chunk).eqNullSafe(F.col(key)) if key else F.lit(True)
        cols[(names or {}).get(k, f"lag_{k}")] = F.when(same, val)
    return spread.withColumns(cols).where("_chunk = _own").drop("_chunk", "_own")


def trailing_mean(lag_cols: Sequence[str]) -> Column:
    """Mean of the given lag columns, null unless every one is present."""
    total = None
    for c in lag_cols:
        total = F.col(c) if total is None else total + F.col(c)
    present = F.lit(True)
    for c in lag_cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, total / F.lit(float(len(lag_cols))))


def forward_fill(df: DataFrame, fills: dict[str, str], seq: str = "seq",
                 key: str | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each (column, new name) of ``fills``, add the column's nearest non-null value up to the row.

    With ``key`` only earlier rows of the same key count. Work is split into
    chunks of ``chunk_rows`` positions; each chunk's last non-null values are
    carried into later chunks through a summary table with one row per chunk
    (and key), so no task holds more than one chunk.
    """
    keys = [key] if key else []
    chunked = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk_rows)).cast("long"))
    # A chunk without a value gets a row of nulls, to take the carry from the chunks before it.
    summary = chunked.groupBy("_chunk", *keys).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(seq))).alias(f"_last_{c}") for c in fills])
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col("_chunk").alias("_of_chunk"), *[F.col(k).alias("_of_key") for k in keys],
        *[F.last(f"_last_{c}", ignorenulls=True).over(across).alias(f"_carry_{c}") for c in fills])
    same = F.col("_chunk") == F.col("_of_chunk")
    if key:
        same = same & F.col(key).eqNullSafe(F.col("_of_key"))
    in_chunk = Window.partitionBy("_chunk", *keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    filled = chunked.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(in_chunk) for c in fills})
    return filled.join(carry, same, "left").select(
        *df.columns, *[F.coalesce(f"_in_{c}", f"_carry_{c}").alias(name) for c, name in fills.items()])


def in_ranges(df: DataFrame, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Store ``df`` in the total order ``order``, cut into even ranges, and read it back.

    Adds ``_range`` and ``_place``, which rises by one from row to row of a range and is
    higher in later ranges. The Parquet table is bucketed by range, so windows over a range
    need no shuffle; it stays in the session's checkpoint folder.
    """
    spark, n, sort = df.sparkSession, _partitions(df, partitions), asc_nulls_first(order)
    name = f"ranges_{uuid.uuid4().hex}"
    placed = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    # More buckets than ranges, so that few ranges share one.
    placed.write.bucketBy(2 * n, "_range").option("path", f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}").saveAsTable(name)
    return spark.table(name)


def range_lags(df: DataFrame, value: str, lags: Sequence[int], key: str, names: dict[int, str] | None = None) -> DataFrame:
    """Add ``value`` from k rows earlier, if that row has the same ``key``, for each k in ``lags``.

    ``df`` comes from :func:`in_ranges`, in an order that starts with the key.
    """
    most = max(lags)
    row = F.struct("_place", F.col(key).alias("key"), F.col(value).alias("value"))
    last = df.groupBy("_range").agg(F.max("_place").alias("_last"))
    # Tables with a few rows per range: a proven bound for the broadcasts and the window over all ranges.
    ends = df.join(F.broadcast(last), "_range").where(F.col("_place") > F.col("_last") - most).groupBy("_range").agg(
        F.collect_list(row).alias("_end"))
    earlier = F.flatten(F.collect_list("_end").over(Window.orderBy("_range").rowsBetween(-most, -1)))
    before = ends.select("_range", F.sort_array(earlier, asc=False).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("_place")
    place = F.col("_place").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    cols = {}
    for k in lags:
        edge = F.get("_before", (F.lit(k - 1) - place).cast("int"))
        own = F.lag(key, k).over(inside).eqNullSafe(F.col(key))
        cols[(names or {}).get(k, f"lag_{k}")] = F.when(place >= k, F.when(own, F.lag(value, k).over(inside))).when(
            edge["key"].eqNullSafe(F.col(key)), edge["value"])
    return df.join(F.broadcast(before), "_range", "left").withColumns(cols).drop("_before")


def range_fill(df: DataFrame, column: str, name: str, key: str) -> DataFrame:
    """Add ``name``, the nearest non-null value of ``column`` up to the row among rows of the same ``key``.

    ``df`` comes from :func:`in_ranges`, in an order that starts with the key: the nearest
    value of all is then the key's own, or the key has none yet.
    """
    known = F.when(F.col(column).isNotNull(), F.struct(F.col(key).alias("key"), F.col(column).alias("value")))
    ends = df.groupBy("_range").agg(F.max_by(known, F.when(F.col(column).isNotNull(), F.col("_place"))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    found = df.withColumn("_found", F.last(known, ignorenulls=True).over(inside)).join(F.broadcast(carry), "_range", "left")
    nearest = F.coalesce("_found", "_carry")
    return found.withColumn(name, F.when(nearest["key"].eqNullSafe(F.col(key)), nearest["value"])).drop("_found", "_carry")


def running_sums(df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace ``columns`` by their sums over the group's rows up to this one, in the order of ``order``.

    The whole group's sums are added as ``all_<column>``. ``order`` must be
    unique in its group. Groups of any width are spread over range partitions:
    sums run inside a partition, and those of the partitions before are added.
    """
    keys = list(group)
    ranged = df.repartitionByRange(_partitions(df, partitions), *asc_nulls_first([*keys, order]))
    # Range boundaries come from a sample, so the split is stored once and both steps read it.
    parted = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    sums = parted.groupBy("_part", *keys).agg(*[F.sum(c).alias(c) for c in columns])
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("_part").alias("_at"), *[F.col(k).alias(f"_of_{k}") for k in keys],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns],
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in columns])
    same = [F.col("_part") == F.col("_at")] + [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    inside = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parted.withColumns({c: F.sum(c).over(inside) for c in columns}).join(offsets, same)
    others = [c for c in df.columns if c not in columns]
    return summed.select(*others, *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in columns],
                         *[f"all_{c}" for c in columns])
