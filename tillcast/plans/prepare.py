"""The cleared dataset: daily sales with stock-out days and item attributes attached.

Steps: read the three tables with declared schemas, rename the calendar keys,
left-join monthly stock on shop, item, month and year, left-join the catalog
on the item id text, fill missing category values and code the category text
0..k-1 in code-point order.

Run as a job::

    python -m tillcast.plans.prepare --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import joins
from tillcast.operators.encode import apply_dictionary, build_dictionaries
from tillcast.operators.profile import null_profile
from tillcast.sources.schemas import CLEARED
from tillcast.sources.tables import conform_sales, read_catalog, read_sales, read_stock

CLEARED_COLUMNS = [f.name for f in CLEARED.fields]
UNKNOWN_CATEGORY = "unknown"


def joined_sales(sales: DataFrame, stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales with stock-out days and catalog attributes, before any fill or encoding."""
    base = conform_sales(sales)
    with_stock = joins.join_stock(base, stock)
    return joins.join_items(with_stock, catalog).select(CLEARED_COLUMNS)


def filled(joined: DataFrame) -> DataFrame:
    """Missing category id becomes -1 and missing category text 'unknown'."""
    return joined.withColumns(
        {
            "item_category_id": F.coalesce("item_category_id", F.lit(-1).cast("long")),
            "item_category": F.coalesce("item_category", F.lit(UNKNOWN_CATEGORY)),
        }
    )


def cleared_values(sales: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every distinct value the filled cleared rows hold, without the joins.

    Left joins keep every sales value, so sales columns come straight from the
    sales table. A catalog value appears when some sold item id matches its
    row; 'unknown' and -1 appear when a sold item has no catalog row or the
    matched row lacks the value. Only one sales column is read for this, so
    the dictionary never repeats the two large joins.
    """
    sold = sales.select(F.col("item_id").cast("string").alias("_t")).distinct()
    ids = catalog.select(F.col("item_id").alias("_cid"), "item_category_id", "item_category")
    matched = ids.join(sold, ids["_cid"] == sold["_t"], "left_semi")
    unmatched = sold.join(ids, sold["_t"] == ids["_cid"], "left_anti")
    fills = {"item_category_id": F.lit(-1).cast("long"), "item_category": F.lit(UNKNOWN_CATEGORY)}
    parts = []
    for c in columns:
        if c in fills:
            parts.append(matched.select(F.lit(c).alias("column_name"),
                                        F.coalesce(F.col(c), fills[c]).cast("string").alias("value")))
            parts.append(unmatched.select(F.lit(c).alias("column_name"),
                                          fills[c].cast("string").alias("value")).distinct())
        else:
            parts.append(sales.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare(sales: DataFrame, stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """The cleared dataset, with the category text replaced by its code.

    The text is coded in the catalog, so that the sales lines need not be moved once more for it.
    """
    dictionary = build_dictionaries(cleared_values(sales, catalog, ["item_category"]).select(
        F.col("value").alias("item_category")), ["item_category"])
    coded = apply_dictionary(catalog.fillna(UNKNOWN_CATEGORY, ["item_category"]), "item_category", dictionary)
    # One row, which holds null if every item sold has a category.
    unknown = dictionary.agg(F.max(F.when(F.col("value") == UNKNOWN_CATEGORY, F.col("code"))).alias("_unknown"))
    rows = joined_sales(sales, stock, coded).crossJoin(F.broadcast(unknown))
    return rows.withColumns({
        "item_category_id": F.coalesce("item_category_id", F.lit(-1).cast("long")),
        "item_category": F.coalesce("item_category", "_unknown"),
    }).select(CLEARED_COLUMNS)


def prepare_sales(spark: SparkSession, root: str) -> DataFrame:
    """The cleared dataset from the tables in ``root``."""
    return prepare(read_sales(spark, root), read_stock(spark, root), read_catalog(spark, root))


_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def numeric_text_sql(expr: str) -> str:
    """DuckDB form of the stock-out text parse."""
    return (f"CASE WHEN regexp_full_match(trim({expr}, ' '), {_DECIMAL_SQL}) "
            f"THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END")


CLEARED_BEFORE_FILLS_SQL = f"""
SELECT s.date, s.Month AS month, s.Year AS year, s.week, s.date_block_num, s.shop_id, s.item_id,
       s.brand_id, s.item_cnt_day, s.item_price, s.discamount, s.promo, s.promo_time, s.size_disc,
       s.spec_promo, s.loaded_at, {numeric_text_sql('st.zero_balance_days')} AS zero_stock_days,
       c.item_category_id, c.item_category
FROM sales_daily s
LEFT JOIN stock_balance st ON s.shop_id = st.store AND s.item_id = st.itemid
     AND s.Month = st.stock_month AND s.Year = st.stock_year
LEFT JOIN item_catalog c ON CAST(s.item_id AS VARCHAR) = c.item_id
"""

PREPARE_SALES_SQL = f"""
WITH j AS ({CLEARED_BEFORE_FILLS_SQL}),
f AS (SELECT * REPLACE (COALESCE(item_category_id, -1) AS item_category_id,
                        COALESCE(item_category, 'unknown') AS item_category) FROM j),
d AS (SELECT item_category, CAST(row_number() OVER (ORDER BY item_category) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT item_category FROM f))
SELECT f.* REPLACE (d.code AS item_category) FROM f JOIN d USING (item_category)
"""


def coverage_counts(sales: DataFrame, stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join coverage without materialising the multiplied join.

    Each sales line is joined to the row counts of its stock key and item id
    (both unique per key), so the joined row count is the sum of the products
    of the two multiplicities.
    """
    base = conform_sales(sales)
    stock_n = joins.stock_key_counts(stock)
    item_n = joins.item_key_counts(catalog)
    s = base.join(
        stock_n,
        (base.shop_id == stock_n.store) & (base.item_id == stock_n.itemid)
        & (base.month == stock_n.stock_month) & (base.year == stock_n.stock_year),
        "left",
    ).join(item_n.withColumnRenamed("item_id", "_cat_item"),
           base.item_id.cast("string") == F.col("_cat_item"), "left")
    lines = s.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum(F.coalesce("stock_copies", F.lit(1)) * F.coalesce("item_copies", F.lit(1))).alias("joined_rows"),
        F.count_if(F.col("stock_copies").isNull()).alias("rows_without_stock"),
        F.count_if(F.col("item_copies").isNull()).alias("rows_without_item"),
    )
    rep_stock = stock_n.agg(F.count_if(F.col("stock_copies") > 1).alias("repeated_stock_keys"))
    rep_item = item_n.agg(F.count_if(F.col("item_copies") > 1).alias("repeated_item_ids"))
    return lines.crossJoin(rep_stock).crossJoin(rep_item).select(
        F.col("sales_rows").cast("long"), F.col("joined_rows").cast("long"),
        F.col("rows_without_stock").cast("long"), F.col("rows_without_item").cast("long"),
        F.col("repeated_stock_keys").cast("long"), F.col("repeated_item_ids").cast("long"),
    )


def run(spark: SparkSession, input_root: str, output_root: str) -> dict:
    """Build the cleared dataset and write it partitioned by month block.

    Returns the coverage figures and null shares before and after the joins.
    Fails when the written row count differs from the count the join keys
    imply, i.e. when a sales row was lost or duplicated by mistake.
    """
    sales, stock, catalog = read_sales(spark, input_root), read_stock(spark, input_root), read_catalog(spark, input_root)
    coverage = coverage_counts(sales, stock, catalog).first().asDict()
    nulls_before = null_profile(sales, "sales_daily")
    nulls_after = null_profile(joined_sales(sales, stock, catalog), "cleared")
    cleared = prepare(sales, stock, catalog)
    target = f"{output_root.rstrip('/')}/cleared"
    cleared.write.mode("overwrite").partitionBy("date_block_num").parquet(target)
    written = spark.read.parquet(target).count()
    if written != coverage["joined_rows"] or written < coverage["sales_rows"]:
        raise RuntimeError(
            f"cleared dataset has {written} rows, expected {coverage['joined_rows']} "
            f"from {coverage['sales_rows']} sales rows"
        )
    shares = nulls_before.unionByName(nulls_after).collect()
    return {
        "output": target,
        "coverage": coverage,
        "null_pct": {f"{r.table_name}.{r.column_name}": r.null_pct for r in shares},
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--output", required=True, help="folder to write the cleared dataset into")
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    print(json.dumps(run(get_session("tillcast-prepare"), args.input, args.output), default=str, indent=2))


if __name__ == "__main__":
    main()


def stage_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleared dataset as a headed text stage and read it back under its declared schema."""
    import os
    import uuid

    from tillcast.session import checkpoint_dir
    from tillcast.sources.stage_files import read_stage, write_stage

    path = os.path.join(checkpoint_dir(spark), f"cleared-stage-{uuid.uuid4().hex}")
    write_stage(prepare_sales(spark, root), path)
    return read_stage(spark, path, CLEARED)


STAGE_CSV_ROUNDTRIP_SQL = PREPARE_SALES_SQL
