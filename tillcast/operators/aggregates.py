"""Grouped sales totals and the shop and brand lookups.

Sums of quantities are net of returns (negative quantities are kept), ignore
null quantities, and are 0 for a group whose quantities are all null. Every
aggregate here is decomposable, so Spark combines partial sums map-side and a
hot shop or item adds only one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import coerce_numeric, block_of


def net_units(col: str = "item_cnt_day") -> Column:
    """Sum of a quantity, nulls ignored, 0 for an all-null group."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def units_by(sales: DataFrame, keys: list[str], with_rows: bool = True,
             drop_null_keys: list[str] | None = None) -> DataFrame:
    """Units (and optionally row counts) per group of ``keys``."""
    if drop_null_keys:
        for k in drop_null_keys:
            sales = sales.where(F.col(k).isNotNull())
    aggs = [net_units().alias("units")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return sales.groupBy(*keys).agg(*aggs)


def sales_by_date(sales: DataFrame) -> DataFrame:
    return units_by(sales, ["date"])


def sales_by_brand(sales: DataFrame) -> DataFrame:
    return units_by(sales, ["brand_id"], drop_null_keys=["brand_id"])


def promo_sales_by_date(sales: DataFrame) -> DataFrame:
    return units_by(sales.where(F.col("promo") == 1), ["date"])


def monthly_sales(sales: DataFrame) -> DataFrame:
    return units_by(sales, ["date_block_num"])


def brand_monthly_sales(sales: DataFrame) -> DataFrame:
    return units_by(sales, ["brand_id", "date_block_num"], with_rows=False,
                    drop_null_keys=["brand_id"])


def shop_monthly_sales(sales: DataFrame) -> DataFrame:
    return units_by(sales, ["shop_id", "date_block_num"], with_rows=False)


def _before(sales: DataFrame, cutoff: int | None) -> DataFrame:
    return sales if cutoff is None else sales.where(F.col("date_block_num") < cutoff)


def shop_stats(sales: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Per shop: distinct items sold and total units (rows before ``cutoff``)."""
    return (
        _before(sales, cutoff)
        .groupBy("shop_id")
        .agg(
            F.count_distinct("item_id").alias("unique_items_per_shop"),
            net_units().alias("total_sales_per_shop"),
        )
    )


def brand_stats(sales: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Per brand: distinct items, total units, and row means of price and discount."""
    return (
        _before(sales, cutoff)
        .where(F.col("brand_id").isNotNull())
        .groupBy("brand_id")
        .agg(
            F.count_distinct("item_id").alias("unique_items_per_brand"),
            net_units().alias("total_sales_per_brand"),
            F.avg("item_price").alias("avg_price_per_brand"),
            F.avg("discamount").alias("avg_discount_per_brand"),
        )
    )


def returns_summary(sales: DataFrame) -> DataFrame:
    """Per shop: returned against sold units; null and zero quantities count in neither."""
    q = F.col("item_cnt_day")
    returned = F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0.0))
    sold = F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0))
    return (
        sales.groupBy("shop_id")
        .agg(
            F.count_if(q < 0).alias("return_rows"),
            returned.alias("returned_units"),
            sold.alias("sold_units"),
        )
        .withColumn("return_share", F.try_divide("returned_units", F.nullif("sold_units", F.lit(0.0))))
    )


def promo_uplift(sales: DataFrame) -> DataFrame:
    """Per brand: mean units per line on and off promotion, and their ratio."""
    q = F.col("item_cnt_day")
    out = (
        sales.where(F.col("brand_id").isNotNull() & q.isNotNull())
        .groupBy("brand_id")
        .agg(
            F.count_if(F.col("promo") == 1).alias("promo_rows"),
            F.count_if(F.col("promo") == 0).alias("plain_rows"),
            F.avg(F.when(F.col("promo") == 1, q)).alias("promo_mean"),
            F.avg(F.when(F.col("promo") == 0, q)).alias("plain_mean"),
        )
    )
    return out.withColumn(
        "uplift", F.try_divide("promo_mean", F.nullif("plain_mean", F.lit(0.0)))
    )


def stock_month_days(stock: DataFrame) -> DataFrame:
    """Largest parsed stock-out day count per shop, item, year and month.

    Repeated stock keys collapse to one row here, so a later join against
    sales cannot multiply sales rows.
    """
    return (
        stock.groupBy("store", "itemid", "stock_year", "stock_month")
        .agg(F.max(coerce_numeric("zero_balance_days")).alias("zero_stock_days"))
    )


def stockout_band(days: Column) -> Column:
    """Band of a month's stock-out days; fractional days fall in their ceiling's band."""
    d = F.ceil(days)
    return (
        F.when(days.isNull(), "unknown")
        .when(d <= 0, "none")
        .when(d <= 7, "1-7")
        .when(d <= 14, "8-14")
        .otherwise("15+")
    )


def stockout_impact(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Mean monthly units per shop and item, grouped by stock-out band."""
    monthly = sales.groupBy("shop_id", "item_id", "Year", "Month").agg(net_units().alias("units"))
    days = stock_month_days(stock)
    joined = monthly.join(
        days,
        (monthly.shop_id == days.store) & (monthly.item_id == days.itemid)
        & (monthly.Year == days.stock_year) & (monthly.Month == days.stock_month),
        "left",
    )
    return (
        joined.groupBy(stockout_band(F.col("zero_stock_days")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.avg("units").alias("mean_units"),
            F.sum("units").alias("total_units"),
        )
    )


def late_row_audit(sales: DataFrame, late_days: int = 8, base_year: int = 2018) -> DataFrame:
    """Per month block: late rows, rows landing after the block closed, and delay spread."""
    from tillcast.functions.columns import block_start, delay_days

    # Delays are whole days within the life of the feed, so the exact
    # percentile's buffer (one entry per distinct delay) stays small.
    delay = delay_days("date", "loaded_at")
    close = block_start(F.col("date_block_num") + 2, base_year)
    return (
        sales.select(
            "date_block_num",
            delay.alias("delay_days"),
            (F.col("loaded_at").cast("date") >= close).alias("after_close"),
        )
        .groupBy("date_block_num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") >= late_days).alias("late_rows"),
            F.count_if("after_close").alias("after_close_rows"),
            F.max("delay_days").alias("max_delay_days"),
            F.percentile("delay_days", 0.99).alias("p99_delay_days"),
        )
    )


def month_block(year_col: str = "Year", month_col: str = "Month") -> Column:
    return block_of(year_col, month_col)
