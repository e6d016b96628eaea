"""Complete forecast requests with what is known of their shop and item before the month asked for.

Sales are first reduced to one row per shop, item and month, so the joins with
the requests never meet the raw lines, and a hot item meets one row per shop and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.aggregates import net_units, stock_month_days

BASE_YEAR = 2018
PAIR = ["shop_id", "item_id"]


def _latest(value: str) -> Column:
    """The non-null ``value`` of the largest date, then loaded_at, then value, with these."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct("date", "loaded_at", value)))


def _units(nearest: int, farthest: int) -> Column:
    """Units sold ``nearest`` to ``farthest`` months before the request's block."""
    distance = F.col("date_block_num") - F.col("_block")
    return F.coalesce(F.sum(F.when(distance.between(nearest, farthest), F.col("units"))), F.lit(0.0))


def completed(requests: DataFrame, sales: DataFrame, stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per request: month lags, latest price and brand, category and stock-out days.

    Only sales of blocks before the request's count. ``catalog`` holds one row per item.
    The price is the shop's own latest one, else the item's latest in any shop;
    ``price_source`` says which.
    """
    monthly = sales.groupBy(*PAIR, F.col("date_block_num").alias("_block")).agg(
        net_units().alias("units"), _latest("item_price").alias("_price"), _latest("brand_id").alias("_brand"))
    asked = requests.select(*PAIR, "date_block_num").distinct()
    earlier = F.col("_block") < F.col("date_block_num")
    in_shop = asked.join(monthly, PAIR).where(earlier).groupBy(*PAIR, "date_block_num").agg(
        _units(1, 1).alias("lag_1"), _units(2, 2).alias("lag_2"), (_units(1, 3) / 3).alias("mean_3"),
        F.max("_price").alias("_shop_price"))
    by_item = monthly.groupBy("item_id", "_block").agg(F.max("_price").alias("_price"), F.max("_brand").alias("_brand"))
    anywhere = asked.select("item_id", "date_block_num").distinct().join(by_item, "item_id").where(earlier).groupBy(
        "item_id", "date_block_num").agg(F.max("_price").alias("_item_price"), F.max("_brand").alias("_item_brand"))
    days = stock_month_days(stock).where("stock_month between 1 and 12").select(
        F.col("store").alias("shop_id"), F.col("itemid").alias("item_id"), "zero_stock_days",
        ((F.col("stock_year") - BASE_YEAR) * 12 + F.col("stock_month")).alias("date_block_num"))
    items = catalog.select("item_id", F.col("brand_id").alias("_catalog_brand"), "item_category_id")
    own, other = F.col("_shop_price.item_price"), F.col("_item_price.item_price")
    return (requests.join(in_shop, [*PAIR, "date_block_num"], "left")
            .join(anywhere, ["item_id", "date_block_num"], "left")
            .join(days, [*PAIR, "date_block_num"], "left")
            .join(items, "item_id", "left")
            .select(
                "ID", "date_block_num", *PAIR, (F.pmod("date_block_num", F.lit(12)) + 1).cast("int").alias("month"),
                F.coalesce("_item_brand.brand_id", "_catalog_brand").alias("brand_id"),
                F.coalesce("item_category_id", F.lit(-1)).cast("long").alias("item_category_id"),
                F.coalesce(own, other).alias("item_price"),
                F.when(own.isNotNull(), "shop").when(other.isNotNull(), "item").otherwise("none").alias("price_source"),
                "zero_stock_days",
                *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("lag_1", "lag_2", "mean_3")]))
