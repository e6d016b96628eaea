"""Left outer equi-joins that attach stock-out days and item attributes to sales lines.

Both are plain shuffle joins; adaptive execution turns a side that proves
small at run time into a broadcast and splits skewed join partitions (a hot
shop or item), so no side is broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import coerce_numeric, plain_text

STOCK_KEYS = [("shop_id", "store"), ("item_id", "itemid"), ("month", "stock_month"), ("year", "stock_year")]


def join_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach parsed stock-out days on shop, item, month and year.

    ``sales`` uses the shared key names (month, year). Unmatched rows get a
    null count; a stock key present twice yields two rows, as a left join does.
    """
    right = stock.select(
        *[F.col(r).alias(f"_s_{r}") for _, r in STOCK_KEYS],
        coerce_numeric("zero_balance_days").alias("zero_stock_days"),
    )
    cond = None
    for left_col, right_col in STOCK_KEYS:
        c = sales[left_col] == right[f"_s_{right_col}"]
        cond = c if cond is None else cond & c
    return sales.join(right, cond, "left").drop(*[f"_s_{r}" for _, r in STOCK_KEYS])


def join_items(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach category id and name where the item id, as plain digits, equals the catalog text.

    The catalog's own brand column is dropped: the brand recorded on the
    sales line wins. No trimming is applied, so '5 ' and '5.0' do not match.
    """
    right = catalog.select(
        F.col("item_id").alias("_c_item"), "item_category_id", "item_category"
    )
    return sales.join(right, plain_text(sales["item_id"]) == right["_c_item"], "left").drop("_c_item")


def stock_key_counts(stock: DataFrame) -> DataFrame:
    """Rows per stock key: the multiplicity a sales line gets in the stock join."""
    return stock.groupBy(*[r for _, r in STOCK_KEYS]).agg(F.count(F.lit(1)).alias("stock_copies"))


def item_key_counts(catalog: DataFrame) -> DataFrame:
    """Rows per catalog item id text: the multiplicity a sales line gets in the item join."""
    return catalog.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_copies"))


def attach_group_stats(df: DataFrame, shop: DataFrame, brand: DataFrame,
                       fill: float | None = 0.0) -> DataFrame:
    """Join fitted shop and brand lookups; keys unseen when fitting get ``fill``."""
    out = df.join(shop, "shop_id", "left").join(brand, "brand_id", "left")
    if fill is None:
        return out
    cols = [c for c in shop.columns if c != "shop_id"] + [c for c in brand.columns if c != "brand_id"]
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(fill))) for c in cols})
