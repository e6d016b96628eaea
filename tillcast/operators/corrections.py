"""Corrections of mistyped prices and of item categories spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillcast.operators.encode import apply_dictionary, build_dictionaries
from tillcast.operators.quantiles import exact_quantiles
from tillcast.session import cut_lineage

TIE = 1e-12  # relative rounding error within which two factors fit equally well


def price_factor(price: Column, usual: Column) -> Column:
    """How many times too large a price was typed: 0.001, 0.01, 1, 100 or 1000.

    The factor that brings the price closest to the usual one by ratio, so the
    borders lie at the geometric means of neighbouring factors. On a border the
    factor nearer to 1 holds, and without a price above 0 the factor is 1.
    """
    ratio = price / usual
    near, far = 10 * (1 + TIE), 10 ** 2.5 * (1 + TIE)
    return (
        F.when((price > 0) & (ratio > far), 1000.0)
        .when((price > 0) & (ratio > near), 100.0)
        .when((price > 0) & (ratio < 1 / far), 0.001)
        .when((price > 0) & (ratio < 1 / near), 0.01)
        .otherwise(1.0)
    )


def repaired_prices(sales: DataFrame) -> DataFrame:
    """Every sales line with its item's median price, the factor it was mistyped by and the repaired price."""
    priced = sales.where(F.col("item_price") > 0).select("item_id", F.col("item_price").alias("value"))
    usual = exact_quantiles(priced, ["item_id"], [0.5]).select("item_id", F.col("quantiles")[0].alias("usual_price"))
    return (
        sales.join(usual, "item_id", "left").select(*sales.columns, "usual_price")
        .withColumn("factor", price_factor(F.col("item_price"), F.col("usual_price")))
        .withColumn("repaired_price", F.col("item_price") / F.col("factor"))
    )


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Composed Unicode form in lower case, ё as е, white space as single spaces; empty names are null."""
    def fold(name):
        if name is None:
            return None
        return " ".join(unicodedata.normalize("NFC", name).lower().replace("ё", "е").split()) or None
    return names.map(fold)


def unified_categories(catalog: DataFrame) -> DataFrame:
    """One clean category per item: spellings folded, missing ids and names filled from other items.

    A missing id is the one most often found with the name, a missing name the
    one most often found with the id; the smallest wins a tie. What nothing
    fills is -1 and 'unknown'.
    """
    items = cut_lineage(catalog.select(
        "item_id", "item_category_id", folded_name("item_category").alias("item_category")))
    # Counted per id and name first, so a category that holds most items adds one row per task.
    uses = items.dropna().groupBy("item_category_id", "item_category").agg(F.count(F.lit(1)).alias("n"))
    ids = uses.groupBy("item_category").agg(
        F.min_by("item_category_id", F.struct(-F.col("n"), "item_category_id")).alias("_id"))
    names = uses.groupBy("item_category_id").agg(
        F.min_by("item_category", F.struct(-F.col("n"), "item_category")).alias("_name"))
    both = items.join(ids, "item_category", "left").join(names, "item_category_id", "left")
    no_id, no_name = F.col("item_category_id").isNull(), F.col("item_category").isNull()
    filled = both.select(
        "item_id",
        F.coalesce("item_category_id", "_id", F.lit(-1)).alias("item_category_id"),
        F.coalesce("item_category", "_name", F.lit("unknown")).alias("item_category"),
        F.when(no_id & F.col("_id").isNotNull(), "id").when(no_name & F.col("_name").isNotNull(), "name")
        .otherwise("none").alias("filled"))
    coded = apply_dictionary(filled, "item_category", build_dictionaries(filled, ["item_category"]), "category_code")
    return coded.select("item_id", "item_category_id", "item_category", "category_code", "filled")
