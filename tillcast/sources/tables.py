"""Readers for the input tables.

Tables are Parquet files named ``<table>.parquet`` under one folder. Every
read passes the declared schema so that column pruning and filter pushdown
reach the scan and no job depends on type inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_daily")


def read_stock(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_balance")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_catalog")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_feed")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_requests")


def conform_sales(sales: DataFrame) -> DataFrame:
    """Rename the sales calendar columns to the shared lower-case key names."""
    return sales.withColumnsRenamed({"Month": "month", "Year": "year"})


def conform_stock(stock: DataFrame) -> DataFrame:
    """Rename the stock key columns to the names used by the sales table."""
    return stock.withColumnsRenamed(
        {"store": "shop_id", "itemid": "item_id", "stock_month": "month", "stock_year": "year"}
    )


CP1251_NAMES = ("cp1251", "windows-1251")


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Read headed delimited text. With no schema, types are inferred (slow path).

    cp1251 text (which the CSV reader's charset list lacks) is read as
    ISO-8859-1 - cp1251 keeps ASCII, so delimiters and quotes parse the same -
    and its text columns are then translated to the cp1251 characters.
    """
    cp1251 = encoding.lower() in CP1251_NAMES
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("encoding", "ISO-8859-1" if cp1251 else encoding))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if not cp1251:
        return df
    from pyspark.sql.types import StringType

    from tillcast.sources.catalog_feed import latin1_to_cp1251

    return df.withColumns({f.name: latin1_to_cp1251(F.col(f"`{f.name}`"))
                           for f in df.schema.fields if isinstance(f.dataType, StringType)})


def plain_decimal(col) -> "F.Column":
    """An integer column written as plain decimal digits (no '.0', no padding)."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
