"""Declared schemas of the input tables and of the stage tables built from them.

Every reader passes one of these instead of inferring types, so a malformed
file fails loudly (or yields nulls under a permissive mode) rather than
silently changing a column's type between runs.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Daily sales lines as delivered (one row per delivered line, repeats possible).
SALES_DAILY = _schema(
    ("date", DateType()),
    ("Month", IntegerType()),
    ("Year", IntegerType()),
    ("week", IntegerType()),
    ("date_block_num", IntegerType()),
    ("shop_id", LongType()),
    ("item_id", LongType()),
    ("brand_id", LongType()),
    ("item_cnt_day", DoubleType()),
    ("item_price", DoubleType()),
    ("discamount", DoubleType()),
    ("promo", IntegerType()),
    ("promo_time", DoubleType()),
    ("size_disc", DoubleType()),
    ("spec_promo", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

# Monthly stock-out days per shop and item; the count is kept as exported text.
STOCK_BALANCE = _schema(
    ("store", LongType()),
    ("itemid", LongType()),
    ("stock_month", IntegerType()),
    ("stock_year", IntegerType()),
    ("zero_balance_days", StringType()),
)

# Item attributes; the id is text because the export writes it that way.
ITEM_CATALOG = _schema(
    ("item_id", StringType()),
    ("brand_id", LongType()),
    ("item_category_id", LongType()),
    ("item_category", StringType()),
)

# Raw lines of catalog update files, bytes as delivered.
CATALOG_FEED = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("raw", BinaryType()),
)

# Shop-item pairs to forecast.
FORECAST_REQUESTS = _schema(
    ("ID", LongType()),
    ("date_block_num", IntegerType()),
    ("shop_id", LongType()),
    ("item_id", LongType()),
    ("item_cnt_month", DoubleType()),
)

# Rows of sales and stock workbooks under shared names; stock sheets fill zero_balance_days.
WORKBOOK_ROWS = _schema(
    ("file_name", StringType()),
    ("sheet_row", IntegerType()),
    ("problem", StringType()),
    ("date", DateType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("date_block_num", IntegerType()),
    ("shop_id", LongType()),
    ("item_id", LongType()),
    ("brand_id", LongType()),
    ("item_cnt_day", DoubleType()),
    ("item_price", DoubleType()),
    ("discamount", DoubleType()),
    ("promo", IntegerType()),
    ("promo_time", DoubleType()),
    ("size_disc", DoubleType()),
    ("spec_promo", IntegerType()),
    ("zero_balance_days", StringType()),
)

INPUT_SCHEMAS = {
    "sales_daily": SALES_DAILY,
    "stock_balance": STOCK_BALANCE,
    "item_catalog": ITEM_CATALOG,
    "catalog_feed": CATALOG_FEED,
    "forecast_requests": FORECAST_REQUESTS,
}

# Sales columns under the shared lower-case key names (Month/Year renamed).
SALES_COLUMNS = [
    "date", "month", "year", "week", "date_block_num", "shop_id", "item_id",
    "brand_id", "item_cnt_day", "item_price", "discamount", "promo",
    "promo_time", "size_disc", "spec_promo", "loaded_at",
]

# The cleared dataset: sales with stock-out days and item attributes attached.
CLEARED = _schema(
    ("date", DateType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("date_block_num", IntegerType()),
    ("shop_id", LongType()),
    ("item_id", LongType()),
    ("brand_id", LongType()),
    ("item_cnt_day", DoubleType()),
    ("item_price", DoubleType()),
    ("discamount", DoubleType()),
    ("promo", IntegerType()),
    ("promo_time", DoubleType()),
    ("size_disc", DoubleType()),
    ("spec_promo", IntegerType()),
    ("loaded_at", TimestampNTZType()),
    ("zero_stock_days", DoubleType()),
    ("item_category_id", LongType()),
    ("item_category", IntegerType()),
)

# The final feature table used for training.
FEATURES = _schema(
    ("month", IntegerType()),
    ("date_block_num", IntegerType()),
    ("shop_id", LongType()),
    ("item_id", LongType()),
    ("brand_id", LongType()),
    ("item_cnt_day", DoubleType()),
    ("item_price", DoubleType()),
    ("discamount", DoubleType()),
    ("promo", IntegerType()),
    ("size_disc", DoubleType()),
    ("spec_promo", IntegerType()),
    ("zero_stock_days", DoubleType()),
    ("item_category_id", LongType()),
    ("item_category", IntegerType()),
    ("day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("week_of_year", IntegerType()),
    ("lag_1_months", DoubleType()),
    ("lag_2_months", DoubleType()),
    ("rolling_mean_3_months", DoubleType()),
    ("log_item_price", DoubleType()),
)

LABEL = "item_cnt_day"
