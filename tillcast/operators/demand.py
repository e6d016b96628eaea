"""Monthly demand behind the sales: stock-outs, late lines and deliveries from several sources.

Every window here runs per shop and item over monthly rows, so its size is
bounded by the calendar; the daily lines are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import block_of, block_start, clip, coerce_numeric
from tillcast.operators.windows import month_grid

PAIR = ["shop_id", "item_id"]
REACH = 3  # months of history that a row's features look back on


def lost_sales(grid: DataFrame) -> DataFrame:
    """Units missed while out of stock, from a pair's daily rate over its days in stock.

    ``grid`` holds units and zero_stock_days per shop, item and month. A pair
    that was never in stock has no rate, so its lost units and demand are null.
    """
    days = F.dayofmonth(F.last_day(block_start("date_block_num"))).cast("double")
    out_days = F.greatest(F.lit(0.0), F.least(F.coalesce("zero_stock_days", F.lit(0.0)), days))
    pair = Window.partitionBy(*PAIR)
    in_stock = F.sum(days - F.col("out_days")).over(pair)
    rate = F.when(in_stock > 0, clip(F.sum("units").over(pair) / in_stock, lower=0.0))
    return (
        grid.select(*PAIR, "date_block_num", "units", out_days.alias("out_days"))
        .withColumn("daily_rate", rate)
        .withColumn("lost_units", F.col("out_days") * F.col("daily_rate"))
        .withColumn("demand", F.col("units") + F.col("lost_units"))
    )


def _units_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("item_cnt_day"))), F.lit(0.0))


def features_in_time(sales: DataFrame, requests: DataFrame, last_block: int) -> DataFrame:
    """Rows to train on and to score whose lags hold only sales lines that had landed in time.

    A line sold in month s serves the months s+1 to s+3. For each of them one
    sum takes the lines that landed before that month began and another the
    rest, so one pass over the lines feeds all months. A line without a landing
    time never counts as landed.
    """
    landed = block_of(F.year("loaded_at"), F.month("loaded_at"))
    sums = {}
    for k in range(1, REACH + 1):
        in_time = F.coalesce(landed < F.col("date_block_num") + k, F.lit(False))
        sums |= {f"_known_{k}": _units_if(in_time), f"_late_{k}": _units_if(~in_time)}
    monthly = sales.groupBy(*PAIR, "date_block_num").agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"), *[c.alias(name) for name, c in sums.items()])
    history = month_grid(monthly, PAIR, last_block).drop("age")
    asked = requests.select(*PAIR).distinct().withColumn("date_block_num", F.lit(last_block + 1))
    rows = history.unionByName(asked, allowMissingColumns=True)

    months = Window.partitionBy(*PAIR).orderBy("date_block_num")

    def back(kind: str, k: int) -> Column:
        # A pair has a row for every month from its first one, so k months back is k rows back.
        return F.coalesce(F.lag(f"_{kind}_{k}", k).over(months), F.lit(0.0))

    known = [back("known", k) for k in range(1, REACH + 1)]
    late = [back("late", k) for k in range(1, REACH + 1)]
    return rows.select(
        *PAIR, "date_block_num", "units", known[0].alias("lag_1"), known[1].alias("lag_2"),
        (sum(known[1:], known[0]) / REACH).alias("mean_3"), sum(late[1:], late[0]).alias("late_units"))


def combined_history(sales: DataFrame, stock: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Monthly units and stock-out days from the tables and the workbooks together.

    ``workbook_rows`` are typed rows whose file lies under ``sales/`` or
    ``stock/``. Rows without shop, item or month are left out.
    """
    def under(folder: str) -> DataFrame:
        return workbook_rows.where(F.col("problem").isNull() & F.col("file_name").rlike(f"(^|/){folder}/[^/]*$"))

    sold = [*PAIR, "date_block_num", "item_cnt_day"]
    lines = sales.select(*sold, F.lit(0).alias("_book")).unionByName(under("sales").select(*sold, F.lit(1).alias("_book")))
    units = lines.dropna(subset=[*PAIR, "date_block_num"]).groupBy(*PAIR, "date_block_num").agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"),
        F.count_if(F.col("_book") == 0).alias("table_rows"),
        F.count_if(F.col("_book") == 1).alias("workbook_rows"),
    )
    balances = stock.select(
        F.col("store").alias("shop_id"), F.col("itemid").alias("item_id"), F.col("stock_month").alias("month"),
        F.col("stock_year").alias("year"), "zero_balance_days",
    ).unionByName(under("stock").select(*PAIR, "month", "year", "zero_balance_days"))
    days = balances.groupBy(*PAIR, block_of("year", "month").alias("date_block_num")).agg(
        F.max(coerce_numeric("zero_balance_days")).alias("zero_stock_days"))
    return units.join(days, [*PAIR, "date_block_num"], "left")
