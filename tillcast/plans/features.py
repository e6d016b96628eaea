"""The final feature table: calendar parts, per-item history, fills, outlier fences, log price.

Per item, rows are ordered by date, loaded_at, zero_stock_days,
item_category_id and item_category (nulls first; remaining columns break
ties between otherwise equal rows). The history features are row-based:

* ``lag_1_months``, ``lag_2_months`` – quantity 1 and 2 rows earlier for the item;
* ``rolling_mean_3_months`` – mean of the item's previous three quantities when
  all three exist, else the item's latest earlier such mean, else 0.

Then price, discount and promotion length are fenced in turn at 1.5 IQR over
the surviving rows. Run as a job::

    python -m tillcast.plans.features --input <tables folder> --output <folder>
"""

from __future__ import annotations

import argparse
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import calendar_parts, log_price
from tillcast.operators.ordering import in_ranges, range_fill, range_lags, trailing_mean
from tillcast.operators.profile import column_fences, fence_filter
from tillcast.plans import prepare as prep
from tillcast.session import cut_lineage
from tillcast.sources.schemas import FEATURES
from tillcast.sources.tables import read_catalog, read_sales, read_stock

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
ITEM_ORDER = ["item_id", "date", "loaded_at", "zero_stock_days", "item_category_id", "item_category"]
HISTORY_ORDER = ITEM_ORDER + [c for c in prep.CLEARED_COLUMNS if c not in ITEM_ORDER]
FENCED = ["item_price", "discamount", "promo_time"]
FIRST_BLOCK, LAST_BLOCK = 0, 25


def history_features(cleared: DataFrame) -> DataFrame:
    """Per-item row lags and rolling mean, with nulls filled; the row count is unchanged.

    The ordered rows are stored once; steps that read only some columns of the result,
    as the fences do, read only these from the store.
    """
    ordered = in_ranges(cleared, HISTORY_ORDER)
    lagged = range_lags(ordered, "item_cnt_day", [1, 2, 3], key="item_id",
                        names={1: "lag_1_months", 2: "lag_2_months", 3: "_lag_3"})
    rolled = lagged.withColumn("_rm", trailing_mean(["lag_1_months", "lag_2_months", "_lag_3"]))
    carried = range_fill(rolled, "_rm", "rolling_mean_3_months", key="item_id")
    return carried.withColumns(
        {
            "lag_1_months": F.coalesce("lag_1_months", F.lit(0.0)),
            "lag_2_months": F.coalesce("lag_2_months", F.lit(0.0)),
            "rolling_mean_3_months": F.coalesce("rolling_mean_3_months", F.lit(0.0)),
            "zero_stock_days": F.coalesce("zero_stock_days", F.lit(0.0)),
        }
    ).drop("_range", "_place", "_lag_3", "_rm")


def fit_fences(df: DataFrame, columns=FENCED, approximate: bool = False,
               learn_from: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Fence each column in turn, each on the rows the previous fences kept.

    Returns the rows kept and the fences, one row per column. With ``learn_from``
    the quartiles come only from rows that meet it; the fences apply to all rows.
    """
    out, fitted = df, []
    for c in columns:
        fitted.append(column_fences(out if learn_from is None else out.where(learn_from), c, approximate))
        out = fence_filter(out, c, fitted[-1])
    return out, reduce(DataFrame.unionByName, fitted)


def finish(df: DataFrame) -> DataFrame:
    """Calendar parts, log price, dropped columns and the modelled block range."""
    cal = calendar_parts("date")
    out = df.withColumns(
        {
            "day": cal["day"],
            "day_of_week": cal["day_of_week"],
            "week_of_year": cal["week_of_year"],
            "log_item_price": log_price("item_price"),
        }
    ).where(F.col("date_block_num").between(FIRST_BLOCK, LAST_BLOCK))
    return out.select(FEATURE_COLUMNS)


def build(cleared: DataFrame, approximate_fences: bool = False) -> DataFrame:
    """Cleared dataset to the final feature table."""
    return finish(fit_fences(history_features(cleared), approximate=approximate_fences)[0])


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The final feature table from the tables in ``root``."""
    cleared = prep.prepare(read_sales(spark, root), read_stock(spark, root), read_catalog(spark, root))
    return build(cleared)


_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in HISTORY_ORDER)


def _fence_sql(source: str, column: str, learn_from: str) -> str:
    return (f"SELECT s.* FROM {source} s, (SELECT quantile_cont({column}, 0.25) AS q1, "
            f"quantile_cont({column}, 0.75) AS q3 FROM {source} WHERE {learn_from}) q "
            f"WHERE s.{column} BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)")


def features_sql(learn_from: str = "true") -> str:
    """The feature table, its fences learned from the rows that meet ``learn_from``."""
    return f"""
WITH c AS ({prep.PREPARE_SALES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {_ORDER_SQL}) AS rn FROM c),
l AS (SELECT *, lag(item_cnt_day, 1) OVER w AS lag_1_months, lag(item_cnt_day, 2) OVER w AS lag_2_months,
             CASE WHEN COUNT(item_cnt_day) OVER w3 = 3 THEN AVG(item_cnt_day) OVER w3 END AS rm
      FROM o WINDOW w AS (PARTITION BY item_id ORDER BY rn),
                    w3 AS (PARTITION BY item_id ORDER BY rn ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
f AS (SELECT * REPLACE (COALESCE(lag_1_months, 0.0) AS lag_1_months, COALESCE(lag_2_months, 0.0) AS lag_2_months,
                        COALESCE(zero_stock_days, 0.0) AS zero_stock_days),
             COALESCE(last_value(rm IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY rn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS rolling_mean_3_months
      FROM l),
p1 AS ({_fence_sql('f', 'item_price', learn_from)}),
p2 AS ({_fence_sql('p1', 'discamount', learn_from)}),
p3 AS ({_fence_sql('p2', 'promo_time', learn_from)})
SELECT month, date_block_num, shop_id, item_id, brand_id, item_cnt_day, item_price, discamount, promo,
       size_disc, spec_promo, zero_stock_days, item_category_id, item_category,
       CAST(dayofmonth(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year, lag_1_months, lag_2_months, rolling_mean_3_months,
       ln(1 + CASE WHEN item_price < 1e-6 THEN 1e-6 ELSE item_price END) AS log_item_price
FROM p3 WHERE date_block_num BETWEEN 0 AND 25
"""


BUILD_FEATURES_SQL = features_sql()


def run(spark: SparkSession, input_root: str, output_root: str) -> dict:
    """Build the feature table and write it partitioned by month block.

    Checks that the history features keep every cleared row before fencing.
    """
    cleared = prep.prepare(read_sales(spark, input_root), read_stock(spark, input_root),
                           read_catalog(spark, input_root))
    cleared = cut_lineage(cleared)
    before = cleared.count()
    history = history_features(cleared)
    after = history.count()
    if before != after:
        raise RuntimeError(f"history features changed the row count: {before} -> {after}")
    final = finish(fit_fences(history)[0])
    target = f"{output_root.rstrip('/')}/features"
    final.write.mode("overwrite").partitionBy("date_block_num").parquet(target)
    return {"output": target, "cleared_rows": before, "feature_rows": spark.read.parquet(target).count()}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--output", required=True, help="folder to write the feature table into")
    args = parser.parse_args(argv)
    from tillcast.session import get_session

    print(json.dumps(run(get_session("tillcast-features"), args.input, args.output), indent=2))


if __name__ == "__main__":
    main()
