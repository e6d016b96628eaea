"""Label encoding: code distinct values 0..k-1 in code-point order of their text.

The dictionary is built from the distinct values with the distributed dense
index, so it scales with the number of distinct values (item ids grow with
the data) without a single-partition window. Applying it is a left join;
values missing from the dictionary code as -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.ordering import dense_index


def dictionary_from_values(values: DataFrame) -> DataFrame:
    """Codes for a long (column_name, value) table of text values (nulls ignored)."""
    distinct = values.where(F.col("value").isNotNull()).distinct()
    indexed = dense_index(distinct, ["column_name", "value"], name="_pos")
    starts = indexed.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return indexed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("code")
    )


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code) for every distinct non-null text value of each column.

    Spark compares strings by their UTF-8 bytes, which is code-point order,
    so '10' sorts before '2' and case, padding and Unicode form all matter.
    """
    parts = None
    for c in columns:
        part = df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        parts = part if parts is None else parts.unionByName(part)
    return dictionary_from_values(parts)


def apply_dictionary(df: DataFrame, column: str, dictionary: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``out``) with its code; unseen values get -1, null stays null."""
    codes = dictionary.where(F.col("column_name") == column).select(
        F.col("value").alias("_enc_value"), F.col("code").alias("_enc_code")
    )
    joined = df.join(codes, F.col(column).cast("string") == F.col("_enc_value"), "left")
    target = out or column
    code = F.when(F.col(column).isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("_enc_code"), F.lit(-1))
    )
    return joined.withColumn(target, code).drop("_enc_value", "_enc_code")
