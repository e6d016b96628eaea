"""Stage files between jobs: headed comma-separated text under a declared schema.

Text stages lose types, so the reader never infers them: it takes the
declared schema of the stage. Timestamps without a time zone are written with
microseconds and read back with the same pattern, so no setting of the
session (time zone included) changes a value on the way through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_PATTERN = "yyyy-MM-dd"


def write_stage(df: DataFrame, path: str) -> None:
    """Write headed comma-separated text (no index column), compressed by gzip; nulls as empty fields."""
    (df.write.mode("overwrite").option("header", True).option("timestampNTZFormat", NTZ_PATTERN)
     .option("dateFormat", DATE_PATTERN).option("compression", "gzip").csv(path))


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stage written by :func:`write_stage` with its declared schema (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("timestampNTZFormat", NTZ_PATTERN).option("dateFormat", DATE_PATTERN)
            .option("enforceSchema", False).csv(path))
