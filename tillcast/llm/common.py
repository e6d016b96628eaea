"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillcast.session import checkpoint_dir


#: A table of at most so many rows is sent to all executors; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def sized(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its rows, a few numbers each, are counted to be few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def fold(key: Column, parts: int) -> Column:
    """CRC-32 of the key's text modulo ``parts``; a missing key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table stays in that folder; later stages read it after an executor is lost
    instead of computing it again.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
