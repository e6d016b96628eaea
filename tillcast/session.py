"""Session helpers.

Jobs run inside whatever session the caller owns; these helpers only fill in
settings that are unset, never override a cluster's configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "tillcast", master: str | None = None, checkpoint_folder: str | None = None) -> SparkSession:
    """Return the active session, or build a local one for scripts and tests."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_folder:
        builder = builder.config("spark.checkpoint.dir", checkpoint_folder)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    There is no fallback: a folder on one machine would be lost with it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result is read several times (fold loops, fences) or where a
    recomputation after a lost executor would be expensive.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
