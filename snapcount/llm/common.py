"""Steps the corpus operators share: intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.session import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    The table cuts the lineage, survives lost executors, and tells the
    planner its size. It stays until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def plan_bytes(df: DataFrame) -> int:
    """The planner's size estimate of a stored table, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table with a broadcast hint if it is within ``limit``, else as it is.

    Beyond the limit Spark shuffles both sides, with the same result.
    """
    return F.broadcast(df) if plan_bytes(df) <= limit else df


def ascii_lower(column):
    """Lower-case A-Z only."""
    return F.translate(column, UPPER, UPPER.lower())

