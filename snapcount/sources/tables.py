"""Named Parquet tables in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Selecting columns and filtering afterwards reaches the Parquet scan
    (column pruning and predicate pushdown), so callers never need to
    read whole rows.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Paths, lengths and change times of a table's files, to tell when it was rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))
