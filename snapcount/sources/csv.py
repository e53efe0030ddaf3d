"""CSV folders: the study's exports and reloads.

Spark's CSV reader does the parsing; these helpers fix the options each
step of the studies relies on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The trimmed export of the forest study and the live feed files: nine
# fields bound by position, all nullable.
TRIMMED_SCHEMA = StructType(
    [
        StructField("game_id", LongType(), True),
        StructField("pos_team", StringType(), True),
        StructField("def_team", StringType(), True),
        StructField("yardline_100", LongType(), True),
        StructField("yds_till_first", LongType(), True),
        StructField("half_sec_remaining", LongType(), True),
        StructField("score_differential", LongType(), True),
        StructField("pos_team_timeouts", LongType(), True),
        StructField("play_type", StringType(), True),
    ]
)


def read_csv_inferred(
    spark: SparkSession, path: str, null_value: str | None = "NA", drop_malformed: bool = True
) -> DataFrame:
    """Headed CSV with inferred types.

    A leading byte-order mark is stripped by the reader; leading blanks of
    fields are ignored; ``null_value`` (``NA`` by default) reads as null.
    Inference scans the data once, so prefer :func:`read_csv_typed` where
    the schema is known.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("encoding", "UTF-8")
        .option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType = TRIMMED_SCHEMA,
    null_value: str | None = None,
    persist: bool = True,
) -> DataFrame:
    """Headed CSV bound by position to ``schema``; malformed lines dropped.

    The header's names are ignored (``enforceSchema``), so a file whose
    last column is named ``label`` still binds to ``play_type``. Spark's
    CSV parser only converts the columns a query needs, so whether a line
    counts as malformed can depend on the projection; parsing every column
    once and persisting that full scan makes counts and listings agree.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("mode", "DROPMALFORMED")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    if persist:
        # Force every column to be parsed so malformed lines are judged on
        # the whole line, then keep that result for all later uses.
        df = df.select(
            *[F.col(f.name) for f in schema.fields]
        ).persist()
    return df


# How null is written, so that empty text and ``NA`` stay text.
NULL_TEXT = "\\N"
# Spark trims values on writing by default; quoted and untrimmed, text comes back as it was.
UNCHANGED_TEXT = {
    "header": True, "quoteAll": True, "nullValue": NULL_TEXT, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False
}


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What :func:`write_csv` or :func:`write_ordered_csv` wrote, unchanged."""
    return spark.read.schema(schema).option("header", True).option("nullValue", NULL_TEXT).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, replacing its old content."""
    df.write.mode(mode).options(**UNCHANGED_TEXT).csv(path)


def write_ordered_csv(df: DataFrame, path: str, key: str | Sequence[str], max_files: int) -> None:
    """Write at most ``max_files`` headed CSV files, each one contiguous key range.

    Range partitioning samples the key to choose ``max_files`` ranges and
    shuffles once; sorting within each partition then orders each file.
    File ``part-i`` holds range ``i``, so file order is key order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    (
        df.repartitionByRange(max_files, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .options(**UNCHANGED_TEXT)
        .csv(path)
    )
