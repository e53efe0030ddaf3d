"""CSV round trips of the studies: raw export trimming, reload, scored export, feed staging.

Each job writes a headed CSV folder (replacing old content) and returns
what reading that folder back gives, so a caller sees exactly what a
later reader will.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from snapcount.operators import prepare
from snapcount.sources.csv import NULL_TEXT, TRIMMED_SCHEMA, read_back, read_csv_inferred, read_csv_typed, write_csv, write_ordered_csv

log = logging.getLogger(__name__)

# The trimmed export as written: the label column keeps its export name.
EXPORT_SCHEMA = StructType(
    [f if f.name != "play_type" else StructField("label", f.dataType, True) for f in TRIMMED_SCHEMA.fields]
)


def trim_raw_export(spark: SparkSession, raw_csv: str, out: str, null_value: str = "NA") -> DataFrame:
    """Trim the raw play-by-play CSV export and write the forest study's CSV folder.

    Reads with a header, inferred types and ``null_value`` for null, ignoring leading blanks and
    dropping malformed lines; keeps games after the forest cut and the
    four export labels; renames nine columns; writes ``out``.
    """
    raw = read_csv_inferred(spark, raw_csv, null_value=null_value)
    write_csv(prepare.forest_trim(raw), out)
    return read_back(spark, out, EXPORT_SCHEMA)


def reload_trimmed(spark: SparkSession, trimmed_csv: str) -> DataFrame:
    """Read the trimmed folder back under the fixed nine-column schema, cached, and count it."""
    df = read_csv_typed(spark, trimmed_csv, TRIMMED_SCHEMA, null_value=NULL_TEXT, persist=True)
    n = df.count()
    log.info("reloaded %d trimmed plays from %s", n, trimmed_csv)
    return df


def read_study_csv(spark: SparkSession, path: str) -> DataFrame:
    """The batch study's hand-trimmed CSV: header (maybe with a byte-order mark), ``NA`` null.

    Types are inferred; integer columns are widened to bigint. A mark the
    reader left on the first column name is removed.
    """
    df = read_csv_inferred(spark, path, null_value="NA")
    renames = {c: c.lstrip("\ufeff").strip() for c in df.columns}
    df = df.select(*[F.col(f"`{c}`").alias(n) for c, n in renames.items()])
    casts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, IntegerType):
            casts[f.name] = F.col(f.name).cast("bigint")
    return df.withColumns(casts) if casts else df


def study_model_table_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The batch study's model table from its CSV input."""
    return prepare.study_model_table(prepare.study_clean(read_study_csv(spark, path)))


EXPORT_PROB_COLUMNS = ("p_field_goal", "p_pass", "p_punt", "p_run")


def export_scored(scored: DataFrame, out: str) -> DataFrame:
    """Write scored plays with one probability column per class; return the read-back rows."""
    flat = scored.select(
        "game_id",
        "pos_team",
        "def_team",
        "yardline_100",
        "yds_till_first",
        "half_sec_remaining",
        "score_differential",
        "play_type",
        *[F.col("probability")[i].alias(name) for i, name in enumerate(EXPORT_PROB_COLUMNS)],
        "predicted",
    )
    write_csv(flat, out)
    return read_back(scored.sparkSession, out, flat.schema)


def stage_test_feed(test: DataFrame, out: str, max_files: int = 20) -> DataFrame:
    """Write test plays as at most ``max_files`` CSV files, each one contiguous range of game ids.

    Returns the rows read back with ``file_rank``, the 1-based rank of the
    file holding them. The file list (at most ``max_files`` names) is the
    only thing collected.
    """
    spark = test.sparkSession
    write_ordered_csv(test, out, "game_id", max_files)
    back = read_back(spark, out, TRIMMED_SCHEMA).withColumn(
        "_file", F.col("_metadata.file_name")
    )
    files = sorted(r["_file"] for r in back.select("_file").distinct().collect())
    ranks = F.create_map(*[x for i, name in enumerate(files) for x in (F.lit(name), F.lit(i + 1))])
    return back.select(ranks[F.col("_file")].cast("int").alias("file_rank"), *[f.name for f in TRIMMED_SCHEMA.fields])


def forest_test_rows(rows: DataFrame) -> DataFrame:
    """Test rows of the forest split without the split column."""
    return rows.where(F.col("split") == "test").drop("split")
