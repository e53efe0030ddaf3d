"""The batch study's preparation jobs: filters, model table, bands and codes."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.functions.columns import SCORE_BANDS, YARDS_BANDS, band
from snapcount.operators import prepare, profile
from snapcount.plans.common import CLEAN_CTE, clean_plays, model_table, plays

_PLAY_COLS = ", ".join(prepare.PLAY_COLUMNS)


def filter_recent_seasons(spark: SparkSession, folder: str, cut: int = P.STUDY_SEASON_CUT) -> DataFrame:
    """Plays of games strictly after ``cut``: the study's first trimming step."""
    return prepare.keep_above(plays(spark, folder), "game_id", cut).select(*prepare.PLAY_COLUMNS)


FILTER_RECENT_SEASONS_SQL = f"SELECT {_PLAY_COLS} FROM play_by_play WHERE game_id > 2015000000"


def filter_play_classes(spark: SparkSession, folder: str, classes=P.STUDY_CLASSES) -> DataFrame:
    """Plays whose type is exactly one of ``classes`` (kicks, penalties, timeouts go)."""
    return prepare.keep_classes(plays(spark, folder), "play_type", classes).select(*prepare.PLAY_COLUMNS)


FILTER_PLAY_CLASSES_SQL = (
    f"SELECT {_PLAY_COLS} FROM play_by_play WHERE play_type IN ('run', 'pass', 'field_goal', 'punt')"
)


def study_model_table_from_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The batch study's model table built straight from the Parquet plays."""
    return model_table(spark, folder)


STUDY_MODEL_TABLE_SQL = f"""WITH {CLEAN_CTE}
SELECT CASE WHEN game_id < 2018000000 THEN 'train' ELSE 'test' END AS split,
       play_type, half_seconds_remaining,
       CAST(down = 2 AS INT) AS down_2, CAST(down = 3 AS INT) AS down_3, CAST(down = 4 AS INT) AS down_4,
       ydstogo, yardline_100, score_differential, posteam_timeouts_remaining
FROM clean WHERE game_id <> 2018000000"""


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Four situation measures of each clean play as long ``(stat, value)`` rows."""
    clean = clean_plays(spark, folder)
    return profile.unpivot(
        clean, ["game_id", "play_type", "down", "posteam_timeouts_remaining"], list(P.SITUATION_MEASURES)
    )


UNPIVOT_CTE = f"""{CLEAN_CTE},
measures AS (
  SELECT game_id, play_type, down, posteam_timeouts_remaining, 'half_seconds_remaining' AS stat, half_seconds_remaining AS value FROM clean
  UNION ALL SELECT game_id, play_type, down, posteam_timeouts_remaining, 'ydstogo', ydstogo FROM clean
  UNION ALL SELECT game_id, play_type, down, posteam_timeouts_remaining, 'yardline_100', yardline_100 FROM clean
  UNION ALL SELECT game_id, play_type, down, posteam_timeouts_remaining, 'score_differential', score_differential FROM clean)"""

UNPIVOT_MEASURES_SQL = f"WITH {UNPIVOT_CTE} SELECT * FROM measures"


def band_yards_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean play's distance and score difference with the study's named bands."""
    clean = clean_plays(spark, folder)
    return clean.select(
        "game_id",
        "play_type",
        "ydstogo",
        "score_differential",
        band(F.col("ydstogo"), YARDS_BANDS).alias("yds_band"),
        band(F.col("score_differential"), SCORE_BANDS).alias("score_band"),
    )


BANDS_SQL_EXPR = """CASE WHEN ydstogo <= 4 THEN 'short' WHEN ydstogo < 8 THEN 'med' WHEN ydstogo >= 8 THEN 'long' END AS yds_band,
       CASE WHEN score_differential < -7 THEN 'down_big' WHEN score_differential < 0 THEN 'down_score'
            WHEN score_differential = 0 THEN 'tied' WHEN score_differential <= 7 THEN 'up_score'
            WHEN score_differential > 7 THEN 'up_big' END AS score_band"""

BAND_YARDS_SCORE_SQL = f"""WITH {CLEAN_CTE}
SELECT game_id, play_type, ydstogo, score_differential,
       {BANDS_SQL_EXPR}
FROM clean"""


def encode_play_type(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based class codes in alphabetical order, as the boosted models use.

    The levels are fitted by ``StringIndexer`` (alphabetical order), which
    collects only the distinct labels.
    """
    table = model_table(spark, folder)
    indexer = StringIndexer(inputCol="play_type", outputCol="_code", stringOrderType="alphabetAsc").fit(table)
    return indexer.transform(table).select("split", "play_type", F.col("_code").cast("int").alias("label_code"))


ENCODE_PLAY_TYPE_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT CASE WHEN game_id < 2018000000 THEN 'train' ELSE 'test' END AS split, play_type
      FROM clean WHERE game_id <> 2018000000),
lv AS (SELECT play_type, CAST(row_number() OVER (ORDER BY play_type) - 1 AS INT) AS label_code
       FROM (SELECT DISTINCT play_type FROM t))
SELECT t.split, t.play_type, lv.label_code FROM t JOIN lv USING (play_type)"""


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance of the training and test sets."""
    counts = model_table(spark, folder).groupBy("split", "play_type").agg(F.count(F.lit(1)).alias("n"))
    return profile.shares(counts, "n", by=["split"])


SPLIT_CLASS_COUNTS_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT CASE WHEN game_id < 2018000000 THEN 'train' ELSE 'test' END AS split, play_type
      FROM clean WHERE game_id <> 2018000000)
SELECT split, play_type, COUNT(*) AS n, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY split) AS share
FROM t GROUP BY split, play_type"""
