"""Checks of the raw play export: rows that break a rule are set aside before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.plans.common import games, plays
from snapcount.plans.situations import SCRIMMAGE_TYPES
from snapcount.session import fresh_dir

RULES = ("game", "team", "range", "missing", "repeat")

# Lowest and highest value each column may take.
RANGES = {"down": (1, 4), "yardline_100": (1, 99), "half_seconds_remaining": (0, 1800), "posteam_timeouts_remaining": (0, 3)}

# Columns that every scrimmage play needs.
NEEDED = ("down", "ydstogo", "yardline_100", "half_seconds_remaining", "score_differential", "posteam_timeouts_remaining")


def _any(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds; a null condition does not."""
    return F.exists(F.array(*conditions), lambda c: F.coalesce(c, F.lit(False)))


def row_rules() -> dict[str, Column]:
    """Per rule that a row can break by itself: whether it does."""
    sides = F.array("home_team", "away_team")
    return {
        "team": _any([~F.exists(sides, lambda side: F.col(team).eqNullSafe(side)) & F.col(team).isNotNull() for team in ("posteam", "defteam")]),
        "range": _any([~F.col(c).between(low, high) for c, (low, high) in RANGES.items()]),
        "missing": _any([F.col("play_type").isin(*SCRIMMAGE_TYPES) & F.col(c).isNull() for c in NEEDED]),
    }


def check_plays(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """``raw`` with ``broken_rules``, the rules each row breaks, and ``n_copies``.

    Rows that equal each other in every column are merged: one row stands
    for the first of them, and one with the rule ``repeat`` for all others,
    whose number is ``n_copies``. A row repeated a million times therefore
    takes two rows and no task sees all its copies.
    """
    known = schedule.select("game_id", "home_team", "away_team", F.lit(True).alias("_known")).distinct()
    merged = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    flags = {"game": F.col("_known").isNull()} | row_rules()
    broken = F.array_compact(F.array(*(F.when(flag, F.lit(rule)) for rule, flag in flags.items())))
    first = F.struct(F.col("_broken").alias("broken_rules"), F.lit(1).cast("bigint").alias("n_copies"))
    others = F.struct(F.array_append("_broken", F.lit("repeat")).alias("broken_rules"), (F.col("_n") - 1).alias("n_copies"))
    return (
        merged.join(known, ["game_id", "home_team", "away_team"], "left")
        .withColumn("_broken", broken)
        .withColumn("_part", F.explode(F.when(F.col("_n") > 1, F.array(first, others)).otherwise(F.array(first))))
        .select(*raw.columns, "_part.*")
    )


def quarantine_raw_plays(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the raw plays into passed and quarantined rows and count both per rule.

    ``out`` (default: a new folder under the session's shared folder) gets
    the checked rows as Parquet, in the partitions ``status=passed`` and
    ``status=quarantined``; the counts are read back from there. Every rule
    has a row, also without broken rows.
    """
    out = out or fresh_dir(spark, "checked-plays")
    status = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    checked = check_plays(plays(spark, folder), games(spark, folder)).withColumn("status", status)
    checked.write.partitionBy("status").parquet(out)
    table = spark.read.schema(checked.schema).parquet(out)
    rules = F.when(F.col("status") == "passed", F.array(F.lit("passed"))).otherwise(F.col("broken_rules"))
    counts = (
        table.select("game_id", "n_copies", F.explode(rules).alias("rule"))
        .groupBy("rule")
        .agg(F.sum("n_copies").alias("n_rows"), F.count_distinct("game_id").alias("n_games"))
    )
    names = spark.createDataFrame([(rule,) for rule in (*RULES, "passed")], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_games", F.lit(0)).alias("n_games")
    )


QUARANTINE_RAW_PLAYS_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY p) AS copy FROM play_by_play p),
f AS (
  SELECT game_id,
    NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = r.game_id AND g.home_team = r.home_team AND g.away_team = r.away_team) AS game,
    COALESCE(posteam NOT IN (home_team, away_team), FALSE) OR COALESCE(defteam NOT IN (home_team, away_team), FALSE) AS team,
    COALESCE(down NOT BETWEEN 1 AND 4, FALSE) OR COALESCE(yardline_100 NOT BETWEEN 1 AND 99, FALSE)
      OR COALESCE(half_seconds_remaining NOT BETWEEN 0 AND 1800, FALSE)
      OR COALESCE(posteam_timeouts_remaining NOT BETWEEN 0 AND 3, FALSE) AS range,
    COALESCE(play_type IN ('run', 'pass', 'punt', 'field_goal', 'field-goal'), FALSE)
      AND (down IS NULL OR ydstogo IS NULL OR yardline_100 IS NULL OR half_seconds_remaining IS NULL
           OR score_differential IS NULL OR posteam_timeouts_remaining IS NULL) AS missing,
    copy > 1 AS repeat
  FROM r)
SELECT 'game' AS rule, COUNT(*) AS n_rows, COUNT(DISTINCT game_id) AS n_games FROM f WHERE game
UNION ALL SELECT 'team', COUNT(*), COUNT(DISTINCT game_id) FROM f WHERE team
UNION ALL SELECT 'range', COUNT(*), COUNT(DISTINCT game_id) FROM f WHERE range
UNION ALL SELECT 'missing', COUNT(*), COUNT(DISTINCT game_id) FROM f WHERE missing
UNION ALL SELECT 'repeat', COUNT(*), COUNT(DISTINCT game_id) FROM f WHERE repeat
UNION ALL SELECT 'passed', COUNT(*), COUNT(DISTINCT game_id) FROM f WHERE NOT (game OR team OR range OR missing OR repeat)"""
