"""Inputs shared by the jobs: the tables and the studies' derived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcount.operators import prepare
from snapcount.sources.tables import read_table


def plays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_by_play")


def games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "games")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def clean_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The batch study's clean rows, with play id and ingest time kept."""
    return prepare.study_clean(plays(spark, folder))


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The batch study's model table (split, label, eight features)."""
    return prepare.study_model_table(clean_plays(spark, folder))


def trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """The forest study's trimmed rows, last column named ``label``."""
    return prepare.forest_trim(plays(spark, folder))


def forest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The forest study's standardised rows with their ``split``."""
    return prepare.forest_split(trimmed(spark, folder), label="label")


# SQL building blocks for the statements kept beside the jobs.
CLEAN_CTE = """clean AS (
  SELECT * FROM play_by_play
  WHERE game_id > 2015000000
    AND play_type IN ('run', 'pass', 'field_goal', 'punt')
    AND game_id IS NOT NULL AND play_type IS NOT NULL AND half_seconds_remaining IS NOT NULL
    AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
    AND score_differential IS NOT NULL AND posteam_timeouts_remaining IS NOT NULL)"""

TRIMMED_CTE = """trimmed AS (
  SELECT game_id, posteam AS pos_team, defteam AS def_team, yardline_100,
         ydstogo AS yds_till_first, half_seconds_remaining AS half_sec_remaining,
         score_differential, posteam_timeouts_remaining AS pos_team_timeouts, play_type AS label
  FROM play_by_play
  WHERE game_id > 2014000000 AND play_type IN ('run', 'pass', 'punt', 'field-goal'))"""

FOREST_CTE = TRIMMED_CTE + """,
forest AS (
  SELECT CASE WHEN game_id < 2018000000 THEN 'train' ELSE 'test' END AS split,
         game_id,
         CASE pos_team WHEN 'JAC' THEN 'JAX' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE pos_team END AS pos_team,
         CASE def_team WHEN 'JAC' THEN 'JAX' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE def_team END AS def_team,
         yardline_100, yds_till_first, half_sec_remaining, score_differential, pos_team_timeouts,
         label AS play_type
  FROM trimmed WHERE game_id <> 2018000000)"""
