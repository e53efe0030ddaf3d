"""Trimming, cleaning and splitting play-by-play rows.

Every step is a projection or a filter, so Catalyst pushes the
predicates and the column list into the Parquet scan and fuses the
rest into one code-generated stage; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.functions.columns import holdout_split, replace_whole

# Columns that describe one raw play, as the filters return them.
PLAY_COLUMNS = (
    "game_id",
    "play_id",
    "posteam",
    "defteam",
    "down",
    "ydstogo",
    "yardline_100",
    "half_seconds_remaining",
    "score_differential",
    "posteam_timeouts_remaining",
    "play_type",
    "ingested_at",
)


def keep_above(df: DataFrame, key: str, cut: int) -> DataFrame:
    """Rows whose ``key`` is strictly greater than ``cut``; null keys go."""
    return df.where(F.col(key) > F.lit(cut))


def keep_classes(df: DataFrame, col: str, classes: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``classes`` exactly; null goes."""
    return df.where(F.col(col).isin(list(classes)))


def standardize_teams(df: DataFrame, cols: Sequence[str], mapping=P.LEGACY_TEAM_CODES) -> DataFrame:
    """Replace legacy team codes by whole value in each of ``cols``."""
    return df.withColumns({c: replace_whole(F.col(c), mapping) for c in cols})


def study_clean(plays: DataFrame, cut: int = P.STUDY_SEASON_CUT, classes=P.STUDY_CLASSES) -> DataFrame:
    """The batch study's clean rows.

    Recent seasons (``game_id > cut``), the four classes spelled exactly,
    no null in the eight kept columns. Extra columns of ``plays`` (play id,
    ingest time) pass through for callers that need a repeatable order.
    """
    kept = keep_classes(keep_above(plays, "game_id", cut), "play_type", classes)
    return kept.na.drop("any", subset=list(P.STUDY_COLUMNS))


def down_indicators(df: DataFrame, col: str = "down", levels: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """One 0/1 column ``<col>_<level>`` per level after the first, source dropped."""
    return df.withColumns(
        {f"{col}_{lv}": (F.col(col) == lv).cast("int") for lv in levels}
    ).drop(col)


def study_model_table(clean: DataFrame, cut: int = P.HOLDOUT_CUT) -> DataFrame:
    """Train/test model table of the batch study from its clean rows.

    ``split`` is ``train`` below the cut and ``test`` above; the cut itself
    is dropped. ``down`` becomes three indicator columns and ``game_id``
    is not output.
    """
    table = down_indicators(
        clean.select(*P.STUDY_COLUMNS).withColumn("split", holdout_split(F.col("game_id"), cut))
    ).where(F.col("split").isNotNull())
    return table.select(
        "split",
        "play_type",
        "half_seconds_remaining",
        "down_2",
        "down_3",
        "down_4",
        "ydstogo",
        "yardline_100",
        "score_differential",
        "posteam_timeouts_remaining",
    )


def forest_trim(plays: DataFrame, cut: int = P.FOREST_SEASON_CUT, classes=P.FOREST_CLASSES) -> DataFrame:
    """The forest study's trimmed export: recent seasons, four labels, nine renamed columns."""
    kept = keep_classes(keep_above(plays, "game_id", cut), "play_type", classes)
    return kept.select(*[F.col(src).alias(dst) for src, dst in P.FOREST_TRIM_COLUMNS])


def forest_split(trimmed: DataFrame, cut: int = P.HOLDOUT_CUT, label: str = "play_type") -> DataFrame:
    """Standardise team codes and tag each row ``train`` or ``test``.

    ``trimmed`` has the trimmed columns with the label named ``label``;
    rows at the cut or with a null game id are dropped.
    """
    std = standardize_teams(trimmed, ["pos_team", "def_team"])
    if label != "play_type":
        std = std.withColumnRenamed(label, "play_type")
    with_split = std.withColumn("split", holdout_split(F.col("game_id"), cut)).where(
        F.col("split").isNotNull()
    )
    return with_split.select(
        "split",
        "game_id",
        "pos_team",
        "def_team",
        "yardline_100",
        "yds_till_first",
        "half_sec_remaining",
        "score_differential",
        "pos_team_timeouts",
        "play_type",
    )
