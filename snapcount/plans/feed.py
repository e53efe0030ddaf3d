"""Jobs over the raw lines of the live feed's CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount.operators.profile import distribution_shift
from snapcount.plans.common import feed_lines, forest_rows
from snapcount.session import fresh_dir
from snapcount.sources import feed
from snapcount.sources.tables import read_table


def feed_parse_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed plays of the feed files; headers, blank and malformed lines dropped."""
    return feed.parse_feed_lines(feed_lines(spark, folder))


def feed_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Put feed lines that the typed parse rejects, with the reason, in a table of their own.

    The table is a new Parquet folder under the session's shared folder.
    Returns what it holds.
    """
    rejected = feed.rejected_feed_lines(feed_lines(spark, folder))
    path = fresh_dir(spark, "rejected-feed-lines")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def feed_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: column names from its header and types inferred from its values."""
    return feed.infer_feed_schema(feed_lines(spark, folder))


def duplicate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files whose lines repeat another file's exactly, with the first-arrived copy.

    Each file gets an order-free fingerprint of its ``(line_no, line)``
    pairs: two independent 64-bit hash sums plus the line count, all
    mergeable aggregates, so no file's lines are ever gathered in one
    place. Files sharing a fingerprint are copies; the earliest arrival
    (then the smallest name) is the original.
    """
    lines = feed_lines(spark, folder)
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit(7), "line", "line_no")
    prints = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_s2"),
    )
    w = Window.partitionBy("n_lines", "_s1", "_s2").orderBy("arrived_at", "file_name")
    ranked = prints.select(
        "file_name",
        "arrived_at",
        "n_lines",
        F.first("file_name").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("original"),
        F.count(F.lit(1)).over(Window.partitionBy("n_lines", "_s1", "_s2")).alias("n_copies"),
    )
    return ranked.where(F.col("n_copies") > 1).select("file_name", "original", "arrived_at", "n_lines", "n_copies")


def feed_file_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its games' kickoff each feed file landed, and whether it is late.

    A file is late when it landed more than 24 hours after the latest
    kickoff among the games of its parsed plays. Plays are reduced to
    distinct (file, game) pairs before the join with the games.
    """
    plays = feed.parse_feed_lines(feed_lines(spark, folder)).select("file_name", "game_id").where(
        F.col("game_id").isNotNull()
    )
    pairs = plays.groupBy("file_name", "game_id").agg(F.count(F.lit(1)).alias("n_plays"))
    games = read_table(spark, folder, "games").select("game_id", "kickoff_at")
    arrived = feed_lines(spark, folder).groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    per_file = (
        pairs.join(games, "game_id", "left")
        .groupBy("file_name")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.count(F.lit(1)).alias("n_games"),
            F.max("kickoff_at").alias("last_kickoff"),
        )
    )
    hours = F.expr("timestampdiff(MICROSECOND, last_kickoff, arrived_at)") / 3.6e9
    return (
        arrived.join(per_file, "file_name", "left")
        .select(
            "file_name",
            "arrived_at",
            F.coalesce(F.col("n_plays"), F.lit(0)).cast("bigint").alias("n_plays"),
            F.coalesce(F.col("n_games"), F.lit(0)).cast("bigint").alias("n_games"),
            "last_kickoff",
            hours.alias("hours_after_kickoff"),
            (hours > 24).alias("is_late"),
        )
    )


# Number columns that live plays share with the forest study's training plays.
DRIFT_FEATURES = ("yardline_100", "yds_till_first", "half_sec_remaining", "score_differential", "pos_team_timeouts")


def feed_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the live feed's plays lie from the forest's training plays, feature by feature."""
    train = forest_rows(spark, folder).where(F.col("split") == "train").select(*DRIFT_FEATURES, F.lit(True).alias("is_train"))
    live = feed_parse_typed(spark, folder).select(*DRIFT_FEATURES, F.lit(False).alias("is_train"))
    values = train.union(live).unpivot("is_train", list(DRIFT_FEATURES), "feature", "value")
    shift = distribution_shift(values, "feature", "value", "is_train")
    features = spark.createDataFrame([(f,) for f in DRIFT_FEATURES], "feature string")
    return features.join(shift, "feature", "left").select(
        "feature", F.coalesce("n_first", F.lit(0)).alias("n_train"), F.coalesce("n_second", F.lit(0)).alias("n_feed"),
        F.col("mean_first").alias("mean_train"), F.col("mean_second").alias("mean_feed"), "distance",
    )
