"""The forest study: trimmed plays, split, features, forest fit and scoring."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.functions.columns import bucket_index, replace_whole
from snapcount.operators import forest as forest_ops
from snapcount.operators import profile
from snapcount.operators.evaluate import accuracy, confusion_counts
from snapcount.plans import exports
from snapcount.plans.common import FOREST_CTE, TRIMMED_CTE, forest_rows, trimmed
from snapcount.session import fresh_dir
from snapcount.sources.tables import table_version

_FEATURE_INPUTS = (
    "pos_team",
    "def_team",
    "yardline_100",
    "yds_till_first",
    "half_sec_remaining",
    "score_differential",
    "pos_team_timeouts",
)


def forest_split_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy team codes standardised; past seasons train, the latest season tests."""
    return forest_rows(spark, folder)


FOREST_SPLIT_PLAYS_SQL = f"WITH {FOREST_CTE} SELECT * FROM forest"


def score_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Score difference in possession-based buckets 0 to 4 (left-closed edges)."""
    rows = forest_rows(spark, folder)
    return rows.select(
        "split",
        "game_id",
        "score_differential",
        bucket_index(F.col("score_differential"), P.SCORE_BUCKET_SPLITS).alias("score_diff_bucket"),
    )


SCORE_BUCKETS_SQL = f"""WITH {FOREST_CTE}
SELECT split, game_id, score_differential,
       CASE WHEN score_differential < -14 THEN 0.0 WHEN score_differential < -7 THEN 1.0
            WHEN score_differential < 7 THEN 2.0 WHEN score_differential < 14 THEN 3.0
            WHEN score_differential >= 14 THEN 4.0 END AS score_diff_bucket
FROM forest"""


def team_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw team codes, their standard codes and row counts, per team column."""
    rows = trimmed(spark, folder)
    long = profile.unpivot(rows.select("pos_team", "def_team"), [], ["pos_team", "def_team"], "column_name", "raw_code")
    counts = long.groupBy("column_name", "raw_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "column_name", "raw_code", replace_whole(F.col("raw_code"), P.LEGACY_TEAM_CODES).alias("standard_code"), "n_rows"
    )


TEAM_CODE_COUNTS_SQL = f"""WITH {TRIMMED_CTE},
l AS (SELECT 'pos_team' AS column_name, pos_team AS raw_code FROM trimmed
      UNION ALL SELECT 'def_team', def_team FROM trimmed)
SELECT column_name, raw_code,
       CASE raw_code WHEN 'JAC' THEN 'JAX' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE raw_code END AS standard_code,
       COUNT(*) AS n_rows
FROM l GROUP BY column_name, raw_code"""


def team_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each team code by training frequency, most frequent first, ties by code.

    Counted per (column, code) with map-side combine; the ranking window
    runs over those counts, one partition per column.
    """
    train = forest_rows(spark, folder).where(F.col("split") == "train")
    long = profile.unpivot(train.select("pos_team", "def_team"), [], ["pos_team", "def_team"], "column_name", "code")
    counts = long.where(F.col("code").isNotNull()).groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("code").asc())
    return counts.withColumn("team_index", (F.row_number().over(w) - 1).cast("double"))


TEAM_FREQUENCY_INDEX_SQL = f"""WITH {FOREST_CTE},
l AS (SELECT 'pos_team' AS column_name, pos_team AS code FROM forest WHERE split = 'train'
      UNION ALL SELECT 'def_team', def_team FROM forest WHERE split = 'train'),
c AS (SELECT column_name, code, COUNT(*) AS n_rows FROM l WHERE code IS NOT NULL GROUP BY 1, 2)
SELECT column_name, code, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, code ASC) - 1 AS DOUBLE) AS team_index
FROM c"""


def plays_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Test-season plays per game, for planning how the feed is staged."""
    test = forest_rows(spark, folder).where(F.col("split") == "test")
    return test.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_plays"))


PLAYS_PER_GAME_SQL = f"WITH {FOREST_CTE} SELECT game_id, COUNT(*) AS n_plays FROM forest WHERE split = 'test' GROUP BY game_id"


# Fitted stages are reused by every job of one session until the plays change.
_FITTED: dict[tuple[str, tuple], forest_ops.FittedForest] = {}
_LOCK = threading.Lock()


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Forest rows with no null among the seven inputs (label may be null)."""
    return forest_rows(spark, folder).na.drop("any", subset=list(_FEATURE_INPUTS))


def fitted_forest(spark: SparkSession, folder: str) -> forest_ops.FittedForest:
    """Fit the forest study's stages on training rows once per session and folder."""
    key = (spark.sparkContext.applicationId, table_version(spark, folder, "play_by_play"))
    with _LOCK:
        if key not in _FITTED:
            train = model_rows(spark, folder).where((F.col("split") == "train") & F.col("play_type").isNotNull())
            _FITTED[key] = forest_ops.forest_pipeline_fit(train)
        return _FITTED[key]


BACKTEST_YEARS = (2015, 2016, 2017, 2018)


def forest_season_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on each season of a forest whose stages saw earlier seasons only.

    A season's games have ids from its year on; the last one also holds all
    later ids. Seasons without training or test plays have no accuracy.
    """
    rows = model_rows(spark, folder).where(F.col("play_type").isNotNull()).drop("split").persist()
    counts = rows.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    tables = []
    try:
        for year in BACKTEST_YEARS:
            cut = year * 1_000_000
            past, season = F.col("game_id") < cut, F.col("game_id") > cut
            if year != BACKTEST_YEARS[-1]:
                season &= F.col("game_id") < cut + 1_000_000
            n_train, n_test = (int(n or 0) for n in counts.agg(*(F.sum(F.when(part, F.col("n"))) for part in (past, season))).first())
            n_correct = None
            if n_train and n_test:
                fitted = forest_ops.forest_pipeline_fit(rows.where(past))
                n_correct = forest_ops.score_forest(fitted, rows.where(season)).where("predicted = play_type").count()
            tables.append((year, n_train, n_test, n_correct, None if n_correct is None else n_correct / n_test))
    finally:
        rows.unpersist()
    return spark.createDataFrame(tables, "test_year int, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def teams_together(rows: DataFrame) -> DataFrame:
    """Put each partition's plays of one team next to each other, in their old order.

    Once these rows are cached, a filter on the team reads its own batches only.
    """
    return rows.withColumn("_place", F.monotonically_increasing_id()).sortWithinPartitions("pos_team", "_place").drop("_place")


def team_forest_models(spark: SparkSession, folder: str, at_once: int = 8) -> DataFrame:
    """Test accuracy of a forest fitted on each team's own plays against the league-wide one.

    ``at_once`` teams are fitted side by side, as their jobs are small.
    Counts are null where a model has no training plays.
    """
    league = fitted_forest(spark, folder)
    rows = teams_together(model_rows(spark, folder).where(F.col("play_type").isNotNull())).persist()
    is_train = F.col("split") == "train"

    def own_correct(team: str) -> int:
        own = rows.where(F.col("pos_team") == team)
        fitted = forest_ops.forest_pipeline_fit(own.where(is_train))
        return forest_ops.score_forest(fitted, own.where(~is_train)).where("predicted = play_type").count()

    try:
        scored = forest_ops.score_forest(league, rows).groupBy("pos_team").agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_test"),
            F.count_if(~is_train & (F.col("predicted") == F.col("play_type"))).alias("league_correct"),
        )
        teams = scored.where("n_test > 0").collect()
        with ThreadPoolExecutor(at_once) as pool:
            fits = {t.pos_team: pool.submit(inheritable_thread_target(spark)(own_correct), t.pos_team) for t in teams if t.n_train}
        correct = {team: fit.result() for team, fit in fits.items()}
    finally:
        rows.unpersist()
    table = []
    for t in teams:
        own = correct.get(t.pos_team)
        table.append((*t, own, None if own is None else (own - t.league_correct) / t.n_test))
    return spark.createDataFrame(table, "pos_team string, n_train bigint, n_test bigint, league_correct bigint, team_correct bigint, gain double")


def forest_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-feature vector and its min-max scaled copy for every row."""
    fitted = fitted_forest(spark, folder)
    rows = model_rows(spark, folder)
    out = fitted.features.transform(rows)
    return out.select(
        "split",
        "game_id",
        vector_to_array("features").alias("features"),
        vector_to_array("scaled_features").alias("scaled_features"),
    )


def forest_fit_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the fitted forest on training and test plays."""
    fitted = fitted_forest(spark, folder)
    rows = model_rows(spark, folder).where(F.col("play_type").isNotNull())
    scored = forest_ops.score_forest(fitted, rows).select(
        F.col("split").alias("dataset"), F.col("play_type").alias("actual"), "predicted"
    )
    acc = accuracy(scored, ["dataset"])
    return acc.select("dataset", F.col("n").alias("n_rows"), "n_correct", "accuracy")


SCORED_COLUMNS = (
    "game_id",
    "pos_team",
    "def_team",
    "yardline_100",
    "yds_till_first",
    "half_sec_remaining",
    "score_differential",
    "play_type",
)

# Name under which the scored training plays are published for SQL.
SCORED_VIEW = "forest_scored_train"


def forest_scored_view(spark: SparkSession, folder: str, view: str = SCORED_VIEW) -> DataFrame:
    """Score the training plays and publish them as a temporary view for SQL."""
    fitted = fitted_forest(spark, folder)
    train = model_rows(spark, folder).where((F.col("split") == "train") & F.col("play_type").isNotNull())
    scored = forest_ops.score_forest(fitted, train).select(*SCORED_COLUMNS, "probability", "predicted")
    scored.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def scored_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test plays with no null feature, scored by the fitted forest."""
    fitted = fitted_forest(spark, folder)
    test = model_rows(spark, folder).where(F.col("split") == "test")
    return forest_ops.score_forest(fitted, test)


def team_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """Forest test accuracy per offence team in the latest season."""
    scored = scored_test(spark, folder).select(
        "pos_team", F.col("play_type").alias("actual"), "predicted"
    )
    acc = accuracy(scored, ["pos_team"])
    return acc.select("pos_team", F.col("n").alias("n_rows"), "n_correct", "accuracy")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of the seven forest features."""
    fitted = fitted_forest(spark, folder)
    pairs = forest_ops.feature_importance(fitted)
    return spark.createDataFrame(pairs, "feature string, importance double")


def export_scored_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write scored test plays as a headed CSV folder, one probability column per class.

    ``out`` defaults to a new folder under the session's shared folder.
    Returns the rows read back from the folder.
    """
    return exports.export_scored(scored_test(spark, folder), out or fresh_dir(spark, "scored-csv"))


def stage_test_feed(spark: SparkSession, folder: str, out: str | None = None, max_files: int = 20) -> DataFrame:
    """Write the test plays as at most 20 key-ordered CSV files for replay as a live feed."""
    test = exports.forest_test_rows(forest_rows(spark, folder))
    return exports.stage_test_feed(test, out or fresh_dir(spark, "test-feed"), max_files)


def forest_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted by actual counts of the forest on test plays, every cell of the class grid."""
    scored = scored_test(spark, folder).select(F.col("play_type").alias("actual"), "predicted")
    return confusion_counts(scored, P.FOREST_CLASSES)
