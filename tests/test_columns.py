"""Column functions and filters on small rows built here, odd values included."""

from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.functions.columns import (
    SCORE_BANDS,
    YARDS_BANDS,
    argmax_last,
    band,
    bucket_index,
    decode,
    holdout_split,
    replace_whole,
)
from snapcount.operators import prepare


def test_keep_classes_exact_spelling(spark):
    df = spark.createDataFrame([("run",), ("field_goal",), ("field-goal",), ("kickoff",), (None,), ("Run",)], "play_type string")
    got = [r[0] for r in prepare.keep_classes(df, "play_type", P.STUDY_CLASSES).collect()]
    assert sorted(got) == ["field_goal", "run"]


def test_holdout_split_is_strict(spark):
    df = spark.createDataFrame([(2017999999,), (2018000000,), (2018000001,), (None,)], "k bigint")
    got = [r[0] for r in df.select(holdout_split(F.col("k"), P.HOLDOUT_CUT)).collect()]
    assert got == ["train", None, "test", None]


def test_replace_whole_values_only(spark):
    df = spark.createDataFrame([("JAC",), ("STL",), ("SD",), ("LAC",), ("SDX",), (None,), ("jac",)], "t string")
    got = [r[0] for r in df.select(replace_whole(F.col("t"), P.LEGACY_TEAM_CODES)).collect()]
    assert got == ["JAX", "LA", "LAC", "LAC", "SDX", None, "jac"]


def test_yard_bands(spark):
    df = spark.createDataFrame([(4,), (5,), (7,), (8,), (None,), (0,)], "y bigint")
    got = [r[0] for r in df.select(band(F.col("y"), YARDS_BANDS)).collect()]
    assert got == ["short", "med", "med", "long", None, "short"]


def test_score_bands(spark):
    df = spark.createDataFrame([(-8,), (-7,), (0,), (7,), (8,), (None,), (-1,), (1,)], "s bigint")
    got = [r[0] for r in df.select(band(F.col("s"), SCORE_BANDS)).collect()]
    assert got == ["down_big", "down_score", "tied", "up_score", "up_big", None, "down_score", "up_score"]


def test_score_buckets_left_closed(spark):
    df = spark.createDataFrame([(-14,), (-7,), (0,), (7,), (14,), (None,), (-15,), (85,)], "s bigint")
    got = [r[0] for r in df.select(bucket_index(F.col("s"), P.SCORE_BUCKET_SPLITS)).collect()]
    assert got == [1.0, 2.0, 2.0, 3.0, 4.0, None, 0.0, 4.0]


def test_bucketizer_agrees_with_mllib(spark):
    from pyspark.ml.feature import Bucketizer

    vals = [float(v) for v in range(-60, 61)]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    ml = Bucketizer(splits=list(P.SCORE_BUCKET_SPLITS), inputCol="s", outputCol="b").transform(df)
    ours = ml.select("b", bucket_index(F.col("s"), P.SCORE_BUCKET_SPLITS).alias("o")).collect()
    assert all(r["b"] == r["o"] for r in ours)


def test_argmax_last_breaks_ties_to_last(spark):
    df = spark.createDataFrame([([0.4, 0.1, 0.4, 0.1],), ([0.1, 0.2, 0.3, 0.4],), ([0.25] * 4,)], "p array<double>")
    got = [r[0] for r in df.select(argmax_last(F.col("p"))).collect()]
    assert got == [2, 3, 3]
    names = [r[0] for r in df.select(decode(argmax_last(F.col("p")), P.STUDY_CLASSES)).collect()]
    assert names == ["punt", "run", "run"]


def test_down_indicators(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "down bigint")
    rows = prepare.down_indicators(df).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_study_clean_drops_nulls_and_old_seasons(spark):
    cols = "game_id bigint, play_type string, half_seconds_remaining bigint, down bigint, ydstogo bigint, yardline_100 bigint, score_differential bigint, posteam_timeouts_remaining bigint"
    rows = [
        (2016000001, "pass", 100, 1, 10, 50, 0, 3),
        (2016000001, "pass", 100, 1, 10, 50, 0, 3),  # exact repeat stays
        (2015000000, "run", 100, 1, 10, 50, 0, 3),  # at the cut: dropped
        (2016000001, "run", None, 1, 10, 50, 0, 3),  # null measure: dropped
        (2016000001, "field-goal", 100, 4, 10, 20, 0, 3),  # other spelling: dropped
        (2018000000, "punt", 100, 4, 10, 60, 0, 3),  # kept as clean, dropped by the split
    ]
    df = spark.createDataFrame(rows, cols)
    clean = prepare.study_clean(df)
    assert clean.count() == 3
    table = prepare.study_model_table(clean)
    assert table.count() == 2
    assert {r["split"] for r in table.collect()} == {"train"}
