"""The forest study's stages: training-only fits, class order, unlabelled scoring."""

import pytest
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.plans import forest_study


def test_forest_scores_are_distributions(spark, small):
    scored = forest_study.scored_test(spark, small).collect()
    assert scored
    for r in scored:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        assert all(0.0 <= p <= 1.0 for p in r["probability"])
        assert r["probability"][P.FOREST_CLASSES.index(r["predicted"])] == pytest.approx(max(r["probability"]))


def test_feature_table_scaling_laws(spark, small):
    ft = forest_study.forest_feature_table(spark, small)
    train = ft.where(F.col("split") == "train").collect()
    for r in train:
        assert len(r["features"]) == 7
        assert all(0.0 <= v <= 1.0 for v in r["scaled_features"])


def test_team_index_agrees_with_fitted_indexer(spark, small):
    fitted = forest_study.fitted_forest(spark, small)
    idx = forest_study.team_frequency_index(spark, small)
    for col in ("pos_team", "def_team"):
        rows = idx.where(F.col("column_name") == col).orderBy("team_index").collect()
        assert [r["code"] for r in rows] == fitted.team_labels[col]


def test_importances_sum_to_one(spark, small):
    imp = forest_study.forest_feature_importance(spark, small).collect()
    assert len(imp) == 7
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)


def test_scaler_maps_constant_feature_to_half(spark):
    from pyspark.ml.feature import MinMaxScaler
    from pyspark.ml.linalg import Vectors

    train = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),)], ["features"])
    model = MinMaxScaler(inputCol="features", outputCol="scaled").fit(train)
    test = spark.createDataFrame([(Vectors.dense([5.0, 5.0]),)], ["features"])
    assert model.transform(test).collect()[0]["scaled"].toArray().tolist() == [2.0, 0.5]


def test_saved_stages_score_the_same(spark, small, tmp_path):
    from pyspark.ml import PipelineModel

    fitted = forest_study.fitted_forest(spark, small)
    path = str(tmp_path / "stages")
    fitted.scoring.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    rows = forest_study.model_rows(spark, small).where(F.col("split") == "test")
    cols = rows.columns

    def scored(model):
        out = model.transform(rows).collect()
        return sorted((tuple(r[c] for c in cols), tuple(r["probability"].toArray().tolist())) for r in out)

    assert scored(fitted.scoring) == scored(loaded)


def test_team_forests_cover_every_tested_team(spark, small):
    rows = forest_study.team_forest_models(spark, small).collect()
    league = forest_study.forest_fit_accuracy(spark, small).where("dataset = 'test'").first()
    assert (sum(r.n_test for r in rows), sum(r.league_correct for r in rows)) == (league.n_rows, league.n_correct)
    for r in rows:
        if r.n_train:
            assert r.gain == (r.team_correct - r.league_correct) / r.n_test
        else:
            assert r.team_correct is None and r.gain is None


def test_team_with_one_call_is_predicted_to_repeat_it(spark, small, tmp_path):
    plays = spark.read.parquet(f"{small}/play_by_play.parquet")
    team = max((r for r in forest_study.team_forest_models(spark, small).collect() if r.n_train), key=lambda r: r.n_test).pos_team
    kept = (F.col("game_id") > 2018000000) | ~F.col("posteam").eqNullSafe(team) | (F.col("play_type") == "run")
    plays.where(kept).write.parquet(f"{tmp_path}/play_by_play.parquet")
    row = forest_study.team_forest_models(spark, str(tmp_path)).where(F.col("pos_team") == team).first()
    runs = forest_study.model_rows(spark, small).where((F.col("split") == "test") & (F.col("pos_team") == team) & (F.col("play_type") == "run"))
    assert row.team_correct == runs.count()


def test_plays_of_a_team_lie_together_in_their_old_order(spark):
    df = spark.range(200, numPartitions=3).withColumn("pos_team", F.concat(F.lit("T"), F.pmod(F.hash("id"), F.lit(4))))
    before, after = (x.rdd.glom().collect() for x in (df, forest_study.teams_together(df)))
    assert [sorted(part, key=lambda r: r.pos_team) for part in before] == after
