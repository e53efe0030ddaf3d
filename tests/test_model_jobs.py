"""Laws of the batch study's model jobs on the smallest tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapcount.operators import boosting as B
from snapcount.plans import models
from snapcount.plans.common import model_table


@pytest.fixture(scope="module")
def counts(spark, small):
    mt = model_table(spark, small)
    return {r["split"]: r["count"] for r in mt.groupBy("split").count().collect()}


def test_deviance_tree_study(spark, small, counts):
    rows = {r["actual"]: r for r in models.deviance_tree_study(spark, small).collect()}
    assert rows["all"]["n"] == counts["test"]
    assert rows["all"]["n_correct"] == sum(r["n_correct"] for k, r in rows.items() if k != "all")
    assert all(0 <= r["recall"] <= 1 for r in rows.values())
    conf = spark.table("deviance_tree_confusion").agg(F.sum("n")).collect()[0][0]
    assert conf == counts["test"]


def test_gini_tree_segments(spark, small, counts):
    nodes = models.gini_tree_segments(spark, small).collect()
    root = [r for r in nodes if r["parent_id"] is None]
    assert len(root) == 1 and root[0]["n_rows"] == counts["train"]
    for r in nodes:
        assert r["depth"] <= 5
        shares = [r["share_field_goal"], r["share_pass"], r["share_punt"], r["share_run"]]
        assert sum(shares) == pytest.approx(1.0)


def test_newton_boost_jobs(spark, small, counts):
    losses = models.newton_boost_study(spark, small).collect()
    assert len(losses) == 100
    train = {r["round"]: r["mlogloss"] for r in losses if r["dataset"] == "train"}
    assert train[50] < train[1] < math.log(4)
    assert all(r["mlogloss"] > 0 for r in losses)
    recall = models.newton_boost_class_recall(spark, small).collect()
    assert sum(r["n"] for r in recall) == counts["test"]
    assert all(r["ci_low"] <= r["recall"] <= r["ci_high"] for r in recall)
    imp = models.newton_boost_importance(spark, small).collect()
    for col in ("gain", "cover", "frequency"):
        assert sum(r[col] for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))
    depth = models.leaf_depth_profile(spark, small).collect()
    assert all(0 <= r["depth"] <= 5 for r in depth)
    assert sum(r["n_rows"] for r in depth) == counts["train"] * 200


def test_gradient_boosting_jobs(spark, small, counts):
    cv = models.grad_boost_cv_loss(spark, small).collect()
    assert len(cv) == 50 and sum(r["is_best"] for r in cv) == 1
    best = next(r for r in cv if r["is_best"])
    assert best["cv_loss"] == min(r["cv_loss"] for r in cv)
    assert 0 < next(r for r in cv if r["round"] == 50)["cv_loss"] < math.log(4)
    study = {r["actual"]: r for r in models.grad_boost_study(spark, small).collect()}
    assert study["all"]["n"] == counts["test"]
    assert all(r["ci_low"] <= r["recall"] <= r["ci_high"] for r in study.values())
    assert {r["best_round"] for r in study.values()} == {best["round"]}
    infl = models.relative_influence(spark, small).collect()
    assert len(infl) == 8
    assert sum(r["influence"] for r in infl) == pytest.approx(100.0, abs=1e-6)


def test_model_comparison(spark, small):
    rows = models.model_comparison(spark, small).collect()
    assert {r["methods"] for r in rows} == {"Decision-Tree", "Gradient-Boosting", "XG-Boost"}
    assert all(r["runtime_seconds"] > 0 and 0 <= r["accuracy_rate"] <= 100 for r in rows)


def test_models_beat_the_majority_class(spark, medium):
    mt = model_table(spark, medium)
    train_n = mt.where(F.col("split") == "train").count()
    test = mt.where(F.col("split") == "test").groupBy("play_type").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert train_n >= 5000
    for r in models.model_comparison(spark, medium).collect():
        assert r["accuracy_rate"] >= 100 * majority, r["methods"]


def test_newton_predictions_agree_with_the_study(spark, small, counts):
    rows = models.newton_boost_test_predictions(spark, small).collect()
    assert len(rows) == counts["test"]
    names = {"field_goal": "p_field_goal", "pass": "p_pass", "punt": "p_punt", "run": "p_run"}
    assert all(sum(r[c] for c in names.values()) == pytest.approx(1.0) for r in rows)
    loss = sum(-math.log(r[names[r.actual]]) for r in rows) / len(rows)
    study = models.newton_boost_study(spark, small).where("dataset = 'test' and round = 50").first()
    assert loss == pytest.approx(study.mlogloss, abs=1e-6)
    recall = {r.actual: (r.n, r.n_correct) for r in models.newton_boost_class_recall(spark, small).collect()}
    assert recall == {c: (sum(r.actual == c for r in rows), sum(r.actual == r.predicted == c for r in rows)) for c in recall}
    wrong = sum(r.actual != r.predicted for r in rows)
    whole = models.newton_boost_symmetry_test(spark, small).where("class_a = 'all'").first()
    assert whole.n_ab + whole.n_ba == wrong and whole.df == 6
    bands = models.newton_boost_calibration(spark, small).collect()
    assert sum(r.n * r.mean_probability for r in bands) == pytest.approx(len(rows))
    for c in names:
        own = [r for r in bands if r.class_name == c]
        assert sum(r.n for r in own) == len(rows) and sum(r.n * r.observed_share for r in own) == pytest.approx(sum(r.actual == c for r in rows))


def test_newton_node_table_scores_plays_by_itself(spark, small, counts, tmp_path):
    out = str(tmp_path / "nodes")
    nodes = models.newton_boost_node_table(spark, small, out).collect()
    at = {(r["round"], r.class_name, r.node_id): r for r in nodes}
    roots = [r for r in nodes if r.parent_id is None]
    assert len(roots) == 200 and all(r.n_rows == counts["train"] and r.depth == 0 for r in roots)
    for r in nodes:
        if r.feature is None:
            assert r.value is not None and r.threshold is None and r.left_id is None and r.right_id is None
        else:
            children = [at[(r["round"], r.class_name, i)] for i in (r.left_id, r.right_id)]
            assert r.value is None and sum(c.n_rows for c in children) == r.n_rows
            assert all(c.parent_id == r.node_id and c.depth == r.depth + 1 for c in children)
    depths = Counter(r.depth for r in nodes if r.feature is None)
    assert depths == {r.depth: r.n_leaves for r in models.leaf_depth_profile(spark, small).collect()}

    test = model_table(spark, small).where("split = 'test'")
    saved = B.predict_proba(test, B.load_ensemble(spark, out)).select("probability").collect()
    fitted = B.predict_proba(test, models.newton_model(spark, small).model).select("probability").collect()
    for a, b in zip(saved, fitted, strict=True):
        assert a.probability == pytest.approx(b.probability, abs=1e-9)


def test_response_curves_equal_scoring_every_play_anew(spark, small, counts):
    curves = models.newton_boost_response_curves(spark, small).collect()
    for measure in models.RESPONSE_MEASURES:
        assert sum(r.n for r in curves if r.measure == measure) == counts["test"]
    ens = models.newton_model(spark, small).model
    test = model_table(spark, small).where("split = 'test'")
    chosen = [r for m in models.RESPONSE_MEASURES for r in sorted(r for r in curves if r.measure == m)[:: 99 if m == "half_seconds_remaining" else 19]]
    for r in chosen:
        given = {f"down_{lv}": int(r.value == lv) for lv in (2, 3, 4)} if r.measure == "down" else {r.measure: r.value}
        scored = B.predict_proba(test.withColumns({c: F.lit(v) for c, v in given.items()}), ens)
        want = scored.agg(*(F.avg(F.col("probability")[i]) for i in range(4))).first()
        assert (r.p_field_goal, r.p_pass, r.p_punt, r.p_run) == pytest.approx(tuple(want), abs=1e-9), r
