"""The batch study's models: deviance tree, Gini tree, and two boosted learners.

Each model is fitted on the training rows of the study's model table
only, once per session and folder, and reused by the jobs that report
on it. Side tables (confusion counts, per-round losses, importances) are
published as temporary views next to each job's own result.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.operators import boosting as B
from snapcount.operators import evaluate
from snapcount.operators import histtree as H
from snapcount.operators import trees as T
from snapcount.operators import tuning
from snapcount.operators.prepare import down_indicators
from snapcount.operators.profile import unpivot
from snapcount.operators.response import mean_responses, split_points
from snapcount.plans.common import clean_plays, model_table
from snapcount.session import fresh_dir
from snapcount.sources.tables import table_version

_LOCK = threading.RLock()
_CACHE: dict[tuple, object] = {}


def _memo(spark: SparkSession, folder: str, name: str, build):
    key = (spark.sparkContext.applicationId, name, table_version(spark, folder, "play_by_play"))
    with _LOCK:
        if key not in _CACHE:
            _CACHE[key] = build()
        return _CACHE[key]


def _train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    mt = model_table(spark, folder)
    return mt.where(F.col("split") == "train"), mt.where(F.col("split") == "test")


def _binning(spark: SparkSession, folder: str) -> tuple[H.Binning, float]:
    """Split candidates of the eight features, chosen once from the training rows, and the seconds it took.

    Every model needs them, so each one's fitting time includes these seconds.
    """

    def build():
        train, _ = _train_test(spark, folder)
        t0 = time.time()
        return H.fit_binning(train, P.STUDY_FEATURES), time.time() - t0

    return _memo(spark, folder, "binning", build)


@dataclass
class Fitted:
    model: object
    seconds: float
    extra: dict


# ---------------------------------------------------------------------------
# Deviance tree (baseline)

# Baseline tree settings: split nodes of at least 10 rows whose deviance is at
# least 1% of the root's; each child keeps at least 5 rows.
DEVIANCE_TREE = dict(criterion="deviance", min_child_rows=5, min_split_rows=10, mindev=0.01)


def deviance_tree(spark: SparkSession, folder: str) -> Fitted:
    def build():
        train, _ = _train_test(spark, folder)
        binning, binning_seconds = _binning(spark, folder)
        t0 = time.time()
        model = T.fit_tree(train, P.STUDY_FEATURES, "play_type", P.STUDY_CLASSES, binning=binning, **DEVIANCE_TREE)
        return Fitted(model, binning_seconds + time.time() - t0, {})

    return _memo(spark, folder, "deviance_tree", build)


def deviance_tree_study(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline deviance tree, predict test plays, report recall per class and overall.

    The predicted-by-actual counts are published as view ``deviance_tree_confusion``.
    """
    fitted = deviance_tree(spark, folder)
    _, test = _train_test(spark, folder)
    scored = test.select(F.col("play_type").alias("actual"), T.predict_column(fitted.model).alias("predicted"))
    evaluate.confusion_counts(scored, P.STUDY_CLASSES).createOrReplaceTempView("deviance_tree_confusion")
    return evaluate.recall_table(scored, with_interval=False)


# ---------------------------------------------------------------------------
# Pruned Gini tree

# Gini tree settings: depth at most 5, at least 2000 rows per leaf, and
# splits kept only if they save 0.1% of the root's misclassifications.
GINI_TREE = dict(criterion="gini", max_depth=5, min_child_rows=2000, min_split_rows=4000, mindev=None, cp=0.001)


def gini_tree(spark: SparkSession, folder: str) -> Fitted:
    def build():
        train, _ = _train_test(spark, folder)
        binning, binning_seconds = _binning(spark, folder)
        t0 = time.time()
        model = T.fit_tree(train, P.STUDY_FEATURES, "play_type", P.STUDY_CLASSES, binning=binning, **GINI_TREE)
        return Fitted(model, binning_seconds + time.time() - t0, {})

    return _memo(spark, folder, "gini_tree", build)


def gini_tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of the pruned Gini tree as segments: row counts and class shares."""
    model = gini_tree(spark, folder).model
    rows = T.node_table(model)
    schema = (
        "node_id bigint, parent_id bigint, depth int, is_leaf boolean, n_rows bigint, predicted string, "
        "share_field_goal double, share_pass double, share_punt double, share_run double, "
        "split_feature string, split_threshold double"
    )
    nodes = spark.createDataFrame(rows, schema)
    nodes.createOrReplaceTempView("gini_tree_nodes")
    return nodes.drop("split_feature", "split_threshold")


# ---------------------------------------------------------------------------
# Second-order (Newton) boosting

# Settings of the study's second-order booster: 50 rounds, learning rate 0.1,
# depth 5, no minimum split loss, minimum child curvature 0.8, L2 penalty 1.
NEWTON = B.BoostParams(
    kind="newton", n_rounds=50, learning_rate=0.1, max_depth=5, gamma=0.0, min_child_weight=0.8, reg_lambda=1.0
)


def newton_model(spark: SparkSession, folder: str, params: B.BoostParams = NEWTON) -> Fitted:
    def build():
        train, _ = _train_test(spark, folder)
        binning, binning_seconds = _binning(spark, folder)
        t0 = time.time()
        return Fitted(fit_newton(train, binning, params), binning_seconds + time.time() - t0, {})

    return _memo(spark, folder, ("newton", params), build)


def fit_newton(train: DataFrame, binning: H.Binning, params: B.BoostParams = NEWTON) -> B.Ensemble:
    """Fit the Newton booster on every row of ``train``, with the features of ``binning``."""
    state, layout = B.training_state(train, binning.features, "play_type", P.STUDY_CLASSES, binning)
    (ens,) = B.train_boosted(state, layout, binning, P.STUDY_CLASSES, [params], [-1])
    return ens


def newton_boost_study(spark: SparkSession, folder: str) -> DataFrame:
    """Multiclass log-loss on train and test after every round of the Newton booster.

    Side views: ``newton_boost_test_predictions`` (test rows with class
    probabilities, ties to the last class), ``newton_boost_test_recall``
    and ``newton_boost_feature_importance``.
    """
    ens = newton_model(spark, folder).model
    mt = model_table(spark, folder)
    losses = B.staged_loss(mt, [ens], "play_type", "split", {"train": 0, "test": 0})
    _, test = _train_test(spark, folder)
    predictions = B.predict_proba(test, ens)
    predictions.createOrReplaceTempView("newton_boost_test_predictions")
    evaluate.recall_with_interval(predictions.withColumnRenamed("play_type", "actual")).createOrReplaceTempView(
        "newton_boost_test_recall"
    )
    newton_boost_importance(spark, folder).createOrReplaceTempView("newton_boost_feature_importance")
    return losses.select(
        F.col("grp").alias("dataset"), F.col("round").cast("int").alias("round"), (F.col("loss_sum") / F.col("n")).alias("mlogloss")
    )


def newton_scored_test(spark: SparkSession, folder: str) -> DataFrame:
    """Clean test plays with their play key, ``actual`` class, ``probability`` array and ``predicted`` class."""
    ens = newton_model(spark, folder).model
    key = ["game_id", "play_id", "ingested_at"]
    test = down_indicators(clean_plays(spark, folder).where(F.col("game_id") > P.HOLDOUT_CUT))
    rows = test.select(*key, F.col("play_type").alias("actual"), *P.STUDY_FEATURES)
    return B.predict_proba(rows, ens).select(*key, "actual", "probability", "predicted")


def newton_boost_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted class of every clean test play, with its play key."""
    scored = newton_scored_test(spark, folder)
    columns = [F.col("probability")[i].alias(f"p_{c}") for i, c in enumerate(P.STUDY_CLASSES)]
    return scored.select("game_id", "play_id", "ingested_at", "actual", *columns, "predicted")


def newton_boost_symmetry_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the Newton booster mistakes one class for another more often than the reverse."""
    confusion = evaluate.confusion_counts(newton_scored_test(spark, folder), P.STUDY_CLASSES)
    return evaluate.symmetry_tests(confusion, P.STUDY_CLASSES)


def newton_boost_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed frequency of the Newton booster, per class and probability band."""
    return evaluate.calibration(newton_scored_test(spark, folder), P.STUDY_CLASSES)


def newton_boost_class_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Test recall per class of the Newton booster with exact 95% intervals."""
    ens = newton_model(spark, folder).model
    _, test = _train_test(spark, folder)
    scored = B.predict_proba(test, ens).select(F.col("play_type").alias("actual"), "predicted")
    return evaluate.recall_with_interval(scored)


def newton_boost_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Gain, cover and frequency shares per feature of the Newton booster, ranked by gain."""
    ens = newton_model(spark, folder).model
    splits = spark.createDataFrame(
        [r for r in B.split_table(ens) if not r[7]],
        "round int, cls int, node int, depth int, feature string, gain double, cover double, is_leaf boolean, n double",
    )
    per = splits.groupBy("feature").agg(
        F.sum("gain").alias("g"), F.sum("cover").alias("c"), F.count(F.lit(1)).alias("k")
    )
    w_all = Window.partitionBy()
    out = per.select(
        "feature",
        (F.col("g") / F.sum("g").over(w_all)).alias("gain"),
        (F.col("c") / F.sum("c").over(w_all)).alias("cover"),
        (F.col("k") / F.sum("k").over(w_all)).alias("frequency"),
    )
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("feature"))).cast("int"))


def leaf_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves per depth over all trees of the Newton booster and training rows reaching them."""
    ens = newton_model(spark, folder).model
    train, _ = _train_test(spark, folder)
    leaves = spark.createDataFrame(
        [(r[3], 1) for r in B.split_table(ens) if r[7]], "depth int, leaf int"
    ).groupBy("depth").agg(F.sum("leaf").cast("bigint").alias("n_leaves"))
    rows = B.leaf_depth_rows(train, ens)
    return leaves.join(rows, "depth", "full").select(
        "depth",
        F.coalesce("n_leaves", F.lit(0)).cast("bigint").alias("n_leaves"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def newton_boost_node_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fitted Newton booster as a table of tree nodes, written for scoring plays elsewhere.

    ``out`` (default: a new folder under the session's shared folder) gets the
    table as Parquet; ``boosting.load_ensemble`` scores plays from it alone.
    """
    out = out or fresh_dir(spark, "newton-nodes")
    B.save_ensemble(spark, newton_model(spark, folder).model, out)
    return spark.read.schema(B.NODE_TABLE_SCHEMA).parquet(out).drop("class_pos", "gain", "cover")


# Situation measures whose effect on the booster's probabilities is drawn.
RESPONSE_MEASURES = (
    "half_seconds_remaining", "down", "ydstogo", "yardline_100", "score_differential", "posteam_timeouts_remaining"
)


def newton_boost_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Mean class probabilities over all test plays when each is given one value of a measure.

    Values between two neighbouring split thresholds get the same answer, so
    the plays are scored once per such range, not once per value.
    """
    ens = newton_model(spark, folder).model
    test = clean_plays(spark, folder).where(F.col("game_id") > P.HOLDOUT_CUT)
    cuts = {m: split_points(ens, m) for m in RESPONSE_MEASURES if m != "down"}
    settings = {m: [{m: upper} for upper in (*points, float("inf"))] for m, points in cuts.items()}
    # A down is three indicators together; first downs and unknown ones have none set.
    cuts["down"] = [1.0, 2.0, 3.0, 4.0]
    settings["down"] = [{f"down_{lv}": float(lv == down) for lv in (2, 3, 4)} for down in (1, 2, 3, 4, 5)]
    means = mean_responses(down_indicators(test).select(*P.STUDY_FEATURES), ens, settings)

    values = unpivot(test.select(*RESPONSE_MEASURES), [], RESPONSE_MEASURES, "measure", "value")
    points = F.create_map(*(x for m, c in cuts.items() for x in (F.lit(m), F.array(*map(F.lit, c)).cast("array<double>"))))
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "setting", F.size(F.filter(points[F.col("measure")], lambda t: t < F.col("value")))
    )
    columns = [F.col("probability")[i].alias(f"p_{c}") for i, c in enumerate(P.STUDY_CLASSES)]
    return counted.join(means, ["measure", "setting"]).select("measure", F.col("value").cast("bigint").alias("value"), "n", *columns)


# ---------------------------------------------------------------------------
# Stochastic gradient boosting on multinomial deviance

# Settings of the study's gradient booster: 50 trees of four splits, shrinkage
# 0.05, half of the rows per round, at least 10 rows per leaf, five folds.
GBM = B.BoostParams(
    kind="gbm", n_rounds=50, learning_rate=0.05, max_splits=4, min_child_rows=10, bag_fraction=0.5, seed=2024
)
GBM_FOLDS = 5


def gbm_model(spark: SparkSession, folder: str, params: B.BoostParams = GBM, n_folds: int = GBM_FOLDS) -> Fitted:
    """Fit the full model and the fold models together; choose the round count by held-out loss."""

    def build():
        train, _ = _train_test(spark, folder)
        binning, binning_seconds = _binning(spark, folder)
        t0 = time.time()
        n_models = n_folds + 1
        state, layout = B.training_state(
            train, P.STUDY_FEATURES, "play_type", P.STUDY_CLASSES, binning, n_folds=n_folds, n_models=n_models
        )
        holdouts = list(range(n_folds)) + [-1]
        ensembles = B.train_boosted(state, layout, binning, P.STUDY_CLASSES, [params] * n_models, holdouts)
        seconds = binning_seconds + time.time() - t0
        folded = _with_folds(train, n_folds)
        cv = B.staged_loss(folded, ensembles[:n_folds], "play_type", "_fold_s", {str(f): f for f in range(n_folds)})
        per_round = cv.groupBy("round").agg((F.sum("loss_sum") / F.sum("n")).alias("cv_loss")).orderBy("round")
        rows = per_round.collect()
        losses = [(int(r["round"]), float(r["cv_loss"])) for r in rows]
        best = min(losses, key=lambda x: (x[1], x[0]))[0] if losses else params.n_rounds
        return Fitted(ensembles[-1], seconds, {"cv": losses, "best_round": best})

    return _memo(spark, folder, ("gbm", params, n_folds), build)


def _with_folds(train: DataFrame, n_folds: int, seed: int = 0) -> DataFrame:
    """The fold of each row exactly as the training state assigns it."""
    rid = F.xxhash64(*[F.col(c) for c in P.STUDY_FEATURES], F.col("play_type"), F.lit(seed))
    fold = F.pmod(F.xxhash64(rid, F.lit(seed + 7919)), F.lit(n_folds))
    return train.withColumn("_fold_s", fold.cast("string"))


def grad_boost_cv_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated multinomial loss after each boosting round."""
    fitted = gbm_model(spark, folder)
    best = fitted.extra["best_round"]
    return spark.createDataFrame(
        [(r, loss, r == best) for r, loss in fitted.extra["cv"]], "round int, cv_loss double, is_best boolean"
    )


def grad_boost_study(spark: SparkSession, folder: str) -> DataFrame:
    """Test recall per class (and overall) of the gradient booster at its best round.

    Side views: ``grad_boost_cv_loss_table`` and ``grad_boost_relative_influence``.
    """
    fitted = gbm_model(spark, folder)
    best = fitted.extra["best_round"]
    _, test = _train_test(spark, folder)
    scored = B.predict_proba(test, fitted.model, n_rounds=best).select(
        F.col("play_type").alias("actual"), "predicted"
    )
    grad_boost_cv_loss(spark, folder).createOrReplaceTempView("grad_boost_cv_loss_table")
    relative_influence(spark, folder).createOrReplaceTempView("grad_boost_relative_influence")
    return evaluate.recall_table(scored).withColumn("best_round", F.lit(best).cast("int"))


def relative_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Total split improvement per feature of the gradient booster, scaled to 100."""
    fitted = gbm_model(spark, folder)
    best = fitted.extra["best_round"]
    gains = {f: 0.0 for f in P.STUDY_FEATURES}
    for r in B.split_table(fitted.model, n_rounds=best):
        if not r[7]:
            gains[r[4]] += r[5]
    total = sum(gains.values())
    rows = [(f, 100.0 * g / total if total > 0 else 0.0) for f, g in gains.items()]
    return spark.createDataFrame(rows, "feature string, influence double")


# ---------------------------------------------------------------------------
# Comparison


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy (percent) and fitting seconds of the three batch-study models."""
    _, test = _train_test(spark, folder)
    dt = deviance_tree(spark, folder)
    gb = gbm_model(spark, folder)
    nw = newton_model(spark, folder)
    actual = F.col("play_type").alias("actual")
    scored = [
        ("Decision-Tree", dt.seconds, test.select(actual, T.predict_column(dt.model).alias("predicted"))),
        (
            "Gradient-Boosting",
            gb.seconds,
            B.predict_proba(test, gb.model, n_rounds=gb.extra["best_round"]).select(actual, "predicted"),
        ),
        ("XG-Boost", nw.seconds, B.predict_proba(test, nw.model).select(actual, "predicted")),
    ]
    frames = [
        evaluate.accuracy(df).select(
            F.lit(name).alias("methods"),
            F.lit(float(sec)).alias("runtime_seconds"),
            (F.col("accuracy") * 100).alias("accuracy_rate"),
        )
        for name, sec, df in scored
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Tuning the second-order booster

# The tuning grid: learning rate 0.1, 0.5, 0.05; depth 10 or 15; minimum split
# loss 0.5 or 0.75; 50 rounds, minimum child curvature 1, five folds.
GRID_BASE = B.BoostParams(kind="newton", n_rounds=50, min_child_weight=1.0, reg_lambda=1.0)
GRID_ETAS = (0.1, 0.5, 0.05)
GRID_DEPTHS = (10, 15)
GRID_GAMMAS = (0.5, 0.75)
GRID_FOLDS = 5


def newton_boost_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of twelve Newton-booster settings; the best is refitted.

    The refitted model's test recall is published as view
    ``newton_boost_tuned_test_recall``.
    """
    settings = tuning.settings_grid(GRID_BASE, GRID_ETAS, GRID_DEPTHS, GRID_GAMMAS)

    def build():
        train, _ = _train_test(spark, folder)
        scores = tuning.grid_search_cv(train, P.STUDY_FEATURES, "play_type", P.STUDY_CLASSES, settings, GRID_FOLDS)
        table = tuning.best_setting(scores, settings).collect()
        return table

    rows = _memo(spark, folder, "newton_grid", build)
    table = spark.createDataFrame(rows, "eta double, max_depth int, gamma double, mean_accuracy double, sd_accuracy double, is_best boolean")
    best = next(r for r in rows if r["is_best"])
    chosen = next(p for p in settings if p.learning_rate == best["eta"] and p.max_depth == best["max_depth"] and p.gamma == best["gamma"])
    _, test = _train_test(spark, folder)
    refit = newton_model(spark, folder, chosen).model
    scored = B.predict_proba(test, refit).select(F.col("play_type").alias("actual"), "predicted")
    evaluate.recall_table(scored).createOrReplaceTempView("newton_boost_tuned_test_recall")
    return table
