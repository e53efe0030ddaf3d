"""Evaluation jobs over rule-scored test plays.

A fixed weight rule stands in for a model, so the evaluation operators
can be checked exactly: each clean test play gets four class weights
from its down, distance and field position, probabilities proportional
to them, and the heaviest class as its prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.functions.columns import argmax_last, decode
from snapcount.operators import evaluate
from snapcount.plans.common import CLEAN_CTE, clean_plays


def rule_weights(down: Column, ydstogo: Column, yardline: Column) -> list[Column]:
    """Weights of field goal, pass, punt and run for one play situation."""
    fourth = down == 4
    return [
        F.when(fourth & (yardline <= 37), F.lit(80)).otherwise(F.lit(1)),
        F.when(fourth, F.lit(5)).when(down == 3, 40 + 3 * ydstogo).otherwise(15 + 3 * ydstogo),
        F.when(fourth & (yardline > 37), F.lit(80)).otherwise(F.lit(1)),
        F.when(fourth, F.lit(10)).otherwise(F.lit(48)),
    ]


def rule_scored_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean test plays scored by the weight rule; ties go to the last class."""
    test = clean_plays(spark, folder).where(F.col("game_id") > P.HOLDOUT_CUT)
    w = rule_weights(F.col("down"), F.col("ydstogo"), F.col("yardline_100"))
    weights = F.array(*[x.cast("double") for x in w])
    total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
    return test.select(
        "game_id",
        "down",
        F.col("play_type").alias("actual"),
        F.transform(weights, lambda x: x / total).alias("probability"),
        decode(argmax_last(weights), P.STUDY_CLASSES).alias("predicted"),
    )


RULE_SCORED_CTE = f"""{CLEAN_CTE},
w AS (
  SELECT game_id, down, play_type AS actual,
         CASE WHEN down = 4 AND yardline_100 <= 37 THEN 80 ELSE 1 END AS w_field_goal,
         CASE WHEN down = 4 THEN 5 WHEN down = 3 THEN 40 + 3 * ydstogo ELSE 15 + 3 * ydstogo END AS w_pass,
         CASE WHEN down = 4 AND yardline_100 > 37 THEN 80 ELSE 1 END AS w_punt,
         CASE WHEN down = 4 THEN 10 ELSE 48 END AS w_run
  FROM clean WHERE game_id > 2018000000),
scored AS (
  SELECT game_id, down, actual,
         w_field_goal * 1.0 / (w_field_goal + w_pass + w_punt + w_run) AS p_field_goal,
         w_pass * 1.0 / (w_field_goal + w_pass + w_punt + w_run) AS p_pass,
         w_punt * 1.0 / (w_field_goal + w_pass + w_punt + w_run) AS p_punt,
         w_run * 1.0 / (w_field_goal + w_pass + w_punt + w_run) AS p_run,
         CASE greatest(w_field_goal, w_pass, w_punt, w_run)
              WHEN w_run THEN 'run' WHEN w_punt THEN 'punt' WHEN w_pass THEN 'pass' ELSE 'field_goal' END AS predicted
  FROM w)"""

RULE_SCORED_PLAYS_SQL = f"""WITH {RULE_SCORED_CTE}
SELECT game_id, down, actual, [p_field_goal, p_pass, p_punt, p_run] AS probability, predicted FROM scored"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted by actual counts over the four-class grid, zero cells included."""
    return evaluate.confusion_counts(rule_scored_plays(spark, folder), P.STUDY_CLASSES)


CONFUSION_MATRIX_SQL = f"""WITH {RULE_SCORED_CTE},
c AS (SELECT * FROM (VALUES ('field_goal'), ('pass'), ('punt'), ('run')) AS t(k))
SELECT p.k AS predicted, a.k AS actual, COUNT(s.actual) AS n
FROM c p CROSS JOIN c a LEFT JOIN scored s ON s.predicted = p.k AND s.actual = a.k
GROUP BY 1, 2"""


def scored_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored plays whose predicted class equals the actual one."""
    return evaluate.accuracy(rule_scored_plays(spark, folder))


SCORED_ACCURACY_SQL = f"""WITH {RULE_SCORED_CTE}
SELECT COUNT(*) AS n, CAST(COALESCE(SUM(CASE WHEN predicted = actual THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_correct,
       SUM(CASE WHEN predicted = actual THEN 1 ELSE 0 END) * 1.0 / NULLIF(COUNT(*), 0) AS accuracy
FROM scored"""


def scored_logloss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean multiclass log-loss of the scored plays."""
    return evaluate.log_loss(rule_scored_plays(spark, folder), P.STUDY_CLASSES)


SCORED_LOGLOSS_SQL = f"""WITH {RULE_SCORED_CTE}
SELECT COUNT(*) AS n,
       AVG(-ln(least(greatest(CASE actual WHEN 'field_goal' THEN p_field_goal WHEN 'pass' THEN p_pass
                                          WHEN 'punt' THEN p_punt ELSE p_run END, 1e-15), 1 - 1e-15))) AS logloss
FROM scored"""


def class_recall_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of each true class with its exact 95% interval."""
    return evaluate.recall_with_interval(rule_scored_plays(spark, folder))


def class_recall_by_down(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of each class within each down."""
    acc = evaluate.accuracy(rule_scored_plays(spark, folder), ["down", "actual"])
    return acc.select("down", "actual", "n", "n_correct", F.col("accuracy").alias("recall"))


CLASS_RECALL_BY_DOWN_SQL = f"""WITH {RULE_SCORED_CTE}
SELECT down, actual, COUNT(*) AS n, CAST(SUM(CASE WHEN predicted = actual THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       SUM(CASE WHEN predicted = actual THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS recall
FROM scored GROUP BY 1, 2"""


def class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-versus-rest statistics per class."""
    return evaluate.class_stats(confusion_matrix(spark, folder), P.STUDY_CLASSES)


CLASS_STATS_SQL = f"""WITH {RULE_SCORED_CTE},
c AS (SELECT * FROM (VALUES ('field_goal'), ('pass'), ('punt'), ('run')) AS t(k)),
m AS (SELECT c.k AS class_name,
             SUM(CASE WHEN s.predicted = c.k AND s.actual = c.k THEN 1 ELSE 0 END) * 1.0 AS tp,
             SUM(CASE WHEN s.predicted = c.k AND s.actual <> c.k THEN 1 ELSE 0 END) * 1.0 AS fp,
             SUM(CASE WHEN s.predicted <> c.k AND s.actual = c.k THEN 1 ELSE 0 END) * 1.0 AS fn,
             SUM(CASE WHEN s.predicted <> c.k AND s.actual <> c.k THEN 1 ELSE 0 END) * 1.0 AS tn,
             COUNT(s.actual) * 1.0 AS n
      FROM c LEFT JOIN scored s ON true GROUP BY c.k)
SELECT class_name, tp / NULLIF(tp + fn, 0) AS sensitivity, tn / NULLIF(tn + fp, 0) AS specificity,
       tp / NULLIF(tp + fp, 0) AS pos_pred_value, tn / NULLIF(tn + fn, 0) AS neg_pred_value,
       (tp + fn) / NULLIF(n, 0) AS prevalence, tp / NULLIF(n, 0) AS detection_rate,
       (tp + fp) / NULLIF(n, 0) AS detection_prevalence,
       (tp / NULLIF(tp + fn, 0) + tn / NULLIF(tn + fp, 0)) / 2 AS balanced_accuracy
FROM m"""


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy with interval, no-information rate and p-value, kappa and symmetry."""
    return evaluate.overall_stats(confusion_matrix(spark, folder), P.STUDY_CLASSES)
