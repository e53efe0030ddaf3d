"""Evaluation of class predictions.

Every operator takes a frame with an ``actual`` and a ``predicted``
class column (and optionally group keys or a probability array), so it
works for any model, a rule, or a stream's output. Rows are reduced to a
confusion table of at most k x k counts in one aggregation with map-side
combine; every statistic is then computed from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.functions.binomial import binom_upper_tail_col, clopper_pearson_col
from snapcount.functions.chisquare import chi_square_tail_col


def confusion_counts(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """``(predicted, actual, n)`` for every pair of ``classes``, zero cells included."""
    spark = scored.sparkSession
    counts = scored.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(p, a) for p in classes for a in classes], "predicted string, actual string")
    return grid.join(counts, ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``n_correct`` and ``accuracy`` (null when n is 0), overall or per group."""
    correct = F.sum(F.when(F.col("predicted") == F.col("actual"), 1).otherwise(0))
    aggs = [F.count(F.lit(1)).alias("n"), F.coalesce(correct, F.lit(0)).cast("bigint").alias("n_correct")]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")).cast("double"))


def recall_with_interval(scored: DataFrame, by: Sequence[str] = ("actual",)) -> DataFrame:
    """Per group: ``n``, ``n_correct``, ``recall`` and the exact 95% interval."""
    acc = accuracy(scored, by)
    ci = clopper_pearson_col(F.col("n_correct"), F.col("n"))
    return acc.select(
        *by,
        "n",
        "n_correct",
        F.col("accuracy").alias("recall"),
        ci.alias("_ci"),
    ).select(*by, "n", "n_correct", "recall", F.col("_ci.low").alias("ci_low"), F.col("_ci.high").alias("ci_high"))


def recall_table(scored: DataFrame, with_interval: bool = True, all_label: str = "all") -> DataFrame:
    """Recall per actual class plus an overall row labelled ``all_label``."""
    per = scored.groupBy("actual").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("predicted") == F.col("actual"), 1).otherwise(0)).cast("bigint").alias("n_correct"),
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_correct")]
    total = per.agg(F.lit(all_label).alias("actual"), *sums)
    both = per.unionByName(total).withColumn("recall", F.try_divide(F.col("n_correct"), F.col("n")))
    if not with_interval:
        return both.select("actual", "n", "n_correct", "recall")
    ci = clopper_pearson_col(F.col("n_correct"), F.col("n"))
    return both.withColumn("_ci", ci).select(
        "actual", "n", "n_correct", "recall", F.col("_ci.low").alias("ci_low"), F.col("_ci.high").alias("ci_high")
    )


def class_stats(confusion: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One-versus-rest statistics per class from a full confusion table.

    Each confusion cell is repeated once per class (k x k x k rows at
    most) and summed per class, so no join is needed. A ratio with a zero
    denominator is null, and so is anything built on it.
    """
    k = F.col("class_name")
    per = (
        confusion.select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("class_name"), "predicted", "actual", "n")
        .groupBy("class_name")
        .agg(
            F.sum(F.when((F.col("predicted") == k) & (F.col("actual") == k), F.col("n")).otherwise(0)).alias("tp"),
            F.sum(F.when(F.col("predicted") == k, F.col("n")).otherwise(0)).alias("pred_n"),
            F.sum(F.when(F.col("actual") == k, F.col("n")).otherwise(0)).alias("act_n"),
            F.sum("n").alias("n_all"),
        )
    )
    tp = F.col("tp").cast("double")
    fp = (F.col("pred_n") - F.col("tp")).cast("double")
    fn = (F.col("act_n") - F.col("tp")).cast("double")
    tn = (F.col("n_all") - F.col("pred_n") - F.col("act_n") + F.col("tp")).cast("double")
    n = F.col("n_all").cast("double")
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    return per.select(
        "class_name",
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        F.try_divide(tp, tp + fp).alias("pos_pred_value"),
        F.try_divide(tn, tn + fn).alias("neg_pred_value"),
        F.try_divide(tp + fn, n).alias("prevalence"),
        F.try_divide(tp, n).alias("detection_rate"),
        F.try_divide(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
    )


def overall_stats(confusion: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One row of agreement statistics from a full confusion table.

    Accuracy with its exact 95% interval; the no-information rate (largest
    actual share) and the upper binomial tail of the correct count under
    it; Cohen's kappa; and Bowker's symmetry statistic, null when a class
    pair has no off-diagonal rows. Statistics whose denominator is zero are
    null, as without rows. One aggregation over the k x k cells.
    """
    p, a, n = F.col("predicted"), F.col("actual"), F.col("n")

    def cell_sum(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    aggs = [F.sum(n).alias("n_all"), cell_sum(p == a).alias("n_correct")]
    for i, c in enumerate(classes):
        aggs.append(cell_sum(p == c).alias(f"pred_{i}"))
        aggs.append(cell_sum(a == c).alias(f"act_{i}"))
    pairs = [(i, j) for i in range(len(classes)) for j in range(i + 1, len(classes))]
    for i, j in pairs:
        aggs.append(cell_sum((p == classes[i]) & (a == classes[j])).alias(f"c_{i}_{j}"))
        aggs.append(cell_sum((p == classes[j]) & (a == classes[i])).alias(f"c_{j}_{i}"))
    sums = confusion.agg(*aggs)

    total = F.col("n_all").cast("double")
    acc = F.try_divide(F.col("n_correct").cast("double"), total)
    agreeing = sum(
        (F.col(f"pred_{i}").cast("double") * F.col(f"act_{i}").cast("double") for i in range(len(classes))),
        F.lit(0.0),
    )
    pe = F.try_divide(agreeing, total * total)
    nir = F.try_divide(F.greatest(*[F.col(f"act_{i}") for i in range(len(classes))]).cast("double"), total)
    any_empty = F.lit(False)
    sym = F.lit(0.0)
    for i, j in pairs:
        nij, nji = F.col(f"c_{i}_{j}").cast("double"), F.col(f"c_{j}_{i}").cast("double")
        any_empty = any_empty | ((nij + nji) == 0)
        sym = sym + F.when((nij + nji) > 0, (nij - nji) * (nij - nji) / (nij + nji)).otherwise(0.0)
    ci = clopper_pearson_col(F.col("n_correct"), F.col("n_all"))
    return sums.select(
        acc.alias("accuracy"),
        ci.alias("_ci"),
        nir.alias("no_information_rate"),
        binom_upper_tail_col(F.col("n_correct"), F.col("n_all"), nir).alias("nir_p_value"),
        F.try_divide(acc - pe, 1 - pe).alias("kappa"),
        F.when(any_empty, F.lit(None)).otherwise(sym).cast("double").alias("symmetry_stat"),
    ).select(
        "accuracy",
        F.col("_ci.low").alias("ci_low"),
        F.col("_ci.high").alias("ci_high"),
        "no_information_rate",
        "nir_p_value",
        "kappa",
        "symmetry_stat",
    )


def symmetry_tests(confusion: DataFrame, classes: Sequence[str], all_label: str = "all") -> DataFrame:
    """Bowker's test that classes are mistaken for each other equally often, per pair and for the whole table.

    ``n_ab`` counts actual ``class_a`` predicted as ``class_b``, ``n_ba`` the
    reverse. A pair that is never mixed up has no statistic, and then the
    whole table has none either. All of it works on the k x k cells.
    """
    a, b = F.array_min(F.array("actual", "predicted")), F.array_max(F.array("actual", "predicted"))
    known = F.col("actual").isin(*classes) & F.col("predicted").isin(*classes) & (F.col("actual") != F.col("predicted"))

    def cell(first: bool):
        return F.sum(F.when((F.col("actual") < F.col("predicted")) == first, F.col("n")).otherwise(0)).alias("n_ab" if first else "n_ba")

    pairs = confusion.where(known).groupBy(a.alias("class_a"), b.alias("class_b")).agg(cell(True), cell(False))
    difference = (F.col("n_ab") - F.col("n_ba")).cast("double")
    pairs = pairs.withColumn("statistic", F.try_divide(difference * difference, F.col("n_ab") + F.col("n_ba"))).withColumn("df", F.lit(1))
    whole = pairs.agg(
        F.lit(all_label).alias("class_a"), F.lit(all_label).alias("class_b"), F.sum("n_ab").alias("n_ab"), F.sum("n_ba").alias("n_ba"),
        F.when(F.count("statistic") == F.count(F.lit(1)), F.sum("statistic")).alias("statistic"), F.count(F.lit(1)).cast("int").alias("df"),
    )
    return pairs.unionByName(whole).withColumn("p_value", chi_square_tail_col(F.col("statistic"), F.col("df")))


def calibration(scored: DataFrame, classes: Sequence[str], bands: int = 10) -> DataFrame:
    """Mean predicted probability and observed share per class and probability band.

    ``scored`` has ``actual`` and ``probability``, an array in the order of
    ``classes``. Band b holds probabilities from b / bands up to the next
    band; the last includes 1. Bands without plays are left out.
    """
    pair = F.explode(F.zip_with(F.array(*map(F.lit, classes)), F.col("probability"), lambda c, p: F.struct(c.alias("c"), p.alias("p"))))
    pairs = scored.select("actual", pair.alias("x")).select("actual", F.col("x.c").alias("class_name"), F.col("x.p").alias("p"))
    band = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int")
    return pairs.groupBy("class_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_probability"), F.avg((F.col("actual") == F.col("class_name")).cast("int")).alias("observed_share")
    )


def log_loss(scored: DataFrame, classes: Sequence[str], prob_col: str = "probability", eps: float = 1e-15) -> DataFrame:
    """``n`` and the mean of minus the log probability given to the true class.

    The probability is clamped to ``[eps, 1 - eps]``; null when n is 0.
    """
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("actual"))
    prob = F.element_at(F.col(prob_col), pos.cast("int"))
    clamped = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(-F.log(clamped)).alias("logloss"))
