"""Evaluation operators against direct formulas on small scored rows."""

import math

import pytest
from snapcount.functions.chisquare import chi_square_tail
from snapcount.operators import evaluate

CLASSES = ("a", "b", "c")


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "predicted string, actual string")


def test_confusion_has_every_cell(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b")]
    conf = {(r["predicted"], r["actual"]): r["n"] for r in evaluate.confusion_counts(_scored(spark, pairs), CLASSES).collect()}
    assert len(conf) == 9
    assert conf[("a", "a")] == 1 and conf[("b", "b")] == 2 and conf[("c", "c")] == 0
    assert sum(conf.values()) == len(pairs)


def test_accuracy_empty_is_null(spark):
    empty = spark.createDataFrame([], "predicted string, actual string")
    r = evaluate.accuracy(empty).collect()[0]
    assert r["n"] == 0 and r["accuracy"] is None


def test_symmetry_statistic_when_all_pairs_present(spark):
    pairs = [("a", "b")] * 3 + [("b", "a")] + [("a", "c")] + [("c", "a")] * 2 + [("b", "c")] * 2 + [("c", "b")] * 2
    conf = evaluate.confusion_counts(_scored(spark, pairs), CLASSES)
    r = evaluate.overall_stats(conf, CLASSES).collect()[0]
    assert r["symmetry_stat"] == pytest.approx((3 - 1) ** 2 / 4 + (1 - 2) ** 2 / 3 + 0.0)


def test_class_stats_zero_denominators_are_null(spark):
    pairs = [("a", "a"), ("a", "b")]
    conf = evaluate.confusion_counts(_scored(spark, pairs), CLASSES)
    rows = {r["class_name"]: r for r in evaluate.class_stats(conf, CLASSES).collect()}
    assert rows["a"]["sensitivity"] == 1.0
    assert rows["a"]["pos_pred_value"] == 0.5
    assert rows["c"]["sensitivity"] is None  # no actual c
    assert rows["c"]["pos_pred_value"] is None  # never predicted
    assert rows["c"]["balanced_accuracy"] is None
    assert rows["b"]["detection_rate"] == 0.0


def test_log_loss_clamps(spark):
    df = spark.createDataFrame([([1.0, 0.0, 0.0], "a"), ([1.0, 0.0, 0.0], "b")], "probability array<double>, actual string")
    r = evaluate.log_loss(df, CLASSES).collect()[0]
    assert r["n"] == 2
    assert r["logloss"] == pytest.approx((-math.log(1 - 1e-15) - math.log(1e-15)) / 2)


def test_recall_table_all_row_sums(spark):
    pairs = [("a", "a"), ("b", "a"), ("b", "b"), ("c", "b"), ("c", "c")]
    rows = {r["actual"]: r for r in evaluate.recall_table(_scored(spark, pairs)).collect()}
    assert rows["all"]["n"] == 5 and rows["all"]["n_correct"] == 3
    assert rows["a"]["recall"] == 0.5
    assert rows["a"]["ci_low"] <= rows["a"]["recall"] <= rows["a"]["ci_high"]


def test_statistics_without_rows(spark):
    empty = _scored(spark, [])
    stats = evaluate.overall_stats(evaluate.confusion_counts(empty, CLASSES), CLASSES).collect()
    assert [tuple(r) for r in stats] == [(None,) * 7]
    (row,) = evaluate.recall_table(empty).collect()
    assert tuple(row) == ("all", 0, 0, None, None, None)
    # One class, always right: chance agreement is complete, so kappa has no value.
    (one,) = evaluate.overall_stats(evaluate.confusion_counts(_scored(spark, [("a", "a")] * 3), CLASSES), CLASSES).collect()
    assert one.accuracy == 1.0 and one.kappa is None


def test_chi_square_tail():
    assert chi_square_tail(4, 1) == pytest.approx(0.0455003, abs=1e-7)
    assert chi_square_tail(12, 6) == pytest.approx(0.0619688, abs=1e-7)
    assert chi_square_tail(0, 3) == 1.0 and chi_square_tail(1e5, 3) == 0.0
    # The density is minus the tail's slope.
    for df in range(1, 9):
        x, h = 3.7, 1e-5
        density = math.exp((df / 2 - 1) * math.log(x) - x / 2 - math.lgamma(df / 2) - df / 2 * math.log(2))
        assert (chi_square_tail(x - h, df) - chi_square_tail(x + h, df)) / (2 * h) == pytest.approx(density, rel=1e-6)


def test_symmetry_of_mistakes(spark):
    pairs = [("b", "a")] * 3 + [("a", "b")] * 1 + [("c", "b")] * 4 + [("a", "a")] * 5
    got = {(r.class_a, r.class_b): r for r in evaluate.symmetry_tests(evaluate.confusion_counts(_scored(spark, pairs), CLASSES), CLASSES).collect()}
    assert {k: (r.n_ab, r.n_ba, r.statistic, r.df) for k, r in got.items()} == {
        ("a", "b"): (3, 1, 1.0, 1), ("a", "c"): (0, 0, None, 1), ("b", "c"): (4, 0, 4.0, 1), ("all", "all"): (7, 1, None, 3),
    }
    assert got["b", "c"].p_value == pytest.approx(0.0455003, abs=1e-7) and got["all", "all"].p_value is None


def test_calibration_bands(spark):
    rows = [("a", [1.0, 0.0, 0.0]), ("b", [0.95, 0.05, 0.0]), ("c", [0.1, 0.2, 0.7])]
    got = {(r.class_name, r.band): r for r in evaluate.calibration(spark.createDataFrame(rows, "actual string, probability array<double>"), CLASSES).collect()}
    assert (got["a", 9].n, got["a", 9].observed_share) == (2, 0.5) and got["a", 9].mean_probability == pytest.approx(0.975)
    assert sum(r.n for r in got.values()) == 9 and sum(r.n * r.mean_probability for r in got.values()) == pytest.approx(3)
