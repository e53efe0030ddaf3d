"""Profiling operators against direct computation on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapcount.operators import profile


def _quantile(values, p):
    x = sorted(values)
    h = (len(x) - 1) * p
    lo = int(np.floor(h))
    hi = min(lo + 1, len(x) - 1)
    return x[lo] + (h - lo) * (x[hi] - x[lo])


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 10)], "g string, v bigint")
    hist = profile.value_histogram(df, ["g"], "v")
    q = profile.quantiles_from_histogram(hist, ["g"], "v", profile.QUARTILES, profile.QUARTILE_NAMES).collect()[0]
    assert (q["q1"], q["median"], q["q3"]) == (1.75, 3.0, 5.5)
    assert q["n"] == 4 and q["min"] == 1 and q["max"] == 10


def test_quartiles_with_repeats_nulls_and_one_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", int(v)) for v in rng.integers(-50, 50, 3000)]  # one group with most rows
    rows += [("b", int(v)) for v in [5, 5, 5, 5]]  # all equal
    rows += [("c", 3)]  # single value
    rows += [("c", None), ("hot", None)]  # nulls are ignored
    df = spark.createDataFrame(rows, "g string, v bigint")
    hist = profile.value_histogram(df, ["g"], "v")
    got = {r["g"]: r for r in profile.quantiles_from_histogram(hist, ["g"], "v", profile.QUARTILES, profile.QUARTILE_NAMES).collect()}
    for g in ("hot", "b", "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        for p, name in zip(profile.QUARTILES, profile.QUARTILE_NAMES):
            assert got[g][name] == pytest.approx(_quantile(vals, p))


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100, -40]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v bigint")
    hist = profile.value_histogram(df, ["g"], "v")
    r = profile.box_stats(hist, ["g"], "v").collect()[0]
    q1, q3 = _quantile(vals, 0.25), _quantile(vals, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert r["lower_whisker"] == min(inside) and r["upper_whisker"] == max(inside)
    assert r["n_outliers"] == len(vals) - len(inside)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (8,), (9,), (60,), (None,)], "ydstogo bigint")
    h = profile.histogram(df, {"ydstogo": (0, 3, 8, 50)}).orderBy(F.col("bin_low").asc_nulls_last()).collect()
    assert [(r["bin_low"], r["n"]) for r in h] == [(0.0, 2), (3.0, 2), (8.0, 1), (None, 1)]
    dens = {r["bin_low"]: r["density"] for r in h}
    assert dens[0.0] == pytest.approx(2 / 15)
    assert dens[3.0] == pytest.approx(2 / 25)
    assert dens[8.0] == pytest.approx(1 / 210)
    assert dens[None] is None


def test_seven_is_in_the_upper_closed_bin(spark):
    df = spark.createDataFrame([(7,)], "score_differential bigint")
    h = profile.histogram(df, {"score_differential": (-50, -14, -7, 0, 7, 14, 50)}).where("n > 0").collect()
    assert [(r["bin_low"], r["bin_high"]) for r in h] == [(0.0, 7.0)]


def test_two_way_counts_share_one_pass(spark):
    df = spark.createDataFrame([("run", 1, 10), ("run", 1, 10), ("pass", 3, 7)], "play_type string, down bigint, ydstogo bigint")
    out = profile.two_way_counts(df, {"a": ("play_type", "down"), "b": ("ydstogo", "play_type")}).collect()
    got = {(r["view"], r["x_value"], r["fill_value"]): r["n"] for r in out}
    assert got == {("a", "run", "1"): 2, ("a", "pass", "3"): 1, ("b", "10", "run"): 2, ("b", "7", "pass"): 1}


def test_shift_between_distributions(spark):
    # Made-up features: one shifted, one equal but repeated, one apart, one without values on the second side.
    sides = {"f": ([1, 2, 3, 4], [3, 4]), "same": ([1, 2, 2], [1, 2, 2] * 3), "apart": ([1, 2], [5, None]), "one": ([1], [None])}
    rows = [(f, v, side == 0) for f, pair in sides.items() for side in (0, 1) for v in pair[side]]
    got = {r.f: r for r in profile.distribution_shift(spark.createDataFrame(rows, "f string, v long, first boolean"), "f", "v", "first").collect()}
    assert {f: r.distance for f, r in got.items()} == {"f": 0.5, "same": 0.0, "apart": 1.0, "one": None}
    assert (got["f"].n_first, got["f"].n_second, got["f"].mean_first, got["f"].mean_second) == (4, 2, 2.5, 3.5)
    assert got["one"].mean_second is None and got["apart"].n_second == 1
