"""Approximate jobs against exact counts, and the scored CSV export against its source."""

import math

import pytest

from snapcount.plans import forest_study, profiling
from snapcount.plans.common import clean_plays


def test_approx_quartiles_rank_error(spark, medium):
    got = profiling.approx_measure_quartiles(spark, medium).collect()
    clean = clean_plays(spark, medium).collect()
    for r in got:
        vals = sorted(c[r["stat"]] for c in clean if c["play_type"] == r["play_type"])
        n = len(vals)
        assert r["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = r[name]
            target = math.ceil(p * n)
            lo = vals.index(v) + 1  # first rank holding v
            hi = n - vals[::-1].index(v)  # last rank holding v
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["stat"], r["play_type"], name)
        assert r["q1"] <= r["median"] <= r["q3"]


def test_scored_export_round_trip(spark, small):
    back = forest_study.export_scored_csv(spark, small).collect()
    src = forest_study.scored_test(spark, small).collect()
    assert len(back) == len(src)
    key = ("game_id", "pos_team", "def_team", "yardline_100", "yds_till_first", "half_sec_remaining", "score_differential")

    def k(r):
        return tuple("" if r[c] is None else r[c] for c in key)

    src_probs = sorted((k(r), tuple(r["probability"])) for r in src)
    back_probs = sorted((k(r), (r["p_field_goal"], r["p_pass"], r["p_punt"], r["p_run"])) for r in back)
    for (ka, pa), (kb, pb) in zip(src_probs, back_probs):
        assert ka == kb
        assert all(abs(x - y) <= 1e-12 for x, y in zip(pa, pb))
    for r in back:
        probs = [r["p_field_goal"], r["p_pass"], r["p_punt"], r["p_run"]]
        assert sum(probs) == pytest.approx(1.0, abs=1e-9)
        names = ["field-goal", "pass", "punt", "run"]
        assert probs[names.index(r["predicted"])] == pytest.approx(max(probs))


def test_team_predictability_sums_to_test_accuracy(spark, small):
    teams = forest_study.team_predictability(spark, small).collect()
    overall = {r["dataset"]: r for r in forest_study.forest_fit_accuracy(spark, small).collect()}
    assert sum(r["n_correct"] for r in teams) == overall["test"]["n_correct"]
    assert sum(r["n_rows"] for r in teams) == overall["test"]["n_rows"]
