"""Classification trees: growth rules, pruning and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapcount.operators import histtree as H
from snapcount.operators.boosting import training_state

FEATURES = ["x0", "x1"]
CLASSES = ["a", "b", "c"]


def _frame(spark, n=800, seed=1):
    rng = np.random.default_rng(seed)
    x0 = rng.integers(0, 50, n)
    x1 = rng.integers(0, 4, n)
    y = np.where(x0 < 15, 0, np.where(x1 >= 2, 1, 2))
    noise = rng.random(n) < 0.2
    y = np.where(noise, rng.integers(0, 3, n), y)
    rows = [(int(a), int(b), CLASSES[int(c)]) for a, b, c in zip(x0, x1, y)]
    return spark.createDataFrame(rows, "x0 bigint, x1 bigint, label string"), rows


def test_every_way_of_summing_histograms_finds_the_same_splits(spark):
    df, _ = _frame(spark, seed=9)
    binning = H.fit_binning(df, FEATURES)
    state, layout = training_state(df, FEATURES, "label", CLASSES, binning, partitions=3)
    root = [H.Tree()]
    args = (state, layout, [H.TreeJob(0, -1)], root, [(0, 0)], H.ClassCounts(3), [H.ModelSpec()], H.SplitRule("gini"), 0, binning.offsets)
    small = H.histogram_pass(*args)[0]
    summed = 2 * int(binning.offsets[-1])  # fits once summed, but not one histogram per partition
    for limits in ({"driver_split_limit": 0}, {"driver_split_limit": 0, "dense_limit": 0}, {"driver_split_limit": summed}):
        large = H.histogram_pass(*args, **limits)[0]
        assert all(np.allclose(small[k], large[k]) for k in small)
