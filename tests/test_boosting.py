"""The Spark histogram booster against a direct NumPy version of the same rules."""

import numpy as np
import pytest

from snapcount.operators import boosting as B
from snapcount.operators import growth as G
from snapcount.operators import histtree as H

FEATURES = ["x0", "x1", "x2"]
CLASSES = ["a", "b", "c"]


def _data(seed=3, n=400):
    rng = np.random.default_rng(seed)
    x0 = rng.integers(0, 20, n)
    x1 = rng.integers(0, 3, n)
    x2 = rng.normal(0, 1, n).round(2)
    score = x0 / 10 + x1 - x2
    y = np.where(score < 0.8, 0, np.where(score < 2.0, 1, 2))
    flip = rng.random(n) < 0.15
    y = np.where(flip, rng.integers(0, 3, n), y)
    rows = [(int(a), int(b), float(c), CLASSES[int(t)]) for a, b, c, t in zip(x0, x1, x2, y)]
    rows += rows[:5]  # exact repeats
    return rows


def _softmax(m):
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def numpy_newton(bins, y, k, rounds, depth, eta, lam, mcw, thresholds):
    """Plain recursive growth over the same bins: one tree per class per round."""
    n = len(y)
    margins = np.zeros((n, k))
    out = []

    def grow(idx, d, g, h):
        G, Hs = g[idx].sum(), h[idx].sum()
        if d >= depth or len(idx) < 2:
            return ("leaf", -eta * G / (Hs + lam))
        best = (1e-6, None)
        for f in range(bins.shape[1]):
            for b in np.unique(bins[idx, f])[:-1]:
                left = idx[bins[idx, f] <= b]
                right = idx[bins[idx, f] > b]
                gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[right].sum(), h[right].sum()
                if hl < mcw or hr < mcw:
                    continue
                gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - G * G / (Hs + lam)
                if gain > best[0]:
                    best = (gain, (f, int(b), left, right))
        if best[1] is None:
            return ("leaf", -eta * G / (Hs + lam))
        f, b, left, right = best[1]
        return ("split", f, b, grow(left, d + 1, g, h), grow(right, d + 1, g, h))

    def apply(tree, rows):
        if tree[0] == "leaf":
            return np.full(len(rows), tree[1])
        _, f, b, l, r = tree
        out = np.empty(len(rows))
        go = bins[rows, f] <= b
        out[go] = apply(l, rows[go])
        out[~go] = apply(r, rows[~go])
        return out

    for _ in range(rounds):
        p = _softmax(margins)
        trees = []
        for c in range(k):
            g = p[:, c] - (y == c)
            h = np.maximum(2 * p[:, c] * (1 - p[:, c]), 1e-16)
            trees.append(grow(np.arange(n), 0, g, h))
        for c, t in enumerate(trees):
            margins[:, c] += apply(t, np.arange(n))
        out.append(trees)
    return out


def _nested(t: H.Tree, i: int = 0):
    if t.feature[i] < 0:
        return ("leaf", t.value[i])
    return ("split", t.feature[i], t.bin[i], _nested(t, t.left[i]), _nested(t, t.right[i]))


def _same(a, b):
    if a[0] != b[0]:
        return False
    if a[0] == "leaf":
        return abs(a[1] - b[1]) < 1e-9
    return a[1:3] == b[1:3] and _same(a[3], b[3]) and _same(a[4], b[4])


@pytest.mark.parametrize("partitions", [1, 3])
def test_newton_matches_numpy(spark, partitions):
    rows = _data()
    df = spark.createDataFrame(rows, "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES, quantiles=16)
    params = B.BoostParams("newton", n_rounds=3, learning_rate=0.3, max_depth=3, min_child_weight=0.8)
    state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning, partitions=partitions)
    (ens,) = B.train_boosted(state, layout, binning, CLASSES, [params], [-1], fold_every=2, checkpoint_every=1)
    x = np.array([[r[0], r[1], r[2]] for r in rows], dtype=float)
    bins = binning.bin_matrix(x)
    y = np.array([CLASSES.index(r[3]) for r in rows])
    ref = numpy_newton(bins, y, 3, 3, 3, 0.3, 1.0, 0.8, binning.thresholds)
    for r in range(3):
        for c in range(3):
            assert _same(_nested(ens.rounds[r][c]), ref[r][c]), (r, c)


def test_predictions_are_distributions(spark):
    rows = _data(seed=11)
    df = spark.createDataFrame(rows, "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES)
    params = B.BoostParams("newton", n_rounds=4, learning_rate=0.3, max_depth=2, min_child_weight=0.8)
    state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning)
    (ens,) = B.train_boosted(state, layout, binning, CLASSES, [params], [-1])
    out = B.predict_proba(df, ens).collect()
    for r in out:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        best = max(r["probability"])
        last = max(i for i, p in enumerate(r["probability"]) if p == best)
        assert r["predicted"] == CLASSES[last]
    losses = B.staged_loss(df.withColumn("g", df.x1 * 0), [ens], "label", "g", {"0": 0}).orderBy("round").collect()
    vals = [r["loss_sum"] / r["n"] for r in losses]
    assert vals[-1] < vals[0] < np.log(3) + 1e-9


def test_gbm_best_first_respects_split_budget_and_leaf_size(spark):
    rows = _data(seed=5, n=600)
    df = spark.createDataFrame(rows, "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES)
    params = B.BoostParams("gbm", n_rounds=3, learning_rate=0.1, max_splits=4, min_child_rows=10, bag_fraction=0.5, seed=9)
    state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning, n_folds=3, n_models=4)
    ensembles = B.train_boosted(state, layout, binning, CLASSES, [params] * 4, [0, 1, 2, -1])
    for ens in ensembles:
        for trees in ens.rounds:
            for t in trees:
                reach = t.reachable()
                splits = [i for i in reach if t.feature[i] >= 0]
                assert len(splits) <= 4
                assert all(t.count[i] >= 10 for i in reach if t.feature[i] < 0)
    # a fold model never trains on its own fold, so its root holds fewer rows
    assert ensembles[0].rounds[0][0].count[0] < ensembles[3].rounds[0][0].count[0]


def test_save_and_load_preserve_predictions(spark, tmp_path):
    rows = _data(seed=8)
    df = spark.createDataFrame(rows, "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES)
    params = B.BoostParams("newton", n_rounds=3, learning_rate=0.3, max_depth=3, min_child_weight=0.8)
    state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning)
    (ens,) = B.train_boosted(state, layout, binning, CLASSES, [params], [-1])
    path = str(tmp_path / "model")
    B.save_ensemble(spark, ens, path)
    back = B.load_ensemble(spark, path)
    a = {(r["x0"], r["x1"], r["x2"]): tuple(r["probability"]) for r in B.predict_proba(df, ens).collect()}
    b = {(r["x0"], r["x1"], r["x2"]): tuple(r["probability"]) for r in B.predict_proba(df, back).collect()}
    assert a == b


@pytest.mark.parametrize("kind", ["newton", "gbm"])
def test_trees_are_the_same_wherever_nodes_are_split(spark, kind):
    df = spark.createDataFrame(_data(seed=7, n=700), "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES, quantiles=40)
    settings = [B.BoostParams(kind, n_rounds=3, learning_rate=0.3, max_depth=d, max_splits=d, gamma=g, bag_fraction=0.7) for d, g in ((2, 0.0), (6, 0.4))]
    grown = []
    # Every node by passes, nodes of over 150 rows by passes, and whole trees in tasks.
    for rows in (0, 150, 10_000):
        state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning, n_folds=2, n_models=2, partitions=3)
        models = B.train_boosted(state, layout, binning, CLASSES, settings, [0, -1], subtree_rows=rows)
        grown.append([_nested(t) for m in models for trees in m.rounds for t in trees])
    assert all(_same(a, b) for other in grown[1:] for a, b in zip(grown[0], other, strict=True))


@pytest.mark.parametrize("kind", ["newton", "gbm"])
def test_rows_of_shallow_trees_stay_where_they_are(spark, monkeypatch, kind):
    df = spark.createDataFrame(_data(seed=2, n=300), "x0 bigint, x1 bigint, x2 double, label string")
    binning = H.fit_binning(df, FEATURES)
    params = B.BoostParams(kind, n_rounds=1, max_depth=2)
    monkeypatch.setattr(G, "SHALLOW_ROWS", 100)
    monkeypatch.setattr(G, "grow_subtrees", lambda *args: pytest.fail("rows were moved to their nodes"))
    state, layout = B.training_state(df, FEATURES, "label", CLASSES, binning, partitions=2)
    (model,) = B.train_boosted(state, layout, binning, CLASSES, [params], [-1])
    assert all(t.n_nodes > 1 for t in model.rounds[0])


def test_features_counted_together_have_their_own_histograms():
    offsets, rng = np.array([0, 3, 8, 10]), np.random.default_rng(1)
    bins, n = np.stack([rng.integers(0, w, 500) for w in (3, 5, 2)]).astype(np.uint16), 500
    block = H.RowBlock(bins.T, rng.integers(0, 2, n), np.zeros(n, int), np.arange(n), None)
    assert H.joint_features(offsets, 12) == [[1, 2], [0]]
    held = H.Histograms([H.TreeJob(0, -1)], {0: H.Tree().arrays()}, [(0, 0)], H.ClassCounts(2), [H.ModelSpec()], 0, offsets)
    held.add(block)
    ((slot, sums),) = held.per_slot()
    assert slot == 0
    for f in range(3):
        for b in range(offsets[f + 1] - offsets[f]):
            at = bins[f] == b
            assert sums[offsets[f] + b].tolist() == [(at & (block.y == 0)).sum(), (at & (block.y == 1)).sum(), at.sum()]


def _random_tree(rng, widths, n_splits):
    t = H.Tree()
    for _ in range(n_splits):
        leaf, f = int(rng.choice([i for i in t.reachable() if t.feature[i] < 0])), int(rng.integers(len(widths)))
        t.add_children(leaf, f, int(rng.integers(widths[f] - 1)), 0.0, 1.0, [0.0], 1, [0.0], 1)
    return t


def test_leaves_of_many_trees_are_found_at_once():
    offsets, rng = np.array([0, 30, 33, 40, 140]), np.random.default_rng(4)
    widths = np.diff(offsets)
    bins = np.stack([rng.integers(0, w, 900) for w in widths]).astype(np.uint16).T
    block = H.RowBlock(bins, np.zeros(900, int), np.zeros(900, int), np.arange(900), None)
    # Lone roots, trees that share 64 bits, one that fills them, and one with more leaves.
    trees = [_random_tree(rng, widths, n).arrays() for n in (0, 4, 31, 31, 63, 64, 1)]
    for limit in (0, 3000):
        joint = H.JointBins(offsets, limit)
        finder, rows = H.LeafFinder(trees, joint), np.arange(0, 900, 7)
        codes, found = joint.codes(block), set()
        for some, own in ((None, codes), (rows, [c[rows] for c in codes])):
            for i, leaf in finder.find(block, own, some):
                expected = H.route_bins(trees[i], bins if some is None else bins[rows])
                assert (finder.by_leaf(i, np.arange(len(trees[i]["feature"])))[leaf] == expected).all()
                found.add(i)
        assert found == set(range(len(trees)))


def test_partitions_beyond_the_cores_fill_them(spark):
    cores = spark.sparkContext.defaultParallelism
    assert H.training_partitions(spark, 1000 * cores + 1, 10, 1000) == 2 * cores
    assert H.training_partitions(spark, 1000 * cores, 10, 1000) == cores


def test_tasks_drop_rows_that_no_model_samples():
    layout, rng, n = H.StateLayout(2, np.uint16, 2, 3), np.random.default_rng(5), 600
    fold, margins = rng.integers(0, 3, n, dtype=np.int32), rng.normal(size=(n, 2, 3))
    block = H.RowBlock(rng.integers(0, 9, (n, 2), dtype=np.uint16), np.arange(n, dtype=np.int32), fold, rng.integers(0, 1 << 40, n), margins)
    packed = list(layout.packed(iter([block])))
    models = [H.ModelSpec(holdout, 0.5, seed=3) for holdout in (0, 1)]
    rows = np.flatnonzero(models[0].mask(block, 4) | models[1].mask(block, 4))
    assert 200 < len(rows) < 400
    (sampled,) = layout.blocks(iter(packed), models, 4)
    for name in ("bins", "y", "fold", "rid", "margins"):
        assert (getattr(sampled, name) == getattr(block, name)[rows]).all()
    assert [m.mask(sampled, 4).tolist() for m in models] == [m.mask(block, 4)[rows].tolist() for m in models]
    sampled.margins += 1.0
    (whole,) = layout.blocks(iter(packed), [H.ModelSpec(0), H.ModelSpec(1)], 4)
    assert len(whole.y) == n
    whole.margins += 1.0
