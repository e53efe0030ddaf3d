"""Multiclass gradient-boosted trees on Spark.

MLlib's gradient-boosted trees handle two classes only, and wrapping
them one-versus-rest optimises another loss. This learner keeps K
margins per row and grows K trees per round on the softmax loss with
:mod:`snapcount.operators.growth`:

- ``newton``: regularised second-order boosting (Chen and Guestrin,
  2016): curvature ``2 p (1 - p)``, gain with L2 penalty ``lambda``,
  minimum split loss ``gamma``, minimum child curvature, level-wise
  growth to ``max_depth``, leaf value ``-eta G / (H + lambda)``.
- ``gbm``: stochastic gradient boosting on multinomial deviance
  (Friedman 2001, 2002): least-squares trees on the residuals with
  ``max_splits`` best-first splits, at least ``min_child_rows`` rows per
  leaf, a random ``bag_fraction`` of the rows per round, leaf value
  ``shrinkage (K-1)/K sum(r) / sum(|r| (1-|r|))``.

Several models (cross-validation folds, tuning settings) train together
in the same passes, each on its own rows. Rows are sampled by a hash of
their content, so results do not depend on partitioning, and a row and
its exact copies always fall in the same fold. Margins live in a cached
training frame that is rebuilt every few rounds, reliably checkpointed
to cut lineage, and the old copy released.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from snapcount.operators import growth as G
from snapcount.operators import histtree as H
from snapcount.session import shared_dir, ship_package


@dataclass(frozen=True)
class BoostParams:
    """Settings of one boosted model."""

    kind: str = "newton"  # newton | gbm
    n_rounds: int = 50
    learning_rate: float = 0.1
    max_depth: int = 5
    max_splits: int | None = None  # gbm: splits per tree
    min_child_weight: float = 1.0  # newton
    reg_lambda: float = 1.0  # newton
    gamma: float = 0.0  # newton: minimum split loss
    min_child_rows: int = 1  # gbm: rows per leaf
    bag_fraction: float = 1.0
    seed: int = 0


@dataclass
class Ensemble:
    """A fitted boosted model: K trees per round with leaf values in their margins."""

    classes: list[str]
    features: list[str]
    rounds: list[list[H.Tree]] = field(default_factory=list)

    def tree_arrays(self, n_rounds: int | None = None) -> list[list[dict]]:
        use = self.rounds if n_rounds is None else self.rounds[:n_rounds]
        out = []
        for trees in use:
            row = []
            for t in trees:
                a = t.arrays()
                a["value"] = np.asarray([v if isinstance(v, float) else 0.0 for v in t.value], dtype=np.float64)
                row.append(a)
            out.append(row)
        return out


# ---------------------------------------------------------------------------
# Training state


def label_codes(df: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """Add ``_y``: zero-based position of ``label`` in ``classes``."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label))
    return df.withColumn("_y", (pos - 1).cast("int"))


def with_folds(df: DataFrame, features: Sequence[str], label: str, n_folds: int, seed: int) -> DataFrame:
    """Add ``_rid``, a hash of the row's content, and ``_fold`` from it (0 without folds)."""
    rid = F.xxhash64(*[F.col(c) for c in features], F.col(label), F.lit(seed))
    fold = F.pmod(F.xxhash64(F.col("_rid"), F.lit(seed + 7919)), F.lit(n_folds)).cast("int") if n_folds > 0 else F.lit(0)
    return df.withColumn("_rid", rid).withColumn("_fold", fold)


def training_state(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence[str],
    binning: H.Binning,
    n_folds: int = 0,
    seed: int = 0,
    n_models: int = 1,
    partitions: int | None = None,
) -> tuple[DataFrame, H.StateLayout]:
    """Cached frame of binned training rows, label codes, folds, row keys and margins.

    Without an explicit ``partitions`` the count follows
    :func:`snapcount.operators.histtree.training_partitions`.
    """
    feats = list(features)
    coded = with_folds(label_codes(train, label, classes).where(F.col("_y") >= 0), feats, label, n_folds, seed)
    return H.binned_state(coded, binning, n_models, len(classes), partitions)


class PendingTrees:
    """Rounds of trees (per round, model and class) whose leaf values are not in the margins yet."""

    def __init__(self, rounds: Sequence[Sequence[list[dict]]], offsets: np.ndarray):
        self.rounds, self.offsets, self.finder = list(rounds), offsets, None

    def __call__(self, block: H.RowBlock) -> None:
        """Add the leaf values to the block's margins, round by round."""
        if not self.rounds:
            return
        if self.finder is None:  # once in each task
            self.at = [(m, c) for per_model in self.rounds for m, trees in enumerate(per_model) for c in range(len(trees))]
            trees = [arr for per_model in self.rounds for trees in per_model for arr in trees]
            self.finder = H.LeafFinder(trees, H.JointBins(self.offsets))
            self.values = [self.finder.by_leaf(i, arr["value"]) for i, arr in enumerate(trees)]
        for i, leaf in self.finder.find(block, self.finder.joint.codes(block)):
            m, c = self.at[i]
            block.margins[:, m, c] += self.values[i][leaf]


def _fold_margins(state: DataFrame, layout: H.StateLayout, pending: PendingTrees, checkpoint: bool) -> DataFrame:
    """Rebuild the cached state with pending trees added to its margins."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[H.RowBlock]:
        for block in layout.blocks(batches):
            pending(block)
            yield block

    new = state.mapInPandas(lambda batches: layout.packed(added(batches)), H.BLOCK_SCHEMA)
    if checkpoint:
        shared_dir(state.sparkSession)
        new = new.checkpoint(eager=True)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    new.count()
    state.unpersist()
    return new


def _rule_and_policy(p: BoostParams, k: int) -> tuple[H.SplitRule, G.GrowthPolicy, H.StatsProvider]:
    if p.kind == "newton":
        rule = H.SplitRule("newton", reg_lambda=p.reg_lambda, min_child_weight=p.min_child_weight, min_child_rows=1)
        policy = G.GrowthPolicy("level", max_depth=p.max_depth, min_split_rows=2, min_gain=max(p.gamma, 1e-6))
        provider = H.SoftmaxGradients(k, hess_scale=2.0)
    elif p.kind == "gbm":
        rule = H.SplitRule("squared", min_child_rows=p.min_child_rows)
        policy = G.GrowthPolicy(
            "best", max_depth=64, max_splits=p.max_splits or p.max_depth, min_split_rows=2 * p.min_child_rows, min_gain=1e-12
        )
        provider = H.SoftmaxGradients(k, hess_scale=1.0)
    else:
        raise ValueError(p.kind)
    return rule, policy, provider


def _set_leaf_values(t: H.Tree, p: BoostParams, k: int) -> None:
    for i in range(t.n_nodes):
        if t.feature[i] >= 0 or t.stats[i] is None:
            t.value[i] = 0.0
            continue
        g, h = float(t.stats[i][0]), float(t.stats[i][1])
        if p.kind == "newton":
            t.value[i] = -p.learning_rate * g / (h + p.reg_lambda)
        else:
            t.value[i] = 0.0 if h <= 1e-300 else -p.learning_rate * (k - 1) / k * g / h


def train_boosted(
    state: DataFrame,
    layout: H.StateLayout,
    binning: H.Binning,
    classes: Sequence[str],
    params: Sequence[BoostParams],
    holdouts: Sequence[int],
    fold_every: int = 5,
    checkpoint_every: int = 2,
    subtree_rows: int = G.SUBTREE_ROWS,
) -> list[Ensemble]:
    """Boost one ensemble per (params, holdout fold) pair, all in shared passes.

    Nodes of at most ``subtree_rows`` rows are grown in a task (see :mod:`snapcount.operators.growth`).

    Models must agree on ``kind`` and ``n_rounds``. ``holdouts[m]`` is the
    fold model ``m`` never trains on (-1 trains on every row).
    """
    k = len(classes)
    kinds = {p.kind for p in params}
    if len(kinds) != 1:
        raise ValueError("models trained together must share one kind")
    n_rounds = max(p.n_rounds for p in params)
    models = [H.ModelSpec(holdout=h, bag_fraction=p.bag_fraction, seed=p.seed) for p, h in zip(params, holdouts)]
    ensembles = [Ensemble(list(classes), list(binning.features)) for _ in params]
    groups: dict[tuple, list[int]] = {}
    for m, p in enumerate(params):
        key = (p.min_child_weight, p.reg_lambda, p.min_child_rows)
        groups.setdefault(key, []).append(m)
    pending: list[list[list[dict]]] = []
    n_folded = 0
    for r in range(1, n_rounds + 1):
        adjust = PendingTrees(pending, binning.offsets)
        round_trees: list[list[H.Tree]] = [[None] * k for _ in params]
        for members in groups.values():
            rule, _, provider = _rule_and_policy(params[members[0]], k)
            jobs = [H.TreeJob(m, c) for m in members for c in range(k)]
            policies = [_rule_and_policy(params[job.model], k)[1] for job in jobs]
            trees = G.grow(state, layout, jobs, provider, models, rule, policies, binning, r, adjust, subtree_rows)
            for job, t in zip(jobs, trees):
                _set_leaf_values(t, params[job.model], k)
                round_trees[job.model][job.cls] = t
        for m in range(len(params)):
            ensembles[m].rounds.append(round_trees[m])
        arrays = []
        for m in range(len(params)):
            per_class = []
            for t in round_trees[m]:
                a = t.arrays()
                a["value"] = np.asarray([v if isinstance(v, float) else 0.0 for v in t.value])
                per_class.append(a)
            arrays.append(per_class)
        pending.append(arrays)
        if len(pending) >= fold_every and r < n_rounds:
            n_folded += 1
            state = _fold_margins(state, layout, PendingTrees(pending, binning.offsets), checkpoint=(n_folded % checkpoint_every == 0))
            pending = []
    state.unpersist()
    return ensembles


# ---------------------------------------------------------------------------
# Scoring and staged evaluation


def _margins_by_round(arrays: list[list[dict]], x: np.ndarray, k: int, use_bins: bool) -> Iterator[np.ndarray]:
    """Yield the n x K margins after each round."""
    margins = np.zeros((x.shape[0], k))
    route = H.route_bins if use_bins else H.route_values
    for trees in arrays:
        for c, arr in enumerate(trees):
            node = route(arr, x)
            margins[:, c] += arr["value"][node]
        yield margins


def predict_proba(
    df: DataFrame, ensemble: Ensemble, n_rounds: int | None = None, ties: str = "last"
) -> DataFrame:
    """Add ``probability`` (classes order) and ``predicted`` (class name) to ``df``.

    Rows are routed by their raw feature values (``x <= threshold`` goes
    left) in Arrow batches; the fitted trees travel with the task and do
    not grow with the data. Ties go to the last class by default.
    """
    ship_package(df.sparkSession)
    arrays = ensemble.tree_arrays(n_rounds)
    feats = ensemble.features
    classes = ensemble.classes
    k = len(classes)
    schema = StructType(
        list(df.schema.fields)
        + [StructField("probability", ArrayType(DoubleType())), StructField("predicted", StringType())]
    )

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            margins = np.zeros((len(pdf), k))
            for margins in _margins_by_round(arrays, x, k, use_bins=False):
                pass
            p = H.softmax(margins)
            if ties == "last":
                idx = k - 1 - np.argmax(p[:, ::-1], axis=1)
            else:
                idx = np.argmax(p, axis=1)
            out = pdf.copy()
            out["probability"] = list(p)
            out["predicted"] = [classes[i] for i in idx]
            yield out

    return df.mapInPandas(fn, schema)


def staged_loss(
    df: DataFrame,
    ensembles: Sequence[Ensemble],
    label: str,
    group: str,
    model_of_group: dict,
    eps: float = 1e-15,
) -> DataFrame:
    """Mean log-loss and accuracy after every round, per group of rows.

    ``model_of_group`` maps each value of column ``group`` to the index of
    the ensemble that scores it (for cross-validation, a fold to the model
    that never saw it). Partial sums per partition are added up in Spark.
    """
    ship_package(df.sparkSession)
    model_of_group = {str(k): v for k, v in model_of_group.items()}
    arrays = [e.tree_arrays() for e in ensembles]
    feats = ensembles[0].features
    classes = ensembles[0].classes
    k = len(classes)
    cls_index = {c: i for i, c in enumerate(classes)}

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list[float]] = {}
        for pdf in batches:
            for gval, sub in pdf.groupby(group, sort=False):
                m = model_of_group.get(str(gval))
                if m is None:
                    continue
                x = sub[feats].to_numpy(dtype=np.float64)
                y = sub[label].map(cls_index).to_numpy()
                ok = ~pd.isna(y)
                x, y = x[ok], y[ok].astype(np.int64)
                if len(y) == 0:
                    continue
                for r, margins in enumerate(_margins_by_round(arrays[m], x, k, use_bins=False), start=1):
                    p = H.softmax(margins)
                    pt = np.clip(p[np.arange(len(y)), y], eps, 1 - eps)
                    pred = k - 1 - np.argmax(p[:, ::-1], axis=1)
                    a = acc.setdefault((gval, r), [0.0, 0.0, 0.0])
                    a[0] += float(-np.log(pt).sum())
                    a[1] += float(len(y))
                    a[2] += float((pred == y).sum())
        if acc:
            rows = [(str(g), r, v[0], v[1], v[2]) for (g, r), v in acc.items()]
            yield pd.DataFrame(rows, columns=["grp", "round", "loss_sum", "n", "n_correct"])

    out = df.mapInPandas(fn, "grp string, round int, loss_sum double, n double, n_correct double")
    return out.groupBy("grp", "round").agg(
        F.sum("loss_sum").alias("loss_sum"), F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")
    )


# ---------------------------------------------------------------------------
# Explanation


def split_table(ensemble: Ensemble, n_rounds: int | None = None) -> list[tuple]:
    """``(round, class, node, depth, feature, gain, cover, is_leaf, count)`` per reachable node."""
    rows = []
    use = ensemble.rounds if n_rounds is None else ensemble.rounds[:n_rounds]
    for r, trees in enumerate(use, start=1):
        for c, t in enumerate(trees):
            for i in t.reachable():
                f = t.feature[i]
                cover = float(t.stats[i][1]) if t.stats[i] is not None and len(t.stats[i]) > 1 else 0.0
                rows.append(
                    (
                        r,
                        c,
                        i,
                        t.depth[i],
                        ensemble.features[f] if f >= 0 else None,
                        float(t.gain[i]),
                        cover,
                        f < 0,
                        float(t.count[i]),
                    )
                )
    return rows


def leaf_depth_rows(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """``(depth, n_rows)``: (row, tree) pairs landing in a leaf at each depth."""
    ship_package(df.sparkSession)
    arrays = ensemble.tree_arrays()
    feats = ensemble.features

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, int] = {}
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            for trees in arrays:
                for arr in trees:
                    reached = np.bincount(H.route_values(arr, x), minlength=len(arr["depth"]))
                    for leaf in np.flatnonzero(reached).tolist():
                        depth = int(arr["depth"][leaf])
                        counts[depth] = counts.get(depth, 0) + int(reached[leaf])
        if counts:
            yield pd.DataFrame({"depth": list(counts.keys()), "n_rows": list(counts.values())})

    out = df.select(*feats).mapInPandas(fn, "depth int, n_rows long")
    return out.groupBy("depth").agg(F.sum("n_rows").alias("n_rows"))


# ---------------------------------------------------------------------------
# Saving and loading

NODE_TABLE_SCHEMA = (
    "round int, class_name string, node_id bigint, parent_id bigint, depth int, feature string, threshold double, "
    "left_id bigint, right_id bigint, value double, n_rows bigint, class_pos int, gain double, cover double"
)


def node_table(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """The model as a table: one row per node of every tree (bounded by model size).

    A row starts at the node without a parent and goes to ``left_id`` if its
    ``feature`` is at most ``threshold``, else to ``right_id``. The leaves'
    ``value`` summed per class are its scores, whose softmax gives the
    probabilities. ``class_pos`` is the place of the class in the model.
    """
    rows = []
    for r, trees in enumerate(ensemble.rounds, start=1):
        for c, t in enumerate(trees):
            for i in t.reachable():
                parent = t.parent[i] if t.parent[i] >= 0 else None
                if t.feature[i] >= 0:
                    split = (ensemble.features[t.feature[i]], float(t.threshold[i]), t.left[i], t.right[i], None)
                else:
                    split = (None, None, None, None, float(t.value[i]))
                cover = float(t.stats[i][1]) if t.stats[i] is not None else 0.0
                rows.append((r, ensemble.classes[c], i, parent, t.depth[i], *split, round(t.count[i]), c, float(t.gain[i]), cover))
    return spark.createDataFrame(rows, NODE_TABLE_SCHEMA)


def save_ensemble(spark: SparkSession, ensemble: Ensemble, path: str) -> None:
    """Write the node table as Parquet into a new folder."""
    node_table(spark, ensemble).coalesce(1).write.parquet(path)


def load_ensemble(spark: SparkSession, path: str) -> Ensemble:
    """The model of a table written by :func:`save_ensemble`, for scoring rows by their feature values."""
    nodes = spark.read.schema(NODE_TABLE_SCHEMA).parquet(path).orderBy("round", "class_pos", "node_id").collect()
    classes = [name for _, name in sorted({(r["class_pos"], r["class_name"]) for r in nodes})]
    ens = Ensemble(classes, sorted({r["feature"] for r in nodes if r["feature"] is not None}))
    trees: dict[tuple[int, int], list] = {}
    for r in nodes:
        trees.setdefault((r["round"], r["class_pos"]), []).append(r)
    for key in sorted(trees):
        if key[1] == 0:
            ens.rounds.append([])
        ens.rounds[-1].append(_tree_of(trees[key], ens.features))
    return ens


def _tree_of(nodes: Sequence[Row], features: Sequence[str]) -> H.Tree:
    """A tree from its rows of the node table, in order of ``node_id``."""
    at = {r["node_id"]: i for i, r in enumerate(nodes)} | {None: -1}
    return H.Tree(
        feature=[-1 if r["feature"] is None else features.index(r["feature"]) for r in nodes],
        bin=[-1] * len(nodes),
        threshold=[np.nan if r["threshold"] is None else r["threshold"] for r in nodes],
        left=[at[r["left_id"]] for r in nodes],
        right=[at[r["right_id"]] for r in nodes],
        parent=[at[r["parent_id"]] for r in nodes],
        depth=[r["depth"] for r in nodes],
        gain=[r["gain"] for r in nodes],
        stats=[np.array([0.0, r["cover"]]) for r in nodes],
        count=[float(r["n_rows"]) for r in nodes],
        value=[r["value"] for r in nodes],
    )
