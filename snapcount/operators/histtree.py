"""Histograms and split search of trees over Spark DataFrames.

Nodes with many rows are split the way distributed tree learners do it: features are
cut into ordered bins once (every distinct value of integer features,
quantiles of fractional ones); then, for every node
being split, each partition sums per-row statistics into a histogram
``(node, feature, bin) -> stats``, the partial histograms are shuffled
by node and summed, and the best split of each node is chosen from
running sums over its bins. Only the winners (one row per node) reach
the driver. A pass costs one scan of the cached training rows and one
shuffle whose size depends on nodes x features x bins, not on rows, so
a hot node holding a third of all rows costs no more than any other.

Several trees advance in lockstep in one pass: the K class trees of a
boosting round, and the trees of several models that share the rows
(cross-validation folds, tuning settings), each with its own row mask.

Statistics and split criteria:

- ``newton``: per row gradient ``g`` and curvature ``h`` of the softmax
  loss; gain ``GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l)``; children need
  ``H >= min_child_weight``.
- ``squared``: residual sums for least-squares trees on the gradient;
  gain ``SL^2/nL + SR^2/nR - S^2/n``; children need ``min_child_rows``.
- ``deviance`` and ``gini``: class counts; gain is the drop in
  ``-2 sum n_k ln(n_k/n)`` or in ``n (1 - sum p_k^2)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from snapcount.session import ship_package

# ---------------------------------------------------------------------------
# Binning


@dataclass
class Binning:
    """Ordered split candidates per feature: a row goes left when ``x <= t``."""

    features: list[str]
    thresholds: list[np.ndarray]

    @property
    def offsets(self) -> np.ndarray:
        """Where each feature's bins begin when all are laid end to end; the last entry is their number."""
        return np.cumsum([0, *(len(t) + 1 for t in self.thresholds)])

    def bin_matrix(self, x: np.ndarray) -> np.ndarray:
        """Bin index per value: the number of thresholds strictly below it."""
        out = np.empty(x.shape, dtype=np.int32)
        for j, t in enumerate(self.thresholds):
            col = x[:, j]
            b = np.searchsorted(t, col, side="left")
            b[np.isnan(col)] = len(t)
            out[:, j] = b
        return out


def fit_binning(df: DataFrame, features: Sequence[str], quantiles: int = 256) -> Binning:
    """Choose split candidates from ``df`` by each feature's type.

    Integer features are measures with a natural range (seconds, yards,
    scores): each of their distinct values is a candidate, however many
    there are. Fractional features are cut at ``quantiles`` quantiles.
    """
    feats = list(features)
    whole = [f for f in feats if isinstance(df.schema[f].dataType, (IntegralType, BooleanType))]
    cuts: dict[str, list[float]] = {f: [] for f in feats}
    if whole:
        pairs = F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v")) for f in whole])
        for f, v in df.select(F.explode(pairs).alias("r")).select("r.f", "r.v").where("v is not null").distinct().toLocalIterator():
            cuts[f].append(v)
    rest = [f for f in feats if f not in whole]
    if rest:
        probs = [i / quantiles for i in range(1, quantiles)]
        found = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 4 * quantiles) for f in rest]).first()
        cuts |= {f: values or [] for f, values in zip(rest, found)}
    return Binning(feats, [np.unique(np.asarray(cuts[f], dtype=np.float64)) for f in feats])


def training_partitions(spark, n_rows: int, min_rows: int = 8_000, max_rows: int = 1_000_000) -> int:
    """Partitions for a cached training frame of ``n_rows`` rows.

    Every pass launches one task per partition: use all cores while each
    partition keeps at least ``min_rows`` rows, and never let a partition
    exceed ``max_rows`` rows, so per-task memory stays bounded however
    large the data grows. More partitions than cores are a multiple of the
    cores, so that none is idle while the last ones run.
    """
    cores = spark.sparkContext.defaultParallelism
    by_size = -(-n_rows // max_rows)
    if by_size > cores:
        return -(-by_size // cores) * cores
    return max(1, by_size, min(cores, -(-n_rows // min_rows)))


# ---------------------------------------------------------------------------
# Trees


@dataclass
class Tree:
    """A binary tree in parallel arrays; node 0 is the root.

    ``feature[i] < 0`` marks a leaf. ``stats[i]`` holds the node's summed
    statistics and ``count[i]`` its rows; ``value[i]`` is filled in by the
    learner when the tree is finished.
    """

    feature: list[int] = field(default_factory=lambda: [-1])
    bin: list[int] = field(default_factory=lambda: [-1])
    threshold: list[float] = field(default_factory=lambda: [np.nan])
    left: list[int] = field(default_factory=lambda: [-1])
    right: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    stats: list[np.ndarray | None] = field(default_factory=lambda: [None])
    count: list[float] = field(default_factory=lambda: [0.0])
    value: list[np.ndarray | float | None] = field(default_factory=lambda: [None])

    def add_children(self, node: int, feat: int, bin_: int, thr: float, gain: float, lstats, lcount, rstats, rcount):
        for side, st, ct in (("left", lstats, lcount), ("right", rstats, rcount)):
            idx = len(self.feature)
            self.feature.append(-1)
            self.bin.append(-1)
            self.threshold.append(np.nan)
            self.left.append(-1)
            self.right.append(-1)
            self.parent.append(node)
            self.depth.append(self.depth[node] + 1)
            self.gain.append(0.0)
            self.stats.append(np.asarray(st, dtype=np.float64))
            self.count.append(float(ct))
            self.value.append(None)
            if side == "left":
                self.left[node] = idx
            else:
                self.right[node] = idx
        self.feature[node] = feat
        self.bin[node] = bin_
        self.threshold[node] = thr
        self.gain[node] = gain

    def make_leaf(self, node: int) -> None:
        """Collapse ``node`` into a leaf (its subtree becomes unreachable)."""
        self.feature[node] = -1
        self.bin[node] = -1
        self.threshold[node] = np.nan
        self.left[node] = -1
        self.right[node] = -1
        self.gain[node] = 0.0

    @property
    def n_nodes(self) -> int:
        return len(self.feature)

    def reachable(self) -> list[int]:
        """Nodes reachable from the root, parents before children."""
        out, stack = [], [0]
        while stack:
            i = stack.pop()
            out.append(i)
            if self.feature[i] >= 0:
                stack.append(self.right[i])
                stack.append(self.left[i])
        return sorted(out, key=lambda i: (self.depth[i], i))

    def arrays(self) -> dict[str, np.ndarray]:
        """Compact arrays for vectorised routing."""
        return {
            "feature": np.asarray(self.feature, dtype=np.int32),
            "bin": np.asarray(self.bin, dtype=np.int32),
            "threshold": np.asarray(self.threshold, dtype=np.float64),
            "left": np.asarray(self.left, dtype=np.int32),
            "right": np.asarray(self.right, dtype=np.int32),
            "depth": np.asarray(self.depth, dtype=np.int32),
        }


# Trees of at most this many nodes are routed node by node over whole columns.
FEW_NODES = 127


def _route(arr: dict[str, np.ndarray], x: np.ndarray, key: str) -> np.ndarray:
    """Node reached by each row; a row goes left when ``x[:, feature] <= arr[key]``.

    In small trees, each split moves its rows in a few passes over a column of
    bytes. In others, all rows step down together, one level at a time, and
    leave when they reach a leaf.
    """
    feature, split, left, right = arr["feature"], arr[key], arr["left"], arr["right"]
    if len(feature) <= FEW_NODES:
        cuts = split.tolist()
        node = np.zeros(x.shape[0], dtype=np.uint8)
        for i in np.flatnonzero(feature >= 0).tolist():  # parents come before their children
            to_left, to_right = int(left[i]), int(right[i])
            step = (x[:, feature[i]] <= cuts[i]).view(np.uint8) * np.uint8(to_left ^ to_right)
            step ^= np.uint8(to_right ^ i)
            step *= (node == i).view(np.uint8)
            node ^= step
        return node
    node = np.zeros(x.shape[0], dtype=np.int32)
    rows = np.arange(x.shape[0]) if feature[0] >= 0 else np.empty(0, dtype=np.int64)
    while len(rows):
        at = node[rows]
        at = np.where(x[rows, feature[at]] <= split[at], left[at], right[at])
        node[rows] = at
        rows = rows[feature[at] >= 0]
    return node


def route_bins(arr: dict[str, np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Node reached by each binned row (rows go left when ``bin <= split bin``)."""
    return _route(arr, bins, "bin")


def route_values(arr: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Node reached by each raw row (rows go left when ``x <= threshold``; NaN goes right)."""
    return _route(arr, x, "threshold")


# ---------------------------------------------------------------------------
# Split criteria


@dataclass
class SplitRule:
    """How a node's statistics score and which children are allowed."""

    kind: str  # newton | squared | deviance | gini
    reg_lambda: float = 1.0
    min_child_weight: float = 0.0
    min_child_rows: float = 1.0

    def score(self, stats: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Node score; a split's gain is children's score minus parent's (higher better)."""
        if self.kind == "newton":
            g, h = stats[..., 0], stats[..., 1]
            return g * g / (h + self.reg_lambda)
        if self.kind == "squared":
            g = stats[..., 0]
            with np.errstate(divide="ignore", invalid="ignore"):
                return np.where(count > 0, g * g / np.maximum(count, 1e-300), 0.0)
        if self.kind == "deviance":
            n = stats.sum(axis=-1)
            with np.errstate(divide="ignore", invalid="ignore"):
                p = np.where(n[..., None] > 0, stats / np.maximum(n[..., None], 1e-300), 0.0)
                t = np.where(stats > 0, stats * np.log(np.where(p > 0, p, 1.0)), 0.0)
            return 2.0 * t.sum(axis=-1)  # minus deviance
        if self.kind == "gini":
            n = stats.sum(axis=-1)
            with np.errstate(divide="ignore", invalid="ignore"):
                sq = np.where(n > 0, (stats * stats).sum(axis=-1) / np.maximum(n, 1e-300), 0.0)
            return sq - n  # minus n * gini impurity
        raise ValueError(self.kind)

    def valid(self, lstats, lcount, rstats, rcount) -> np.ndarray:
        ok = (lcount >= max(self.min_child_rows, 1)) & (rcount >= max(self.min_child_rows, 1))
        if self.kind == "newton":
            ok &= (lstats[..., 1] >= self.min_child_weight) & (rstats[..., 1] >= self.min_child_weight)
        return ok


def best_splits_dense(rule: SplitRule, slots: Sequence[int], sums: np.ndarray, offsets: np.ndarray) -> list[dict]:
    """Best split of every slot at once from summed histograms (slots x bins x statistics and count).

    The features' bins lie end to end at ``offsets``; running sums over a
    feature's bins give every candidate's left side. A candidate at an empty
    bin repeats the partition of the previous non-empty bin, so taking the
    first maximum (lowest feature, then lowest bin) picks the split a search
    over filled bins would.
    """
    ns, n_stats = len(slots), sums.shape[-1] - 1
    total = sums[:, : offsets[1]].sum(axis=1)
    parent = rule.score(total[:, :-1], total[:, -1])
    best = np.full(ns, -np.inf)
    feature, cut = np.full(ns, -1), np.full(ns, -1)
    chosen = np.zeros_like(total)
    for f, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end - start < 2:
            continue
        left = np.cumsum(sums[:, start : end - 1], axis=1)
        right = total[:, None] - left
        sides = (left[..., :-1], left[..., -1], right[..., :-1], right[..., -1])
        gain = rule.score(*sides[:2]) + rule.score(*sides[2:]) - parent[:, None]
        gain = np.where(rule.valid(*sides), gain, -np.inf)
        at = np.argmax(gain, axis=1)
        top = gain[np.arange(ns), at]
        better = top > best
        best[better], feature[better], cut[better] = top[better], f, at[better]
        chosen[better] = left[better, at[better]]
    return [
        {"slot": int(slots[k]), "f": int(feature[k]), "bin": int(cut[k]), "gain": float(best[k]) if feature[k] >= 0 else 0.0}
        | {"tot_cnt": float(total[k, -1]), "l_cnt": float(chosen[k, -1])}
        | {f"t{i}": float(total[k, i]) for i in range(n_stats)}
        | {f"l{i}": float(chosen[k, i]) for i in range(n_stats)}
        for k in range(ns)
    ]


# ---------------------------------------------------------------------------
# Row statistics providers

# Sums of a million gradients in this unit are exact in double precision.
UNIT = 2.0**-33


@dataclass
class RowBlock:
    """One batch of training rows as NumPy arrays."""

    bins: np.ndarray  # n x F bin indices
    y: np.ndarray  # n class codes
    fold: np.ndarray  # n fold ids
    rid: np.ndarray  # n stable row keys (int64)
    margins: np.ndarray | None  # n x M x K, or None
    codes: dict[int, list[np.ndarray]] = field(default_factory=dict)  # joint bins, see JointBins
    samples: dict[tuple[float, int], np.ndarray] = field(default_factory=dict)  # masks of random samples

    def sampled(self, fraction: float, salt: int) -> np.ndarray:
        """Mask of a random ``fraction`` of the rows; models with equal salts share it."""
        if (fraction, salt) not in self.samples:
            self.samples[fraction, salt] = hash_uniform(self.rid, salt) < fraction
        return self.samples[fraction, salt]

    def only(self, rows: np.ndarray) -> RowBlock:
        """A block of its own with some of the rows."""
        margins = None if self.margins is None else np.take(self.margins.transpose(1, 2, 0), rows, axis=2).transpose(2, 0, 1)
        samples = {key: mask[rows] for key, mask in self.samples.items()}
        return RowBlock(np.take(self.bins.T, rows, axis=1).T, self.y[rows], self.fold[rows], self.rid[rows], margins, samples=samples)


def hash_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Uniform [0, 1) numbers from 64-bit keys and a salt (splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def softmax(margins: np.ndarray) -> np.ndarray:
    z = margins - margins.max(axis=-1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class ModelSpec:
    """Which rows train a model: all folds except ``holdout`` (-1 keeps all)."""

    holdout: int = -1
    bag_fraction: float = 1.0
    seed: int = 0

    def mask(self, block: RowBlock, round_no: int) -> np.ndarray:
        m = block.fold != self.holdout
        if self.bag_fraction < 1.0:
            m &= block.sampled(self.bag_fraction, self.seed * 1_000_003 + round_no)
        return m


@dataclass
class TreeJob:
    """One tree to grow: which model's rows and which class it targets."""

    model: int
    cls: int  # class for boosting trees; -1 for a classification tree


class StatsProvider:
    """Per-row statistics for each tree job of one pass."""

    n_stats: int

    def of_rows(self, block: RowBlock, model: int, rows: np.ndarray | None) -> Callable[[int], list[np.ndarray]]:
        """The statistics of a model's ``rows`` (None: all) in the block, by the class that a tree targets."""
        raise NotImplementedError


class ClassCounts(StatsProvider):
    """One-hot class counts for classification trees."""

    def __init__(self, n_classes: int):
        self.n_classes = n_classes
        self.n_stats = n_classes

    def of_rows(self, block, model, rows):
        y = block.y if rows is None else block.y[rows]
        counts = [(y == c).astype(np.float64) for c in range(self.n_classes)]
        return lambda cls: counts


class SoftmaxGradients(StatsProvider):
    """Gradient and curvature of the softmax loss for each class tree.

    ``hess_scale`` multiplies ``p (1 - p)``: 2 for the second-order
    (Newton) booster, 1 for gradient boosting on multinomial deviance.
    """

    def __init__(self, n_classes: int, hess_scale: float):
        self.n_classes = n_classes
        self.hess_scale = hess_scale
        self.n_stats = 2

    def of_rows(self, block, model, rows):
        margins, y = block.margins[:, model, :], block.y
        if rows is not None:
            margins, y = margins.T[:, rows].T, y[rows]
        probability = softmax(margins)

        def gradients(cls: int) -> list[np.ndarray]:
            p = probability[:, cls]
            g = p - (y == cls)
            h = 1.0 - p
            h *= self.hess_scale * p
            # Whole multiples of a small unit add up to the same sum in any order.
            for x in (g, h):
                x *= 1 / UNIT
                np.rint(x, out=x)
            np.maximum(h, 1.0, out=h)
            g *= UNIT
            h *= UNIT
            return [g, h]

        return gradients


# ---------------------------------------------------------------------------
# Training rows in blocks

BLOCK_SCHEMA = "n int, bins binary, y binary, fold binary, rid binary, margins binary"
BLOCK_BYTES = 1 << 24  # of margins; blocks of fewer models stop at BLOCK_ROWS
BLOCK_ROWS = 1 << 14  # arrays of so many numbers stay in a core's cache


@dataclass
class StateLayout:
    """What the blocks of a training-state frame hold."""

    n_features: int
    bin_type: type
    n_models: int = 0  # models with margins
    n_classes: int = 1
    n_partitions: int = 0
    n_rows: int = 0

    def blocks(self, batches: Iterator[pd.DataFrame], models: Sequence[ModelSpec] = (), round_no: int = 0) -> Iterator[RowBlock]:
        """The row blocks of a task; their margins may be changed.

        With ``models``, they hold only the rows that any of these trains on in the round.
        """
        for pdf in batches:
            for n, bins, y, fold, rid, margins in pdf.itertuples(index=False, name=None):
                block = RowBlock(
                    bins=np.frombuffer(bins, self.bin_type).reshape(self.n_features, n).T,
                    y=np.frombuffer(y, np.int32),
                    fold=np.frombuffer(fold, np.int32),
                    rid=np.frombuffer(rid, np.int64),
                    margins=np.frombuffer(margins).reshape(self.n_models, self.n_classes, n).transpose(2, 0, 1) if self.n_models else None,
                )
                used = np.logical_or.reduce([m.mask(block, round_no) for m in models]) if models else np.True_
                if not used.all():
                    block = block.only(np.flatnonzero(used))
                elif self.n_models:
                    block.margins = block.margins.copy(order="K")
                yield block

    def packed(self, blocks: Iterator[RowBlock]) -> Iterator[pd.DataFrame]:
        """The blocks as rows of the state frame."""
        for b in blocks:
            margins = b"" if b.margins is None else b.margins.transpose(1, 2, 0).tobytes()
            row = (len(b.y), b.bins.T.tobytes(), b.y.tobytes(), b.fold.tobytes(), b.rid.tobytes(), margins)
            yield pd.DataFrame([row], columns=["n", "bins", "y", "fold", "rid", "margins"])


def binned_state(
    rows: DataFrame, binning: Binning, n_models: int = 0, n_classes: int = 1, partitions: int | None = None
) -> tuple[DataFrame, StateLayout]:
    """Cached frame of training rows in blocks, each a few columns of bytes that tasks read as arrays.

    ``rows`` has the features, ``_y`` (class), ``_fold`` and ``_rid`` (key for
    sampling). Margins start at zero. Without ``partitions`` their number
    follows :func:`training_partitions`.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n_rows = rows.count()
    if partitions is None:
        # The margins of one model take as many bytes as the rest of a row.
        partitions = training_partitions(spark, n_rows * (1 + max(1, n_models)) // 2)
    bin_type = np.uint16 if max(map(len, binning.thresholds), default=0) < 1 << 16 else np.int32
    layout = StateLayout(len(binning.features), bin_type, n_models, n_classes, partitions, n_rows)
    block_rows = min(BLOCK_ROWS, max(1024, BLOCK_BYTES // (8 * max(1, n_models * n_classes))))

    def block(held: list[pd.DataFrame]) -> RowBlock:
        pdf = pd.concat(held)
        return RowBlock(
            bins=binning.bin_matrix(pdf[binning.features].to_numpy(dtype=np.float64)).astype(bin_type),
            y=pdf["_y"].to_numpy(np.int32),
            fold=pdf["_fold"].to_numpy(np.int32),
            rid=pdf["_rid"].to_numpy(np.int64),
            margins=np.zeros((len(pdf), n_models, n_classes)) if n_models else None,
        )

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[RowBlock]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                held.append(batch[start : start + block_rows])
                n += len(held[-1])
                if n >= block_rows:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    columns = rows.select("_y", "_fold", "_rid", *binning.features).repartition(partitions)
    state = columns.mapInPandas(lambda batches: layout.packed(blocks(batches)), BLOCK_SCHEMA)
    return state.persist(StorageLevel.MEMORY_AND_DISK), layout


# ---------------------------------------------------------------------------
# The histogram pass

JOINT_BINS = 4096  # bins of features that are counted together
JOINT_SLOTS = 256  # with more nodes than this, each feature is counted alone


def joint_features(offsets: np.ndarray, limit: int) -> list[list[int]]:
    """Groups of features with at most ``limit`` combinations of bins each.

    One count of a group's combinations holds the histograms of all its features.
    """
    widths = np.diff(offsets)
    groups: list[list[int]] = []
    sizes: list[int] = []
    for f in np.argsort(-widths, kind="stable").tolist():
        fits = [i for i, size in enumerate(sizes) if size * widths[f] <= limit]
        if fits:
            groups[fits[0]].append(f)
            sizes[fits[0]] *= int(widths[f])
        else:
            groups.append([f])
            sizes.append(int(widths[f]))
    return groups


class JointBins:
    """Features in a few groups, each counted by one number per row."""

    def __init__(self, offsets: np.ndarray, limit: int = JOINT_BINS):
        self.limit, self.widths = limit, np.diff(offsets)
        self.groups = joint_features(offsets, limit)
        self.sizes = [int(np.prod(self.widths[g])) for g in self.groups]

    def codes(self, block: RowBlock) -> list[np.ndarray]:
        """For each group, the combination of bins that a row has."""
        if self.limit not in block.codes:
            codes = block.codes[self.limit] = []
            for group in self.groups:
                code = block.bins[:, group[0]].astype(np.intp)
                for f in group[1:]:
                    code *= self.widths[f]
                    code += block.bins[:, f]
                codes.append(code)
        return block.codes[self.limit]


WORD = 64
# Multiplying a single bit by this number moves another value into the top six bits for each of the 64 bits.
DE_BRUIJN = 0x03F79D71B4CB0A89
BIT_PLACE = np.array([((1 << i) * DE_BRUIJN % (1 << WORD)) >> 58 for i in range(WORD)])


class LeafFinder:
    """Finds the leaf that each row reaches in many small trees, with a few lookups for several trees at once.

    Every leaf has a bit, and every combination of bins the set of leaves that
    its features allow (after Lucchese et al., QuickScorer, 2015). The sets of
    a row's groups have one leaf of each tree in common. Larger trees are
    walked through split by split.
    """

    def __init__(self, trees: Sequence[dict[str, np.ndarray]], joint: JointBins):
        self.trees, self.joint = trees, joint
        self.bits: dict[int, dict[int, int]] = {}  # of the leaves, by tree
        self.words: list[list[int]] = []  # trees that share 64 bits
        self.large: list[int] = []
        used = WORD
        for i, arr in enumerate(trees):
            leaves = np.flatnonzero(arr["feature"] < 0).tolist()
            if len(leaves) > WORD:
                self.large.append(i)
                continue
            if used + len(leaves) > WORD:
                self.words.append([])
                used = 0
            self.words[-1].append(i)
            self.bits[i] = {leaf: used + k for k, leaf in enumerate(leaves)}
            used += len(leaves)
        self.sets = [sum(1 << b for b in self.bits[i].values()) if i in self.bits else 0 for i in range(len(trees))]
        self.tables = [self._allowed(word) for word in self.words]

    def _allowed(self, word: list[int]) -> list[np.ndarray]:
        """For each group of features, the leaves that each combination of bins allows."""
        allowed = [np.full(w, sum(self.sets[i] for i in word), dtype=np.uint64) for w in self.joint.widths]
        for i in word:
            arr = self.trees[i]
            below = {leaf: 1 << bit for leaf, bit in self.bits[i].items()}
            for node in np.flatnonzero(arr["feature"] >= 0)[::-1].tolist():  # children come after their parents
                left, right = below[int(arr["left"][node])], below[int(arr["right"][node])]
                below[node] = left | right
                bins, cut = allowed[arr["feature"][node]], int(arr["bin"][node]) + 1
                bins[:cut] &= np.uint64(~right % (1 << WORD))
                bins[cut:] &= np.uint64(~left % (1 << WORD))
        tables = []
        for group in self.joint.groups:
            table = allowed[group[0]]
            for f in group[1:]:
                table = (table[:, None] & allowed[f]).ravel()
            tables.append(table)
        return tables

    def by_leaf(self, tree: int, values: np.ndarray) -> np.ndarray:
        """A tree's ``values`` per node in the order in which :meth:`find` numbers its leaves."""
        if tree not in self.bits:
            return values
        out = np.zeros(WORD, dtype=values.dtype)
        for leaf, bit in self.bits[tree].items():
            out[BIT_PLACE[bit]] = values[leaf]
        return out

    def find(self, block: RowBlock, codes: list[np.ndarray], rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Each tree and the number of the leaf that each row reaches; ``codes`` belong to ``rows`` (None: all)."""
        for word, tables in zip(self.words, self.tables):
            leaves = tables[0][codes[0]]
            for table, code in zip(tables[1:], codes[1:]):
                leaves &= table[code]
            for i in word:
                leaf = leaves & np.uint64(self.sets[i]) if len(word) > 1 else leaves
                leaf = leaf * np.uint64(DE_BRUIJN)
                leaf >>= np.uint64(58)
                yield i, leaf.view(np.int64)
        for i in self.large:
            node = route_bins(self.trees[i], block.bins)
            yield i, node if rows is None else node[rows]


def add_up(total: np.ndarray, key: np.ndarray, weights: np.ndarray | None) -> None:
    """Add each row's weight (None: one) to the entry of ``total`` that its key names."""
    if len(total) > 2 * len(key):
        np.add.at(total, key, 1.0 if weights is None else weights)
    else:
        total += np.bincount(key, weights, len(total))


class Histograms:
    """Histograms of a task's rows for the nodes of a frontier."""

    def __init__(self, jobs, trees, frontier, provider: StatsProvider, models, round_no: int, offsets: np.ndarray):
        self.jobs, self.provider, self.models, self.round_no = jobs, provider, models, round_no
        self.offsets, self.joint = offsets, JointBins(offsets, JOINT_BINS if len(frontier) <= JOINT_SLOTS else 0)
        self.slots: dict[int, list[tuple[int, int]]] = {}
        for slot, (j, node) in enumerate(frontier):
            self.slots.setdefault(j, []).append((slot, node))
        # Rows outside the frontier are counted behind its last node.
        self.sums = {
            j: [np.zeros((provider.n_stats + 1, (len(nodes) + 1) * size)) for size in self.joint.sizes]
            for j, nodes in self.slots.items()
        }
        by_model: dict[int, list[int]] = {}
        for j in self.slots:
            by_model.setdefault(jobs[j].model, []).append(j)
        self.by_model = []
        for m, members in by_model.items():
            finder, places = LeafFinder([trees[j] for j in members], self.joint), []
            for i, j in enumerate(members):
                place = np.full(len(trees[j]["feature"]), len(self.slots[j]), dtype=np.intp)
                place[[node for _, node in self.slots[j]]] = np.arange(len(self.slots[j]))
                places.append(finder.by_leaf(i, place))
            self.by_model.append((m, members, finder, places))

    def add(self, block: RowBlock) -> None:
        for m, members, finder, places in self.by_model:
            mask, rows, codes = self.models[m].mask(block, self.round_no), None, self.joint.codes(block)
            if not mask.all():
                rows = np.flatnonzero(mask)
                codes = [code[rows] for code in codes]
            if not len(codes[0]):
                continue
            stats = self.provider.of_rows(block, m, rows)
            for i, leaf in finder.find(block, codes, rows):
                self._add(members[i], places[i][leaf], codes, stats(self.jobs[members[i]].cls))

    def _add(self, j: int, at: np.ndarray, codes: list[np.ndarray], weights: list[np.ndarray]) -> None:
        n_nodes = len(self.slots[j])
        inside = at < n_nodes
        if 2 * np.count_nonzero(inside) < len(at):
            rows = np.flatnonzero(inside)
            at, codes, weights = at[rows], [code[rows] for code in codes], [w[rows] for w in weights]
        for code, size, sums in zip(codes, self.joint.sizes, self.sums[j]):
            key = at * size
            key += code
            for total, w in zip(sums, [*weights, None]):
                add_up(total, key, w)

    def per_slot(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each slot that has rows, with its sums (bins x statistics and count)."""
        for j, nodes in self.slots.items():
            for i, (slot, _) in enumerate(nodes):
                out = np.empty((self.offsets[-1], self.provider.n_stats + 1))
                for group, size, sums in zip(self.joint.groups, self.joint.sizes, self.sums[j]):
                    joint = sums[:, i * size : (i + 1) * size].reshape(-1, *self.joint.widths[group])
                    for axis, f in enumerate(group, start=1):
                        others = tuple(a for a in range(1, joint.ndim) if a != axis)
                        out[self.offsets[f] : self.offsets[f + 1]] = joint.sum(axis=others).T
                if out[: self.offsets[1], -1].any():
                    yield slot, out


def histogram_pass(
    state: DataFrame,
    layout: StateLayout,
    jobs: Sequence[TreeJob],
    trees: Sequence[Tree],
    frontier: Sequence[tuple[int, int]],
    provider: StatsProvider,
    models: Sequence[ModelSpec],
    rule: SplitRule,
    round_no: int,
    offsets: np.ndarray,
    margin_adjust: Callable[[RowBlock], None] | None = None,
    driver_split_limit: int = 10_000,
    dense_limit: int = 1 << 22,
) -> dict[int, dict]:
    """Best split (and totals) of every frontier node.

    Each partition sums the histograms of its rows and sends one array per
    node. Tasks add up the arrays of a node and choose its split, so only the
    winners reach the driver, however many partitions there are. Only if all
    partitions' arrays have at most ``driver_split_limit`` bins together are
    they added up on the driver, without a shuffle. A frontier of more than
    ``dense_limit`` bins takes several jobs.
    """
    spark = state.sparkSession
    ship_package(spark)
    n_stats, width = provider.n_stats, int(offsets[-1])
    at_once = max(1, dense_limit // width)
    if len(frontier) > at_once:
        found = {}
        for start in range(0, len(frontier), at_once):
            part = frontier[start : start + at_once]
            args = (provider, models, rule, round_no, offsets, margin_adjust, driver_split_limit, dense_limit)
            found |= {start + slot: r for slot, r in histogram_pass(state, layout, jobs, trees, part, *args).items()}
        return found
    tree_arrays = {j: trees[j].arrays() for j in {j for j, _ in frontier}}

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Histograms(jobs, tree_arrays, frontier, provider, models, round_no, offsets)
        for block in layout.blocks(batches, models, round_no):
            if margin_adjust is not None:
                margin_adjust(block)
            held.add(block)
        for slot, sums in held.per_slot():
            yield pd.DataFrame({"slot": [slot], "sums": [sums.tobytes()]})

    def best(batches: Iterator[pd.DataFrame]) -> list[dict]:
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            for slot, sums in zip(pdf["slot"].tolist(), pdf["sums"]):
                sums = np.frombuffer(sums).reshape(width, n_stats + 1)
                total[slot] = total[slot] + sums if slot in total else sums
        return [r for slot, sums in total.items() for r in best_splits_dense(rule, [slot], sums[None], offsets)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = best(batches)
        if rows:
            yield pd.DataFrame(rows)

    best_schema = "slot int, f int, bin int, gain double, tot_cnt double, l_cnt double, " + ", ".join(
        f"{side}{i} double" for side in "tl" for i in range(n_stats)
    )
    hist = state.mapInPandas(partial, "slot int, sums binary")
    if layout.n_partitions * len(frontier) * width <= driver_split_limit:
        rows = best([hist.toPandas()])
    else:
        # All cores, and at most a thousand arrays in a task.
        n_tasks = max(spark.sparkContext.defaultParallelism, layout.n_partitions * len(frontier) // 1000)
        rows = [r.asDict() for r in hist.repartitionById(min(len(frontier), n_tasks), "slot").mapInPandas(find, best_schema).collect()]
    result = {}
    for r in rows:
        tot = np.array([r[f"t{i}"] for i in range(n_stats)], dtype=np.float64)
        left = np.array([r[f"l{i}"] for i in range(n_stats)], dtype=np.float64)
        result[int(r["slot"])] = {
            "f": int(r["f"]),
            "bin": int(r["bin"]),
            "gain": float(r["gain"]),
            "tot": tot,
            "tot_cnt": float(r["tot_cnt"]),
            "l": left,
            "l_cnt": float(r["l_cnt"]),
            "r": tot - left,
            "r_cnt": float(r["tot_cnt"]) - float(r["l_cnt"]),
        }
    return result
