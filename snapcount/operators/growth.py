"""Tree growth: which nodes to split, and where their splits are searched.

Nodes with many rows are split by the histogram passes of
:mod:`snapcount.operators.histtree`, one Spark job per level. Once a node's
rows fit into a task, its whole subtree is grown there (Panda et al., PLANET,
2009): each partition packs the rows of those nodes, one shuffle brings a
node's rows together, and tasks grow many subtrees side by side. So a tree
over a billion rows takes a few passes and one finishing job, and the trees
of a small table take one job in all. Both ways follow the same
:class:`GrowthPolicy` and choose the same splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from snapcount.operators import histtree as H
from snapcount.session import ship_package

# Nodes of at most this many rows are grown in a task, which holds twice as many at most, about 300 bytes each.
SUBTREE_ROWS = 1 << 20

# Trees of at most so many leaves are split by passes to the end if there are more rows than this.
SHALLOW_LEAVES = 32
SHALLOW_ROWS = 1 << 17

Slot = tuple[int, int]  # tree and node


@dataclass
class GrowthPolicy:
    """When to split and which nodes to look at next.

    ``level``: every frontier node at depth d is split if its best split
    is valid and gains more than ``min_gain``; its children form the next
    frontier. ``best``: the single best split among all current leaves is
    taken, up to ``max_splits`` per tree.
    """

    mode: str = "level"
    max_depth: float = 5
    max_splits: int | None = None
    min_split_rows: float = 2.0
    min_gain: float = 1e-9
    node_ok: Callable[[H.Tree, int], bool] | None = None  # extra pre-split test

    def splittable(self, t: H.Tree, node: int) -> bool:
        if t.depth[node] >= self.max_depth or t.count[node] < self.min_split_rows:
            return False
        return self.node_ok is None or self.node_ok(t, node)


def split_nodes(
    trees: Sequence[H.Tree],
    policies: Sequence[GrowthPolicy],
    search: Callable[[list[Slot]], dict[int, dict]],
    n_stats: int,
    binning: H.Binning,
    subtree_rows: int = 0,
) -> list[Slot]:
    """Grow ``trees`` from their roots with the splits that ``search`` finds for a frontier.

    Level-wise growth leaves nodes of at most ``subtree_rows`` rows alone; these are returned.
    """
    frontiers: list[list[int]] = [[0] for _ in trees]
    candidates: list[dict[int, dict]] = [{} for _ in trees]
    n_splits = [0 for _ in trees]
    small: list[Slot] = []

    def split(j: int, node: int) -> list[int]:
        t, r = trees[j], candidates[j].pop(node)
        threshold = float(binning.thresholds[r["f"]][r["bin"]])
        t.add_children(node, r["f"], r["bin"], threshold, r["gain"], r["l"], r["l_cnt"], r["r"], r["r_cnt"])
        return [child for child in (t.left[node], t.right[node]) if policies[j].splittable(t, child)]

    while any(frontiers):
        flat = [(j, node) for j, nodes in enumerate(frontiers) for node in nodes]
        found = search(flat)
        for slot, (j, node) in enumerate(flat):
            t, r = trees[j], found.get(slot)
            if node == 0 and t.stats[0] is None:
                t.stats[0] = r["tot"] if r else np.zeros(n_stats)
                t.count[0] = r["tot_cnt"] if r else 0.0
            if r and r["f"] >= 0 and r["gain"] > policies[j].min_gain and policies[j].splittable(t, node):
                candidates[j][node] = r
        for j, (t, policy) in enumerate(zip(trees, policies)):
            if policy.mode == "level":
                children = [child for node in frontiers[j] if node in candidates[j] for child in split(j, node)]
                frontiers[j] = [child for child in children if t.count[child] > subtree_rows]
                small += [(j, child) for child in children if t.count[child] <= subtree_rows]
                continue
            frontiers[j] = []
            limit = policy.max_splits if policy.max_splits is not None else 1 << 30
            # Take the best split among all leaves; if none of the new
            # children is worth a search, keep splitting older leaves.
            while n_splits[j] < limit and candidates[j] and not frontiers[j]:
                children = split(j, max(candidates[j], key=lambda k: (candidates[j][k]["gain"], -k)))
                n_splits[j] += 1
                frontiers[j] = children if n_splits[j] < limit else []
    return small


class TaskRows:
    """Rows of many trees in one task, and the search for their best splits."""

    def __init__(self, tree: np.ndarray, bins: np.ndarray, stats: np.ndarray, trees: Sequence[H.Tree], rule: H.SplitRule, drop: bool):
        self.bins, self.rule, self.trees, self.drop = list(np.ascontiguousarray(bins.T)), rule, trees, drop
        self.stats = [*np.ascontiguousarray(stats.T), np.ones(len(stats))]
        self.widths = [int(b.max(initial=0)) + 1 for b in self.bins]
        self.leaf = tree.astype(np.int64)  # rows start at their tree's root
        self.leaves: dict[Slot, int] = {(j, 0): j for j in range(len(trees))}

    def step_down(self, frontier: list[Slot]) -> np.ndarray:
        """Move rows to the frontier's nodes; return each row's place in the frontier, or -1."""
        parents: dict[int, list[int]] = {}
        for j, node in frontier:
            if node:
                t, up = self.trees[j], self.trees[j].parent[node]
                leaf = self.leaves[j, node] = len(self.leaves)
                sides = parents.setdefault(self.leaves[j, up], [t.feature[up], t.bin[up], -1, -1])
                sides[2 if t.left[up] == node else 3] = leaf
        if parents:
            feature, cut, left, right = np.full((4, len(self.leaves)), -1)
            at = list(parents)
            feature[at], cut[at], left[at], right[at] = np.array(list(parents.values())).T
            split_by = np.where(self.leaf >= 0, feature[self.leaf], -1)
            for f, bins in enumerate(self.bins):
                rows = np.flatnonzero(split_by == f)
                leaf = self.leaf[rows]
                self.leaf[rows] = np.where(bins[rows] <= cut[leaf], left[leaf], right[leaf])
        place = np.full(len(self.leaves) + 1, -1)
        place[[self.leaves[slot] for slot in frontier]] = np.arange(len(frontier))
        return place[self.leaf]  # leaf -1 reads the last entry, which stays -1

    def cells(self, f: int, place: np.ndarray, rows: np.ndarray | slice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node, bin and summed statistics of each bin that a node's rows fall into, in order."""
        key = place * self.widths[f] + self.bins[f][rows]
        if n * self.widths[f] <= 2 * len(key):
            sums = np.stack([np.bincount(key, s[rows]) for s in self.stats], axis=1)
            filled = np.flatnonzero(sums[:, -1])
            return *np.divmod(filled, self.widths[f]), sums[filled]
        order = np.argsort(self.bins[f][rows], kind="stable")
        if n < 1 << 16:
            order = order[np.argsort(place.astype(np.uint16)[order], kind="stable")]  # short numbers sort in linear time
        else:
            order = order[np.argsort(place[order], kind="stable")]
        key = key[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sums = np.stack([np.add.reduceat(s[rows][order], starts) for s in self.stats], axis=1)
        return *np.divmod(key[starts], self.widths[f]), sums

    def search(self, frontier: list[Slot]) -> dict[int, dict]:
        """The best split of each frontier node; ties go to the lower feature, then the lower bin."""
        place, n = self.step_down(frontier), len(frontier)
        rows = np.flatnonzero(place >= 0)
        if self.drop and len(rows) < len(place):
            # Level by level, rows outside the frontier are not looked at again.
            self.bins, self.stats = [b[rows] for b in self.bins], [s[rows] for s in self.stats]
            self.leaf, place = self.leaf[rows], place[rows]
            rows = slice(None)
        elif len(rows) == len(place):
            rows = slice(None)
        else:
            place = place[rows]
        best, total = np.full(n, -np.inf), np.zeros((n, len(self.stats)))
        for i, s in enumerate(self.stats):
            total[:, i] = np.bincount(place, s[rows], n)
        score = self.rule.score
        parent = score(total[:, :-1], total[:, -1])
        feature, cut, chosen = np.full(n, -1), np.full(n, -1), np.zeros_like(total)
        for f in range(len(self.bins)):
            node, value, sums = self.cells(f, place, rows, n)
            inner = np.flatnonzero(node[1:] == node[:-1])  # all but a node's last bin
            if not len(inner):
                continue
            running = np.cumsum(sums, axis=0)
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            before = np.zeros_like(total)
            before[node[first]] = running[first] - sums[first]
            at = node[inner]
            left = running[inner] - before[at]
            right = total[at] - left
            sides = (left[:, :-1], left[:, -1], right[:, :-1], right[:, -1])
            gain = score(*sides[:2]) + score(*sides[2:]) - parent[at]
            gain[~self.rule.valid(*sides)] = -np.inf
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            top = np.maximum.reduceat(gain, starts)
            hits = np.flatnonzero(gain == np.repeat(top, np.diff(np.append(starts, len(at)))))
            hits = hits[np.append(True, at[hits[1:]] != at[hits[:-1]])]  # the lowest bin of equals
            hits = hits[gain[hits] > best[at[hits]]]
            won = at[hits]
            best[won], feature[won], cut[won], chosen[won] = gain[hits], f, value[inner[hits]], left[hits]
        rest = total - chosen
        return {
            k: {"f": f, "bin": b, "gain": g if f >= 0 else 0.0, "tot": total[k, :-1], "tot_cnt": total[k, -1],
                "l": chosen[k, :-1], "l_cnt": chosen[k, -1], "r": rest[k, :-1], "r_cnt": rest[k, -1]}
            for k, (f, b, g) in enumerate(zip(feature.tolist(), cut.tolist(), best.tolist()))
        }


NODE_FIELDS = {"feature": "int", "bin": "int", "left": "int", "right": "int", "parent": "int", "depth": "int", "gain": "double", "count": "double"}


def grow_subtrees(
    state: DataFrame,
    layout: H.StateLayout,
    jobs: Sequence[H.TreeJob],
    trees: Sequence[H.Tree],
    small: Sequence[Slot],
    provider: H.StatsProvider,
    models: Sequence[H.ModelSpec],
    rule: H.SplitRule,
    policies: Sequence[GrowthPolicy],
    binning: H.Binning,
    round_no: int,
    margin_adjust: Callable[[H.RowBlock], None] | None,
    subtree_rows: int,
) -> None:
    """Grow the subtrees below the nodes ``small`` in one Spark job and hang them into ``trees``."""
    ship_package(state.sparkSession)
    arrays = {j: trees[j].arrays() for j in {j for j, _ in small}}
    sizes = [trees[j].count[node] or layout.n_rows for j, node in small]
    own = [replace(policies[j], max_depth=policies[j].max_depth - trees[j].depth[node]) for j, node in small]
    # Enough parts for all cores and for memory; the largest subtree goes to the emptiest part.
    n_parts = min(len(small), max(state.sparkSession.sparkContext.defaultParallelism, int(sum(sizes) // subtree_rows) + 1))
    loads, parts = [(0.0, part) for part in range(n_parts)], [0] * len(small)
    for slot in sorted(np.random.default_rng(0).permutation(len(small)).tolist(), key=lambda slot: -sizes[slot]):
        load, parts[slot] = loads[0]
        heapreplace(loads, (load + sizes[slot], parts[slot]))
    slots: dict[int, list[tuple[int, int]]] = {}
    for slot, (j, node) in enumerate(small):
        slots.setdefault(j, []).append((slot, node))
    bin_type, n_stats = layout.bin_type, provider.n_stats

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in layout.blocks(batches, models, round_no):
            if margin_adjust is not None:
                margin_adjust(block)
            bins, packed, model = block.bins.astype(bin_type, order="C"), [], None
            for j, nodes in slots.items():
                if jobs[j].model != model:
                    model = jobs[j].model
                    own_rows = np.flatnonzero(models[model].mask(block, round_no))
                    stats_of = provider.of_rows(block, model, own_rows)
                stats = np.stack(stats_of(jobs[j].cls), axis=1)
                reached = H.route_bins(arrays[j], block.bins)[own_rows]
                for slot, node in nodes:
                    rows = np.flatnonzero(reached == node)
                    if len(rows):
                        packed.append((parts[slot], slot, bins[own_rows[rows]].tobytes(), stats[rows].tobytes()))
            if packed:
                yield pd.DataFrame(packed, columns=["part", "slot", "bins", "stats"])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = [pdf for pdf in batches if len(pdf)]
        if not pieces:
            return
        packed = pd.concat(pieces)
        held, tree = np.unique(packed["slot"], return_inverse=True)
        bins = np.frombuffer(b"".join(packed["bins"]), bin_type).reshape(-1, len(binning.features))
        stats = np.frombuffer(b"".join(packed["stats"])).reshape(-1, n_stats)
        tree = np.repeat(tree, [len(b) // (8 * n_stats) for b in packed["stats"]])
        grown = [H.Tree() for _ in held]
        rows = TaskRows(tree, bins, stats, grown, rule, drop=own[0].mode == "level")
        split_nodes(grown, [own[slot] for slot in held], rows.search, n_stats, binning)
        out = {"slot": held.astype(np.int32)} | {name: [getattr(t, name) for t in grown] for name in NODE_FIELDS}
        yield pd.DataFrame(out | {"stats": [np.concatenate(t.stats) for t in grown]})

    schema = "slot int, " + ", ".join(f"{name} array<{kind}>" for name, kind in NODE_FIELDS.items()) + ", stats array<double>"
    packed = state.mapInPandas(pack, "part int, slot int, bins binary, stats binary")
    found = packed.repartitionById(n_parts, "part").mapInPandas(finish, schema).toArrow().to_pylist()
    for row in found:
        j, node = small[row["slot"]]
        hang(trees[j], node, row, np.reshape(row["stats"], (-1, n_stats)), binning)
    for t in trees:
        if t.stats[0] is None:  # no rows
            t.stats[0] = np.zeros(n_stats)


def hang(t: H.Tree, node: int, sub: dict, stats: np.ndarray, binning: H.Binning) -> None:
    """Put a subtree's nodes in place of the leaf ``node``; the subtree's root takes its number."""
    first = t.n_nodes - 1
    number = [node, *range(first + 1, first + len(sub["feature"]))]
    if node == 0:
        t.stats[0], t.count[0] = stats[0], sub["count"][0]
    for name in ("left", "right"):
        sub[name] = [number[i] if i >= 0 else -1 for i in sub[name]]
    sub["threshold"] = [float(binning.thresholds[f][b]) if f >= 0 else np.nan for f, b in zip(sub["feature"], sub["bin"])]
    for name in ("feature", "bin", "threshold", "left", "right", "gain"):
        values = getattr(t, name)
        values[node] = sub[name][0]
        values += sub[name][1:]
    t.parent += [number[i] for i in sub["parent"][1:]]
    t.depth += [t.depth[node] + d for d in sub["depth"][1:]]
    t.count += sub["count"][1:]
    t.stats += list(stats[1:])
    t.value += [None] * (len(number) - 1)


def grow(
    state: DataFrame,
    layout: H.StateLayout,
    jobs: Sequence[H.TreeJob],
    provider: H.StatsProvider,
    models: Sequence[H.ModelSpec],
    rule: H.SplitRule,
    policies: Sequence[GrowthPolicy],
    binning: H.Binning,
    round_no: int = 0,
    margin_adjust: Callable[[H.RowBlock], None] | None = None,
    subtree_rows: int = SUBTREE_ROWS,
) -> list[H.Tree]:
    """Grow one tree per job over ``state``, each by its own policy (of one mode).

    Nodes of more than ``subtree_rows`` rows are split pass by pass. Best-first
    trees need all their leaves at once, so they are grown in a task as a whole or not at all.
    Shallow trees need few passes, which cost less than moving many rows to their nodes.
    """
    if all((p.max_splits or 2.0**p.max_depth) <= SHALLOW_LEAVES for p in policies):
        subtree_rows = min(subtree_rows, SHALLOW_ROWS) if layout.n_rows <= SHALLOW_ROWS else 0
    trees = [H.Tree() for _ in jobs]

    def search(frontier: list[Slot]) -> dict[int, dict]:
        return H.histogram_pass(state, layout, jobs, trees, frontier, provider, models, rule, round_no, binning.offsets, margin_adjust)

    if 0 < layout.n_rows <= subtree_rows:
        small = [(j, 0) for j in range(len(jobs))]
    else:
        small = split_nodes(trees, policies, search, provider.n_stats, binning, subtree_rows)
    if small:
        grow_subtrees(
            state, layout, jobs, trees, small, provider, models, rule, policies, binning, round_no, margin_adjust, subtree_rows
        )
    return trees
