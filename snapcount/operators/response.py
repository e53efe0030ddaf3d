"""How a boosted model's probabilities respond to one measure (partial dependence; Friedman, 2001).

Every row is scored under several settings of a measure's features while its
other features stay. A tree sends all settings down together and parts them
only where it splits on the measure, so a row costs a few leaves per tree,
not one walk per setting.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.operators import histtree as H
from snapcount.operators.boosting import Ensemble
from snapcount.session import ship_package

# Scores (row, setting, class) held at once by a task.
BLOCK_SCORES = 4_000_000


def split_points(ensemble: Ensemble, feature: str) -> list[float]:
    """The thresholds at which the model splits ``feature``, ascending."""
    f = ensemble.features.index(feature)
    return sorted({float(t.threshold[i]) for trees in ensemble.rounds for t in trees for i in t.reachable() if t.feature[i] == f})


def _add_steps(tree: dict[str, np.ndarray], x: np.ndarray, moved: Mapping[int, np.ndarray], steps: np.ndarray) -> None:
    """Add a tree's leaf values to ``steps``, as changes from each setting to the next.

    ``moved`` holds the value of each moved feature per setting.
    """
    stack = [(0, np.arange(len(x)), np.ones(steps.shape[1] - 1, dtype=bool))]
    while stack:
        node, rows, settings = stack.pop()
        if not len(rows) or not settings.any():
            continue
        f, left, right = tree["feature"][node], tree["left"][node], tree["right"][node]
        if f < 0:
            change = np.diff(settings.astype(np.int8), prepend=0, append=0)
            for at in np.flatnonzero(change):
                steps[rows, at] += change[at] * tree["value"][node]
        elif f in moved:
            low = moved[f] <= tree["threshold"][node]
            stack += [(left, rows, settings & low), (right, rows, settings & ~low)]
        else:
            low = x[rows, f] <= tree["threshold"][node]
            stack += [(left, rows[low], settings), (right, rows[~low], settings)]


def mean_responses(rows: DataFrame, ensemble: Ensemble, settings: Mapping[str, Sequence[Mapping[str, float]]]) -> DataFrame:
    """Mean class probabilities over all ``rows`` under each setting of each measure.

    ``settings`` lists, per measure, the feature values to put in place of
    the rows' own. Returns ``measure, setting, probability``, where
    ``setting`` is the place in that list and ``probability`` follows the
    model's classes. Without rows there are no means.
    """
    ship_package(rows.sparkSession)
    trees, features, k = ensemble.tree_arrays(), ensemble.features, len(ensemble.classes)
    moves = {m: {features.index(f): np.array([s[f] for s in options]) for f in options[0]} for m, options in settings.items()}

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, {m: np.zeros((len(options), k)) for m, options in settings.items()}
        for pdf in batches:
            n += len(pdf)
            values = pdf[features].to_numpy(dtype=np.float64)
            for m, moved in moves.items():
                size = max(1, BLOCK_SCORES // (k * (len(settings[m]) + 1)))
                for x in (values[i : i + size] for i in range(0, len(values), size)):
                    steps = np.zeros((k, len(x), len(settings[m]) + 1))
                    for per_class in trees:
                        for c, tree in enumerate(per_class):
                            _add_steps(tree, x, moved, steps[c])
                    scores = np.cumsum(steps[:, :, :-1], axis=2).reshape(k, -1).T
                    sums[m] += H.softmax(scores).reshape(len(x), -1, k).sum(axis=0)
        if n:
            yield pd.DataFrame(
                [(m, i, n, list(p)) for m, table in sums.items() for i, p in enumerate(table)], columns=["measure", "setting", "n", "sums"]
            )

    parts = rows.select(*features).mapInPandas(add_up, "measure string, setting int, n bigint, sums array<double>")
    means = F.array(*(F.sum(F.col("sums")[i]) / F.sum("n") for i in range(k)))
    return parts.groupBy("measure", "setting").agg(means.alias("probability"))
