"""Column expressions for cleaning and banding play data.

All are built from Spark's own functions, so they run inside
whole-stage code generation and keep null in, null out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_whole(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by ``mapping``; other values, null included, stay."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new)))
    return col if expr is None else expr.otherwise(col)


def holdout_split(key: Column, cut: int) -> Column:
    """``'train'`` strictly below ``cut``, ``'test'`` strictly above, else null."""
    return F.when(key < cut, F.lit("train")).when(key > cut, F.lit("test"))


def band(col: Column, edges: Sequence[tuple[str, float | None, float | None, bool, bool]]) -> Column:
    """Label ranges of ``col``.

    ``edges`` lists ``(label, low, high, low_closed, high_closed)``; a
    ``None`` bound is open-ended. The first matching range wins; a null
    value or one outside every range gives null.
    """
    expr = None
    for label, low, high, low_closed, high_closed in edges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((col >= low) if low_closed else (col > low))
        if high is not None:
            cond = cond & ((col <= high) if high_closed else (col < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Distance-to-go bands of the batch study: short up to 4, long from 8.
YARDS_BANDS = (
    ("short", None, 4, False, True),
    ("med", 4, 8, False, False),
    ("long", 8, None, True, False),
)

# Score-difference bands of the batch study, offence minus defence.
SCORE_BANDS = (
    ("down_big", None, -7, False, False),
    ("down_score", -7, 0, True, False),
    ("tied", 0, 0, True, True),
    ("up_score", 0, 7, False, True),
    ("up_big", 7, None, False, False),
)


def bucket_index(col: Column, splits: Sequence[float]) -> Column:
    """Zero-based bucket of ``col`` for left-closed ``splits`` as a double.

    Bucket ``i`` holds ``splits[i] <= x < splits[i+1]``; the last bucket
    also holds its upper edge, as MLlib's ``Bucketizer`` does. Null gives
    null; values outside the edges give null.
    """
    expr = None
    n = len(splits) - 1
    for i in range(n):
        low, high = splits[i], splits[i + 1]
        cond = (col >= F.lit(low)) & ((col <= F.lit(high)) if i == n - 1 else (col < F.lit(high)))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def argmax_last(probs: Column) -> Column:
    """Zero-based index of the largest entry; ties go to the last index."""
    return F.size(probs) - F.array_position(F.reverse(probs), F.array_max(probs))


def decode(index: Column, labels: Sequence[str]) -> Column:
    """Class name at zero-based ``index`` of ``labels``."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int") + 1)
