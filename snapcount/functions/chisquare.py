"""Upper tail of the chi-square distribution.

With a whole number of degrees of freedom the upper incomplete gamma
function has a closed form: one term for one or two degrees, and one more
for every two degrees above.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from snapcount.session import ship_package


def chi_square_tail(statistic: float, df: int) -> float:
    """P(X >= statistic) for X chi-square distributed with ``df`` degrees of freedom."""
    if statistic <= 0.0:
        return 1.0
    x = statistic / 2.0
    shape = 0.5 if df % 2 else 1.0
    tail = math.erfc(math.sqrt(x)) if df % 2 else math.exp(-x)
    while shape < df / 2.0:
        tail += math.exp(shape * math.log(x) - x - math.lgamma(shape + 1.0))
        shape += 1.0
    return min(tail, 1.0)


@F.pandas_udf(DoubleType())
def _tail_udf(statistic: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi_square_tail(s, int(d)) if pd.notna(s) else np.nan for s, d in zip(statistic, df)], dtype="float64")


def chi_square_tail_col(statistic: Column, df: Column) -> Column:
    """P(X >= statistic) as a column; null if the statistic is."""
    ship_package()
    return F.when(statistic.isNotNull(), _tail_udf(statistic.cast("double"), df.cast("int")))
