"""Profiling operators: counts, shares, histograms, quantiles and box plots.

Quantiles are exact without collecting a group's values: rows are first
reduced to a value histogram ``(group, value, count)`` with map-side
partial aggregation, and order statistics are read off its running
counts. A group therefore costs as much as its number of distinct
values, however many rows it holds, so one hot group (a team with a
third of all plays) does not land its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "stat", value: str = "value") -> DataFrame:
    """Long rows ``(ids…, name, value)``: one per input row and value column."""
    return df.unpivot(list(ids), list(values), name, value)


def shares(counts: DataFrame, n_col: str, by: Sequence[str] = (), share: str = "share") -> DataFrame:
    """Add ``share = n / total`` within ``by`` (or overall) to a counted table.

    Meant for aggregated tables, whose row count does not grow with the data.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn(share, F.col(n_col) / F.sum(n_col).over(w))


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``(groups…, value, cnt)``; null values are left out."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))


def _ranked(hist: DataFrame, groups: Sequence[str], value: str) -> tuple[DataFrame, Window]:
    """Histogram rows with the running count ``_cum`` and group size ``_n``."""
    g = list(groups)
    w_all = Window.partitionBy(*g)
    w_run = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *g,
        F.col(value).alias("_v"),
        F.col("cnt"),
        F.sum("cnt").over(w_run).alias("_cum"),
        F.sum("cnt").over(w_all).alias("_n"),
    )
    return ranked, w_all


def _quantile_over(p: float, w_all: Window) -> Column:
    """Interpolated quantile ``p`` of the group, as a window aggregate over ranked rows.

    For sorted values x1..xn and h = (n-1)p, the quantile is x[1+floor(h)]
    plus (h - floor(h)) times the gap to the next value; the value at rank
    r is the smallest value whose running count reaches r.
    """
    n = F.col("_n")
    h = (n - 1) * F.lit(p)
    lo_rank = F.floor(h) + 1
    hi_rank = F.least(lo_rank + 1, n)
    lo = F.min(F.when(F.col("_cum") >= lo_rank, F.col("_v"))).over(w_all)
    hi = F.min(F.when(F.col("_cum") >= hi_rank, F.col("_v"))).over(w_all)
    return lo.cast("double") + (h - F.floor(h)) * (hi - lo).cast("double")


def quantiles_from_histogram(
    hist: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Interpolated quantiles per group from a value histogram.

    Also returns ``n``, ``min``, ``max`` and ``total`` (sum of values) per
    group. One shuffle by group; the window and the final per-group
    aggregate share its partitioning.
    """
    g = list(groups)
    ranked, w_all = _ranked(hist, g, value)
    with_q = ranked.select(*g, "_v", "cnt", "_n", *[_quantile_over(p, w_all).alias(nm) for p, nm in zip(probs, names)])
    return with_q.groupBy(*g).agg(
        F.first("_n").alias("n"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.sum(F.col("_v").cast("double") * F.col("cnt")).alias("total"),
        *[F.first(nm).alias(nm) for nm in names],
    )


QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def box_stats(hist: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group from a value histogram.

    Whiskers are the furthest values within 1.5 IQR of the quartiles;
    outliers lie beyond those fences. Quartiles, fences and whiskers are
    window aggregates over the same partition of the histogram, so the
    whole computation is one shuffle by group after the histogram.
    """
    g = list(groups)
    ranked, w_all = _ranked(hist, g, value)
    q = ranked.select(
        *g, "_v", "cnt", "_n", *[_quantile_over(p, w_all).alias(nm) for p, nm in zip(QUARTILES, QUARTILE_NAMES)]
    )
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col("_v") >= F.col("q1") - 1.5 * iqr) & (F.col("_v") <= F.col("q3") + 1.5 * iqr)
    return q.groupBy(*g).agg(
        F.first("_n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
    )


def histogram(
    df: DataFrame, measure_breaks: dict[str, Sequence[float]], id_col: str = "measure"
) -> DataFrame:
    """Counts and densities over fixed breaks, empty bins included.

    Bins are ``(low, high]`` except that the first also holds its low
    edge. Values outside the breaks form one extra row with null bounds
    and density, present only when it has rows. Density is
    ``n / (N * width)`` with ``N`` the measure's values inside the breaks.
    """
    spark = df.sparkSession
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in measure_breaks])
        ).alias("r")
    ).select(F.col("r.m").alias(id_col), F.col("r.v").alias("v")).where(F.col("v").isNotNull())

    bin_low = None
    for m, breaks in measure_breaks.items():
        for i in range(len(breaks) - 1):
            lo, hi = breaks[i], breaks[i + 1]
            cond = (F.col(id_col) == m) & (F.col("v") <= hi) & ((F.col("v") >= lo) if i == 0 else (F.col("v") > lo))
            bin_low = F.when(cond, F.lit(lo)) if bin_low is None else bin_low.when(cond, F.lit(lo))
    counts = long.groupBy(id_col, bin_low.alias("bin_low")).agg(F.count(F.lit(1)).alias("n"))

    # Every bin of every measure, plus one out-of-range row per measure,
    # generated in the JVM; the counts join it once (null-safe on the bin).
    cells = [
        F.struct(F.lit(m).alias(id_col), F.lit(float(b[i])).alias("bin_low"), F.lit(float(b[i + 1])).alias("bin_high"))
        for m, b in measure_breaks.items()
        for i in range(len(b) - 1)
    ] + [
        F.struct(F.lit(m).alias(id_col), F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"))
        for m in measure_breaks
    ]
    grid = spark.range(1).select(F.inline(F.array(*cells)))
    joined = grid.join(
        counts.withColumnRenamed(id_col, "_m").withColumnRenamed("bin_low", "_lo"),
        (grid[id_col] == F.col("_m")) & grid["bin_low"].eqNullSafe(F.col("_lo")),
        "left",
    ).select(id_col, "bin_low", "bin_high", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    inside = F.col("bin_low").isNotNull()
    n_inside = F.sum(F.when(inside, F.col("n")).otherwise(0)).over(Window.partitionBy(id_col))
    out = joined.withColumn(
        "density", F.when(inside, F.col("n") / (n_inside * (F.col("bin_high") - F.col("bin_low"))))
    )
    return out.where(inside | (F.col("n") > 0))


def two_way_counts(df: DataFrame, views: dict[str, tuple[str, str]]) -> DataFrame:
    """Counts of observed ``(x, fill)`` pairs for several views in one pass.

    Each row is exploded into one ``(view, x, fill)`` triple per view and
    counted once, so all views share a single scan and shuffle.
    """
    triples = F.array(
        *[
            F.struct(F.lit(v).alias("view"), F.col(x).cast("string").alias("x"), F.col(f).cast("string").alias("f"))
            for v, (x, f) in views.items()
        ]
    )
    return (
        df.select(F.explode(triples).alias("t"))
        .groupBy(F.col("t.view").alias("view"), F.col("t.x").alias("x_value"), F.col("t.f").alias("fill_value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distribution_shift(values: DataFrame, group: str, value: str, side: str) -> DataFrame:
    """How far two sides' distributions of a number lie apart, per ``group``.

    ``values`` has one row per number, with ``side`` true for the first side.
    Returns counts, means and ``distance``, the largest difference between the
    two cumulative distributions. Rows are reduced to a histogram of distinct
    values first; the running sums go over these. Nulls do not count.
    """
    first, second = F.count_if(F.col(side)), F.count_if(~F.col(side))
    known = values.where(F.col(value).isNotNull())
    histogram = known.groupBy(group, value).agg(first.alias("_first"), second.alias("_second"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy(value)

    def share(name: str) -> Column:
        return F.try_divide(F.sum(name).over(upto), F.sum(name).over(whole))

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(F.col(value).cast("double") * F.col(name)), F.sum(name))

    gaps = histogram.withColumn("_gap", F.abs(share("_first") - share("_second")))
    return gaps.groupBy(group).agg(
        F.sum("_first").alias("n_first"), F.sum("_second").alias("n_second"),
        mean("_first").alias("mean_first"), mean("_second").alias("mean_second"), F.max("_gap").alias("distance"),
    )
