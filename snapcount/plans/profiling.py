"""Profiles of the clean plays: the tables behind the study's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount import presets as P
from snapcount.operators import profile
from snapcount.plans.common import CLEAN_CTE, clean_plays
from snapcount.plans.study import UNPIVOT_CTE, unpivot_measures


def class_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean plays in each play class."""
    counts = clean_plays(spark, folder).groupBy("play_type").agg(F.count(F.lit(1)).alias("n"))
    return profile.shares(counts, "n")


CLASS_PROPORTIONS_SQL = f"""WITH {CLEAN_CTE}
SELECT play_type, COUNT(*) AS n, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share FROM clean GROUP BY play_type"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value of the four situation measures occurs."""
    long = profile.unpivot(clean_plays(spark, folder), [], list(P.SITUATION_MEASURES))
    return long.groupBy("stat", "value").agg(F.count(F.lit(1)).alias("n"))


VALUE_COUNTS_SQL = f"WITH {UNPIVOT_CTE} SELECT stat, value, COUNT(*) AS n FROM measures GROUP BY stat, value"


# Views behind the study's stacked bar charts: name -> (x column, fill column).
STACKED_VIEWS = {
    "class_by_down": ("play_type", "down"),
    "yards_by_class": ("ydstogo", "play_type"),
    "yardline_by_class": ("yardline_100", "play_type"),
}


def stacked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way counts: class by down, distance by class, field position by class."""
    return profile.two_way_counts(clean_plays(spark, folder), STACKED_VIEWS)


STACKED_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT 'class_by_down' AS view, play_type AS x_value, CAST(down AS VARCHAR) AS fill_value, COUNT(*) AS n FROM clean GROUP BY 2, 3
UNION ALL SELECT 'yards_by_class', CAST(ydstogo AS VARCHAR), play_type, COUNT(*) FROM clean GROUP BY 2, 3
UNION ALL SELECT 'yardline_by_class', CAST(yardline_100 AS VARCHAR), play_type, COUNT(*) FROM clean GROUP BY 2, 3"""

# Histogram breaks the study chose for distance to go and score difference.
HISTOGRAM_BREAKS = {
    "ydstogo": (0, 3, 8, 50),
    "score_differential": (-50, -14, -7, 0, 7, 14, 50),
}


def histogram_density(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram counts and densities over the study's custom breaks."""
    h = profile.histogram(clean_plays(spark, folder), HISTOGRAM_BREAKS)
    return h.select(
        "measure",
        F.col("bin_low").cast("bigint").alias("bin_low"),
        F.col("bin_high").cast("bigint").alias("bin_high"),
        F.col("n").cast("bigint").alias("n"),
        "density",
    )


HISTOGRAM_DENSITY_SQL = f"""WITH {CLEAN_CTE},
v AS (SELECT 'ydstogo' AS measure, ydstogo AS x FROM clean UNION ALL SELECT 'score_differential', score_differential FROM clean),
bins AS (SELECT * FROM (VALUES ('ydstogo', 0, 3, true), ('ydstogo', 3, 8, false), ('ydstogo', 8, 50, false),
   ('score_differential', -50, -14, true), ('score_differential', -14, -7, false), ('score_differential', -7, 0, false),
   ('score_differential', 0, 7, false), ('score_differential', 7, 14, false), ('score_differential', 14, 50, false))
   AS b(measure, bin_low, bin_high, first_bin)),
binned AS (SELECT v.measure, b.bin_low, b.bin_high FROM v LEFT JOIN bins b
   ON v.measure = b.measure AND v.x <= b.bin_high AND (v.x > b.bin_low OR (b.first_bin AND v.x = b.bin_low))),
inside AS (SELECT b.measure, CAST(b.bin_low AS BIGINT) AS bin_low, CAST(b.bin_high AS BIGINT) AS bin_high,
   CAST(COUNT(binned.measure) AS BIGINT) AS n FROM bins b LEFT JOIN binned
   ON b.measure = binned.measure AND b.bin_low = binned.bin_low GROUP BY b.measure, b.bin_low, b.bin_high)
SELECT measure, bin_low, bin_high, n, n * 1.0 / (SUM(n) OVER (PARTITION BY measure) * (bin_high - bin_low)) AS density FROM inside
UNION ALL
SELECT measure, NULL, NULL, COUNT(*), NULL FROM binned WHERE bin_low IS NULL GROUP BY measure"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the four measures per class, and per class and down.

    Each long row is emitted once per grouping (as grouping sets would),
    so one value histogram covers both groupings and the plays are scanned
    and shuffled once.
    """
    long = unpivot_measures(spark, folder)
    both = long.select(
        F.explode(
            F.array(
                F.struct(F.lit("class").alias("grouping"), F.lit(-1).cast("bigint").alias("down_key")),
                F.struct(F.lit("class_down").alias("grouping"), F.col("down").alias("down_key")),
            )
        ).alias("g"),
        "stat",
        "play_type",
        "value",
    ).select(F.col("g.grouping").alias("grouping"), "stat", "play_type", F.col("g.down_key").alias("_down_key"), "value")
    hist = profile.value_histogram(both, ["grouping", "stat", "play_type", "_down_key"], "value")
    stats = profile.box_stats(hist, ["grouping", "stat", "play_type", "_down_key"], "value")
    return stats.select(
        "grouping",
        "stat",
        "play_type",
        F.when(F.col("grouping") == "class", F.lit(None)).otherwise(F.col("_down_key")).cast("bigint").alias("down"),
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.col("lower_whisker").cast("bigint").alias("lower_whisker"),
        F.col("upper_whisker").cast("bigint").alias("upper_whisker"),
        "n_outliers",
    )


BOX_STATS_SQL = f"""WITH {UNPIVOT_CTE},
g AS (SELECT 'class' AS grouping, stat, play_type, CAST(NULL AS BIGINT) AS down, value FROM measures
      UNION ALL SELECT 'class_down', stat, play_type, down, value FROM measures),
q AS (SELECT grouping, stat, play_type, down, COUNT(*) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM g GROUP BY ALL)
SELECT q.grouping, q.stat, q.play_type, q.down, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN g.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN g.value END) AS lower_whisker,
       MAX(CASE WHEN g.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN g.value END) AS upper_whisker,
       CAST(SUM(CASE WHEN g.value < q.q1 - 1.5 * (q.q3 - q.q1) OR g.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM q JOIN g ON q.grouping = g.grouping AND q.stat = g.stat AND q.play_type = g.play_type
             AND q.down IS NOT DISTINCT FROM g.down
GROUP BY q.grouping, q.stat, q.play_type, q.down, q.n, q.q1, q.median, q.q3"""

# Numeric and factor columns of the clean table, as the profile reports them.
SUMMARY_NUMERIC = (
    "game_id",
    "half_seconds_remaining",
    "ydstogo",
    "yardline_100",
    "score_differential",
    "posteam_timeouts_remaining",
)
SUMMARY_FACTORS = ("play_type", "down")


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, quartiles, mean and max of numeric columns; level counts of factors.

    All eight columns are unpivoted together and counted once as a value
    histogram; the numeric statistics and the level counts are both read
    from that one aggregate.
    """
    clean = clean_plays(spark, folder)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"), F.lit(None).cast("string").alias("level"))
        for c in SUMMARY_NUMERIC
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("v"), F.col(c).cast("string").alias("level"))
        for c in SUMMARY_FACTORS
    ]
    long = clean.select(F.explode(F.array(*cells)).alias("c")).select("c.column_name", "c.v", "c.level")
    hist = long.groupBy("column_name", "v", "level").agg(F.count(F.lit(1)).alias("cnt"))
    return _summary_rows(hist)


def _summary_rows(hist: DataFrame) -> DataFrame:
    """Statistic rows from a ``(column_name, v, level, cnt)`` histogram in one window pass.

    Numeric columns (``v`` set) get their order statistics from running
    counts; factor levels (``level`` set) keep their counts. Grouping by
    ``(column_name, level)`` reuses the window's partitioning.
    """
    g = ["column_name"]
    w_all = Window.partitionBy(*g)
    w_run = w_all.orderBy(F.col("v").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    num = F.col("v").isNotNull()
    ranked = hist.select(
        "column_name",
        "v",
        "level",
        "cnt",
        F.sum(F.when(num, F.col("cnt"))).over(w_run).alias("_cum"),
        F.sum(F.when(num, F.col("cnt"))).over(w_all).alias("_n"),
    ).withColumn("_v", F.col("v"))
    quart = [profile._quantile_over(p, w_all).alias(nm) for p, nm in zip(profile.QUARTILES, profile.QUARTILE_NAMES)]
    with_q = ranked.select("column_name", "v", "level", "cnt", "_n", *quart)
    per = with_q.groupBy("column_name", "level").agg(
        F.sum("cnt").alias("cnt"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.sum(F.col("v") * F.col("cnt")).alias("total"),
        F.first("_n").alias("n"),
        *[F.first(nm).alias(nm) for nm in profile.QUARTILE_NAMES],
    )
    stat_rows = F.array(
        *[
            F.struct(F.lit(s).alias("stat"), F.lit(None).cast("string").alias("lv"), e.cast("double").alias("value"))
            for s, e in (
                ("min", F.col("min")),
                ("q1", F.col("q1")),
                ("median", F.col("median")),
                ("mean", F.col("total") / F.col("n")),
                ("q3", F.col("q3")),
                ("max", F.col("max")),
            )
        ]
    )
    count_row = F.array(F.struct(F.lit("count").alias("stat"), F.col("level").alias("lv"), F.col("cnt").cast("double").alias("value")))
    rows = F.when(F.col("level").isNull(), stat_rows).otherwise(count_row)
    return per.select("column_name", F.explode(rows).alias("r")).select(
        "column_name", F.col("r.stat").alias("stat"), F.col("r.lv").alias("level"), F.col("r.value").alias("value")
    )


COLUMN_SUMMARY_SQL = f"""WITH {CLEAN_CTE},
num AS (
  SELECT 'game_id' AS column_name, CAST(game_id AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'half_seconds_remaining', half_seconds_remaining FROM clean
  UNION ALL SELECT 'ydstogo', ydstogo FROM clean
  UNION ALL SELECT 'yardline_100', yardline_100 FROM clean
  UNION ALL SELECT 'score_differential', score_differential FROM clean
  UNION ALL SELECT 'posteam_timeouts_remaining', posteam_timeouts_remaining FROM clean),
s AS (SELECT column_name, MIN(v) AS mn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS md,
             AVG(v) AS mean, quantile_cont(v, 0.75) AS q3, MAX(v) AS mx FROM num GROUP BY column_name)
SELECT column_name, 'min' AS stat, CAST(NULL AS VARCHAR) AS level, mn AS value FROM s
UNION ALL SELECT column_name, 'q1', NULL, q1 FROM s
UNION ALL SELECT column_name, 'median', NULL, md FROM s
UNION ALL SELECT column_name, 'mean', NULL, mean FROM s
UNION ALL SELECT column_name, 'q3', NULL, q3 FROM s
UNION ALL SELECT column_name, 'max', NULL, mx FROM s
UNION ALL SELECT 'play_type', 'count', play_type, CAST(COUNT(*) AS DOUBLE) FROM clean GROUP BY play_type
UNION ALL SELECT 'down', 'count', CAST(down AS VARCHAR), CAST(COUNT(*) AS DOUBLE) FROM clean GROUP BY down"""


def first_plays_preview(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The first ``k`` clean plays in a repeatable order (a top-k, not a sort)."""
    cols = [
        "game_id",
        "play_type",
        "half_seconds_remaining",
        "down",
        "ydstogo",
        "yardline_100",
        "score_differential",
        "posteam_timeouts_remaining",
    ]
    order = ["game_id", "play_id", "ingested_at"] + [c for c in cols if c != "game_id"]
    top = clean_plays(spark, folder).select(*cols, "play_id", "ingested_at").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


FIRST_PLAYS_PREVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY game_id, play_id, ingested_at, play_type, half_seconds_remaining, down, ydstogo,
                              yardline_100, score_differential, posteam_timeouts_remaining) AS INT) AS rank,
       game_id, play_type, half_seconds_remaining, down, ydstogo, yardline_100, score_differential, posteam_timeouts_remaining
FROM clean
ORDER BY rank LIMIT 6"""


def approx_measure_quartiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per measure and class from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across partitions; rank error is at most
    ``n / accuracy``.
    """
    long = unpivot_measures(spark, folder)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("stat", "play_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "stat",
            "play_type",
            "n",
            F.col("q")[0].cast("bigint").alias("q1"),
            F.col("q")[1].cast("bigint").alias("median"),
            F.col("q")[2].cast("bigint").alias("q3"),
        )
    )
