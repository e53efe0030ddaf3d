"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.llm.common import small_side, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``id, component``.

    ``links`` has columns ``a`` and ``b``. Each round takes the smallest
    label among an id and its neighbours and then that label's own label,
    so distances halve and long chains need few rounds. A hub's links are
    reduced before the one shuffle of a round.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a <> b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = edges.join(small_side(labels), F.col("b") == F.col("id")).select(F.col("a").alias("id"), "component")
        own = labels.select("id", "component", F.col("component").alias("was"))
        lower = own.unionByName(near, allowMissingColumns=True).groupBy("id").agg(
            F.min("component").alias("component"), F.max("was").alias("was")
        )
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        after = stored(
            lower.join(small_side(jump), "component", "left")
            .select("id", F.least("component", F.coalesce("root", "component")).alias("component"), "was"),
            "components",
        )
        changed = after.where("component <> was").limit(1).count()
        labels = after.select("id", "component")
        if not changed:
            return labels


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id, component``) after further ``links`` (``a, b``) join some of them.

    Only the groups that the links touch take part in the search, each as
    one id, so its cost follows the new links. Ids that were in no group
    come along as groups of their own.
    """
    ends = links
    for end in "ab":
        label = groups.select(F.col("id").alias(end), F.col("component").alias("label"))
        ends = ends.join(small_side(label), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    moved = connected_components(ends)
    # The smallest id of a group carries its own label, so the union repeats it exactly.
    known = groups.union(moved.select("id", F.col("id").alias("component"))).distinct()
    target = moved.select(F.col("id").alias("component"), F.col("component").alias("target"))
    return stored(
        known.join(small_side(target), "component", "left").select("id", F.coalesce("target", "component").alias("component")),
        "components",
    )
