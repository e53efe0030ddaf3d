"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Records hash into a fixed number of slots. Only slots are assigned to
shards, so balancing and rebalancing work on a table of a few thousand
rows whatever the size of the corpus, and a record moves only when its
slot does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, size: str = "size", slot: str = "virtual_slot") -> DataFrame:
    """Bytes and rows of each occupied slot (at most one row per slot)."""
    return records.groupBy(slot).agg(F.sum(size).alias("load"), F.count(F.lit(1)).alias("n_rows"))


def balanced_map(loads: DataFrame, shards: int, slots: int = SLOTS, version: int = 1) -> DataFrame:
    """Assign every slot to a shard, largest first, each to the lightest shard so far.

    ``loads`` has one row per occupied slot; empty slots are assigned too,
    so later records always find a shard. The fold runs over one array of
    ``slots`` entries, a bound that does not grow with the corpus.

    Returns ``version, virtual_slot, shard``.
    """
    spark = loads.sparkSession
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    filled = every.join(loads, "virtual_slot", "left").select(
        F.struct((-F.coalesce("load", F.lit(0))).alias("minus"), "virtual_slot").alias("s")
    )
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("totals"),
        F.array().cast("array<int>").alias("shard"),
    )

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["totals"], F.array_min(state["totals"])).cast("int") - 1
        totals = F.transform(state["totals"], lambda t, i: F.when(i == lightest, t - slot["minus"]).otherwise(t))
        return F.struct(totals.alias("totals"), F.concat(state["shard"], F.array(lightest)).alias("shard"))

    folded = filled.agg(F.sort_array(F.collect_list("s")).alias("slots")).select(
        F.col("slots.virtual_slot").alias("slots"), F.aggregate("slots", start, place)["shard"].alias("shards")
    )
    return folded.select(F.explode(F.arrays_zip("slots", "shards")).alias("m")).select(
        F.lit(version).alias("version"), F.col("m.slots").alias("virtual_slot"), F.col("m.shards").alias("shard")
    )


def grown_map(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a map after shard number ``shards`` joins.

    Each old shard hands over slots until it is down to the new average;
    no slot moves between old shards.
    """
    load = F.coalesce("load", F.lit(0))
    held = current.join(loads.select("virtual_slot", "load"), "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", load.alias("load")
    )
    running = Window.partitionBy("shard").orderBy(F.xxhash64("virtual_slot"), "virtual_slot")
    total = held.agg(F.sum("load")).first()[0] or 0
    kept = F.sum("load").over(running) <= F.lit(total / (shards + 1))
    return held.select(
        (F.col("version") + 1).alias("version"),
        "virtual_slot",
        F.when(kept, F.col("shard")).otherwise(F.lit(shards)).cast("int").alias("shard"),
    )


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of the map to the table at ``path``."""
    slot_map.write.mode("append").partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the latest by default."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("version", "virtual_slot", "shard")


def assign(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """Add ``shard`` and the record's gapless ``position`` within its shard.

    Positions come from ranks within virtual slots plus the row counts of
    the slots before it, so no task sorts a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    return (
        records.withColumn("rank", rank)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("position", (F.col("start") + F.col("rank")).cast("long"))
        .drop("rank", "start")
    )
