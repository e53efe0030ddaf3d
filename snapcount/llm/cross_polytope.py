"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates the unit vectors pseudo-randomly (sign flips and fast
Hadamard transforms) and files each under its nearest signed axis. A
query probes the axes nearest to it in every table. Vectors and queries
of one axis meet in one group, where all scores are one matrix product;
large groups are dealt out in parts, to each of which the queries go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcount.llm.common import small_side, stored
from snapcount.session import ship_package

PART_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of each row (a power of two wide)."""
    width, half = x.shape[1], 1
    while half < width:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def rotated(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """The vectors, padded to a power of two, after this table's pseudo-rotation."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (rounds, width))
    for flip in signs:
        x = hadamard(x * flip)
    return x


def axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first."""
    x = rotated(vectors, table)
    both = np.concatenate([x, -x], axis=1)
    probes = min(probes, both.shape[1])
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    top = np.argpartition(-both, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(both, top, 1), axis=1), 1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``key, id, vector`` of each vector under its axes in every table."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(batch.column(1))
            for table in range(tables):
                axis = axes(x, table, probes)
                row = pa.array(np.repeat(np.arange(len(x)), axis.shape[1]))
                key = pa.array((axis.ravel() * tables + table).astype(np.int32))
                yield pa.RecordBatch.from_arrays([key, batch.column(0).take(row), batch.column(1).take(row)], names=["key", "id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(partition, f"key int, id long, vector {kind}")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 16, probes: int = 8) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding`` (all of
    one length); other columns are ignored. Vectors that are null, zero or
    hold a null or non-finite component take no part. A vector is no
    neighbour of a query with its own id. Ties go to the smaller id.
    Repeated rows count once. A query that its axes leave with fewer than ``k``
    neighbours is compared with all vectors. Returns ``query_id, rank, vec_id,
    score``; an empty table gives an empty result.

    Equal vectors are searched as one: only the smallest ``k + 1`` ids of
    each can be among the ``k`` nearest, whatever the query.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(usable(F.col("vector")))

    base = clean(vectors)
    # Narrow rows decide which copies stay. Each part of a copied vector is cut down
    # first, so that only a few copies per part are ranked together.
    within = Window.partitionBy("same", "part").orderBy("id")
    across = Window.partitionBy("same").orderBy("id")
    placed = (
        base.select("id", F.xxhash64("vector").alias("same"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
        .withColumn("place", F.row_number().over(within))
    )
    few = placed.where(F.col("place") <= k + 1).withColumn("place", F.row_number().over(across))
    surplus = stored(placed.union(few).where(F.col("place") > k + 1).select("id"), "surplus-copies")
    kept = base.join(small_side(surplus), "id", "left_anti")
    asked = clean(queries)
    found = stored(nearest_in_groups(stored(filed(kept, tables, 1), "filed-vectors"), filed(asked, tables, probes), 2 * k), "near-vectors")

    # Queries whose axes hold too few vectors, as in small tables, are compared with all of them.
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    lacking = stored(asked.join(enough, "id", "left_anti"), "lonely-queries")
    if not lacking.isEmpty():
        every = [df.select(F.lit(0).alias("key"), "id", "vector") for df in (kept, lacking)]
        found = found.union(nearest_in_groups(stored(every[0], "all-vectors"), every[1], 2 * k)).distinct()
    return rescored(found, base, asked, k)


def nearest_in_groups(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id`` of the ``k`` nearest vectors among those that share a key with each query.

    ``rows`` and ``asked`` have ``key, id, vector``. Large groups of rows are
    dealt out in parts, to each of which the group's queries go.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    # One row per axis and table: a size that the vectors' width bounds.
    sizes = F.broadcast(stored(sizes, "axis-sizes"))
    rows = rows.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    asked = asked.join(sizes, "key").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def best(query: np.ndarray, other: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        """Flat rows of each query's k best (rows of ``score``), ties to the smaller id."""
        order = np.lexsort((np.broadcast_to(other, score.shape), -score), axis=1)[:, :k]
        top = np.take_along_axis(score, order, 1)
        found = top > -np.inf
        return np.repeat(query, found.sum(axis=1)), other[order][found], top[found]

    def meet(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(left) and len(right):
            ids, x = left["id"].to_numpy(), unit(left["vector"])
            queries, y = right["id"].to_numpy(), unit(right["vector"])
            for i in range(0, len(y), 512):
                score = y[i : i + 512] @ x.T
                score[queries[i : i + 512, None] == ids] = -np.inf
                parts.append(best(queries[i : i + 512], ids, score))
        query, other, score = (np.concatenate(c) for c in zip(*parts, strict=True))
        return pa.table({"query_id": query, "vec_id": other, "near": score.round(12)})

    return (
        rows.groupBy("key", "part").cogroup(asked.groupBy("key", "part"))
        .applyInArrow(meet, "query_id long, vec_id long, near double")
        .groupBy("query_id", "vec_id").agg(F.max("near").alias("near"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")))
        .where(F.col("rank") <= k)
        .select("query_id", "vec_id")
    )


def unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of a column as rows of length one."""
    x = np.asarray(pc.list_flatten(column), float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rescored(pairs: DataFrame, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The exact cosine of the found pairs on the original vectors, and the ``k`` best of each query."""

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("q")).dropDuplicates(["query_id"]), "query_id")
        .join(vectors.select(F.col("id").alias("vec_id"), "vector").dropDuplicates(["vec_id"]), "vec_id")
        .select("query_id", "vec_id", (dot("q", "vector") / F.sqrt(dot("q", "q")) / F.sqrt(dot("vector", "vector"))).alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
