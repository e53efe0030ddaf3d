"""Exact Jaccard similarity join of documents on word shingles.

The join is size-aware. Two similar sets must share elements among the
first few of each in one common order, rare shingles first:

* small sets are *light*: every two-element subset of their first
  elements is a signature, and two light sets meet only where they share
  a whole subset;
* larger sets are *heavy*: each of their first elements is looked up in
  an inverted list.

The size where subsets stop being cheaper than list scans follows from
the measured cost of false candidates. The place of a signature in the
order also bounds the size of a similar partner, since the elements before
it are not shared. So a passage that many otherwise different documents
repeat makes long lists, but few candidates.

Lists of thousands of near copies are not multiplied out: members are
compared with a pivot first, and only members that are still in different
groups are compared with each other. No similar pair is missed by this,
since a skipped pair is already known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcount.llm.common import small_side, stored
from snapcount.llm.components import connected_components, merge_components
from snapcount.llm.word_hash import mix, shingle_sets
from snapcount.session import ship_package

BINS = 1 << 21  # counters of the shingle frequency sketch
SLICE = 1 << 13  # counters per sketch row
LIST_ROWS = 4096  # expected rows of one part of a long inverted list
PROFILE = 256  # counts per document that bound its overlap with another
CHECK_COST = 4.0  # cost of checking a false candidate, in signature rows
PIVOTS = 16  # members of a list that are compared with all others in the first round
MORE_PIVOTS = 4  # growth of that number from round to round


def counter(shingles: np.ndarray) -> np.ndarray:
    """The sketch counter of each shingle."""
    return (shingles % np.uint64(BINS)).astype(np.int64)


def summaries(docs: DataFrame) -> DataFrame:
    """Set size, fingerprint and profile of each document, and slices of a shingle frequency sketch.

    Document rows have ``doc_id, n_shingles, fa, fb, counts``, where
    ``counts`` are the sizes of ``PROFILE`` hash classes of the set; sketch
    rows have ``slice, part, counts``. One pass over the texts makes both.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.uint32)
        part = TaskContext.get().partitionId() % 64
        for batch in batches:
            sizes, fa, fb = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            bins = [np.empty(0, np.int64)]
            profiles = np.zeros((batch.num_rows, PROFILE), np.uint8)
            for row, shingles in shingle_sets(batch.column(1)):
                sizes[row] = len(shingles)
                fa[row] = np.add.reduce(mix(shingles)).astype(np.int64)
                fb[row] = np.add.reduce(mix(shingles ^ np.uint64(BINS))).astype(np.int64)
                bins.append(counter(shingles))
                profiles[row] = np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=PROFILE), 255)
            counts += np.bincount(np.concatenate(bins), minlength=BINS).astype(np.uint32)
            empty = pa.nulls(batch.num_rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, fa, fb)), empty, empty, pa.array([p.tobytes() for p in profiles], pa.binary())], names=names
            )
            id_arrow = batch.schema.field(0).type
        if counts.any():
            slices = [c.tobytes() for c in counts.reshape(-1, SLICE)]
            n = len(slices)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(n, id_arrow), *(pa.nulls(n, pa.int64()) for _ in range(3)),
                    pa.array(range(n), pa.int32()), pa.array([part] * n, pa.int32()), pa.array(slices, pa.binary()),
                ],
                names=names,
            )

    names = ["doc_id", "n_shingles", "fa", "fb", "slice", "part", "counts"]
    return docs.select("doc_id", "text").mapInArrow(
        partition, f"doc_id {id_type}, n_shingles long, fa long, fb long, slice int, part int, counts binary"
    )


def frequency_sketch(made: DataFrame) -> np.ndarray:
    """Counts of all shingles of the corpus in ``BINS`` counters (a fixed size).

    Slices are added up per part of the tasks first, then across parts.
    """

    def total(key: tuple, group: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in group["counts"])
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([counts.astype(np.uint32).tobytes()], pa.binary())})

    slices = made.where("slice is not null")
    parts = slices.groupBy("slice", "part").applyInArrow(total, "slice int, counts binary")
    merged = np.zeros((BINS // SLICE, SLICE), np.uint32)
    for row in parts.groupBy("slice").applyInArrow(total, "slice int, counts binary").toLocalIterator():
        merged[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return merged.ravel()


def frequency_levels(sketch: np.ndarray) -> tuple[np.ndarray, float, float]:
    """How far each counter stands above chance, as a power of two.

    Level 0 cannot be told from rare. Returns the levels, the count at
    which level 1 begins, and the mean number of other sets that hold a
    shingle of level 0.
    """
    mean = float(sketch.mean())
    step = 4 * max(mean, 1.0) ** 0.5
    above = np.maximum(sketch - mean, 0) / step
    levels = np.minimum(np.ceil(np.log2(np.maximum(above, 0.5)) + 1), 15).astype(np.uint8)
    rare = sketch[levels == 0].astype(float)
    shared = max(0.0, ((rare - mean) ** 2).sum() / max(rare.sum(), 1.0) - 1)
    return levels, step, shared


def light_limit(threshold: int, shared: float) -> int:
    """Largest set size for which subsets cost less than list scans."""
    n = 2
    while True:
        first = prefix_length(n + 1, threshold)
        if first * (first + 1) / 2 >= first * (1 + CHECK_COST * shared) and first > 1:
            return n
        n += 1
        if n > 200:
            return n


def prefix_length(n, threshold: int):
    """Elements of which a similar set must share one: n - ceil(threshold * n) + 1."""
    return n + (-threshold * n) // 100 + 1


def signatures(docs: DataFrame, levels: np.ndarray, step: float, shared: float, threshold: int) -> DataFrame:
    """``sig, part, parts, doc_id, n, most`` of every set with more than one shingle.

    ``most`` is the largest size of a similar set for which the signature
    is the first that both share.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    limit = light_limit(threshold, shared)
    # Lists of frequent shingles are dealt out in parts of about LIST_ROWS.
    parts = np.maximum(1, np.ceil(step * 2.0 ** (np.arange(16) - 1) / LIST_ROWS)).astype(np.int64)

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, partners, found = [], [], [], []
            for row, shingles in shingle_sets(batch.column(1)):
                n = len(shingles)
                if n < 2:
                    continue
                level = levels[counter(shingles)].astype(np.uint64)
                order = (level << np.uint64(59)) | (shingles >> np.uint64(5))
                first = prefix_length(n, threshold)
                lead = np.partition(order, min(first, n - 1))[: first + 1]
                lead.sort()
                own, left = [], []
                if 100 * n >= threshold * limit:
                    own.append(lead[:first])
                    left.append(n - np.arange(first))
                if n <= limit:
                    i, j = np.triu_indices(len(lead), 1)
                    top = np.maximum(lead[i], lead[j]) & np.uint64(15 << 59)
                    own.append(top | (mix(lead[i] * np.uint64(3) + lead[j]) >> np.uint64(5)))
                    left.append(n - j + 1)
                own = np.concatenate(own)
                rows.append(np.full(len(own), row))
                sizes.append(np.full(len(own), n))
                partners.append((100 + threshold) * np.concatenate(left) // threshold - n)
                found.append(own)
                if len(found) == 2000:
                    yield table(batch, rows, sizes, partners, found)
                    rows, sizes, partners, found = [], [], [], []
            if found:
                yield table(batch, rows, sizes, partners, found)

    def table(batch: pa.RecordBatch, rows: list, sizes: list, partners: list, found: list) -> pa.RecordBatch:
        sig, row = np.concatenate(found), np.concatenate(rows)
        spread = parts[(sig >> np.uint64(59)).astype(np.int64)]
        part = np.where(spread > 1, mix(row.astype(np.uint64) + sig).astype(np.uint64) % spread.astype(np.uint64), 0)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(sig.astype(np.int64)), pa.array(part.astype(np.int32)), pa.array(spread.astype(np.int32)),
                batch.column(0).take(pa.array(row)), *(pa.array(np.concatenate(c).astype(np.int32)) for c in (sizes, partners)),
            ],
            names=["sig", "part", "parts", "doc_id", "n", "most"],
        )

    return docs.select("doc_id", "text").mapInArrow(partition, f"sig long, part int, parts int, doc_id {id_type}, n int, most int")


def possible(pairs: DataFrame, profiles: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` that their profiles allow to be similar.

    Two sets share at most the smaller count of each hash class. That
    bound rules out sets with only a passage in common, and no other pair,
    at a tenth of the bytes of the texts.
    """
    id_type = profiles.schema["doc_id"].dataType.simpleString()

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (c.to_numpy(zero_copy_only=False) for c in batch.columns[2:4])
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, PROFILE) for c in batch.columns[4:])
            most = np.minimum(a, b)
            # A full counter stands for any number.
            most = np.where((most == 255).any(axis=1), np.minimum(n, m), most.sum(axis=1, dtype=np.int64))
            yield batch.select([0, 1]).filter(pa.array((100 + threshold) * most >= threshold * (n + m)))

    of = [profiles.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("counts").alias(f"counts_{k}")) for k in "ab"]
    return pairs.join(of[0], "a").join(of[1], "b").select("a", "b", "n_a", "n_b", "counts_a", "counts_b").mapInArrow(
        partition, f"a {id_type}, b {id_type}"
    )


def similar(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have the asked similarity, checked on the whole texts."""
    pairs = stored(possible(pairs, profiles, threshold), "possible-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-docs")
    texts = docs.select("doc_id", "text").join(small_side(wanted), "doc_id", "left_semi")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, np.empty(0, np.uint64)
        for batch in batches:
            ids = batch.column(0)
            link = np.zeros(batch.num_rows, bool)
            for row, other in shingle_sets(batch.column(3)):
                if (a := ids[row].as_py()) != last:
                    last, kept = a, next(shingle_sets(batch.column(2).slice(row, 1)))[1]
                common = len(np.intersect1d(kept, other, assume_unique=True))
                link[row] = 100 * common >= threshold * (len(kept) + len(other) - common)
            yield pa.RecordBatch.from_arrays([ids, batch.column(1)], names=["a", "b"]).filter(pa.array(link))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(partition, f"a {id_type}, b {id_type}")
    )


def linked_groups(docs: DataFrame, shingles: DataFrame, profiles: DataFrame, threshold: int) -> DataFrame:
    """Components ``id, component`` of documents with distinct sets that have a similar partner.

    ``shingles`` are the documents' signatures and ``profiles`` their summaries.
    """

    def candidates(rows: DataFrame) -> DataFrame:
        """Distinct ordered pairs from rows ``x, n, most, y, m, most_y`` that their sizes and places allow."""
        return rows.where("x <> y and m <= most and n <= most_y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        ).distinct()

    # The smaller set of a similar pair can have a partner of its own size or more: only such members serve as pivots.
    leads = F.col("most") >= F.col("n")
    part = Window.partitionBy("sig", "part")
    lists = stored(
        shingles.withColumn("pivot", F.min(F.when(leads, F.struct("doc_id", "n", "most"))).over(part))
        .withColumn("first", F.min("doc_id").over(part))
        .withColumn("last", F.max("doc_id").over(part))
        .where("parts > 1 or (first <> last and pivot is not null)")
        .select("sig", "parts", "doc_id", "n", "most", "pivot"),
        "inverted-lists",
    )
    # Members against the pivot of their part, then the pivots of one list's parts against each other's first.
    heads = lists.where("parts > 1 and doc_id = pivot.doc_id").withColumn("pivot", F.min("pivot").over(Window.partitionBy("sig")))
    tested = stored(
        candidates(
            lists.select("doc_id", "n", "most", "pivot").union(heads.select("doc_id", "n", "most", "pivot")).select(
                F.col("doc_id").alias("x"), "n", "most",
                F.col("pivot.doc_id").alias("y"), F.col("pivot.n").alias("m"), F.col("pivot.most").alias("most_y"),
            )
        ),
        "candidate-pairs",
    )
    groups = connected_components(stored(similar(tested, docs, profiles, threshold), "similar-pairs"))

    members, pivots_each = lists.select("sig", "doc_id", "n", "most"), PIVOTS
    while True:
        placed = members.join(small_side(groups), F.col("doc_id") == F.col("id"), "left").select(
            "sig", "doc_id", "n", "most", F.coalesce("component", "doc_id").alias("component")
        )
        torn = (
            placed.groupBy("sig")
            .agg(
                F.min("component").alias("low"), F.max("component").alias("high"),
                F.min(F.when(leads, F.col("n"))).alias("least_n"), F.max(F.when(leads, F.col("most"))).alias("reach"),
            )
            .where("low <> high and least_n is not null")
            .select("sig", "least_n", "reach")
        )
        order = Window.partitionBy("sig").orderBy(F.col("leads").desc(), "peers", "doc_id")
        open_lists = stored(
            placed.join(small_side(stored(torn, "open-lists")), "sig")
            .where("least_n <= most and n <= reach")
            .withColumn("leads", leads)
            .withColumn("peers", F.count(F.lit(1)).over(Window.partitionBy("sig", "component")))
            .withColumn("rank", F.row_number().over(order))
            .drop("least_n", "reach"),
            "open-members",
        )
        if not open_lists.limit(1).count():
            return groups
        pivots = open_lists.where(F.col("leads") & (F.col("rank") <= pivots_each)).select(
            "sig", F.col("doc_id").alias("y"), F.col("n").alias("m"), F.col("most").alias("most_y"),
            F.col("component").alias("other"), F.col("rank").alias("at"),
        )
        met = open_lists.join(pivots, "sig").where("component <> other and at < rank")
        fresh = stored(candidates(met.withColumnRenamed("doc_id", "x")).join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        if fresh.limit(1).count():
            more = stored(similar(fresh, docs, profiles, threshold), "similar-pairs")
            if more.limit(1).count():
                groups = merge_components(groups, more)
            tested = tested.union(fresh)
        members = open_lists.where(~F.col("leads") | (F.col("rank") > pivots_each)).select("sig", "doc_id", "n", "most")
        pivots_each *= MORE_PIVOTS


def similarity_groups(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    ``docs`` has ``doc_id, text``; other columns are ignored. Two documents
    link when their sets of five-word shingles have a Jaccard similarity of
    at least ``threshold`` percent. Returns ``doc_id, n_shingles,
    component_id`` for every row, where ``component_id`` is the smallest
    doc_id in reach, itself included. Null, empty and blank texts have no
    shingles and link with nothing. Equal texts are compared once.
    """
    ship_package(docs.sparkSession)
    made = stored(summaries(docs), "shingle-summaries")
    levels, step, shared = frequency_levels(frequency_sketch(made))
    sets = made.where("slice is null").select("doc_id", "n_shingles", "fa", "fb")

    key = ["n_shingles", "fa", "fb"]
    repeated = stored(
        sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first <> last").drop("last"),
        "repeated-sets",
    )
    classes = stored(
        sets.join(small_side(repeated), key, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("class")),
        "set-classes",
    )
    copies = stored(classes.where("doc_id <> class").select("doc_id").distinct(), "copies")
    distinct = docs.select("doc_id", "text").join(small_side(copies), "doc_id", "left_anti")
    profiles = made.where("slice is null").select("doc_id", "n_shingles", "counts").join(small_side(copies), "doc_id", "left_anti")
    groups = linked_groups(distinct, signatures(distinct, levels, step, shared, threshold), profiles, threshold)
    return classes.join(small_side(groups), F.col("class") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id")
    )
