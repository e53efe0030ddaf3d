"""Toxic passages as maximum-scoring segments of word log-odds.

Each word has a log-odds score for toxic against clean documents, with a
Dirichlet prior that shrinks rare words towards their stem and stems
towards the base rate. One linear scan per text finds every maximal
segment with a positive sum. How strong a segment must be to mean
something in a text of given length follows from the extreme-value law of
segment scores in clean documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.llm.word_hash import WORD_BYTES, Words, blocks, words
from snapcount.session import ship_package

STEMS = (4, 5, 6)  # bytes
PRIOR = 5.0  # documents that a unit's parent counts for
DRIFT = 2.0  # taken off every score, so that chance words sum to less than nothing
GAP = 0.05  # cost of a word without a score inside a segment
MIN_DOCS = 3


def units(found: Words) -> list[np.ndarray]:
    """Hashes of each word's stems, shortest first, and of the word itself.

    A level's number is mixed in, so a word never equals another's stem.
    """
    levels = [found.prefix(n) for n in STEMS] + [found.hash]
    return [h + np.uint64(i) for i, h in enumerate(levels)]


def segments(position: np.ndarray, score: np.ndarray, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, sum)`` in one linear pass.

    ``position`` and ``score`` list the words with a positive score; the
    words between them cost ``gap`` each.
    """
    kept: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum through
    total, before = 0.0, -1
    for at, value in zip(position.tolist(), score.tolist(), strict=True):
        total -= gap * (at - before - 1)
        first, low, total = at, total, total + value
        before, last = at, at
        # Join with the nearest earlier segment that starts lower, if this one ends higher.
        i = len(kept) - 1
        while True:
            while i >= 0 and kept[i][2] >= low:
                i -= 1
            if i < 0 or kept[i][3] >= total:
                kept.append((first, last, low, total))
                break
            first, low = kept[i][0], kept[i][2]
            del kept[i:]
            i -= 1
    return [(a, b, high - low) for a, b, low, high in kept]


@dataclass(frozen=True)
class ToxicityModel:
    """Scored units (sorted hashes), the law of chance segments, and the calibration."""

    unit: np.ndarray
    score: np.ndarray
    decay: float = 1.0
    density: float = 1e-3
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, found: Words) -> np.ndarray:
        """Each word's score: its own, else its longest known stem's, else 0."""
        best = np.zeros(len(found.hash))
        if len(self.unit):
            for level in units(found):
                at = np.minimum(np.searchsorted(self.unit, level), len(self.unit) - 1)
                best = np.where(self.unit[at] == level, self.score[at], best)
        return best

    def text_segments(self, texts: pa.Array) -> Iterator[tuple[int, int, Words, int, list[tuple[int, int, float]]]]:
        """Row, word count, words, first word and segments of every text."""
        for first, data, offsets in blocks(texts):
            found = words(data, offsets, WORD_BYTES)
            score = self.word_scores(found)
            hits = np.flatnonzero(score > 0)
            bounds = np.searchsorted(found.row, np.arange(len(offsets)), "left")
            cut = np.searchsorted(hits, bounds)
            for i in range(len(offsets) - 1):
                own = hits[cut[i] : cut[i + 1]]
                yield first + i, int(bounds[i + 1] - bounds[i]), found, int(bounds[i]), segments(own - bounds[i], score[own]) if len(own) else []

    def surprise(self, n_words: int, strengths: list[float]) -> float:
        """How unlikely a clean text of this length has such segments, in nats.

        Segments as strong as the k-th best arise by chance ``e`` times in
        a clean text of this length; k of them have odds of about e**k / k!.
        The least likely k decides.
        """
        least, total = 0.0, 0.0
        for k, s in enumerate(sorted(strengths, reverse=True), 1):
            total += math.log(self.density * (n_words + 1) / k) - self.decay * s
            least = min(least, total)
        return min(-least, 200.0)

    def posterior(self, surprise: float) -> float:
        """Probability that a text of this surprise is toxic."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * surprise))))


def unit_documents(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """In how many of the documents each unit occurs: ``unit, n`` (of units in ``only``, if given)."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                found = words(data, offsets, WORD_BYTES)
                once = []
                for unit in units(found):
                    row = found.row
                    if only is not None:
                        known = only[np.minimum(np.searchsorted(only, unit), len(only) - 1)] == unit
                        unit, row = unit[known], row[known]
                    order = np.lexsort((row, unit))
                    unit, row = unit[order], row[order]
                    fresh = np.ones(len(unit), bool)
                    fresh[1:] = (unit[1:] != unit[:-1]) | (row[1:] != row[:-1])
                    once.append(unit[fresh])
                unit, n = np.unique(np.concatenate(once), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(unit.astype(np.int64)), pa.array(n)], names=["unit", "n"])

    return docs.select("text").mapInArrow(partition, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def chance_segments(docs: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Decay and density of the segment scores of clean documents.

    The number of segments above s in n words falls as density * n *
    exp(-decay * s); both are estimated from all given documents, with one
    segment of score 1 added so that no table leaves them undefined.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = count = 0
        total = 0.0
        for batch in batches:
            for _, n_words, _, _, found in model.text_segments(batch.column(0)):
                n += n_words
                count += len(found)
                total += sum(s for _, _, s in found)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([count]), pa.array([total])], names=["n", "count", "total"])

    sums = docs.select("text").mapInArrow(partition, "n long, count long, total double").agg(F.sum("n"), F.sum("count"), F.sum("total")).first()
    n, count, total = (x or 0 for x in sums)
    return (count + 1) / (total + 1), (count + 1) / (n + 1000)


def calibrated(docs: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the step from surprise to probability by logistic regression on ``text, toxic``.

    Tasks return counts per rounded surprise, a table of fixed size. Two
    made-up texts, a clean one without segments and a toxic one with a
    surprise of 20, keep the fit defined for any data.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 401), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            for row, n_words, _, _, found in model.text_segments(batch.column(0)):
                counts[toxic[row], round(2 * model.surprise(n_words, [s for _, _, s in found]))] += 1
        label, at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(at / 2), pa.array(counts[label, at])], names=["y", "x", "n"])

    rows = docs.select("text", "toxic").mapInArrow(partition, "y long, x double, n long").groupBy("y", "x").agg(F.sum("n")).collect()
    y, x, n = np.array([*map(tuple, rows), (0, 0, 1), (1, 20, 1)], float).T
    weights = np.array([0.0, 0.1])
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.01 * weights
        curvature = (design.T * (n * np.maximum(p * (1 - p), 1e-6))) @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + np.clip(step, -2, 2)
    return replace(model, offset=float(weights[0]), slope=float(weights[1]))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000) -> ToxicityModel:
    """Fit the model to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    Learns from all labelled documents up to ``max_labelled``; of more
    labels, an even sample by hash. That bound also limits the label and
    unit tables that tasks receive. A third of the documents is kept from
    the word scores and calibrates the chance segments. Rows without text
    or label are left out; equal texts count once. Without toxic examples
    every text scores as clean.
    """
    ship_package(docs.sparkSession)
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    share = max_labelled / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = (
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("held"), "toxic").agg(F.first("text").alias("text"))
        .withColumn("held", F.pmod("held", F.lit(3)) == 0)
        .persist(StorageLevel.DISK_ONLY)
    )
    toxic, clean = known.where("toxic = 1"), known.where("toxic = 0")
    n_toxic, n_all = (known.where("not held").agg(F.sum("toxic"), F.count("toxic")).first())
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), offset=-5.0)

    rows = unit_documents(toxic.where("not held")).where(F.col("n") >= MIN_DOCS).toPandas()
    in_toxic = dict(zip(rows["unit"].to_numpy().astype(np.int64).view(np.uint64).tolist(), rows["n"].tolist(), strict=True))
    unit = np.array(sorted(in_toxic), np.uint64)
    if not len(unit):
        return ToxicityModel(unit, np.empty(0), offset=-2.0)
    rows = unit_documents(clean.where("not held"), unit).toPandas()
    in_clean = dict(zip(rows["unit"].to_numpy().astype(np.int64).view(np.uint64).tolist(), rows["n"].tolist(), strict=True))
    base = n_toxic / n_all
    a = np.array([in_toxic[u] for u in unit.tolist()], float)
    n = a + np.array([in_clean.get(u, 0) for u in unit.tolist()], float)
    rate = (a + PRIOR * base) / (n + PRIOR)
    score = np.log(rate / (1 - rate)) - np.log(base / (1 - base)) - DRIFT
    kept = score > 0
    model = ToxicityModel(unit[kept], score[kept])
    decay, density = chance_segments(clean.where("held"), model)
    model = calibrated(known.where("held"), replace(model, decay=decay, density=density))
    known.unpersist()
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every text: ``doc_id, score, n_segments, spans``.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``spans``
    are the passages found, as texts, strongest first. Null, empty and
    wordless texts have no passages and the lowest score.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for row, n_words, found, at, parts in model.text_segments(batch.column(1)):
                scores[row] = model.posterior(model.surprise(n_words, [s for _, _, s in parts]))
                if parts:
                    text = batch.column(1)[row].as_py().encode()
                    origin = found.start[at] - leading(text)
                    spans[row] = [
                        text[found.start[at + a] - origin : found.end[at + b] - origin].decode()
                        for a, b, _ in sorted(parts, key=lambda x: -x[2])
                    ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array([len(s) for s in spans], pa.int32()), pa.array(spans, pa.list_(pa.string()))],
                names=["doc_id", "score", "n_segments", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(partition, f"doc_id {id_type}, score double, n_segments int, spans array<string>")


def leading(text: bytes) -> int:
    """Bytes before the first word."""
    return next((i for i, b in enumerate(text) if WORD_BYTES[b]), len(text))
