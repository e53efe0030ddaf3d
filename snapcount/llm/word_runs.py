"""Runs of words that repeat with a period, found with minimizers at several scales.

A run is a stretch of words in which words one period apart are equal, at
least four periods and six words long, that no neighbouring word extends.
Inside a run, window minima over hashes of word groups come back at exactly
the period's distance, as long as a group covers a whole period. So each
scale, for periods from just above ``k / 2`` to ``k`` words, hashes groups of
``k`` words, keeps the minima of windows of ``k / 2`` groups, and takes the
next equal minimum as a seed that is extended word by word. Periods up to
``SHORT`` words are scanned directly at their lag.

Documents are searched in blocks, laid end to end with a word between them
that occurs nowhere else, so no run crosses from one to the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.session import ship_package

SHORT = 8
LEAST_PERIODS = 4
LEAST_WORDS = 6
BLOCK_BYTES = 1 << 22

Run = tuple[int, int, int]


def window_extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each full window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width`` hashes."""
    least = window_extreme(hashes, width, np.minimum)
    # A position is a minimum of a window if the greatest minimum around it is its own hash.
    edge = np.zeros(width - 1, hashes.dtype)
    around = window_extreme(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero(around == hashes)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix of two arrays, compared in growing pieces."""
    end, at, piece = min(len(a), len(b)), 0, 64
    while at < end:
        differ = a[at : min(at + piece, end)] != b[at : min(at + piece, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, piece = at + piece, piece * 2
    return end


def is_smallest(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether no divisor of ``period`` is a period of the run as well."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        shorter = period // factor
        if np.array_equal(words[start : start + length - shorter], words[start + shorter : start + length]):
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def long_enough(length: int, period: int) -> bool:
    return length >= max(LEAST_WORDS, LEAST_PERIODS * period)


def short_runs(words: np.ndarray) -> Iterator[Run]:
    """Runs with a period of at most ``SHORT`` words, by comparing words at each lag."""
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        starts = np.concatenate([[0], breaks + 1])
        lengths = np.concatenate([breaks, [len(words) - period]]) - starts + period
        for i in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * period)):
            start, length = int(starts[i]), int(lengths[i])
            if is_smallest(words, start, length, period):
                yield start, length, period


def seeds(hashes: np.ndarray, size: int) -> np.ndarray:
    """``(distance, position)`` of each minimizer whose next equal one is in this scale's reach, in order."""
    if len(hashes) < size:
        return np.empty((0, 2), np.int64)
    at = minimizers(hashes, size // 2)
    at = at[np.argsort(hashes[at], kind="stable")]
    near = at[1:] - at[:-1]
    fits = (hashes[at[1:]] == hashes[at[:-1]]) & (near > size // 2) & (near <= size)
    found = np.stack([near[fits], at[:-1][fits]], axis=1)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of 64-bit hashes."""
    z = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def find_runs(words: np.ndarray, lengths: list[int]) -> list[Run]:
    """``(start, length, period)`` of every run in documents laid end to end.

    ``words`` numbers the words of documents with ``lengths`` words, longest
    first, each followed by a number of its own.
    """
    if not len(words):
        return []
    found = set(short_runs(words))
    ends = np.cumsum(np.asarray(lengths) + 1)
    number = np.arange(int(words.max()) + 1, dtype=np.uint64)
    hashes = mixed(number, number + np.uint64(1))[words]
    size = 1
    while lengths[0] >= LEAST_PERIODS * (size // 2 + 1):
        if size > SHORT:
            # Documents too short for a run of this scale's periods take no part from here on.
            n_long = sum(1 for _ in takewhile(lambda n: n >= LEAST_PERIODS * (size // 2 + 1), lengths))
            hashes = hashes[: ends[n_long - 1]]
            period, end = 0, 0
            for distance, position in seeds(hashes, size).tolist():
                if distance == period and position < end:
                    continue  # inside the stretch just extended
                back = agreement(words[:position][::-1], words[: position + distance][::-1])
                start, length = position - back, distance + back + agreement(words[position:], words[position + distance :])
                period, end = distance, start + length - distance
                if long_enough(length, distance) and is_smallest(words, start, length, distance):
                    found.add((start, length, distance))
        hashes = mixed(hashes[:-size], hashes[size:])
        size *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by blanks, without those that any run repeats after its first period."""
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def search_block(texts: list[bytes | None]) -> list[tuple[int, list[Run], bytes]]:
    """``(number of words, runs, collapsed text)`` of each text."""
    split = [(text or b"").split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers = defaultdict(count().__next__)
    pieces = [np.fromiter(map(numbers.__getitem__, [*split[i], i]), np.int64, len(split[i]) + 1) for i in order]
    lengths = [len(split[i]) for i in order]
    firsts = np.cumsum([0, *(n + 1 for n in lengths)])
    runs: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(pieces), lengths):
        place = int(np.searchsorted(firsts, start, side="right")) - 1
        runs[order[place]].append((start - int(firsts[place]), length, period))
    return [(len(words), found, collapse(words, found)) for words, found in zip(split, runs, strict=True)]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut down to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space. Returns ``doc_id``, ``n_words``, ``runs``
    (an array of ``start, length, period`` in words, by start, then period)
    and ``text``, the words that no run repeats after its first period,
    joined by blanks. Null and blank texts have no words, no runs and an
    empty text. Repeated rows give repeated results; an empty table gives an
    empty one.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0

        def searched() -> pa.RecordBatch:
            n_words, runs, kept = zip(*search_block(texts), strict=True)
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            columns = [pa.array(ids, id_arrow), pa.array(n_words, pa.int64()), pa.array(named, run_type), pa.array(kept, pa.binary()).view(pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py())
                held += len(texts[-1] or b"")
                if held >= BLOCK_BYTES:
                    yield searched()
                    ids, texts, held = [], [], 0
        if ids:
            yield searched()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(partition, schema)
