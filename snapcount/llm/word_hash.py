"""Word and shingle hashes of Arrow text columns, computed on whole byte blocks.

Texts are read as UTF-8 bytes without making Python strings. A word's
64-bit hash depends only on its bytes (A-Z folded to a-z), so equal words
hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[:128] = [chr(c).isalnum() for c in range(128)]


class Words(NamedTuple):
    """Words of a block: the text each belongs to, its byte span, its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def prefix(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes (the whole word, if shorter)."""
        return span_hash(self.sums, self.start, np.minimum(self.start + length, self.end))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(1 << bits, axis=1)
    both[:, 0] = 1
    up, down = np.multiply.accumulate(both, axis=1)
    return up, down


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to ``length`` at least."""
    return _powers(max(20, (int(length) + 1).bit_length()))


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text offsets of runs of whole texts of about ``size`` bytes.

    Null counts as empty. A longer text is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The words of a block: longest runs of bytes that ``inside`` marks."""
    member = np.zeros(len(data) + 2, bool)
    member[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(member[1:-1] & (~member[:-2] | edge[:-1]))
    end = np.flatnonzero(member[1:-1] & (~member[2:] | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[FOLD[data]] * powers(len(data))[0][: len(data)], out=sums[1:])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hash(sums, start, end), sums)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    Words are runs of bytes other than ASCII white space. A text of fewer
    words is one shingle; a text without words has an empty set.
    """
    scale = powers(width)[0]
    for first, data, offsets in blocks(texts):
        w = words(data, offsets, NOT_BLANK)
        ends = np.searchsorted(w.row, np.arange(len(offsets)), "left")
        if len(w.hash) >= width:
            rolled = sum(w.hash[i : len(w.hash) - width + 1 + i] * scale[i] for i in range(width))
            rolled = mix(rolled)
        for i in range(len(offsets) - 1):
            a, b = ends[i], ends[i + 1]
            if b - a >= width:
                yield first + i, np.unique(rolled[a : b - width + 1])
            elif b > a:
                whole = (w.hash[a:b] * scale[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + i, mix(np.array([whole], np.uint64))
            else:
                yield first + i, np.empty(0, np.uint64)
