"""Language identification with bit-sliced Bloom filters of letter n-grams.

One filter per language would need one lookup per language. Here the
filters share their hash functions and lie side by side: each slot holds
a bit per language, so the AND of a gram's slots is the mask of all
languages that contain it. A text's language is the one that contains
most of its grams, after the grams expected from false positives are
taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.llm.word_hash import FOLD, WORD_BYTES, blocks, mix
from snapcount.session import ship_package

# Grams of four bytes: letters as they are, all else between them as one blank.
LETTERS = WORD_BYTES.copy()
LETTERS[48:58] = False
SYMBOLS = np.where(LETTERS, FOLD, 32).astype(np.uint32)
UNDETERMINED = "und"


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte grams of a block's texts and each gram's text number.

    Grams without a letter at the second place are left out, so every
    letter is counted once.
    """
    if len(data) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code = SYMBOLS[data]
    gram = code[:-3] << 24 | code[1:-2] << 16 | code[2:-1] << 8 | code[3:]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = (row[:-3] == row[3:]) & (code[1:-2] != 32)
    return gram[kept], row[:-3][kept]


@dataclass(frozen=True)
class LanguageFilters:
    """Slots with one bit per language, and each language's false-positive rate.

    ``slots`` has one row per word of a slot: a single word of up to 64
    bits, or as many 64-bit words as the languages need.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray
    hashes: int

    @classmethod
    def build(cls, by_language: dict[str, np.ndarray], bits: int = 21, hashes: int = 3) -> LanguageFilters:
        """Filters of ``2**bits`` slots over each language's grams."""
        names = tuple(sorted(by_language))
        width = next((w for w in (8, 16, 32) if len(names) <= w), 64)
        slots = np.zeros((max(-(-len(names) // width), 1), 1 << bits), f"uint{width}")
        for i, name in enumerate(names):
            for place in cls.places(by_language[name], bits, hashes):
                slots[i // width][place] |= slots.dtype.type(1 << i % width)
        fill = np.array([float(cls.bit(slots, i).mean()) for i in range(len(names))])
        return cls(names, slots, fill**hashes, hashes)

    @staticmethod
    def bit(words: np.ndarray, language: int) -> np.ndarray:
        """One language's bit, 0 or 1, of each column of words."""
        kind = words.dtype.type
        word, place = divmod(language, 8 * words.dtype.itemsize)
        return (words[word] >> kind(place)) & kind(1)

    @staticmethod
    def places(gram: np.ndarray, bits: int, hashes: int) -> Iterator[np.ndarray]:
        """The slots of each gram, cut from one 64-bit hash."""
        hashed = mix(gram.astype(np.uint64) + np.uint64(1))
        for i in range(hashes):
            yield (hashed >> np.uint64(i * bits)).astype(np.int64) & ((1 << bits) - 1)

    def masks(self, gram: np.ndarray) -> np.ndarray:
        """For each gram (column), one bit per language that contains it."""
        places = list(self.places(gram, self.slots.shape[1].bit_length() - 1, self.hashes))
        return np.stack([np.bitwise_and.reduce([word[place] for place in places]) for word in self.slots])

    def shares(self, mask: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Per text and language, the corrected share of its grams that the language contains."""
        total = np.maximum(np.bincount(row, minlength=rows), 1)
        held = np.stack([np.bincount(row, self.bit(mask, i), minlength=rows) for i in range(len(self.languages))], axis=1)
        return np.clip((held / total[:, None] - self.false_rate) / (1 - self.false_rate), 0, 1)


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each gram occurs per language: ``lang, gram, n`` (added up per batch first)."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(1).dictionary_encode()
            codes, names = np.asarray(lang.indices), lang.dictionary
            for first, data, offsets in blocks(batch.column(0)):
                gram, row = grams(data, offsets)
                key, n = np.unique(codes[first + row].astype(np.uint64) << np.uint64(32) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array((key >> np.uint64(32)).astype(np.int64))), pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    counted = docs.select("text", "lang").mapInArrow(partition, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_filters(docs: DataFrame, min_share: float = 2e-5) -> LanguageFilters:
    """Learn one filter per value of ``lang`` from all rows of ``docs`` (``text, lang``).

    A language holds the grams that make up at least ``min_share`` of its
    text, so at most ``1 / min_share`` per language reach the driver, for
    any size of corpus. Rows without text or language teach nothing.
    """
    ship_package(docs.sparkSession)
    counts = gram_counts(docs.where("text is not null and lang is not null")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * min_share).select("lang", "gram").collect()
    counts.unpersist()
    held: dict[str, list[int]] = {}
    for lang, gram in rows:
        held.setdefault(lang, []).append(gram)
    return LanguageFilters.build({k: np.array(v, np.int64) for k, v in held.items()})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each text's language: ``doc_id, lang_pred, score``.

    ``docs`` has ``doc_id, text``; other columns are ignored. The score is
    the winner's share among all languages' shares. Texts without a letter
    (null and empty ones too) are ``und`` with score 0, as are all texts if
    no language was learned; ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNDETERMINED])
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for first, data, offsets in blocks(batch.column(1)):
                rows = len(offsets) - 1
                if len(names) == 1:
                    continue
                gram, row = grams(data, offsets)
                share = filters.shares(filters.masks(gram), row, rows)
                best[first : first + rows] = share.argmax(axis=1)
                score[first : first + rows] = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9)
                # Few texts have no ASCII letter; only those are looked at character by character.
                plain = LETTERS[data] & (data < 128)
                seen = np.add.reduceat(np.append(plain, False), offsets[:-1]) * (np.diff(offsets) > 0)
                for i in np.flatnonzero(seen == 0):
                    if not any(c.isalpha() for c in batch.column(1)[first + i].as_py() or ""):
                        best[first + i], score[first + i] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best]), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(partition, f"doc_id {id_type}, lang_pred string, score double")
