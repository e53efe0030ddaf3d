"""Packing of tokenised documents into training sequences of several lengths.

Each document is cut into full windows and a rest. Rests go to the tier
of the shortest sequence that holds them. Long windows are packed first
and their gaps are filled from the shorter tiers; what is left is packed
tier by tier. Every sequence ends up exactly as long as a power of two,
so none needs padding.

Documents are packed within the partition they are read in, block by
block, so nothing is shuffled and memory stays bounded by a block.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snapcount.session import ship_package

TIERS = (256, 512, 1024)
BLOCK_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
END_OF_TEXT = 0
# The split pattern of the byte-level BPE vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, int, int, int]


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[Piece]:
    """Place documents of the given lengths into sequences.

    Returns pieces ``(document, start, length, sequence, offset)``. Each
    sequence is full: as long as a tier, or, for the last few, as long as
    a smaller power of two.
    """
    window = tiers[-1]
    pieces: list[Piece] = []
    pools: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}  # rests by length, per tier
    sequence = 0

    def route(length: int, doc: int, start: int) -> None:
        insort(pools[next(t for t in tiers if length <= t)], (length, doc, start))

    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if length % window:
            route(length % window, doc, length - length % window)

    for tier in reversed(tiers):
        shorter = [t for t in reversed(tiers) if t <= tier]
        left = sum(length for t in shorter for length, _, _ in pools[t])
        while pools[tier]:
            # The last few sequences are smaller powers of two, so that they are full as well.
            size = tier if left >= tier else 1 << (left.bit_length() - 1)
            offset = 0
            while offset < size:
                gap = size - offset
                source = tier if not offset else next((t for t in shorter[1:] if pools[t]), tier)
                pool = pools[source] or next(pools[t] for t in shorter if pools[t])
                # The longest rest that fits, else a part of the shortest that does not.
                at = bisect_right(pool, (gap, float("inf"), 0)) - 1
                length, doc, start = pool.pop(max(at, 0))
                take = min(length, gap)
                pieces.append((doc, start, take, sequence, offset))
                if take < length:
                    route(length - take, doc, start + take)
                offset += take
            sequence += 1
            left -= size
    return pieces


@lru_cache(maxsize=2)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
    """A tokenizer from the content of a rank file and the vocabulary's added tokens with their ids."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(added))


@lru_cache(maxsize=2)
def plain_encoder(vocabulary: str):
    """The same tokenizer from the content of the vocabulary's JSON file, slower but without a limit on runs of blanks."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def encoded(text: str, ranks: bytes, added: tuple[tuple[str, int], ...], vocabulary: str | None) -> np.ndarray:
    """The text's token ids."""
    try:
        return encoder(ranks, added).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # Its split pattern gives up on about a million blanks or line ends in a row.
        if vocabulary is None:
            raise
        return np.array(plain_encoder(vocabulary).encode(text, add_special_tokens=False).ids)


def json_file(rank_file: str) -> str | None:
    """Content of the vocabulary's JSON file beside the rank file, if there is one."""
    path = os.path.splitext(rank_file)[0] + ".json"
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def added_tokens(vocabulary: str | None) -> tuple[tuple[str, int], ...]:
    """Tokens that the vocabulary's JSON file adds to the merged ones."""
    return tuple((token["content"], token["id"]) for token in json.loads(vocabulary)["added_tokens"]) if vocabulary else ()


def pack_documents(docs: DataFrame, rank_file: str | None = None, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id, text``; other columns are ignored).

    ``rank_file`` is the vocabulary's rank file, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names; the
    driver reads it and tasks receive its content. Where a text spells out a
    token that the JSON file of the same name adds, such as
    ``<|endoftext|>``, it gets that token's id. Texts with about a million
    blanks in a row need that file, too. ``tiers`` are ascending powers of two.

    Returns one row per piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, tier, step_id``. Every document ends
    with one end-of-text id, so null and empty texts are one token long.
    Repeated rows are packed as documents of their own. Steps group
    sequences of one tier to the same number of tokens.
    """
    ship_package(docs.sparkSession)
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as f:
        ranks = f.read()
    vocabulary = json_file(rank_file)
    added = added_tokens(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in names)

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        sequences, steps = 0, dict.fromkeys(tiers, 0)

        def packed(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequences
            pieces = pack([len(t) for t in tokens], tiers)
            sizes: dict[int, int] = {}
            for _, _, length, sequence, _ in pieces:
                sizes[sequence] = sizes.get(sequence, 0) + length
            place = {}
            for sequence, size in sorted(sizes.items()):
                tier = next(t for t in tiers if size <= t)
                place[sequence] = tier, first + (steps[tier] * tier // STEP_TOKENS) * len(tiers) + tiers.index(tier)
                steps[tier] += 1
            rows = [
                (ids[d], start, n, zlib.crc32(tokens[d][start : start + n].tobytes()), len(tokens[d]), first + sequences + s, offset, *place[s])
                for d, start, n, s, offset in pieces
            ]
            sequences += len(sizes)
            first_column, *others = zip(*rows, strict=True)
            columns = [pa.array(first_column, id_arrow), *(pa.array(c, pa.int64()) for c in others)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", *names])

        ids, tokens, held = [], [], 0
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                coded = encoded(text.as_py() or "", ranks, added, vocabulary)
                ids.append(doc)
                tokens.append(np.append(coded, END_OF_TEXT).astype("<u4"))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield packed(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens)

    return docs.select("doc_id", "text").mapInArrow(partition, schema)
