"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the vocabulary's split pattern. Each distinct word is encoded once per
Python worker by folding ranked merges over its bytes: the adjacent pair whose joined bytes have the
lowest rank merges first, the leftmost one if several tie, until no pair has a rank. Decoding joins
the byte pieces of the ids. The rank map (a vocabulary file of fixed size) is broadcast, documents
stay where they are read, and nothing is shuffled.

Defined results: a null text encodes to no ids; an empty one too; repeated rows encode alike; an
empty table stays empty. The output columns replace input columns of the same names.
"""

from __future__ import annotations

import base64
import heapq
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern that belongs to the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MEMO_WORDS = 250_000
_MEMO_CHARS = 48


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > _MEMO_CHARS:
        return _merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], _NONE) for i in range(len(word) - 1)]
    while pairs and (rank := min(pairs)) != _NONE:
        i = pairs.index(rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
    return [ranks[part] for part in parts]


_NONE = 1 << 32


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in n log n steps, for words such as long rules or unspaced scripts."""
    size = len(word)
    end = list(range(1, size + 1))  # end of the part that starts here; 0 once merged away
    before = list(range(-1, size - 1))

    def pair(at: int) -> tuple[int, int, int] | None:
        if at < 0 or end[at] >= size:
            return None
        stop = end[end[at]]
        rank = ranks.get(word[at:stop])
        return None if rank is None else (rank, at, stop)

    heap = [found for at in range(size) if (found := pair(at))]
    heapq.heapify(heap)
    while heap:
        rank, at, stop = heapq.heappop(heap)
        if not end[at] or end[at] >= size or end[end[at]] != stop:
            continue
        gone = end[at]
        end[at], end[gone] = stop, 0
        if stop < size:
            before[stop] = at
        for found in (pair(before[at]), pair(at)):
            if found:
                heapq.heappush(heap, found)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class Vocabulary(dict):
    """Word to packed ids, filled as words are met.

    When ``_MEMO_WORDS`` words are held, those not met since the last such moment are forgotten.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks, self.older = ranks, {}
        self.pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.split = regex.compile(pattern).findall

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            ids = merge_word(word.encode(), self.ranks)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MEMO_CHARS:
            if len(self) >= _MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text or "")))

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def share_vocabulary(spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Broadcast:
    """Send a rank file to the executors once; its size does not depend on the data."""
    return spark.sparkContext.broadcast({"ranks": load_ranks(path), "pattern": pattern})


def _on_worker(shared: Broadcast) -> Vocabulary:
    """The worker's vocabulary, kept beside the broadcast ranks so that later tasks reuse its words."""
    held = shared.value
    if "vocabulary" not in held:
        held["vocabulary"] = Vocabulary(held["ranks"], held["pattern"])
    return held["vocabulary"]


def encode(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids) and ``n_tokens``."""

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        encode_text = _on_worker(vocabulary).encode
        return pa.array([encode_text(text.as_py()) for text in texts], pa.binary())

    encoded = docs.withColumn("token_ids", ids_of(F.col(text_col)))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def decode(tokens: DataFrame, vocabulary: Broadcast, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for."""

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        decode_ids = _on_worker(vocabulary).decode
        return pa.array([decode_ids(packed.as_py()) for packed in ids], pa.binary())

    return tokens.withColumn("decoded", bytes_of(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """Add ``token_ids, n_tokens, decoded`` in one pass: :func:`decode` after :func:`encode` would encode twice,
    because Spark evaluates nested functions together and each one anew."""

    @F.arrow_udf("token_ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        words = _on_worker(vocabulary)
        ids = [words.encode(text.as_py()) for text in texts]
        columns = [pa.array(column, pa.binary()) for column in (ids, map(words.decode, ids))]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    made = docs.withColumn("_coded", both(F.col(text_col)))
    size = (F.octet_length("_coded.token_ids") / 4).cast("bigint")
    return made.withColumns({"token_ids": F.col("_coded.token_ids"), "n_tokens": size, "decoded": F.col("_coded.decoded")}).drop("_coded")
