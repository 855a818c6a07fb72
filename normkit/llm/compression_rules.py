"""Quality rules: word statistics and zstandard compression bands over whole texts.

Repetitive text compresses far better than prose, and random strings hardly compress. Each document
is compressed whole and in chunks, of which the last may be shorter; the ratio (compressed over raw
bytes) must lie in a band that depends on the length, because short texts compress worse. A document
also fails if chunks with more than half of its bytes leave their bands, which finds text that is junk
inside but unlike from chunk to chunk.

Defined results: a null or empty text has no words and fails; repeated rows get the same verdict; an
empty table stays empty; the added columns replace input columns of the same names.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

#: Least raw bytes, lowest and highest ratio allowed from there on. Below 300 bytes the frame's own
#: bytes weigh too much for an upper limit; random base64 text stays at 0.75 and more.
BANDS = ((0, 0.20, float("inf")), (300, 0.30, 0.90), (1000, 0.28, 0.74), (10000, 0.25, 0.72))
CHUNK_BYTES = 4096
#: Shorter texts are rejected.
LEAST_WORDS = 50
CHUNK_BANDS = ((0, 0.20, float("inf")), (300, 0.22, 0.90), (1000, 0.22, 0.74))

_WORDS = re.compile("[^\x20\x09-\x0d]+").findall
_FIELDS = {
    "n_words": LongType(), "word_chars": LongType(), "n_symbols": LongType(), "n_dup_lines": LongType(),
    "n_repeat_words": LongType(), "whole_ratio": DoubleType(), "bad_chunk_share": DoubleType(),
}


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[str, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip("\x20\x09\x0a\x0b\x0c\x0d")]
    return len(lines) - len(set(lines))


def _is_bad(chunk: bytes, compress) -> bool:
    low, high = next(band[1:] for band in reversed(CHUNK_BANDS) if len(chunk) >= band[0])
    return not low <= len(compress(chunk)) / len(chunk) <= high


def measure(text: str | None, compress) -> tuple:
    text = text or ""
    words, raw = _WORDS(text), text.encode()
    chunks = [raw[at : at + CHUNK_BYTES] for at in range(0, len(raw), CHUNK_BYTES)]
    bad = sum(len(chunk) for chunk in chunks if _is_bad(chunk, compress))
    return (
        len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), duplicate_lines(text),
        repeated_words(words), len(compress(raw)) / max(1, len(raw)), bad / max(1, len(raw)),
    )


@F.arrow_udf(StructType([StructField(name, kind) for name, kind in _FIELDS.items()]))
def _measured(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = [measure(text.as_py(), compress) for text in texts]
    columns = zip(*rows, strict=True) if rows else [()] * len(_FIELDS)
    kinds = [pa.int64() if isinstance(kind, LongType) else pa.float64() for kind in _FIELDS.values()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(_FIELDS))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` (too short, or half of it repeats) and ``kept``."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    fits = F.lit(False)
    for least, low, high in BANDS:
        fits = F.when(size >= least, F.col("whole_ratio").between(low, high)).otherwise(fits)
    measured = docs.withColumn("_measured", _measured(F.col(text_col)))
    judged = measured.withColumns({name: F.col(f"_measured.{name}") for name in _FIELDS}).drop("_measured")
    return judged.withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).withColumn("kept", ~F.col("base_failed") & fits & (F.col("bad_chunk_share") <= 0.5))
