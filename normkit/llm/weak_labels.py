"""Quality classifier trained on weak labels.

Simple labellers each look at one trait of a text and vote good, bad or nothing. How often the votes
fall together, over all documents, is enough to estimate each labeller's accuracy by expectation
maximisation, and with it the chance that a text with given votes is good. These chances are the
labels for a linear scorer over hashed word shapes, which then scores every document, also those on
which the labellers are silent or split.

Defined results: a null or empty text gets no votes and the scorer's prior; repeated rows get equal
scores; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

LABELLERS = ("symbols", "variety", "capitals", "sentences", "lines", "word_length")
FEATURES = 1 << 12
#: Documents that the linear scorer is fitted on, drawn by the hash of their ids.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.5
#: For labellers that know a defect, but not what its absence means.
NEVER = (1.0, 0.0)
#: Chances of a bad vote, silence and a good vote on bad and on good texts, which weigh as much as the
#: data: a labeller seldom objects to a good text. Without this the classes may trade places.
EXPECTED = np.array([[0.3, 0.4, 0.3], [0.001, 0.4, 0.599]])

_CLASSES = bytes(
    ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("a") if 97 <= c <= 122 or c > 127 else c for c in range(256)
)
_ODD = re.compile(rb"[#*$%&|<>{}\\^~=_]").search
_RUNS = re.compile(rb"(.)\1+")


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> str:
    """``+``, ``-`` or ``.`` for a value in the good range, in the bad one, or in neither."""
    return "+" if good[0] <= value <= good[1] else "-" if bad[0] <= value <= bad[1] else "."


def votes(text: str | None, counts: Counter[bytes]) -> str:
    total = counts.total()
    if total < 20:
        return "." * len(LABELLERS)
    odd = sum(seen for word, seen in counts.items() if _ODD(word))
    ends = sum(seen for word, seen in counts.items() if word[-1:] in b".?!;:")
    lines = [line for line in (text or "").split("\n") if line.strip()]
    upper = sum(seen for word, seen in counts.items() if len(word) > 1 and word.isupper()) / total
    return "".join((
        _vote(odd / total, (0, 0.03), (0.15, 1)),
        _vote(len(counts) / min(total, 400), NEVER, (0, 0.2)),
        _vote(upper, NEVER, (0.5, 1)),
        _vote(ends / total, NEVER, (0.6, 1)),
        _vote(len(set(lines)) / max(1, len(lines)), NEVER, (0, 0.5)),
        _vote(sum(len(word) * seen for word, seen in counts.items()) / total, NEVER, (14, 1e9)),
    ))


class _Shapes(dict):
    """Word to the hashed feature of its shape, such as ``Aa,`` or ``a%``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = found = zlib.crc32(_RUNS.sub(rb"\1", word.translate(_CLASSES))[:12]) % FEATURES
        return found


def features(counts: Counter[bytes], shapes: dict) -> tuple[list[int], list[float]]:
    """Hashed shapes with their share of the words, and how varied the words are."""
    total, shares = counts.total(), Counter()
    for word, seen in counts.items():
        shares[shapes[word]] += seen / total
    if total:
        variety = len(counts) / min(total, 400)
        shares[zlib.crc32(b"variety %d" % min(10, variety * 10)) % FEATURES] += 1.0
    return list(shares), list(shares.values())


@F.arrow_udf(StringType())
def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(text, Counter((text or "").encode().split())) for text in texts.to_pylist()], pa.string())


@F.arrow_udf(StructType().add("at", ArrayType(IntegerType())).add("share", ArrayType(DoubleType())))
def _features(texts: pa.Array) -> pa.Array:
    shapes = _Shapes()
    rows = [features(Counter((text.as_py() or "").encode().split()), shapes) for text in texts]
    columns = [pa.array([row[k] for row in rows], pa.list_(kind)) for k, kind in ((0, pa.int32()), (1, pa.float64()))]
    return pa.StructArray.from_arrays(columns, ["at", "share"])


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Chance of good for each vote pattern, and each labeller's ``[class, vote]`` chances."""
    keys = sorted(patterns)
    cast = np.array([["-.+".index(vote) for vote in key] for key in keys], int).reshape(len(keys), len(LABELLERS))
    weight, good = np.array([patterns[key] for key in keys], float), ~(cast == 0).any(axis=1)  # junk has one bad trait or more
    chance = np.where(good, 0.9, 0.1)
    rates = np.full((cast.shape[1], 2, 3), 1 / 3)
    for _ in range(rounds):
        both = np.stack([1 - chance, chance]) * weight
        prior = (both.sum(axis=1) + 1) / (weight.sum() + 2)
        for labeller in range(cast.shape[1]):
            for vote in range(3):
                seen = both[:, cast[:, labeller] == vote].sum(axis=1) + weight.sum() * EXPECTED[:, vote]
                rates[labeller, :, vote] = seen / np.maximum(1e-9, both.sum(axis=1) + weight.sum())
        told = np.where(cast == 1, 0.0, 1.0)  # silence says nothing
        likely = [np.log(prior[c]) + (told * np.log(rates[np.arange(cast.shape[1]), c, cast])).sum(axis=1) for c in (0, 1)]
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return dict(zip(keys, chance.tolist(), strict=True)), rates


def fit_scorer(rows: list[tuple[list[int], list[float]]], chances: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic scorer, bias last."""
    at = np.concatenate([np.array(row[0], np.int64) for row in rows] or [np.empty(0, np.int64)])
    share = np.concatenate([np.array(row[1], float) for row in rows] or [np.empty(0)])
    row = np.repeat(np.arange(len(rows)), [len(one[0]) for one in rows])
    weights, speed = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds if len(rows) else 0):
        score = np.bincount(row, share * weights[at], len(rows)) + weights[-1]
        off = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - chances) / len(rows)
        slope = np.append(np.bincount(at, share * off[row], FEATURES), off.sum()) + 1e-5 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``votes``, ``weak_label`` (chance of good by the votes), ``score`` and ``kept``."""
    patterns = {row[0]: row[1] for row in docs.groupBy(_votes(F.col(text_col)).alias("votes")).count().collect()}
    chances, _ = estimate(patterns)
    drawn = docs.select(F.xxhash64(id_col).alias("draw"), id_col, text_col).orderBy("draw", id_col).limit(TRAINING_ROWS)
    rows = drawn.select(_votes(F.col(text_col)).alias("votes"), _features(F.col(text_col)).alias("found")).collect()
    rows = [row for row in rows if row["votes"].strip(".")]
    weights = fit_scorer([(row["found"]["at"], row["found"]["share"]) for row in rows], np.array([chances[row["votes"]] for row in rows]))

    @F.arrow_udf("votes string, weak_label double, score double")
    def scored(texts: pa.Array) -> pa.Array:
        shapes, out = _Shapes(), []
        for text in texts.to_pylist():
            counts = Counter((text or "").encode().split())
            at, share = features(counts, shapes)
            cast = votes(text, counts)
            score = float(np.dot(weights[at], share)) + weights[-1] if at else weights[-1]
            out.append((cast, chances.get(cast, 0.5), 1 / (1 + np.exp(-np.clip(score, -50, 50)))))
        columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["votes", "weak_label", "score"])

    judged = docs.withColumn("_scored", scored(F.col(text_col)))
    judged = judged.withColumns({name: F.col(f"_scored.{name}") for name in ("votes", "weak_label", "score")}).drop("_scored")
    return judged.withColumn("kept", F.col("score") >= KEEP_FROM)
