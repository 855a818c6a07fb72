"""Line deduplication against levelled sorted runs of line hashes.

Documents pass in batches of ascending ids. Each batch reduces its lines to one row per key with the
smallest document id that holds it, merge-anti-joins those rows with the runs of earlier batches, and
adds what is new as a run of its own, sorted by hash. Once a level holds ``fan_in`` runs they are
compacted into one run of the next level, so a key is rewritten a logarithmic number of times. The
runs then name one owner for each key, and every other document loses its lines with that key.

A key is the line without white space at its ends and with A-Z in lower case; keys shorter than
``min_chars`` code points are never dropped. Only 16-byte hashes are shuffled for the search.

Defined results: a null or empty text is one empty line; a document whose id is null keeps its lines;
exact repeats of a row are one document; an empty table stays empty. Added columns replace input
columns of the same names.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from normkit.llm.stored import stored

_KEY = ["h1", "h2"]
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``doc, line_no, h1, h2`` of every line whose key is long enough."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    key = F.translate(F.btrim("line", F.lit(_SPACE)), ascii_uppercase, ascii_lowercase)
    keyed = lines.select("doc", "line_no", key.alias("key")).filter(F.length("key") >= min_chars)
    return keyed.select("doc", "line_no", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


class LineRuns:
    """Sorted runs of ``h1, h2, owner`` by level; no key stands in two runs."""

    def __init__(self, fan_in: int = 3):
        self.fan_in, self.levels = fan_in, [[]]

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Add the keys of a batch that no run holds yet."""
        fresh = keys.groupBy(*_KEY).agg(F.min("doc").alias("owner"))
        if self.all():
            fresh = fresh.join(reduce(DataFrame.unionAll, self.all()).hint("merge"), _KEY, "left_anti")
        self._put(fresh, 0)

    def _put(self, keys: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(keys.sortWithinPartitions(*_KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged = reduce(DataFrame.unionAll, self.levels[level])
            self.levels[level] = []
            self._put(merged.repartition(*_KEY), level + 1)


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, positions in zip(texts, dropped, strict=True):
        gone = set(positions.as_py() or ())
        lines = text.as_py().split("\n") if gone else [text.as_py()]
        kept.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return pa.array(kept, pa.string())


# Otherwise a filter on the new text would cut every text a second time, in a second Python worker.
_without = _without.asNondeterministic()


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """Documents without the lines that an earlier document holds; adds ``n_lines``, ``n_dropped``."""
    texts = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    shares = [n / batches for n in range(batches)]
    cuts = sorted(set((docs.agg(F.percentile_approx(id_col, shares, 1000)).first()[0] or [])[1:]))
    batch = reduce(lambda n, cut: n + (F.col("doc") > cut).cast("int"), cuts, F.lit(0))
    keyed = line_keys(texts, id_col, text_col, min_chars).filter("doc IS NOT NULL").withColumn("batch", batch)
    keyed = stored(keyed, "line-keys", "batch")
    runs = LineRuns()
    for n in range(len(cuts) + 1):
        runs.add(keyed.filter(F.col("batch") == n))
    owners = reduce(DataFrame.unionAll, runs.all())
    copies = keyed.join(owners, _KEY).filter("doc <> owner")
    dropped = copies.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line_no").alias("_dropped"))
    joined = texts.join(dropped, F.col(id_col) == F.col("_doc"), "left").drop("_doc")
    return (
        joined.withColumn("n_lines", F.size(F.split(text_col, "\n", -1)).cast("bigint"))
        .withColumn("n_dropped", F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("bigint"))
        .withColumn(text_col, _without(F.col(text_col), F.col("_dropped")))
        .drop("_dropped")
    )
