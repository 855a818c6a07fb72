"""Raw documents to training tokens: quality rules, line and near-duplicate removal, mixing, encoding.

Each stage takes the session, the documents that the stage before it kept, and the data folder.

Defined results: a document without an id gets one made from its content, above all usual ids; exact
repeats of a row are one document; other columns pass unchanged, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normkit.llm import byte_bpe, compression_rules, line_dedup, mixing, ngram_join
from normkit.llm.stored import stored
from normkit.sources.tables import read_table


def with_ids(docs: DataFrame) -> DataFrame:
    """Documents with an id each; one that is made has its second highest bit set."""
    made = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def _own(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns put away where no operator's column meets them."""
    rest = [F.col(name) for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("_own"))


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(name if name in ("doc_id", "text") else f"_own.`{name}`") for name in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and the compression bands."""
    return _back(compression_rules.judge(_own(with_ids(docs))).filter("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; ``n_chars`` follows the text.

    A document that loses most of its lines and falls below the quality rules' length was a copy but for a
    few lines, and goes.
    """
    lines = line_dedup.dedup_lines(_own(docs))
    rest = (2 * F.col("n_dropped") > F.col("n_lines")) & (mixing.word_count(F.col("text")) < compression_rules.LEAST_WORDS)
    kept = _back(lines.filter(~rest), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates."""
    docs = with_ids(docs)
    lowest = ngram_join.jaccard_components(docs).filter("doc = component")
    ids = stored(lowest.groupBy(F.col("doc").alias("doc_id")).agg(F.count("*").alias("rows")), "kept-ids")
    kept = docs.join(ids, "doc_id", "left_semi")
    return kept if ids.filter("rows > 1").isEmpty() else kept.distinct()  # comparing whole rows shuffles all texts


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    docs = with_ids(docs)
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = mixing.mix(sizes).filter("copies > 0")
    taken = taken.select(*(F.col(name).alias(f"_{name}") for name in ("doc_id", "source", "copies"))).distinct()
    mixed = docs.join(taken, (F.col("doc_id") == F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document in place of its text."""
    vocabulary = byte_bpe.share_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, vocabulary).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
