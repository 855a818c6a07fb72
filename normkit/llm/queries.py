"""Runnable jobs of the training-data operators: ``(spark, data_dir) -> DataFrame``.

Each reads whole tables from ``data_dir`` and returns one row per document, page or vector, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normkit.llm import (
    byte_bpe,
    compression_rules,
    embedding_dedup,
    hard_negatives,
    line_dedup,
    mixing,
    ngram_join,
    text_density,
    token_files,
    url_filter,
    weak_labels,
)
from normkit.llm.stored import stored
from normkit.session import scratch_path
from normkit.sources.tables import read_table

#: Verdict, host and path of the standing rules.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.share_vocabulary(spark, ranks_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.encode_and_decode(docs, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping those that an earlier document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(stored(sized, "sizes"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the verdict of the compression bands on each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compression_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "whole_ratio", "bad_chunk_share",
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, with the aliases that the pages themselves declare."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    aliases = stored(url_filter.declared_aliases(pages), "declared-aliases")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), rules, aliases)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return text_density.extract_text(pages).select("page_id", "url", "text", "n_chars")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their five-word shingles."""
    found = ngram_join.jaccard_components(read_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of one label: links, component, and whether the vector stays."""
    found = embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of each document, learned from weak labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return weak_labels.score_quality(docs).drop("text")


def write_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids to binary files and report what the files hold."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    out_dir = out_dir or scratch_path(spark, "token-files")
    token_files.write_token_files(docs, out_dir, model, end_id, n_tasks=size // token_files.TASK_BYTES + 1)
    read = token_files.read_token_files(spark, out_dir)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh one stands in for a wrongly labelled row."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * 256)))
    vectors = rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("id") % 50 == 0)
