"""Document operators against plain Python on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import base64
import itertools
import os
import random
import struct

import pytest
import tiktoken

from normkit.llm import byte_bpe, compression_rules, line_dedup, mixing, ngram_join, weak_labels

WORDS = "river stone amber lantern quiet meadow copper violet harbor winter falcon silver maple thunder garden".split()


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(size))


BASE = prose(1, 120)
TEXTS = [
    None, "", "  \n\t ", "Hi", "one two three", "ONE two  three", BASE, BASE, BASE.upper(), BASE + " and a new end",
    BASE.replace(" ", "\n", 3), prose(2, 120), prose(2, 60) + " " + prose(3, 60), "=" * 3000, "é漢字 👩‍👩‍👧 it's" * 20,
    "same line of text here\nother " + prose(4, 70), "Same line of text here  \nmore " + prose(5, 70), prose(6, 9000), "a b c d e",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, f"s{n % 3}" if n % 5 else None) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    shared = byte_bpe.share_vocabulary(spark, path)
    in_steps = byte_bpe.decode(byte_bpe.encode(docs, shared), shared)
    for row in in_steps.collect() + byte_bpe.encode_and_decode(docs, shared).select(in_steps.columns).collect():
        ids = known.encode_ordinary(row.text or "")
        assert (row.n_tokens, bytes(row.token_ids)) == (len(ids), struct.pack(f"<{len(ids)}I", *ids))
        assert bytes(row.decoded).decode() == (row.text or "")


def test_bpe_encodes_each_text_once(spark, docs):
    shared = byte_bpe.share_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plan = byte_bpe.encode_and_decode(docs, shared)._jdf.queryExecution().executedPlan().toString()
    (calls,) = (line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert calls.count("both(text") == 1


def test_compression_bands_reject_repeats_and_noise_only(spark):
    rng = random.Random(5)
    noise = " ".join(base64.b64encode(rng.randbytes(60)).decode() for _ in range(90))
    texts = {"prose": prose(7, 400), "repeats": "again and again we say it\n" * 80, "noise": noise, "null": None}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = {row.name: row.kept for row in compression_rules.judge(df).select("name", "kept").collect()}
    assert kept == {"prose": True, "repeats": False, "noise": False, "null": False}
    assert compression_rules.repeated_words("a b c x a b c".split()) == 6


def test_junk_after_the_last_full_chunk_counts(spark):
    noise = base64.b64encode(random.Random(3).randbytes(6000)).decode()
    text = prose(7, 900)[:4096] + noise[: 12000 - 4096]
    row = compression_rules.judge(spark.createDataFrame([(text,)], "text string")).first()
    assert not row.base_failed and row.whole_ratio < 0.72
    assert row.bad_chunk_share == 7904 / 12000 and not row.kept


def test_lines_stay_in_their_first_document_only(docs):
    space, owner = "\x20\t\n\x0b\x0c\r", {}
    lines = {n: (text or "").split("\n") for n, text in enumerate(TEXTS)}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(space))
    for n, line in ((n, line) for n in lines for line in lines[n] if len(key(line)) >= 10):
        owner.setdefault(key(line), n)
    for batches in (1, 5):
        for row in line_dedup.dedup_lines(docs, batches=batches).collect():
            kept = [line for line in lines[row.doc_id] if owner.get(key(line), row.doc_id) == row.doc_id]
            assert row.text == "\n".join(kept)
            assert (row.n_lines, row.n_dropped) == (len(lines[row.doc_id]), len(lines[row.doc_id]) - len(kept))


def test_jaccard_components_equal_brute_force(docs):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in TEXTS]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {row.doc: (row.n_ngrams, row.component) for row in ngram_join.jaccard_components(docs).collect()}
    assert found == {n: (len(sets[n]), component[n]) for n in range(len(sets))}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    rows = [(n, rng.choice(["a", "b", "b", "b", None]), rng.randrange(0, 200)) for n in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    first = {row.doc_id: row for row in mixing.mix(df).collect()}
    assert {n: row.copies for n, row in first.items()} == {r.doc_id: r.copies for r in mixing.mix(df.repartition(7)).collect()}
    for source in ("a", "b", None):
        mine = [row for row in first.values() if row.source == source]
        assert abs(sum(row.size * row.copies for row in mine) - mine[0].target) < 200
        assert max(row.copies for row in mine) <= 3
    assert mixing.share_out([10, 1000], [5, 2]) == [30.0, 980.0]


def test_weak_labels_agree_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = weak_labels.score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("quality", "kept").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.93 * len(rows)
    assert all(row.kept for row in rows if row.quality)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string, size bigint")
    assert line_dedup.dedup_lines(empty).count() == 0
    assert ngram_join.jaccard_components(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert compression_rules.judge(empty).count() == 0
    assert weak_labels.score_quality(empty).count() == 0
