"""The corpus pipeline's stages on small documents. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river stone amber lantern quiet meadow copper violet harbor winter falcon silver maple thunder garden".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(120))


@pytest.fixture
def through(spark):
    """Runs documents (id, text, source) through all stages before the encoding."""

    def run(rows):
        docs = spark.createDataFrame([(n, text, "en", source, len(text)) for n, text, source in rows], SCHEMA)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
        return docs.collect()

    return run


def test_exact_copies_leave_no_empty_documents(through):
    copies = [(n, prose(0), "a") for n in range(6)]
    others = [(n, prose(n), "b") for n in range(10, 40)]
    kept = through(copies + others)
    assert [row.doc_id for row in kept if row.source == "a"] == [0, 0, 0]
    assert all(row.text for row in kept)


def test_repeated_rows_count_once_and_rows_without_id_stay(spark, through):
    texts = [prose(n) for n in range(12)]
    rows = [(n if n < 9 else None, text, "a") for n, text in enumerate(texts)]
    kept = through([*rows, rows[3], rows[10]])  # a single source is taken once
    assert sorted(row.text for row in kept) == sorted(texts)
    assert len({row.doc_id for row in kept} - {None}) == 12
    docs = spark.createDataFrame([(n, text, "en", None, len(text)) for n, text, _ in [*rows, rows[3]]], SCHEMA)
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == 13


def test_a_copy_with_one_new_line_leaves_no_fragment(through):
    lines = [" ".join(prose(n).split()[:30]) for n in range(12)]
    kept = through([(1, "\n".join(lines[:10]), "a"), (2, "\n".join([*lines[:9], lines[10]]), "a"), (3, prose(50), "a")])
    assert sorted(row.doc_id for row in kept) == [1, 3]


def test_own_columns_pass_unchanged_and_empty_tables_stay_empty(spark):
    names = ["n_words", "kept", "copies", "doc", "size", "n_lines", "component", "col", "_dropped", "rows"]
    rows = [(n, prose(n), "a", *(f"{name}-{n}" for name in names)) for n in range(8)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", "source string", *(f"`{name}` string" for name in names)]))
    for wanted, given in ((rows, docs), ([], docs.limit(0))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, "")
        assert sorted(map(tuple, given.collect())) == sorted(wanted)


def test_line_removal_runs_once_for_each_text(spark, capsys):
    docs = spark.createDataFrame([(n, prose(n), "en", "a", 0) for n in range(4)], SCHEMA)
    corpus_pipeline.drop_repeated_lines(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
