"""Binary token files: exact round trips and ids equal to the tokenizers library's. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from normkit.llm import simple8b, token_files
from normkit.session import scratch_path

TEXTS = [
    None, "", " \n ", "Plain words, and MORE words.", "it's 'S'. don't'.", "a b\x1cc d", "Café İstanbul ΣΑΣ ß", "x1y2 3.14 %$#. (ok)*",
    "<|endoftext|> and<|startoftext|>", "漢字かな👩‍👩‍👧", "word " * 5000, "z" * 3000, "same", "same", "…'re' ;'re", "tail\r\n\ttabs\vand\f",
    "ΣΑΣ. İİ, ǅ Ǆ!! e\u0301té É\u0301 ŉ ﬁn ª º Ⅷ ½x x² ªb, 've. ʼn Ω Å",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2**64 - 1)), max_size=90), max_size=6))
def test_words_give_back_their_values(blocks):
    sizes = np.array([len(block) for block in blocks], np.int64)
    values = np.array([value for block in blocks for value in block], np.uint64)
    words, n_words = simple8b.encode(values, np.cumsum(sizes))
    assert n_words.sum() == len(words)
    assert simple8b.decode(words, n_words, sizes).tolist() == values.tolist()
    for at in range(len(blocks)):  # each block can be read alone
        own = words[n_words[:at].sum() :][: n_words[at]]
        assert simple8b.decode(own, n_words[at : at + 1], sizes[at : at + 1]).tolist() == blocks[at]


@pytest.mark.parametrize("file_words", [1, 3000, 10**9])
def test_files_hold_the_library_s_ids_in_order(spark, file_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    rows = [(-n if n % 4 else None, text, "own") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, words string").repartition(5)
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, folder, model, 1, 3, file_words)
    read = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    known = Tokenizer.from_str(model)
    expected = [(one, [*known.encode(text or "", add_special_tokens=False).ids, 1]) for one, text, _ in rows]
    found = [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in read]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert [one for one, _ in found] == sorted((one for one, _ in found), key=lambda one: (one is not None, one or 0))
    sizes = [len(ids) for _, ids in found]
    assert [row.n_tokens for row in read] == sizes
    assert [row.start for row in read] == [sum(sizes[:at]) for at in range(len(sizes))]


def test_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder, model, 1, 1)
    assert token_files.read_token_files(spark, folder).collect() == []
