"""Token ids of whole documents in binary files of Simple-8b words.

Documents are dealt to tasks by ranges of their id. Each task encodes its range in ascending order, turns
every document's ids into blocks of Simple-8b words (:mod:`normkit.llm.simple8b`), and begins a new file
after ``file_words`` words. A file holds

* the words of all its documents, 8 bytes each, little-endian as everything else;
* the index: for each document 1 or 0 (it has an id or none), its id, its number of token ids; then the
  number of words in each block of ``BLOCK_IDS`` token ids (the last block of a document may be shorter);
* the numbers of words, documents and blocks, and the eight bytes ``TOKENS8B``.

A task that is run again writes new files. The table ``index`` beside them, which Spark commits once all
tasks are done, names the files that count; readers open no others.

Defined results: a null or empty text has no ids but the end id; documents without an id come first;
repeated rows are all written; an empty table gives an index without files. Other columns are left out.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from normkit.llm import simple8b

#: Token ids in a block: what a reader must decode at least.
BLOCK_IDS = 1024
FILE_WORDS = 4_000_000
#: Bytes of text for each writing task.
TASK_BYTES = 32_000_000
_MAGIC = int.from_bytes(b"TOKENS8B", "little")
_MEMO_WORDS = 500_000
_READ_IDS = 1_000_000
#: Marks that may be cut off behind a letter or digit, because the split pattern ends a piece there.
_MARKS = ".,;:!?#$%&*()"
#: The only letter whose lower case is not letters alone.
_DOTTED = "\u0130"
#: Byte-level vocabularies write the bytes that are no visible signs as the letters from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173)]
_SIGNS = [chr(256 + _HIDDEN.index(byte)) if byte in _HIDDEN else chr(byte) for byte in range(256)]


class WordTokens(dict):
    """Word to packed 32-bit ids, for tokenizers that drop white space and encode each word alone.

    Words are split at letters, so a word of letters alone goes straight to the merges, and marks behind
    one are encoded on their own. When the memory is full, words not met since it was last full are dropped.
    """

    def __init__(self, model: str):
        super().__init__({"": b""})
        self.tokenizer, self.older = Tokenizer.from_str(model), {}
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = self._encode(word)
        if len(self) >= _MEMO_WORDS:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        self[word] = packed
        return packed

    def _encode(self, word: str) -> bytes:
        letters = word.isalpha()
        if not letters:
            core = word.rstrip(_MARKS)
            if core and core != word and core[-1].isalnum() and core[-1] != _DOTTED:
                return self[core] + self[word[len(core) :]]
        elif word.isascii():
            small = word.lower()
            return self[small] if small != word else self._merged(word)
        elif _DOTTED not in word and is_normalized("NFC", word):
            small = "".join([letter.lower() for letter in word])
            return self[small] if small != word else self._merged("".join([_SIGNS[byte] for byte in word.encode()]))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _merged(self, signs: str) -> bytes:
        return array("I", [token.id for token in self.merge(signs)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_on_worker: dict[str, WordTokens] = {}


def _tokens(model: str) -> WordTokens:
    """The worker's tokenizer, kept so that later tasks reuse its words."""
    if model not in _on_worker:
        _on_worker.clear()
        _on_worker[model] = WordTokens(model)
    return _on_worker[model]


def _pack(texts: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """Number of token ids, words in each block, and the words of each text; every text has an id at least."""
    sizes = np.array([len(ids) // 4 for ids in texts])
    blocks = -(-sizes // BLOCK_IDS)
    last = np.cumsum(blocks)
    ends = np.full(last[-1], BLOCK_IDS)
    ends[last - 1] = sizes - (blocks - 1) * BLOCK_IDS
    words, n_words = simple8b.encode(np.frombuffer(b"".join(texts), "<u4"), np.cumsum(ends))
    data, counts, at, start = words.tobytes(), n_words.astype("<u8").tobytes(), 0, 0
    for size, end, stop in zip(sizes.tolist(), (8 * last).tolist(), (8 * np.cumsum(n_words)[last - 1]).tolist(), strict=True):
        yield size, counts[at:end], data[start:stop]
        at, start = end, stop


class _TokenFile:
    """A file that is being written."""

    def __init__(self, store: fs.FileSystem, folder: str):
        self.name, self.rows, self.n_words = f"{uuid.uuid4().hex}.tokens", [], 0
        self.out = store.open_output_stream(f"{folder}/{self.name}")

    def add(self, doc: int | None, n_tokens: int, n_words: bytes, words: bytes) -> None:
        self.out.write(words)
        self.n_words += len(words) // 8
        self.rows.append((doc, n_tokens, n_words))

    def close(self) -> tuple[str, int, int]:
        """Write the index; returns the name and the numbers of documents and token ids."""
        table = np.array([[doc is not None, doc or 0, n_tokens] for doc, n_tokens, _ in self.rows], "<i8").T
        blocks = b"".join(n_words for _, _, n_words in self.rows)
        self.out.write(table.tobytes() + blocks)
        self.out.write(np.array([self.n_words, len(self.rows), len(blocks) // 8, _MAGIC], "<u8").tobytes())
        self.out.close()
        return self.name, len(self.rows), int(table[2].sum())


def write_token_files(
    docs: DataFrame, folder: str, model: str, end_id: int, n_tasks: int, file_words: int = FILE_WORDS,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode documents with a tokenizer (``model`` is its JSON text), put ``end_id`` behind each, and write
    them to a new ``folder`` in ascending order of their id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokens(shared.value).encode, array("I", [end_id]).tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        file, number, part = None, 0, 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                part, docs = rows.column(0)[0].as_py(), rows.column(1).to_pylist()
                for doc, packed in zip(docs, _pack([encode(text.as_py()) + end for text in rows.column(2)]), strict=True):
                    file = file or _TokenFile(store, path)
                    file.add(doc, *packed)
                    if file.n_words >= file_words:
                        yield _index_row(part, number, *file.close())
                        file, number = None, number + 1
        if file:
            yield _index_row(part, number, *file.close())

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(n_tasks, "doc").sortWithinPartitions("doc", "text")
    rows = ordered.select(F.spark_partition_id().alias("part"), "doc", "text")
    rows.mapInArrow(written, "part int, number int, file string, n_docs bigint, n_ids bigint").write.parquet(f"{folder}/index")


def _index_row(part: int, number: int, file: str, n_docs: int, n_ids: int) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([file]), pa.array([n_docs]), pa.array([n_ids])]
    return pa.record_batch(columns, ["part", "number", "file", "n_docs", "n_ids"])


def _read_file(store: fs.FileSystem, path: str, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, about a million token ids at a time."""
    with store.open_input_file(path) as file:
        size = file.size()
        n_words, n_docs, n_blocks, magic = np.frombuffer(file.read_at(32, size - 32), "<i8").tolist()
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        table = np.frombuffer(file.read_at(8 * (3 * n_docs + n_blocks), 8 * n_words), "<i8")
        has_id, docs, sizes = table[: 3 * n_docs].reshape(3, n_docs)
        words_of, blocks = table[3 * n_docs :], -(-sizes // BLOCK_IDS)
        last, stops = np.cumsum(blocks), np.concatenate([[0], np.cumsum(words_of)])
        ids_of = np.full(n_blocks, BLOCK_IDS)
        ids_of[last - 1] = sizes - (blocks - 1) * BLOCK_IDS
        before = np.cumsum(sizes) - sizes
        a = 0
        while a < n_docs:
            b = max(a + 1, int(np.searchsorted(before, before[a] + _READ_IDS)))
            span = slice(last[a] - blocks[a], last[b - 1])
            data = file.read_at(8 * int(stops[span.stop] - stops[span.start]), 8 * int(stops[span.start]))
            ids = simple8b.decode(np.frombuffer(data, "<u8"), words_of[span], ids_of[span]).astype("<u4").tobytes()
            first = before[a:b] - before[a]
            each = [ids[4 * n : 4 * (n + size)] for n, size in zip(first.tolist(), sizes[a:b].tolist(), strict=True)]
            yield pa.record_batch(
                [pa.array(docs[a:b], mask=has_id[a:b] == 0), pa.array(start + before[a:b]), pa.array(sizes[a:b]), pa.array(each, pa.binary())],
                ["doc_id", "start", "n_tokens", "token_ids"],
            )
            a = b


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of each document: ``start`` counts the ids of all before it,
    ``token_ids`` are little-endian unsigned 32-bit integers."""
    index = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = index.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield from _read_file(store, f"{path}/{name}", start)

    spread = files.repartition(max(1, index.count()), "file")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
