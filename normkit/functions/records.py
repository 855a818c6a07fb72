"""Types of ``INFO`` values and typed maps of whole records, worked out in Arrow batches inside Spark's tasks.

A record has about 150 INFO items and a field for each sample. The items of many records are split at once
into flat columns of keys and values; Python objects are only made of values that become numbers.
Items follow the rules of :mod:`normkit.functions.info`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from normkit.functions.valuetype import FLOAT_CODE, FLOAT_PATTERN, INT_CODE, INT_PATTERN, STR_CODE, TYPE_NAMES

# Records split at a time, which bounds a task's memory.
CHUNK_ROWS = 1000
RAW_FIELDS = ["INFO", "FORMAT", "SAMPLE_RAW"]

_INT, _FLOAT = re.compile(INT_PATTERN, re.ASCII), re.compile(FLOAT_PATTERN, re.ASCII)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def _valued_items(info: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, pa.Array]:
    """Record number, key and value of every valued item, in order."""
    lists = pc.split_pattern(info.fill_null(""), ";")
    items = lists.flatten()
    equals, length = (column.to_numpy() for column in (pc.find_substring(items, "="), pc.binary_length(items)))
    dot = pc.ends_with(items, "=.").to_numpy(zero_copy_only=False) & (length == equals + 2)
    valued = np.flatnonzero((equals >= 0) & ~dot)
    pairs = pc.split_pattern(items.take(pa.array(valued)), "=", max_splits=1)
    keys, values = (pc.list_element(pairs, n) for n in (0, 1))
    return pc.list_parent_indices(lists).to_numpy()[valued], keys.dictionary_encode(), values


def _plain_floats(texts: pa.Array) -> pa.Array | None:
    """The numbers, or None if a text is no number or one with signs that Arrow doesn't read, as in ``1_000``."""
    if pc.any(pc.match_substring(texts, "(")).as_py():  # Arrow takes nan(...) for a number
        return None
    try:
        return texts.cast(pa.float64())
    except pa.ArrowInvalid:
        return None


def widest_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, code``: the widest value class of each valued INFO key in one task's records."""
    codes: dict[str, int] = {}
    for chunk in _chunks(batches):
        _, keys, values = _valued_items(chunk.column("INFO"))
        names, key_of = keys.dictionary.to_pylist(), keys.indices.to_numpy()
        # Nothing is wider than text, so values of such keys needn't be looked at.
        open_keys = np.array([codes.get(name) != STR_CODE for name in names], bool)
        places = np.flatnonzero(open_keys[key_of])
        places = places[np.argsort(key_of[places], kind="stable")]
        texts, ends = values.take(pa.array(places)), np.cumsum(np.bincount(key_of[places], minlength=len(names)))
        for n in np.flatnonzero(open_keys):
            start, code = (ends[n - 1] if n else 0), codes.get(names[n], INT_CODE)
            own = texts.slice(start, ends[n] - start)
            if code == INT_CODE and not all(map(_INT.match, own.to_pylist())):
                code = FLOAT_CODE
            if code == FLOAT_CODE and _plain_floats(own) is None and not all(map(_FLOAT.match, own.to_pylist())):
                code = STR_CODE
            codes[names[n]] = code
    yield pa.RecordBatch.from_arrays([pa.array(codes.keys(), pa.string()), pa.array(codes.values(), pa.int32())], ["key", "code"])


def key_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, records``: how many of one task's records hold a value for each INFO key."""
    counts: Counter[str] = Counter()
    for chunk in _chunks(batches):
        records, keys, _ = _valued_items(chunk.column("INFO"))
        names = keys.dictionary.to_pylist()
        held = np.unique(records * len(names) + keys.indices.to_numpy()) % max(len(names), 1)
        counts.update(dict(zip(names, np.bincount(held, minlength=len(names)).tolist(), strict=True)))
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["key", "records"])


def _long(value: str) -> int | None:
    try:
        number = int(value)
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def _double(value: str) -> float | None:
    try:
        return float(value)
    except ValueError:
        return None


def _last_wins(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the entries that count, the last of each owner's key; if a key repeats, its owner's entries
    stand from last to first."""
    entries = owners * (keys.max(initial=0) + 1) + keys
    few = entries.max(initial=0) < 16 * len(entries)  # then counting is faster than sorting
    if (np.bincount(entries).max(initial=0) < 2) if few else len(np.unique(entries)) == len(entries):
        return np.arange(len(entries))
    last = len(entries) - 1 - np.unique(entries[::-1], return_index=True)[1]
    repeats = np.bincount(owners) > np.bincount(owners[last])
    return last[np.lexsort((np.where(repeats[owners[last]], -last, last), owners[last]))]


def _maps(owners: np.ndarray, n_owners: int, keys: pa.Array, values: pa.Array) -> pa.MapArray:
    """One map for each owner; the entries are in their owners' order."""
    offsets = np.searchsorted(owners, np.arange(n_owners + 1))
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), keys, values)


def _info_maps(info: pa.Array, types: Mapping[str, str]) -> list[pa.MapArray]:
    records, keys, values = _valued_items(info)
    key_of = keys.indices.to_numpy()
    last = _last_wins(records, key_of)
    codes = [TYPE_NAMES.index(types.get(key, "str")) for key in keys.dictionary.to_pylist()]
    code_of = np.array(codes, np.int8)[key_of[last]]
    maps = []
    for code in (INT_CODE, FLOAT_CODE, STR_CODE):
        own = last[code_of == code]
        texts = values.take(pa.array(own))
        if code == INT_CODE:
            texts = pa.array(map(_long, texts.to_pylist()), pa.int64())
        elif code == FLOAT_CODE:
            numbers = _plain_floats(texts)
            texts = pa.array(map(_double, texts.to_pylist()), pa.float64()) if numbers is None else numbers
        maps.append(_maps(records[own], len(info), keys.dictionary.take(pa.array(key_of[own])), texts))
    return maps


def _sample_maps(formats: pa.Array, samples: pa.MapArray) -> pa.MapArray:
    bounds = samples.offsets.to_numpy()
    record_of = np.repeat(np.arange(len(formats)), np.diff(bounds))
    # Records without FORMAT have no samples.
    known = np.flatnonzero(formats.is_valid().to_numpy(zero_copy_only=False)[record_of])
    record_of, places = record_of[known], pa.array(known + bounds[0])
    keys, fields = pc.split_pattern(formats.fill_null(""), ":"), pc.split_pattern(samples.items.take(places), ":")
    # Keys and values pair up to the shorter list.
    paired = np.minimum(keys.value_lengths().to_numpy()[record_of], fields.value_lengths().to_numpy())
    field_of = np.repeat(np.arange(len(paired)), paired)
    nth = np.arange(len(field_of)) - np.repeat(np.cumsum(paired) - paired, paired)
    names = keys.values.dictionary_encode()
    name_of = names.indices.to_numpy()[keys.offsets.to_numpy()[record_of[field_of]] + nth]
    last = _last_wins(field_of, name_of)
    values = fields.values.take(pa.array((fields.offsets.to_numpy()[field_of] + nth)[last]))
    read = _maps(field_of[last], len(paired), names.dictionary.take(pa.array(name_of[last])), values)
    return _maps(record_of, len(formats), samples.keys.take(places), read)


def typed_maps(types: Mapping[str, str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that puts ``info_int``, ``info_float``, ``info_str`` and ``SAMPLE`` in the
    place of the last three columns, ``INFO``, ``FORMAT`` and ``SAMPLE_RAW``; others pass through."""

    def typed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            info, formats, samples = chunk.columns[-3:]
            made = [*_info_maps(info, types), _sample_maps(formats, samples)]
            names = [*chunk.schema.names[:-3], "info_int", "info_float", "info_str", "SAMPLE"]
            yield pa.RecordBatch.from_arrays([*chunk.columns[:-3], *made], names)

    return typed
