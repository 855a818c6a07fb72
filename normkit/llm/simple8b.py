"""Simple-8b: a varying number of integers in each 64-bit word, coded and decoded without loops over ids.

The top four bits of a word select how many integers share its other 60 bits. Values are unsigned 64-bit
integers; one of 60 bits or more is an escape: its low 60 bits, then its high ones as the next integer.
Values are coded in blocks that start at a word of their own, so that any block can be read alone.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word by selector; the last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = len(COUNTS) - 1
_LOW = np.uint64((1 << 60) - 1)
_60 = np.uint64(60)


def _split_large(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of 60 bits or more as two integers each; returns the first one's places too."""
    large = np.flatnonzero(values > _LOW)
    if not len(large):
        return values, ends, large
    spread = np.insert(values, large + 1, values[large] >> _60)
    places = large + np.arange(len(large))
    spread[places] &= _LOW
    return spread, ends + np.searchsorted(large, ends), places


def encode(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the blocks that end at ``ends``, and the number of words in each block."""
    values, ends, escapes = _split_large(values.astype(np.uint64), np.asarray(ends, np.int64))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    size = len(values)
    selector = np.full(size, ESCAPE - 1, np.int8)
    alone = np.zeros(size, bool)
    alone[escapes] = True
    alone[escapes + 1] = True  # the high bits of an escape stand in a word of their own too
    for choice in range(ESCAPE - 2, -1, -1):  # more and more integers in a word, while they are narrow enough
        count = int(COUNTS[choice])
        wide = np.zeros(size + count, np.int32)
        np.cumsum((values >= 1 << 60 // count) | alone, out=wide[1 : size + 1])
        wide[size + 1 :] = wide[size]
        fits = wide[count:] == wide[:size]
        if not fits.any():
            break
        selector[fits] = choice
    selector[escapes] = ESCAPE
    stop = np.repeat(ends, ends - starts)
    first = np.zeros(size, bool)
    place, limit = starts[starts < ends], ends[starts < ends]
    while len(place):  # all blocks step from word to word together
        first[place] = True
        place = place + COUNTS[selector[place]]
        place, limit = place[place < limit], limit[place < limit]
    heads = np.flatnonzero(first)
    chosen, words = selector[heads], np.zeros(len(heads), np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for choice in np.unique(chosen):
        own, count = np.flatnonzero(chosen == choice), int(COUNTS[choice])
        word = np.full(len(own), int(choice) << 60, np.uint64)
        for n in range(count):
            inside = heads[own] + n < stop[heads[own]]
            word |= np.where(inside, padded[heads[own] + n], np.uint64(0)) << np.uint64(n * (60 // count))
        words[own] = word
    return words, np.searchsorted(heads, ends) - np.searchsorted(heads, starts)


def decode(words: np.ndarray, n_words: np.ndarray, n_values: np.ndarray) -> np.ndarray:
    """The values of whole blocks, given the words and the values in each."""
    selector = (words >> _60).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(n_words)
    made = np.concatenate([[0], np.cumsum(counts)])
    large = np.concatenate([[0], np.cumsum(selector == ESCAPE)])
    starts = ends - n_words
    surplus = made[ends] - made[starts] - (large[ends] - large[starts]) - n_values
    counts = counts.copy()
    full = n_words > 0
    counts[ends[full] - 1] -= surplus[full]
    places = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    for choice in np.unique(selector):
        own, width = np.flatnonzero(selector == choice), 60 // int(COUNTS[choice])
        mask = np.uint64((1 << width) - 1)
        for n in range(int(COUNTS[choice])):
            held = own if n == 0 else own[counts[own] > n]
            values[places[held] + n] = (words[held] >> np.uint64(n * width)) & mask
    escapes = places[selector == ESCAPE]
    values[escapes] |= values[escapes + 1] << _60
    return np.delete(values, escapes + 1) if len(escapes) else values
