"""Whole Arrow columns of text as byte arrays: word boundaries and word hashes by numpy.

A column's texts lie one after another in one buffer. Finding and hashing the
words of a slice of that buffer takes a few array operations, whatever the
number of texts in it, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Every ASCII character but letters and digits; bytes of longer characters belong to words.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and minima of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(ASCII_LOWER.astype(np.uint64) + np.uint64(1))


class Texts(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column; ``offsets`` point into ``data``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions of words; text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, separator: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators, never across two texts."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~separator[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """64-bit hashes of the words with A-Z lower-cased: polynomials over byte codes, read off prefix sums."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    n = len(texts.data)
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[texts.data] * powers, out=sums[1:])
    powers[1:] = _BASE_INVERSE
    powers[0] = 1
    np.cumprod(powers, out=powers)
    value = (sums[words.end] - sums[words.start]) * powers[words.start]
    return mixed(value + (words.end - words.start).astype(np.uint64))
