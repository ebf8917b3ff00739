"""White-space separated words of whole Arrow text columns, as numpy arrays of hashes.

A word is a maximal run of bytes other than space and the five ASCII control
characters U+0009..U+000D.  Hashing works on the UTF-8 buffer of a batch, a slice
at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: So small that arrays with eight bytes for each byte of a slice stay in a core's cache.
SLICE_BYTES = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_SAME = np.arange(256, dtype=np.uint8)
LOWER = _SAME.copy()
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of several texts: word ``i`` of text ``t`` is number ``first[t] + i``."""
    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column holding about ``most`` bytes each, and where they begin.

    A part holds at least one text, however long that text is.
    """
    texts = texts.cast(pa.large_string())
    sizes = np.diff(_buffers(texts)[0])
    begin = 0
    total = np.cumsum(sizes)
    while begin < len(texts):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
        yield begin, texts.slice(begin, end - begin)
        begin = end


def _buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def words(texts: pa.LargeStringArray, lower: bool = False, inside_words: np.ndarray = _IS_WORD) -> Words:
    """Hash every word of ``texts`` (null texts have none); ``lower`` folds A-Z first.

    ``inside_words`` tells for each of the 256 byte values whether words hold it.
    """
    offsets, data = _buffers(texts)
    inside = inside_words[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][np.diff(offsets) > 0]
    begins[at] |= inside[at]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, first, data, offsets)
    number = np.cumsum(begins) - 1
    place = np.arange(len(data)) - starts[np.maximum(number, 0)]
    powers = np.cumprod(np.full(int(place[inside].max()) + 1, ODD))
    letters = (LOWER if lower else _SAME)[data].astype(np.uint64) + np.uint64(1)
    letters[inside] *= powers[place[inside]]
    letters[~inside] = 0
    return Words(mixed(np.add.reduceat(letters, starts)), starts, first, data, offsets)


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each position (shorter by ``length - 1``)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= ODD
        out += hashes[k:k + n]
    return mixed(out)
