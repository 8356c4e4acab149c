"""Words of many texts at once: positions and 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab to carriage return). The
texts of an Arrow batch lie back to back in one buffer, so numpy finds and hashes all their
words in a few passes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Everything in ASCII but letters, so that words come without punctuation and digits.
NON_LETTERS = np.arange(256) < 128
NON_LETTERS[65:91] = NON_LETTERS[97:123] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def group_hashes(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One hash for each group of consecutive values; groups follow each other without overlap.

    Every value is scrambled together with its place in the group, and a group adds these up. So
    no pattern of repeated values makes two different groups equal.
    """
    before = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(before, size)
    inside = values if len(place) == len(values) else values[np.repeat(start, size) + place]
    total = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(mix(inside + place.astype(np.uint64) * _ODD), out=total[1:])
    return mix(total[before + size] - total[before] + size.astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: ``rows[i]:rows[i+1]`` are those of text ``first + i``.

    ``data`` holds the bytes of these texts, text ``i`` from ``offsets[i]`` on.
    """

    first: int
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_slices(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACES) -> Iterator[Words]:
    """Words of all texts, a quarter of a megabyte of text at a time; a longer text comes alone.

    ``lower`` hashes A-Z as a-z; other letters keep their case. ``breaks`` marks the bytes that
    separate words.
    """
    data, offsets = text_buffer(texts)
    table = _BYTE_LOWER if lower else _BYTE
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SLICE_BYTES, "right")) - 1)
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        space = breaks[part]
        before = np.concatenate(([True], space[:-1])) if len(part) else space
        after = np.concatenate((space[1:], [True])) if len(part) else space
        inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(part))]
        before[inner] = True
        after[inner - 1] = True
        starts = np.flatnonzero(~space & before)
        ends = np.flatnonzero(~space & after) + 1
        sizes = ends - starts
        hashes = group_hashes(table[part[~space]], np.cumsum(sizes) - sizes, sizes)
        yield Words(i, np.searchsorted(starts, at), hashes, starts, ends, part, at)
        i = j


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; windows may cross texts, callers cut those.

    Windows are put together from pairs, pairs of pairs and so on.
    """
    joined = lambda left, right: mix(left[:len(right)] * _ODD + right)
    found, covered, part, width = None, 0, hashes, 1
    while width <= size:
        if size & width:
            found = part if found is None else joined(found, part[covered:])
            covered += width
        part = joined(part, part[width:])
        width *= 2
    return found[:max(0, len(hashes) - size + 1)]
