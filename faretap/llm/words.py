"""Hashes of all words of many texts at once, on their UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; the arrays of a chunk take some thirty times its size.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte, whether it lies outside all ``ranges`` (both ends included)."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _chunk_end(data: np.ndarray, borders: np.ndarray, begin: int, word_bytes: np.ndarray) -> int:
    """Where the chunk from ``begin`` ends: between two words, near ``CHUNK_BYTES``
    on. A longer word is not split."""
    end = begin + CHUNK_BYTES
    if end >= len(data):
        return len(data)
    gaps = np.flatnonzero(~word_bytes[data[begin:end]])
    border = borders[np.searchsorted(borders, end, side="right") - 1]
    found = max(begin + int(gaps[-1]) + 1 if len(gaps) else 0, int(border))
    while found <= begin:
        gaps = np.flatnonzero(~word_bytes[data[end:end + CHUNK_BYTES]])
        later = borders[np.searchsorted(borders, end, side="right")]
        if len(gaps) or later <= end + CHUNK_BYTES:
            found = min(end + int(gaps[0]) + 1 if len(gaps) else len(data), int(later))
        end += CHUNK_BYTES
    return found


def _hash_chunk(data: np.ndarray, borders: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start and end of every word of a chunk. A word's hash is the
    difference of two prefix sums, scaled back to the word's start."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.concatenate([[False], inside[:-1]])
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    lowered = data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    room = max(CHUNK_BYTES, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[:len(data)], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), room)
    return mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of ``texts`` with A-Z lowered: their hashes, how many each text
    has, and their start and end in the bytes of all texts joined.

    A word is a run of bytes for which ``word_bytes`` is true; it never spans two
    texts. Null and empty texts have none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(texts), np.int64), none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    borders = offsets - offsets[0]
    parts, begin = [], 0
    while begin < len(data):
        end = _chunk_end(data, borders, begin, word_bytes)
        low, high = np.searchsorted(borders, begin), np.searchsorted(borders, end, side="right")
        hashes, starts, ends = _hash_chunk(data[begin:end], borders[low:high] - begin, word_bytes)
        parts.append((hashes, starts + begin, ends + begin))
        begin = end
    hashes, starts, ends = (np.concatenate(column) for column in zip(*parts, strict=True))
    return hashes, np.diff(np.searchsorted(starts, borders)), starts, ends
