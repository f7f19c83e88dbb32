"""Vectorised hashing of the words of a text and of runs of consecutive words.

Words are maximal runs of bytes other than ASCII white space in the UTF-8 text.
All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at a time, so that a very long text needs no more memory than a long one.
_SLICE_BYTES = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, _BASE))])


_SHORT_POWERS = _powers(1024)


def texts_as_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of an Arrow string column, without copying; NULL reads as empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = np.asarray(column.is_valid())
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.ones(len(text) + 2, dtype=np.int8)
    space[1:-1] = _SPACE[text]
    edges = np.flatnonzero(np.diff(space))
    return edges[0::2], edges[1::2]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash for each word, equal for equal words."""
    starts, ends = word_spans(text)
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SLICE_BYTES, "right")))
        out[first:last] = _hash_words(text, starts[first:last], ends[first:last])
        first = last
    return out


def _hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    part = text[starts[0] : ends[-1]]
    letters = part[~_SPACE[part]]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest < len(_SHORT_POWERS) else _powers(longest)
    return mix(np.add.reduceat(_BYTE_VALUE[letters] * powers[place], first))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive values, by start position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, size, block, power = np.zeros(n, np.uint64), 0, 1, values, np.full(1, _BASE)
    while True:
        if length & size:
            out = out * power + block[done : done + n]
            done += size
        if done == length:
            return mix(out)
        block = block[:-size] * power + block[size:]
        power, size = power * power, size * 2


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes of runs of ``length`` words; a shorter text counts as one run."""
    if len(words) == 0:
        return words
    return np.unique(run_hashes(words, min(length, len(words))))
