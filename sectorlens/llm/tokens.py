"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Every word
gets a 64-bit hash of its bytes; equal words have equal hashes whatever the
document, the row or the executor, so hashes can be shuffled and compared in
place of the words.

The hash is a polynomial in an odd base over a random substitution table,
modulo 2**64, finished with a mixing step.  Prefix sums give the hash of every
word of a batch in a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays, not the texts.
PIECE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C1B)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits (a bijection)."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def combine(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """Order-sensitive hash of two 64-bit values."""
    return mix(left * _U64(0xA24BAED4963EE407) + mix(right + _U64(salt)) + _U64(0x9FB21C651E98DF25))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; base is odd."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        steps = np.full(n, b, _U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _byte_values(lower_ascii: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
    if lower_ascii:
        table[65:91] = table[97:123]
    return table


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and row offsets into them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the number of the first word of each row."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower_ascii: bool = False) -> np.ndarray:
    """64-bit hash of each span's bytes; spans are in order and don't overlap."""
    table, out = _byte_values(lower_ascii), np.empty(len(starts), _U64)
    k = 0
    while k < len(starts):
        upto = max(k + 1, int(np.searchsorted(ends, starts[k] + PIECE_BYTES, side="right")))
        low, high = starts[k], ends[upto - 1]
        size = 1 << max(int(high - low).bit_length(), PIECE_BYTES.bit_length() - 1)
        up, down = powers(int(_BASE), size)
        sums = np.zeros(high - low + 1, _U64)
        np.cumsum(table[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[k:upto] - low, ends[k:upto] - low
        out[k:upto] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(_U64))
        k = upto
    return out


def hash_words(column: pa.Array, lower_ascii: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the number of the first word of each row."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    return hash_spans(data, starts, ends, lower_ascii), rows


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of the values from each start up to its end (excluded)."""
    up, down = powers(base, max(1 << len(words).bit_length(), 1 << 16))
    sums = np.zeros(len(words) + 1, _U64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (len(words) - width + 1 of them)."""
    starts = np.arange(max(0, len(words) - width + 1))
    return range_hashes(words, starts, starts + width, base)


def chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``max_bytes`` of text or binary values, or one row."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
