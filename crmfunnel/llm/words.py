"""Vectorised word and shingle hashing over Arrow text columns.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A whole column is hashed with a
few numpy passes over its bytes: each word's hash is a difference of two
prefix sums of a polynomial, so no Python object is made per word.  Texts of
any length are read in slices, which keeps memory bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

# Optional finer cut inside words: between an ASCII letter (1) and ASCII
# punctuation or a digit (2); the apostrophe and all other bytes (0) never cut.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[0x21:0x7F] = 2
_KINDS[ord("A") : ord("Z") + 1] = _KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("'")] = 0

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD_FACTORS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    dtype=np.uint64,
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``2**bits`` of them."""
    up = np.full(1 << bits, _BASE, dtype=np.uint64)
    down = np.full(1 << bits, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slice_bounds(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most ``most_bytes`` of text each; a longer row stands alone."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def row_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with at most ``most_bytes`` of text each, or one longer row."""
    for start, stop in slice_bounds(batch.column(batch.schema.get_field_index(column)), most_bytes):
        yield batch.slice(start, stop - start)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every row: word hashes, their first bytes, their ends, and each row's first word.

    With ``split_punctuation`` a word also ends between an ASCII letter and
    ASCII punctuation or a digit, apostrophes aside.
    """
    begin, end = int(offsets[0]), int(offsets[-1])
    hashes, firsts, lasts = [], [], []
    while begin < end:
        stop = min(begin + _SLICE, end)
        while stop < end:  # move the cut to the next word or row boundary
            gap = np.flatnonzero(SEPARATORS[data[stop : stop + _SLICE]])
            row = int(offsets[np.searchsorted(offsets, stop)])
            cut = min(stop + int(gap[0]) if gap.size else min(stop + _SLICE, end), row)
            if gap.size or cut == row:
                stop = cut
                break
            stop = cut
        part = data[begin:stop]
        separator = SEPARATORS[part]
        opens = np.ones(len(part) + 1, dtype=bool)  # a word may start here; the last entry closes the slice
        opens[1:-1] = separator[:-1]
        if split_punctuation:
            kinds = _KINDS[part]
            opens[1:-1] |= (kinds[1:] | kinds[:-1]) == 3
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, stop)] - begin
        opens[rows] = True
        closes = opens[1:].copy()
        closes[:-1] |= separator[1:]
        first = np.flatnonzero(opens[:-1] & ~separator)
        last = np.flatnonzero(closes & ~separator)
        up, down = _powers(max(21, int(len(part)).bit_length()))
        values = _byte_values()[part] * up[: len(part)]
        sums = np.cumsum(values, dtype=np.uint64)
        hashes.append(mix((sums[last] - sums[first] + values[first]) * down[first]))
        firsts.append(first + begin)
        lasts.append(last + begin + 1)
        begin = stop
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    first = np.concatenate(firsts)
    return np.concatenate(hashes), first, np.concatenate(lasts), np.searchsorted(first, offsets)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; fewer words form one shingle, no word none."""
    if not words.size:
        return words
    count = max(1, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(min(size, len(words))):
        total += words[k : k + count] * _WORD_FACTORS[k]
    return np.unique(mix(total))
