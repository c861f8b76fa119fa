"""Small helpers for Arrow batches inside tasks: bounded slices and whole-column words.

Words are maximal runs of characters other than space and the ASCII controls 9 to 13.
They are found and hashed for a whole column at once, so a task never loops over words
in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 4 << 20

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE_BYTES)] = True

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; text ``i`` is ``bytes[offsets[i]:offsets[i+1]]``.

    NULL texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(off) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[off[0]:off[-1]], off - off[0]


def bounded_slices(batches: Iterator[pa.RecordBatch], text: str,
                   max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes`` (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        start, base = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, base = stop, int(ends[stop - 1])


@dataclass
class Words:
    """Words of a column in order: the text each belongs to, its byte span and its hash."""
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, with the total at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time over all spans at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = end - start
    out = left.astype(np.uint64) * ODD + _MIX_1
    at, live = start, np.arange(len(start))
    while len(live):
        out[live] = mix(out[live] ^ (words[at] & _LOW_BYTES[np.minimum(left, 8)])) * ODD
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return mix(out)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word of a string column (``lower``: A-Z count as a-z)."""
    data, off = text_bytes(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts here, whatever stands before
    edge[off] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(start, off)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(text, start, end, hash_spans(data, start, end), first)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text is one run of all its words."""
    n = words.counts()
    total = np.zeros(len(words.hash), np.uint64)
    position = np.arange(len(words.hash)) - words.first[:-1][words.text]
    left = n[words.text] - position
    for k in range(size):
        here = left > k
        at = np.flatnonzero(here)
        total[at] = mix(total[at] * ODD + words.hash[at + k])
    keep = (left >= size) | ((position == 0) & (n[words.text] < size))
    return words.text[keep], total[keep]
