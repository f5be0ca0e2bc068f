"""Vectorised word splitting and hashing over Arrow string columns.

Words are runs of bytes other than ASCII white space.  All arithmetic is modulo
2**64 and depends only on the bytes, so equal words and equal word sequences get
equal hashes in every task, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that are looked at together: a task's memory follows this number
# and the longest single text, not the number of rows in a batch.
SLICE_BYTES = 4_000_000

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_HASH_CHUNK = 1 << 20


class Words(NamedTuple):
    """The words of some texts: text number, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def first(self) -> np.ndarray:
        """Number of the first word of each text, plus the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())])


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; each salt gives another one."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 7)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, self.base, dtype=np.uint64), np.full(size, self.inverse, dtype=np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = np.cumprod(steps[0]), np.cumprod(steps[1])
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x5851F42D4C957F2D)
_WORD_POWERS = _Powers(0xD1342543DE82EF95)


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-free polynomial hash of values[start:end] for each range."""
    up, down = powers.get(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``max_bytes`` each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    at, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield at, i
            at, held = i, 0
        held += size
    if at < len(sizes):
        yield at, len(sizes)


def split_words(texts: pa.Array) -> Words:
    """Words of a string column; null and empty texts have none."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _WORD_BYTE[raw]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    full = np.flatnonzero(np.diff(bounds))
    firsts, lasts = bounds[full], bounds[full + 1] - 1
    begins[firsts] = inside[1:-1][firsts]
    ends[lasts] = inside[1:-1][lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(text, start, end, _word_hashes(raw, start, end), raw, len(column))


def _word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, at = np.empty(len(start), dtype=np.uint64), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + _HASH_CHUNK, side="right")))
        low, high = start[at], end[to - 1]
        out[at:to] = _range_sums(_BYTE_VALUE[raw[low:high]], start[at:to] - low, end[at:to] - low, _BYTE_POWERS)
        at = to
    return out


def window_hashes(words: Words, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    if len(words.hash) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    last = len(words.hash) - size + 1
    at = np.flatnonzero(words.text[:last] == words.text[size - 1:])
    return at, _range_sums(mix(words.hash, salt) if salt else words.hash, at, at + size, _WORD_POWERS)
