"""Vectorised word splitting of Arrow text columns.

Words are maximal runs of bytes other than the six ASCII white-space bytes
(0x20, 0x09-0x0D). Every word gets a 64-bit key that depends on its bytes alone, so
equal words have equal keys in every task. Nothing here loops over words in Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: White space and ASCII punctuation: between these lie letters, digits and other scripts.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)


def _lowered(values: np.ndarray) -> np.ndarray:
    values = values.copy()
    values[65:91] = values[97:123]
    return values


_EXACT = _byte_values()
_FOLDED = _lowered(_EXACT)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    size = max(length + 1, CHUNK_BYTES + 1)
    if size not in _POWERS:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base & _MASK, dtype=np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors, dtype=np.uint64))
        if size > CHUNK_BYTES + 1:
            return made[0], made[1]
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all bits."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class Words(NamedTuple):
    """The words of some texts, in order. ``start`` and ``end`` are byte offsets into ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.row, minlength=self.rows).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool, between: np.ndarray = WHITE) -> Words:
    """Words of every text; null texts have none. ``fold_case`` ignores the case of A-Z.

    ``between`` marks the byte values that separate words.
    """
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    key = np.empty(len(start), dtype=np.uint64)
    values = _FOLDED if fold_case else _EXACT
    at = 0
    while at < len(start):
        base = start[at]
        stop = max(at + 1, int(np.searchsorted(end, base + CHUNK_BYTES, side="right")))
        length = int(end[stop - 1] - base)
        powers, inverse = _powers(length)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(values[data[base:base + length]] * powers[:length], out=sums[1:])
        a, b = start[at:stop] - base, end[at:stop] - base
        key[at:stop] = (sums[b] - sums[a]) * inverse[a]
        at = stop
    return Words(data, offsets, row, start, end, mix(key))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, key) of every run of ``width`` words within one text."""
    length = max(0, len(words.key) - width + 1)
    keys = np.zeros(length, dtype=np.uint64)
    for shift in range(width):
        keys += words.key[shift:shift + length] * np.uint64(pow(_BASE, shift, 1 << 64))
    first = np.flatnonzero(words.row[:length] == words.row[width - 1:]) if length else np.zeros(0, dtype=np.int64)
    return first, mix(keys[first])


def runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last, key) of every run of ``width`` words; a shorter text is one run."""
    first, keys = windows(words, width)
    counts = words.counts()
    few = np.flatnonzero((counts > 0) & (counts < width))
    if not len(few):
        return first, first + width, keys
    begins = (np.cumsum(counts) - counts)[few]
    short = np.zeros(len(few), dtype=np.uint64)
    for shift in range(width - 1):
        held = counts[few] > shift
        short[held] += words.key[begins[held] + shift] * np.uint64(pow(_BASE, shift, 1 << 64))
    first, beyond = np.concatenate((first, begins)), np.concatenate((first + width, begins + counts[few]))
    keys = np.concatenate((keys, mix(short ^ counts[few].astype(np.uint64))))
    order = np.argsort(first, kind="stable")
    return first[order], beyond[order], keys[order]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every run of ``width`` words; a shorter text gives its whole sequence once."""
    first, _, keys = runs(words, width)
    return words.row[first], keys


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20):
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` together.

    After the last one Arrow gives back the memory that it keeps for reuse. A Python worker
    outlives its task, and would otherwise hold on to it through all later jobs.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    at = 0
    while at < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), batch.num_rows)
        yield batch.slice(at, stop - at)
        at = stop
    pa.default_memory_pool().release_unused()
