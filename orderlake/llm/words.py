"""Vectorised word and n-gram hashes of whole Arrow text columns.

A word is a run of bytes other than space and 0x09-0x0D.  Every word gets a 64-bit
polynomial hash, and a run of words the same kind of hash over its word hashes, both
taken from differences of prefix sums, so the cost does not depend on the run's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # bytes hashed at once; bounds the working memory
PART_BYTES = 4 << 20  # text handled at once
_BASE = 0x9E3779B97F4A7C17
_WORD_BASE = 0xD6E8FEB86659FD97

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of an odd base and of its inverse, modulo 2**64.

    One table per base is kept; one for an unusually long text is not.
    """
    known = _known_powers.get(base)
    if known is not None and len(known[0]) >= count:
        return known
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(1 << max(10, count.bit_length()), b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    if count <= PART_BYTES // 4:
        _known_powers[base] = (out[0], out[1])
    return out[0], out[1]


def _range_hashes(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal ranges have equal hashes anywhere."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (one more than rows)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[offsets[0]: offsets[-1]], offsets - offsets[0]) if len(column) else (raw[:0], np.zeros(1, np.int64))


def slices(batch: pa.RecordBatch, text: str = "text", most: int = PART_BYTES, count: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The batch in parts of up to ``most`` bytes of text and ``count`` rows; a longer text is a part of its own."""
    rows = text_bytes(batch.column(text))[1]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(rows, rows[i] + most, side="right")) - 1)
        j = min(j, i + count)
        yield batch.slice(i, j - i)
        i = j


def word_spans(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses the start of a row."""
    inside = ~_SEPARATOR[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[rows] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each span of bytes (spans in ascending order); ``fold`` maps bytes first."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        lo = start[i]
        j = max(i + 1, int(np.searchsorted(end, lo + SLICE_BYTES, side="right")))
        part = raw[lo: end[j - 1]]
        part = (fold[part] if fold is not None else part).astype(np.uint64) + np.uint64(1)
        out[i:j] = _range_hashes(part, _BASE, start[i:j] - lo, end[i:j] - lo)
        i = j
    return out


def hash_words(column: pa.Array, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words start."""
    raw, rows = text_bytes(column)
    start, end = word_spans(raw, rows)
    return hash_spans(raw, start, end, fold), np.searchsorted(start, rows)


def hash_ranges(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of words[start:end] for each pair."""
    return _range_hashes(words, _WORD_BASE, start, end)


def hash_runs(words: np.ndarray, rows: np.ndarray, length: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words of each row, and where each row's runs start.

    With ``short``, a row of fewer words (but at least one) has its whole sequence as
    its only run.
    """
    size = np.diff(rows)
    runs = np.maximum(size - length + 1, 0)
    if short:
        runs = np.where((size > 0) & (size < length), 1, runs)
    first = np.zeros(len(size) + 1, dtype=np.int64)
    np.cumsum(runs, out=first[1:])
    start = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], runs)
    end = np.minimum(start + length, np.repeat(rows[1:], runs))
    return hash_ranges(words, start, end), first
