"""Numpy helpers for Arrow text columns inside Spark tasks: byte buffers, word bounds and polynomial hashes.

Hashes are polynomials modulo 2**64 over random 64-bit symbol values. Prefix sums make the hash of any
span two lookups and a product, so all windows of a text cost one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def symbol_values(lane: int, lower: bool = False) -> np.ndarray:
    """A random odd 64-bit value per byte; with ``lower``, A-Z get the values of a-z."""
    values = np.random.default_rng(1000 + lane).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for key, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


class SpanHash:
    """Hashes of spans of one array of 64-bit symbol values."""

    def __init__(self, values: np.ndarray):
        self.up, down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * down[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, end)``; equal spans have equal hashes wherever they lie."""
        return (self.sums[end] - self.sums[start]) * self.up[start]


class Texts:
    """Some rows of a text column as one byte buffer. NULL counts as empty; ``known`` tells them apart."""

    def __init__(self, rows: pa.RecordBatch, column: pa.Array):
        self.rows = rows
        self.known = np.asarray(column.is_valid())
        if column.null_count:
            column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
        body = column.buffers()[2]
        self.data = (np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None and offsets[-1] > offsets[0]
                     else np.zeros(0, np.uint8))
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of each run of non-white-space, and each row's first word (one more than rows)."""
        n = len(self.data)
        solid = ~SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= ~solid[:-1]
        closes[:-1] |= ~solid[1:]
        starts = np.flatnonzero(solid & opens)
        return starts, np.flatnonzero(solid & closes) + 1, np.searchsorted(starts, self.offsets)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
        ends = np.cumsum(lengths)
        first = 0
        while first < len(batch):
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + size, side="right")))
            last = min(last, first + 4096)
            yield Texts(batch.slice(first, last - first), texts.slice(first, last - first))
            first = last


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, start + length)``, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total, dtype=np.int64) + shift


def cut_words(texts: Texts, words: tuple, keep: np.ndarray) -> pa.Array:
    """Each row's text without the words not kept and the white space after them; the rest keeps its layout."""
    starts, _, firsts = words
    rows = np.repeat(np.arange(len(texts)), np.diff(firsts))
    following = np.minimum(np.append(starts[1:], len(texts.data))[:len(starts)], texts.offsets[rows + 1])
    stay = np.ones(len(texts.data), bool)
    stay[ranges(starts[~keep], (following - starts)[~keep])] = False
    bounds = np.append(0, np.cumsum(stay))[texts.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(texts.data[stay]))


def joined_words(texts: Texts, words: tuple, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    starts, ends, firsts = words
    rows = np.repeat(np.arange(len(texts)), np.diff(firsts))[keep]
    inner = np.concatenate([[False], rows[1:] == rows[:-1]])[:len(rows)].astype(np.int64)
    lengths = ends[keep] - starts[keep] + inner
    body = texts.data[ranges(starts[keep] - inner, lengths)]
    at = np.concatenate([[0], np.cumsum(lengths)])
    body[at[:-1][inner == 1]] = 32
    bounds = at[np.searchsorted(rows, np.arange(len(texts) + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(body))
