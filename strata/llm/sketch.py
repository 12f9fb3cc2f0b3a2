"""A count-min sketch that tells which hashes may occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.spans import Texts, mixed, text_slices

BLOCK = 1 << 16
PARTIAL = "lane int, block int, once binary, twice binary, times binary"
MOST_CELLS = 1 << 20


def _cells(hashes: np.ndarray, cells: int, lanes: int) -> list[np.ndarray]:
    shift = np.uint64(64 - cells.bit_length() + 1)
    return [(mixed(hashes + np.uint64((lane + 1) << 50)) >> shift).astype(np.int64) for lane in range(lanes)]


class RepeatSketch:
    """The merged sketch, reduced to one bit per cell (counted once at most, or more) and broadcast.

    The few cells with large counts keep them, so that callers can split what is frequent.
    """

    def __init__(self, bits, cells: int, heavy):
        self.bits, self.cells, self.heavy = bits, cells, heavy

    def estimates(self, hashes: np.ndarray) -> np.ndarray:
        """Upper bounds for the counts of frequent hashes, 0 for all others."""
        cells, counts = self.heavy.value
        if not len(cells):
            return np.zeros(len(hashes), np.int64)
        own = _cells(hashes, self.cells, 1)[0]
        at = np.minimum(np.searchsorted(cells, own), len(cells) - 1)
        return np.where(cells[at] == own, counts[at], 0)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that were counted once at most."""
        bits = self.bits.value
        found = np.ones(len(hashes), bool)
        for row, cell in zip(bits, _cells(hashes, self.cells, len(bits))):
            found &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def _partial(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    """A task's counts by block of cells: which cells it saw, and which of them more than once."""
    lanes, blocks, once, twice, times = [], [], [], [], []
    for lane in range(len(parts[0])):
        cells, counts = np.unique(np.concatenate([p[lane] for p in parts]).astype(np.uint32, copy=False), return_counts=True)
        block = (cells // BLOCK).astype(np.int64)
        bounds = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        low = (cells % BLOCK).astype(np.uint16)
        for a, b in zip(bounds[:-1], bounds[1:]):
            lanes.append(lane)
            blocks.append(int(block[a]))
            once.append(low[a:b].tobytes())
            twice.append(low[a:b][counts[a:b] > 1].tobytes())
            times.append(counts[a:b][counts[a:b] > 1].astype(np.uint32).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(lanes, pa.int32()), pa.array(blocks, pa.int32()), *(pa.array(x, pa.binary()) for x in (once, twice, times))],
        names=["lane", "block", "once", "twice", "times"])


def _merged(batches: Iterator[pa.RecordBatch], least: int, frequent: int) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' counts, block by block; rows come sorted by block, so one block is held at a time."""
    names = ["lane", "block", "bits", "heavy", "counts"]

    def summed(place: tuple[int, int], seen: np.ndarray) -> pa.RecordBatch:
        heavy = np.flatnonzero(seen >= frequent)
        found = [np.packbits(seen >= least), heavy.astype(np.uint16), seen[heavy]]
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.int32()) for x in place), *(pa.array([x.tobytes()], pa.binary()) for x in found)], names=names)

    place, seen = None, np.zeros(BLOCK, np.uint32)
    for batch in batches:
        for row in batch.to_pylist():
            if place != (row["lane"], row["block"]):
                if (seen >= least).any():
                    yield summed(place, seen)
                place, seen = (row["lane"], row["block"]), np.zeros(BLOCK, np.uint32)
            seen[np.frombuffer(row["once"], np.uint16)] += 1
            seen[np.frombuffer(row["twice"], np.uint16)] += np.frombuffer(row["times"], np.uint32) - 1
    if (seen >= least).any():
        yield summed(place, seen)


def repeat_sketch(docs: DataFrame, text: str, hashes: Callable[[Texts], np.ndarray], cells: int = 1 << 27, lanes: int = 2,
                  frequent: int = 4096) -> RepeatSketch:
    """Count ``hashes(texts)`` over all rows: task sketches are merged cell by cell, then broadcast.

    The driver and each worker hold ``lanes * cells / 8`` bytes, whatever the corpus holds. A cell counts
    every hash that falls on it, so a repeated hash is never missed; a fuller sketch has more false alarms.
    Counts of ``frequent`` and more are kept: at most one for as many counted hashes.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for texts in text_slices(batches, text):
            found = hashes(texts)
            if len(found):
                parts.append([c.astype(np.uint32) for c in _cells(found, cells, lanes)])
                held += len(found)
            if held >= MOST_CELLS:
                yield _partial(parts)
                parts, held = [], 0
        if parts:
            yield _partial(parts)

    return _broadcast(docs.select(text).mapInArrow(partial, PARTIAL), lanes, cells, 2, frequent)


def _broadcast(counted: DataFrame, lanes: int, cells: int, least: int, frequent: int) -> RepeatSketch:
    """Merge the task sketches ``counted`` and send out which cells count ``least`` or more."""
    counted = counted.repartition("lane", "block").sortWithinPartitions("lane", "block").mapInArrow(
        lambda found: _merged(found, least, frequent), "lane int, block int, bits binary, heavy binary, counts binary")
    bits = np.zeros((lanes, cells // 8), np.uint8)
    heavy = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for row in counted.collect():
        bits[row.lane, row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
        if row.lane == 0:
            heavy.append((row.block * BLOCK + np.frombuffer(row.heavy, np.uint16).astype(np.int64), np.frombuffer(row.counts, np.uint32).astype(np.int64)))
    found, counts = (np.concatenate(x) for x in zip(*heavy))
    order = np.argsort(found)
    send = counted.sparkSession.sparkContext.broadcast
    return RepeatSketch(send(bits), cells, send((found[order], counts[order])))


def id_sketch(ids: DataFrame, cells: int = 1 << 27) -> RepeatSketch:
    """A sketch whose ``may_repeat(mixed(id))`` is true for every id in the first column of ``ids``, and for few others."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _partial([_cells(mixed(np.asarray(batch.column(0)).view(np.uint64)), cells, 1)])

    return _broadcast(ids.mapInArrow(partial, PARTIAL), 1, cells, 1, 1 << 31)
