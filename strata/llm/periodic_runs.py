"""Passages that repeat themselves without a break, such as "very very very" or a paragraph pasted ten times.

A run is a stretch of words with a smallest period that fills it twice at least and that no neighbouring word
extends. Runs are found by size of period:

1. At each scale the words are cut into blocks of 2, 4, 8, ... words. A run whose period suits the scale holds
   a whole block and its copy one period later. The number of mismatches between a block and every place of the
   window after it is a sum of squared differences, which a number-theoretic transform gives for all places at
   once, in exact integers. Places without a mismatch give the distances.
2. Each distance is a seed: the stretch in which words equal the words that far on is extended both ways, by
   binary search over prefix hashes, then compared word by word.
3. A run is found under multiples of its period too, with the same ends; the smallest period stays.

Blocks with a word sequence that doesn't come again within reach can't match; they aren't transformed, so
ordinary prose costs little. All of a text's work is within one task, and grows with its length times a
small power of its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.spans import SpanHash, Texts, joined_words, mixed, ranges, text_slices

# A prime with roots of unity for transforms of up to 2**27 places, and a generator of its units.
PRIME, GENERATOR = 2013265921, 31
SYMBOLS = 16
CELLS = 1 << 18
RUNS = T.ArrayType(T.StructType().add("start", "long").add("length", "long").add("period", "long"))


class Transform:
    """Number-theoretic transforms of ``size`` places along the last axis; products of two are convolutions."""

    def __init__(self, size: int):
        self.steps = []
        half = size // 2
        while half:
            root, turn = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), np.ones(1, np.uint64)
            while len(turn) < half:
                turn = np.concatenate([turn, turn * np.uint64(pow(root, len(turn), PRIME)) % PRIME])
            back = np.concatenate([turn[:1], (PRIME - turn[:0:-1]) % PRIME])
            self.steps.append((half, turn, back))
            half //= 2
        self.scale = np.uint64(pow(size, -1, PRIME))

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Transformed rows, in an order that only :meth:`inverse` undoes."""
        out = values.copy()
        for half, turn, _ in self.steps:
            pairs = out.reshape(len(out), -1, 2, half)
            low, high = pairs[:, :, 0], pairs[:, :, 1]
            apart = (low + PRIME - high) * turn % PRIME
            pairs[:, :, 0] = (low + high) % PRIME
            pairs[:, :, 1] = apart
        return out

    def inverse(self, values: np.ndarray) -> np.ndarray:
        out = values.copy()
        for half, _, back in reversed(self.steps):
            pairs = out.reshape(len(out), -1, 2, half)
            low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * back % PRIME
            pairs[:, :, 0] = (low + high) % PRIME
            pairs[:, :, 1] = (low + PRIME - high) % PRIME
        return out * self.scale % PRIME


def _word_ids(texts: Texts, words: tuple) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of the slice, equal for equal words, with a number of its own after each row; and each row's first place."""
    starts, ends, firsts = words
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(texts.data[ranges(starts, lengths)]))
    ids = np.full(len(starts) + len(texts), -1, np.int64)
    heads = firsts + np.arange(len(firsts))
    ends_of_rows = heads[1:] - 1
    inner = np.ones(len(ids), bool)
    inner[ends_of_rows] = False
    ids[inner] = np.asarray(found.dictionary_encode().indices)
    ids[ends_of_rows] = len(starts) + np.arange(len(texts))
    return ids, heads


def _next_distance(hashes: np.ndarray) -> np.ndarray:
    """How far on each value comes again; very far if it doesn't."""
    order = np.argsort(hashes, kind="stable")
    out = np.full(len(hashes), 1 << 60, np.int64)
    again = hashes[order[1:]] == hashes[order[:-1]]
    out[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return out


def _seeds(ids: np.ndarray, spans: SpanHash, block: int, apart: np.ndarray, gram: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (their first place) and the distances at which they come again, for one scale.

    Blocks whose whole window lies in a ``known`` run with a period of ``block`` at most are left out: all that
    their distances could give is that run again.
    """
    least, most = (1 if block == 2 else 2 * block - 1), 4 * block - 2
    count = len(ids) // block
    live = apart[:count * block].reshape(count, block)[:, :block - gram + 1].max(axis=1) <= most
    inside = known[(known[:, 2] <= block) & (known[:, 1] - known[:, 0] >= block + most)]
    covered = np.zeros(count + 2, np.int64)
    np.add.at(covered, -(-inside[:, 0] // block), 1)
    np.add.at(covered, np.maximum(-(-inside[:, 0] // block), (inside[:, 1] - block - most) // block + 1), -1)
    live = np.flatnonzero(live & (np.cumsum(covered)[:count] == 0)) * block
    if not len(live):
        return live, live
    symbols = np.concatenate([mixed(ids.view(np.uint64)) % np.uint64(SYMBOLS), np.zeros(5 * block, np.uint64)])
    transform, width = Transform(4 * block), most - least + block
    found = []
    for first in range(0, len(live), max(1, CELLS // (4 * block))):
        at = live[first:first + max(1, CELLS // (4 * block))]
        blocks, windows = np.zeros((2, len(at), 4 * block), np.uint64)
        blocks[:, :block] = symbols[at[:, None] + np.arange(block)[::-1]]
        windows[:, :width] = symbols[(at + least)[:, None] + np.arange(width)]
        both = transform.inverse(transform.forward(blocks) * transform.forward(windows) % PRIME)[:, block - 1:block + most - least]
        squares = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(windows[:, :width] ** 2, axis=1)], axis=1)
        own = (blocks ** 2).sum(axis=1)[:, None] + squares[:, block:] - squares[:, :-block]
        row, shift = np.nonzero((own + 2 * (PRIME - both)) % PRIME == 0)
        start, distance = at[row], shift + least
        fits = start + distance + block <= len(ids)
        start, distance = start[fits], distance[fits]
        same = spans.of(start, start + block) == spans.of(start + distance, start + distance + block)
        start, distance = start[same], distance[same]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        new = np.ones(len(start), bool)  # blocks in a row with the same distance lie in one stretch
        new[1:] = (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + block)
        found.append((start[new], distance[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _reach(spans: SpanHash, one: np.ndarray, two: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many symbols are equal from places ``one`` and ``two`` on (``step`` 1) or before them (-1), at most ``most``."""
    low, high = np.zeros(len(one), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = spans.of(one, one + middle) == spans.of(two, two + middle)
        else:
            same = spans.of(one - middle, one) == spans.of(two - middle, two)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _exact(ids: np.ndarray, start: int, end: int, period: int, block: int) -> tuple[int, int]:
    """The stretch with ``period`` around the place ``block``; differs from the given one only if hashes collided."""
    if np.array_equal(ids[start:end - period], ids[start + period:end]):
        return start, end
    breaks = np.flatnonzero(ids[:-period] != ids[period:])
    k = int(np.searchsorted(breaks, block))
    return (int(breaks[k - 1]) + 1 if k else 0), (int(breaks[k]) if k < len(breaks) else len(ids) - period) + period


def runs_of(ids: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """``start, length, period`` of every run of ``least`` symbols and more, by start; ``longest`` bounds twice the period."""
    spans = SpanHash(mixed(ids.view(np.uint64) + np.uint64(1)))
    found, block, apart, gram = [np.zeros((0, 4), np.int64)], 2, None, 0
    while (1 if block == 2 else 2 * block - 1) <= longest // 2:
        if gram != min(block, 4):
            gram = min(block, 4)
            at = np.arange(len(ids) - gram + 1)
            apart = np.concatenate([_next_distance(spans.of(at, at + gram)), np.full(gram - 1, 1 << 60)])
        start, distance = _seeds(ids, spans, block, apart, gram, np.concatenate(found))
        ahead = _reach(spans, start, start + distance, len(ids) - start - distance, 1)
        behind = _reach(spans, start, start + distance, start, -1)
        length = behind + ahead + distance
        fits = length >= np.maximum(2 * distance, least)
        found.append(np.stack([start - behind, start + ahead + distance, distance, start], axis=1)[fits])
        block *= 2
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[2::-1])]
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[:len(found)]]
    runs = np.array([(*_exact(ids, *row), row[2]) for row in found.tolist()], np.int64).reshape(-1, 3)
    runs = np.unique(runs, axis=0)
    runs[:, 1] -= runs[:, 0]
    return runs[runs[:, 1] >= np.maximum(2 * runs[:, 2], least)]


def find_periodic_runs(docs: DataFrame, least: int = 12, text_column: str = "text") -> DataFrame:
    """Every run of ``least`` words (9 at least) and more of each text, and the text with one period of each run.

    Returns the input's columns plus ``runs`` (``start, length, period`` in words, by start, then period) and ``kept_text``:
    the words that no run holds after its first period, joined by one space. Input columns of those names are
    replaced. Words are runs of anything but ASCII white space and compare exactly. NULL and empty texts have
    no runs and an empty ``kept_text``. Rows don't affect each other. An empty table gives an empty result.
    """
    if least < 9:
        raise ValueError("the smallest blocks miss runs of fewer than nine words")
    docs = docs.drop("runs", "kept_text")
    schema = T.StructType([*docs.schema]).add("runs", RUNS).add("kept_text", "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_column):
            words = texts.words()
            ids, heads = _word_ids(texts, words)
            start, length, period = runs_of(ids, int(np.diff(words[2]).max()), least).T
            row = np.searchsorted(heads, start, side="right") - 1
            depth = np.zeros(len(ids) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            keep = np.delete(np.cumsum(depth)[:-1] == 0, heads[1:] - 1)
            fields = [pa.array(x) for x in (start - heads[row], length, period)]
            bounds = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, runs, joined_words(texts, words, keep)], names=schema.names)

    return docs.mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))), F.lit("\n")))
    found = find_periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"))
