"""Removal of byte strings that occur more than once, by a suffix sort of what may repeat.

A window is ``window`` consecutive bytes of one text. Every byte covered by a window that also starts
anywhere else in the corpus goes.

1. A window is anchored at its smallest-hashed ``gram`` bytes. Equal windows have equal anchors, so only
   anchors that a count-min sketch sees more than once matter. Consecutive windows with one anchor travel as
   one segment of text.
2. Segments with the same anchor meet in a group. Their suffixes from the anchor on (and, backwards, their
   prefixes before it) are merge-sorted. Two suffixes are compared by finding their common extension with a
   binary search over polynomial prefix hashes, so a comparison takes logarithmic time. Common extensions of
   neighbours in both orders tell which windows are equal; the bytes are compared too, so that a hash
   collision cannot join different ones.
3. An anchor that many documents share is split over groups. What is left open between its groups is merged
   by whole windows: each group sends one row per distinct window.
4. The repeated windows return to their documents and the covered bytes are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.sketch import repeat_sketch
from strata.llm.spans import SpanHash, Texts, mixed, ranges, sliding_min, symbol_values, text_slices

PLACE_BITS = np.uint64(24)
BATCH_ROWS = 8192
SMALLEST_ID = -(1 << 63)
ROWS = "id long, place int, n int, h1 long, h2 long"


def anchored_runs(texts: Texts, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor: anchor hash, row, first window, windows, anchor place."""
    at = np.arange(max(len(texts.data) - gram + 1, 0))
    hashes = mixed(SpanHash(symbol_values(0)[texts.data]).of(at, at + gram))
    best = sliding_min((hashes >> PLACE_BITS << PLACE_BITS) | (at.astype(np.uint64) & np.uint64((1 << 24) - 1)), window - gram + 1)
    counts = np.maximum(np.diff(texts.offsets) - window + 1, 0)
    start = ranges(texts.offsets[:-1], counts)
    row = np.repeat(np.arange(len(texts)), counts)
    best = best[start] if len(start) else np.zeros(0, np.uint64)
    new = np.ones(len(start), bool)
    new[1:] = (best[1:] != best[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    begin = start[first]
    low = (best[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
    anchor = begin + ((low - begin) & ((1 << 24) - 1))
    return best[first] >> PLACE_BITS, row[first], begin, np.diff(np.append(first, len(start))), anchor


class Segments:
    """Pieces of text with an anchor each, whose texts before and after the anchor can be compared."""

    def __init__(self, data: np.ndarray, begin: np.ndarray, anchor: np.ndarray, end: np.ndarray):
        self.data, self.anchor = data, anchor
        self.room = {1: end - anchor, -1: anchor - begin}
        self.hashes = {1: SpanHash(symbol_values(3)[data]), -1: SpanHash(symbol_values(3)[data[::-1]])}

    def extension(self, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """Length of the common text after (``way`` 1) or before (-1) the anchors of segments ``x`` and ``y``."""
        spans = self.hashes[way]
        a, b = ((self.anchor[i] if way > 0 else len(self.data) - self.anchor[i]) for i in (x, y))
        low, high = np.zeros(len(x), np.int64), np.minimum(self.room[way][x], self.room[way][y])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = spans.of(a, a + middle) == spans.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def verified(self, x: np.ndarray, y: np.ndarray, common: np.ndarray, way: int) -> np.ndarray:
        """``common`` cut at the first byte that differs after all."""
        step = ranges(np.zeros(len(x), np.int64), common)
        a, b = (np.repeat(self.anchor[i] - (way < 0), common) + way * step for i in (x, y))
        wrong = np.flatnonzero(self.data[a] != self.data[b])
        pair = np.repeat(np.arange(len(x)), common)[wrong]
        common = common.copy()
        np.minimum.at(common, pair, step[wrong])
        return common

    def before(self, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """Whether the text of ``x`` sorts before that of ``y``; equal ones do not."""
        common = self.extension(x, y, way)
        more = common < self.room[way][y]
        both = more & (common < self.room[way][x])
        a, b = (np.clip(self.anchor[i] + (common if way > 0 else -common - 1), 0, len(self.data) - 1) for i in (x, y))
        return np.where(both, self.data[a] < self.data[b], more)

    def sort(self, groups: np.ndarray, way: int) -> np.ndarray:
        """Segment numbers in suffix order within each group; ``groups`` are ascending group numbers."""
        n = len(groups)
        order = np.arange(n)
        first = np.searchsorted(groups, groups)
        size = np.searchsorted(groups, groups, side="right") - first
        width = 1
        while (busy := np.flatnonzero(size > width)).size:
            own = busy - first[busy]
            run = own // width
            other = first[busy] + (run ^ 1) * width
            low, high = np.minimum(other, first[busy] + size[busy]), np.minimum(other + width, first[busy] + size[busy])
            left, start = run % 2 == 0, low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                x, y = order[busy[open_]], order[middle]
                after = np.where(left[open_], self.before(y, x, way), ~self.before(x, y, way))
                low[open_], high[open_] = np.where(after, middle + 1, low[open_]), np.where(after, high[open_], middle)
            moved = order.copy()
            moved[first[busy] + run // 2 * 2 * width + own % width + low - start] = order[busy]
            order, width = moved, width * 2
        return order


def equal_windows(segments: Segments, groups: np.ndarray, counts: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each distance of the anchor from a window's start: the segments with such a window, the first of
    the segments with an equal one, and how many there are."""
    n = len(groups)
    blocks = []
    for way in (1, -1):
        order = segments.sort(groups, way)
        common = segments.verified(order[1:], order[:-1], segments.extension(order[1:], order[:-1], way), way)
        common[groups[order[1:]] != groups[order[:-1]]] = -1
        blocks.append((order, np.append(-1, common)))
    most = segments.room[-1]
    least = most - counts + 1
    for distance in range(int(least.min()), int(most.max()) + 1):
        here = np.flatnonzero((least <= distance) & (distance <= most))
        if len(here) < 2:
            if len(here):
                yield distance, here, here, np.ones(1, np.int64)
            continue
        key = np.zeros(n, np.int64)
        for (order, common), need in zip(blocks, (window - distance, distance)):
            part = np.empty(n, np.int64)
            part[order] = np.cumsum(common < need)
            key = key * (n + 1) + part
        _, first, back, times = np.unique(key[here], return_index=True, return_inverse=True, return_counts=True)
        yield distance, here, here[first][back], times[back]


def _repeats(rows: pa.Table, window: int) -> pa.RecordBatch | None:
    """Runs of repeated windows of some whole groups; for split groups also one row per distinct window."""
    column = rows.column("body").combine_chunks()
    ends = np.cumsum(np.asarray(pc.binary_length(column)).astype(np.int64))
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    ids, place, anchor = (np.asarray(rows.column(c)) for c in ("id", "place", "anchor"))
    split = np.asarray(rows.column("parts")) > 1
    begin = np.append(0, ends[:-1])
    keys = np.stack([np.asarray(rows.column("gram")), np.asarray(rows.column("part")).astype(np.int64)])
    groups = np.cumsum(np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    counts = ends - begin - window + 1
    base = np.append(0, np.cumsum(counts))
    found = np.zeros(base[-1], bool)
    open_: list[tuple[np.ndarray, np.ndarray]] = []
    segments = Segments(data, begin, begin + anchor, ends)
    for distance, here, first, times in equal_windows(segments, groups, counts, window):
        found[base[here] + anchor[here] - distance] = times > 1
        lone = here[(first == here) & split[here]]
        open_.append((lone, anchor[lone] - distance))
    edge = np.zeros(len(found) + 1, bool)
    edge[base] = True
    starts = np.flatnonzero(found & (edge[:-1] | ~np.append(False, found[:-1])))
    stops = np.flatnonzero(found & (edge[1:] | ~np.append(found[1:], False))) + 1
    own = np.searchsorted(base, starts, side="right") - 1
    run_place = place[own] + starts - base[own]
    lone, offset = (np.concatenate(x) for x in zip(*open_))
    at = begin[lone] + offset
    lanes = [mixed(SpanHash(symbol_values(lane)[data]).of(at, at + window)).view(np.int64) for lane in (1, 2)] if len(at) else [at, at]
    settled = -found[base[lone] + offset].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[own], ids[lone]])), pa.array(np.concatenate([run_place, place[lone] + offset]).astype(np.int32)),
         pa.array(np.concatenate([(stops - starts).astype(np.int32), settled])),
         pa.array(np.concatenate([mixed(ids[own].view(np.uint64)).view(np.int64), lanes[0]])), pa.array(np.concatenate([run_place, lanes[1]]))],
        names=["id", "place", "n", "h1", "h2"])


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, window: int = 400, gram: int = 16, cells: int = 1 << 26, frequent: int = 4096,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts elsewhere in the corpus.

    Returns the input's columns plus ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes`` (the rest, joined; a cut may split a character). Input columns of those names are
    replaced. Anchors counted ``frequent`` times or more are split over groups of about half as many segments.
    Strings are judged on the input, may overlap and never cross texts. NULL and empty texts have
    no bytes. Ids must be unique; one may be NULL. An empty table gives an empty result.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes", "_key", "_cuts")
    docs = docs.withColumn("_key", F.coalesce(F.col(id_column).cast("long"), F.lit(SMALLEST_ID)))
    sketch = repeat_sketch(docs, text_column, lambda texts: anchored_runs(texts, window, gram)[0], cells, frequent=frequent)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_column):
            grams, row, begin, counts, anchor = anchored_runs(texts, window, gram)
            likely = sketch.may_repeat(grams)
            grams, row, begin, counts, anchor = (x[likely] for x in (grams, row, begin, counts, anchor))
            keys = np.asarray(texts.rows.column(texts.rows.schema.get_field_index("_key")))[row]
            estimate = sketch.estimates(grams)
            parts = np.where(estimate >= frequent, 2 * estimate // frequent, 1)
            part = mixed(keys.view(np.uint64) + (begin - texts.offsets[row]).astype(np.uint64)) % parts.astype(np.uint64)
            size = counts + window - 1
            body = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)), pa.py_buffer(texts.data[ranges(begin, size)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(part.astype(np.int32)), pa.array(parts.astype(np.int32)), pa.array(keys),
                 pa.array((begin - texts.offsets[row]).astype(np.int32)), pa.array((anchor - begin).astype(np.int32)), body],
                names=["gram", "part", "parts", "id", "place", "anchor", "body"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for k in range(0, len(batch), 1024):
                held.append(batch.slice(k, 1024))
                if sum(map(len, held)) >= BATCH_ROWS:
                    table = pa.Table.from_batches(held)
                    grams, part = np.asarray(table.column("gram")), np.asarray(table.column("part"))
                    last = np.flatnonzero((grams != grams[-1]) | (part != part[-1]))
                    if len(last):  # the last group may go on in the next batch
                        yield _repeats(table.slice(0, last[-1] + 1), window)
                        held = table.slice(last[-1] + 1).to_batches()
        if held:
            yield _repeats(pa.Table.from_batches(held), window)

    rows = docs.select("_key", text_column).mapInArrow(segments, "gram long, part int, parts int, id long, place int, anchor int, body binary")
    repeats = rows.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(compare, ROWS)
    total = F.count("*").over(Window.partitionBy("h1", "h2"))
    cuts = (repeats.withColumn("total", total).where((F.col("n") > 0) | ((F.col("n") == 0) & (F.col("total") > 1)))
            .select(F.col("id").alias("_key"), (F.shiftleft(F.col("place").cast("long"), 32) + F.greatest("n", F.lit(1))).alias("cut"))
            .groupBy("_key").agg(F.collect_list("cut").alias("_cuts")))

    schema = T.StructType([f for f in docs.schema if f.name != "_key"]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_bytes", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_column):
            column = texts.rows.column(texts.rows.schema.get_field_index("_cuts"))
            row = np.repeat(np.arange(len(texts)), np.asarray(column.value_lengths().fill_null(0)))
            packed = np.asarray(column.flatten())
            start = texts.offsets[row] + (packed >> 32)
            depth = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + (packed & 0xFFFFFFFF) + window - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            edge = np.zeros(len(gone) + 1, bool)
            edge[texts.offsets] = True
            runs = gone & (edge[:-1] | ~np.append(False, gone[:-1])[:len(gone)])
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[texts.offsets]) for x in (gone, runs))
            kept = np.append(0, np.cumsum(~gone))[texts.offsets].astype(np.int32)
            added = {"n_bytes": pa.array(np.diff(texts.offsets)), "n_removed": pa.array(removed), "n_spans": pa.array(spans),
                     "kept_bytes": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(kept), pa.py_buffer(texts.data[~gone])])}
            yield pa.RecordBatch.from_arrays([added[f.name] if f.name in added else texts.rows.column(texts.rows.schema.get_field_index(f.name))
                                              for f in schema], names=schema.names)

    return docs.join(cuts.hint("shuffle_hash"), "_key", "left").mapInArrow(cut, schema)


def run_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as parts of repeated 400-byte strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(spark, docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
