"""Removal of word passages that already occurred earlier in the corpus.

A window is ``window`` consecutive words of one document. Every word covered by a window whose word
sequence also starts earlier (in a document with a smaller id, or earlier in the same document) goes.

1. Each task counts its windows in a count-min sketch. The task sketches are merged cell by cell; a
   cell never counts too few, so a window whose cells show one occurrence is unique. To keep sketches
   small a window is counted under its smallest-hashed ``gram`` words, once per place: equal windows
   pick the same words, so the estimate is still never too low.
2. A second pass hashes (128 bits) only the windows that the sketch estimates as repeated. A task keeps
   the first of its own equal windows and settles the others at once, so a passage copied into a third
   of the corpus sends at most one row per task to its group. Groups then find the first occurrence.
3. The settled windows return to their documents and the covered words are cut.

The merged sketch is broadcast. Its size is fixed by ``cells`` (two bits rows of ``cells`` bits: 32 MB
by default) and does not grow with the corpus; a fuller sketch lets more unique windows through to the
exact grouping, never fewer repeated ones, so the result does not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.sketch import repeat_sketch
from strata.llm.spans import SpanHash, Texts, cut_words, joined_words, mixed, ranges, sliding_min, symbol_values, text_slices

PLACE_BITS = np.uint64(24)
MOST_WINDOWS = 1 << 21
SMALLEST_ID = -(1 << 63)


def _word_windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """First word, row and offset in its row of every window, and the slice's words."""
    words = texts.words()
    counts = np.maximum(np.diff(words[2]) - window + 1, 0)
    first = ranges(words[2][:-1], counts)
    row = np.repeat(np.arange(len(texts)), counts)
    return first, row, first - words[2][row], words


def _signatures(texts: Texts, words: tuple, first: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For every window the hash of its smallest-hashed gram (high bits) and the gram's place (low bits)."""
    hashes = mixed(SpanHash(symbol_values(0)[texts.data]).of(words[0], words[1]))
    at = np.arange(len(hashes) - gram + 1)
    if not len(first):
        return np.zeros(0, np.uint64)
    grams = mixed(SpanHash(hashes).of(at, at + gram))
    places = at.astype(np.uint64) & np.uint64((1 << 24) - 1)
    return sliding_min((grams >> PLACE_BITS << PLACE_BITS) | places, window - gram + 1)[first]


def _settled(key: np.ndarray, place: np.ndarray, hashes: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over a task's windows: the first of its equal windows, and those after the first."""
    ids, rank = np.unique(key, return_inverse=True)
    where = (rank.astype(np.int64) << 32) | place
    order = np.argsort(hashes, kind="stable")
    h, m = hashes[order], more[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (m[1:] != m[:-1])])
    least = np.minimum.reduceat(where[order], np.flatnonzero(new))
    late = np.empty(len(key), bool)
    late[order] = where[order] > least[np.cumsum(new) - 1]
    return ~late, late


def _window_rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows for the grouping: one per unsettled window, and one per run of settled windows (``n`` > 0)."""
    key, place, hashes, more = (np.concatenate(x) for x in zip(*parts))
    first, late = _settled(key, place, hashes, more)
    k, p = key[late], place[late]
    order = np.lexsort((p, k))
    k, p = k[order], p[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (p[1:] > p[:-1] + 1)]) if len(k) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    runs = p[np.append(at[1:], len(p)) - 1] - p[at] + 1 if len(at) else p[:0]
    columns = [np.concatenate([hashes[first].view(np.int64), mixed(k[at].view(np.uint64)).view(np.int64)]),
               np.concatenate([more[first].view(np.int64), p[at]]),
               np.concatenate([key[first], k[at]]),
               np.concatenate([place[first], p[at]]).astype(np.int32),
               np.concatenate([np.zeros(int(first.sum()), np.int32), runs.astype(np.int32)])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["h1", "h2", "id", "place", "n"])


def remove_repeated_windows(spark: SparkSession, docs: DataFrame, window: int = 20, gram: int = 6,
                            cells: int = 1 << 27, id_column: str = "doc_id", text_column: str = "text", layout: bool = False) -> DataFrame:
    """Cut every word covered by a ``window``-word sequence that starts earlier in the corpus.

    Returns the input's columns plus ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined
    by one space, or with ``layout`` by the white space they have in the text); input columns of those names are replaced. Words are runs of anything but ASCII white
    space and compare exactly. NULL and empty texts have no words and an empty ``kept_text``. Texts
    shorter than a window are kept whole. A NULL id counts as the smallest id. Rows that share an id never
    remove each other's equal places. An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "_key", "_cuts")
    docs = docs.withColumn("_key", F.coalesce(F.col(id_column).cast("long"), F.lit(SMALLEST_ID)))

    def places(texts: Texts) -> np.ndarray:
        first, _, _, words = _word_windows(texts, window)
        found = _signatures(texts, words, first, window, gram)
        return found[np.flatnonzero(np.diff(found, prepend=~found[:1]))] >> PLACE_BITS

    sketch = repeat_sketch(docs, text_column, places, cells)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for texts in text_slices(batches, text_column):
            first, row, place, words = _word_windows(texts, window)
            if not len(first):
                continue
            likely = sketch.may_repeat(_signatures(texts, words, first, window, gram) >> PLACE_BITS)
            first, row, place = first[likely], row[likely], place[likely]
            keys = np.asarray(texts.rows.column(texts.rows.schema.get_field_index("_key")))
            lanes = [SpanHash(mixed(SpanHash(symbol_values(lane)[texts.data]).of(*words[:2]))).of(first, first + window) for lane in (1, 2)]
            parts.append((keys[row], place, *map(mixed, lanes)))
            held += len(first)
            if held >= MOST_WINDOWS:
                yield _window_rows(parts)
                parts, held = [], 0
        if held:
            yield _window_rows(parts)

    rows = docs.select("_key", text_column).mapInArrow(candidates, "h1 long, h2 long, id long, place int, n int")
    here = F.struct("id", "place")
    cuts = (rows.withColumn("first", F.min(here).over(Window.partitionBy("h1", "h2")))
            .where((F.col("n") > 0) | (here > F.col("first")))
            .select(F.col("id").alias("_key"), (F.shiftleft(F.col("place").cast("long"), 32) + F.greatest("n", F.lit(1))).alias("cut"))
            .groupBy("_key").agg(F.collect_list("cut").alias("_cuts")))

    schema = T.StructType([f for f in docs.schema if f.name != "_key"]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_column):
            words = texts.words()
            column = texts.rows.column(texts.rows.schema.get_field_index("_cuts"))
            row = np.repeat(np.arange(len(texts)), np.asarray(column.value_lengths().fill_null(0)))
            packed = np.asarray(column.flatten())
            start = words[2][row] + (packed >> 32)
            depth = np.zeros(len(words[0]) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + (packed & 0xFFFFFFFF) + window - 1, -1)
            keep = np.cumsum(depth)[:-1] == 0
            total = np.diff(words[2])
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words[2]])
            added = {"n_words": pa.array(total), "n_removed": pa.array(total - kept), "kept_text": (cut_words if layout else joined_words)(texts, words, keep)}
            yield pa.RecordBatch.from_arrays([added[f.name] if f.name in added else texts.rows.column(texts.rows.schema.get_field_index(f.name))
                                              for f in schema], names=schema.names)

    return docs.join(cuts.hint("shuffle_hash"), "_key", "left").mapInArrow(cut, schema)


def run_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier 20-word windows, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(spark, docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
