"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; what is left of every document is a piece of 1 to
``length`` tokens. How many pieces there are of each length is a histogram of at most ``length`` numbers, so
the packing is planned on it, at any corpus size:

1. Patterns of a few lengths that fill a sequence are enumerated from the histogram.
2. Non-negative least squares finds how often to use each pattern so that together they match the histogram.
3. The counts are rounded down to what is there, and the residual pieces are packed best fit, longest first.

Pieces of equal length are interchangeable: the n-th piece of a length takes the n-th place planned for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.spans import SpanHash, ranges, symbol_values, text_slices

VOCABULARY = "word_bpe_49k.json"
MOST_WORDS = 1 << 21


class WordTokenizer:
    """Token ids of whole texts from those of their words, each distinct word encoded once.

    For vocabularies whose tokens never cross white space. A Python worker keeps its tokenizer and the words
    it has seen for its next tasks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.slots = np.insert(self.slots, at, np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(found)))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and where each row's begin (one more than rows)."""
        starts, ends, firsts = texts.words()
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        hashes = SpanHash(symbol_values(0)[texts.data]).of(starts, ends) ^ (SpanHash(symbol_values(1)[texts.data]).of(starts, ends) << np.uint64(1))
        each, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.known, each)
        new = np.ones(len(each), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != each
        if new.any():
            body = texts.data.tobytes()
            self.learn(each[new], [body[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
            at = np.searchsorted(self.known, each)
        slots = self.slots[at][back]
        sizes = self.starts[slots + 1] - self.starts[slots]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.starts[slots], sizes)], bounds[firsts]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer for the vocabulary file ``path``."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, with_ids: bool) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` (and ``ids``) for each piece of each document of ``id, text, slot, rank``.

    ``slot`` and ``rank`` are passed on.
    """
    import zlib

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for texts in text_slices(batches, size=1 << 22):
            model = word_tokenizer(vocabulary)
            ids, bounds = model.encode(texts)
            full = np.full(len(ids) + len(texts), end_id, np.uint32)
            own = bounds + np.arange(len(bounds))
            full[ranges(own[:-1], np.diff(bounds))] = ids
            count = -(-np.diff(own) // length)
            row = np.repeat(np.arange(len(texts)), count)
            piece = ranges(np.zeros(len(texts), np.int64), count)
            start = own[row] + piece * length
            size = np.minimum(length, own[row + 1] - start)
            body = memoryview(full.astype("<u4").tobytes())
            crc = [zlib.crc32(body[4 * a:4 * (a + n)]) for a, n in zip(start.tolist(), size.tolist())]
            columns = {"id": texts.rows.column(0).take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * length),
                       "length": pa.array(size), "ids_crc32": pa.array(crc, pa.int64()),
                       "slot": texts.rows.column(2).take(pa.array(row)), "rank": texts.rows.column(3).take(pa.array(row))}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(full.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, piece int, start long, length long, ids_crc32 long, slot string, rank long" + ", ids array<int>" * with_ids
    return docs.select("id", "text", "slot", "rank").mapInArrow(pieces, schema)


def patterns(counts: np.ndarray, parts: int = 4) -> list[tuple[int, ...]]:
    """Combinations of up to ``parts`` lengths that fill a sequence as far as the lengths at hand allow.

    ``counts[n]`` is the number of pieces of length ``n``. Each length is opened with companions taken at
    fixed quantiles of the shorter lengths and closed with the longest one that still fits.
    """
    full = len(counts) - 1
    there = np.flatnonzero(counts)
    found = set()
    for first in there[::-1].tolist():
        for size in range(2, parts + 1):
            for share in np.linspace(0.15, 0.85, 5):
                pattern, room = [first], full - first
                for left in range(size - 1, 0, -1):
                    most = int(np.searchsorted(there, room, side="right"))
                    if not most:
                        break
                    pick = int(there[most - 1] if left == 1 else there[int(share * most)])
                    pattern.append(pick)
                    room -= pick
                found.add(tuple(sorted(pattern, reverse=True)))
    return sorted((p for p in found if sum(p) >= 0.98 * full), reverse=True)


def pattern_counts(counts: np.ndarray, options: list[tuple[int, ...]], sweeps: int = 30) -> np.ndarray:
    """How often to use each pattern: least squares against the histogram with no negative counts.

    Coordinate descent on ``sum((counts - used) ** 2)``; a pattern has a few lengths only, so a step is cheap.
    """
    left = counts.astype(float).tolist()
    use = [0.0] * len(options)
    norms = [sum(p.count(n) for n in p) for p in options]
    for _ in range(sweeps):
        for k, pattern in enumerate(options):
            step = max(sum(left[n] for n in pattern) / norms[k], -use[k])
            if step:
                use[k] += step
                for n in pattern:
                    left[n] -= step
    return np.array(use)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences follow each; together they hold exactly ``counts`` pieces per length."""
    left = counts.astype(np.int64).copy()
    options = patterns(left)
    use = pattern_counts(left, options)
    plan = []
    for k in np.argsort(-use, kind="stable"):
        most = min(int(left[n]) // options[k].count(n) for n in options[k])
        times = min(int(use[k]), most)
        if times > 0:
            plan.append((options[k], times))
            for n in options[k]:
                left[n] -= times
    open_: dict[int, list[list]] = {}  # room left -> [pattern, sequences]
    for n in range(len(counts) - 1, 0, -1):
        count = int(left[n])
        while count:
            room = min((r for r in open_ if r >= n), default=None)
            if room is None:
                fit = (len(counts) - 1) // n
                for size, times in ((fit, count // fit), (count % fit, 1)):
                    if size and times:
                        open_.setdefault(len(counts) - 1 - size * n, []).append([(n,) * size, times])
                break
            pattern, times = open_[room].pop()
            if not open_[room]:
                del open_[room]
            each = min(room // n, max(count // times, 1))
            used = min(times, count // each)
            if used < times:
                open_.setdefault(room, []).append([pattern, times - used])
            open_.setdefault(room - each * n, []).append([pattern + (n,) * each, used])
            count -= each * used
    return plan + [(p, t) for group in open_.values() for p, t in group]


def in_stretches(plan: list[tuple[tuple[int, ...], int]], stretches: int) -> list[tuple[tuple[int, ...], int]]:
    """The same plan dealt into ``stretches`` that follow one another, each with its share of every pattern."""
    start = [37 * i % stretches for i in range(len(plan))]  # rare patterns don't all fall into one stretch
    return [(pattern, share) for k in range(stretches) for first, (pattern, times) in zip(start, plan)
            if (share := (times * (k + 1) + first) // stretches - (times * k + first) // stretches)]


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of planned places, sorted by length: the n-th piece of a length lies in the run that covers n."""
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, sequence, offset, times))
            offset += n
        sequence += times
    length, sequence, offset, times = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    before = np.concatenate([[0], np.cumsum(times)[:-1]])
    first = before - before[np.searchsorted(length, length)] if len(length) else before
    return {"length": length, "first": first, "sequence": sequence, "offset": offset}


def pack_documents(spark: SparkSession, docs: DataFrame, length: int = 4096, vocabulary: str | None = None, end_id: int = 1,
                   with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text",
                   order_columns: tuple[str, str] | None = None, stretches: int = 64) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids``) for each piece of each document.

    A document is its token ids and ``end_id``; NULL and empty texts are ``end_id`` alone. ``vocabulary`` is the
    tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Pieces of a
    sequence lie one after the other from offset 0. Rows that share an id are packed each on its own. Other
    columns are ignored. An empty table gives an empty result.

    With ``order_columns``, a coarse one (text, many rows each) and a fine one (a number), documents keep about their order:
    the sequences form ``stretches``, and each holds the next share of the documents of every length.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    slot, rank = order_columns or (F.pmod(F.xxhash64(id_column), F.lit(4096)), F.lit(0))  # hashes spread one common length
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        *((F.col(c) if isinstance(c, str) else c).cast(kind).alias(name) for c, kind, name in ((slot, "string", "slot"), (rank, "long", "rank"))))
    pieces = stored(tokenized_pieces(named, vocabulary, length, end_id, with_ids), "pieces")

    # The n-th piece of its length: numbered within slots first, so that one common length is spread.
    sizes = pieces.groupBy("length", "slot").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("slot")) - F.col("pieces")
    sizes = sizes.select("length", "slot", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slot").orderBy("rank", "id", "piece", "ids_crc32")) - 1
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `length` rows
        counts[row["length"]] = row["count"]
    planned = plan_sequences(counts)
    plan = spark.sparkContext.broadcast(places(in_stretches(planned, stretches) if order_columns else planned))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths, ranks):
        import pandas as pd

        runs = plan.value
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        wide = np.int64(1) << np.int64(44)
        at = np.searchsorted(runs["length"] * wide + runs["first"], n * wide + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": runs["sequence"][at] + rank - runs["first"][at], "offset": runs["offset"][at]})

    numbered = pieces.withColumn("within", within).join(sizes, ["length", "slot"])
    found = numbered.withColumn("place", placed("length", F.col("within") + F.col("before")))
    return found.select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * with_ids)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(spark, docs).withColumnRenamed("id", "doc_id")
