"""Groups of texts whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100.

Candidates come from prefix filters under several global token orders. Each order sorts the shingles of a text
by a hash of its own, those that occur once in the corpus first and common ones last. Similar texts lack few of
each other's shingles, so the first few (a share of the text's size) of both have one in common, under every order.
Only pairs that pass the filters of all orders are compared, and no similar pair is lost.

* Which shingles count as common only steers the orders. Any choice gives the same groups.
* A count-min sketch of a fixed share of all shingles tells those that occur once. They match nothing, so a text whose
  first few all do is compared with none, and two texts have at most the other shingles of either in common.
* The first few of all texts travel packed, 16 bytes each, and meet in buckets. Only those that several texts have
  become rows.
* Equal sets are joined first and go on as one.
* Each text has a few numbers whose bits are turned by its shingles. Texts whose bits differ too much can't be
  similar, so most pairs that only share a passage go no further than the join.
* Whole sets are spelled out only for the texts of candidate pairs.
* Each prefix has a pivot, the text in it with the fewest shingles of its own. Texts that share most of their
  prefixes with a pivot are compared with that one first.
  Those that this links need no further comparison among themselves; only pairs from different components
  follow, so groups of near copies are not expanded into all pairs.
* Similar texts share hundreds of prefixes. Each text shows its first few, and two texts meet only at prefixes before which
  they don't see another common one. So they meet at the first they share, and seldom again.
* Texts meet under the first order only, since each brings its numbers to every prefix. The few pairs that are left are
  looked up under the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components, stored
from strata.llm.sketch import RepeatSketch, id_sketch, repeat_sketch
from strata.llm.spans import SpanHash, Texts, mixed, ranges, symbol_values, text_slices
from strata.session import arrow_rows

MARKS = 8
LONG, LONG_MARKS = 1000, 128  # shingles of a long text, and its marks
ORDERS = 2
SHOWN = 8  # prefixes of each order that a text shows
COUNTED = 4  # one shingle in so many is counted by the sketch
BUCKETS = 1 << 14
MOST_ENTRIES = 1 << 19
ENTRY = np.dtype([("key", "<u4"), ("id", "<i8"), ("own", "<u2"), ("keys", "<u2")])


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and where each row's begin (one more than rows)."""
    starts, ends, firsts = texts.words()
    words = SpanHash(mixed(SpanHash(symbol_values(0, lower=True)[texts.data]).of(starts, ends)))
    n = np.diff(firsts)
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = ranges(firsts[:-1], counts)
    row = np.repeat(np.arange(len(texts)), counts)
    found = mixed(words.of(first, np.minimum(first + size, firsts[row + 1])))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def common_shingles(docs: DataFrame, shingle: int, least: int = 4, most: int = 1 << 20) -> np.ndarray:
    """Shingles that ``least`` texts of some task share, ascending; the ``most`` frequent ones if there are more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def frequent() -> pa.RecordBatch:
            each, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(each[times >= least].view(np.int64)), pa.array(times[times >= least])], names=["hash", "n"])

        for texts in text_slices(batches):
            held.append(shingle_sets(texts, shingle)[0])
            if sum(map(len, held)) > 1 << 20:
                yield frequent()
                held.clear()
        if held:
            yield frequent()

    found = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "hash").limit(most).select("hash").toArrow()
    return np.sort(np.asarray(rows.column(0).combine_chunks()).view(np.uint64))


def order_prefixes(found: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each text under each order, without those that occur once: row numbers and hashes.

    The lowest bits of a hash tell the order.
    """
    n = np.diff(bounds)
    row = np.repeat(np.arange(len(n)), n)
    last = np.zeros(len(found), bool)
    if len(common):
        last = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
    size = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
    rows, keys = [], []
    for turn in range(ORDERS):
        place = (mixed(found + np.uint64(turn + 1)) >> np.uint64(2)) | ((repeated.astype(np.uint64) + (repeated & last)) << np.uint64(62))
        first = np.lexsort((place, row))[ranges(bounds[:-1], size)]
        first = first[repeated[first]]
        rows.append(row[first])
        keys.append(mixed(found[first]) // np.uint64(ORDERS) * np.uint64(ORDERS) + np.uint64(turn))
    return np.concatenate(rows), np.concatenate(keys)


def counted_shingles(found: np.ndarray) -> np.ndarray:
    """Which shingles the sketch counts: by their hash, so the same ones in every text."""
    return mixed(found + np.uint64(55)) % np.uint64(COUNTED) == 0


def packed_prefixes(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Entries by bucket: the highest bits of a key tell the bucket, the lowest 32 stay in the entry."""
    keys, entries = (np.concatenate(x) for x in zip(*parts))
    bucket = (keys >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, body = bucket[order], entries[order]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    return pa.RecordBatch.from_arrays([pa.array(bucket[bounds[:-1]]), pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * ENTRY.itemsize).astype(np.int32)), pa.py_buffer(body.tobytes())])], names=["bucket", "entries"])


def _met(bucket: int, bodies: list[bytes]) -> pa.RecordBatch:
    """The entries of one bucket whose key several texts have, each with the key's pivot."""
    found = np.frombuffer(b"".join(bodies), ENTRY)
    found = found[np.lexsort((found["id"], found["own"], found["key"]))]
    first = np.flatnonzero(np.append(True, found["key"][1:] != found["key"][:-1]))
    sizes = np.diff(np.append(first, len(found)))
    pivot = np.repeat(found["id"][first], sizes)
    several = np.repeat(np.logical_or.reduceat(found["id"] != pivot, first), sizes)
    found, pivot = found[several], pivot[several]
    return pa.RecordBatch.from_arrays([pa.array(found["key"].astype(np.int64) | bucket << 32), pa.array(found["id"].copy()), pa.array(found["keys"].astype(np.int32)), pa.array(pivot)],
                                      names=["key", "id", "keys", "a"])


def shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, id, keys, a`` from packed entries sorted by bucket; one bucket is held at a time."""
    bucket, bodies = None, []
    for batch in batches:
        for now, body in zip(*(column.to_pylist() for column in batch.columns)):
            if now != bucket and bodies:
                yield _met(bucket, bodies)
                bodies = []
            bucket = now
            bodies.append(body)
    if bodies:
        yield _met(bucket, bodies)


def parity_marks(found: np.ndarray, bounds: np.ndarray, marks: int = MARKS) -> np.ndarray:
    """``marks`` numbers per text, whose bits tell for each of as many classes of shingles whether the text has an odd number of them.

    Every shingle that only one of two texts has turns one bit, so the texts differ in at least as many shingles as bits.
    """
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = row * (64 * marks) + (mixed(found + np.uint64(77)) % np.uint64(64 * marks)).astype(np.int64)
    odd = np.bincount(place, minlength=(len(bounds) - 1) * 64 * marks) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, marks)


def long_text_marks(found: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``LONG_MARKS`` parity marks of each long text, NULL for others: long texts turn all bits of a few marks, so those tell nothing."""
    return pa.array([parity_marks(found[a:b], np.array([0, b - a]), LONG_MARKS)[0] if b - a >= LONG else None for a, b in zip(bounds[:-1], bounds[1:])],
                    pa.list_(pa.int64()))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


def _texts_of(batches: Iterator[pa.RecordBatch], ids: RepeatSketch) -> Iterator[Texts]:
    """The texts whose id (first column) may be among ``ids``."""
    for batch in batches:
        yield from text_slices(iter([batch.filter(pa.array(ids.may_repeat(mixed(np.asarray(batch.column(0)).view(np.uint64)))))]))


def shown_prefixes(prefixes: DataFrame) -> DataFrame:
    """``id, shown``: for each order the ``SHOWN`` smallest keys of each text, ascending."""
    turn = F.pmod("key", F.lit(ORDERS))
    smallest = [F.slice(F.array_sort(F.collect_set(F.when(turn == k, F.col("key")))), 1, SHOWN) for k in range(ORDERS)]
    return prefixes.groupBy("id").agg(F.array(*smallest).alias("shown"))


def meeting_texts(one: DataFrame, two: DataFrame, condition: str) -> DataFrame:
    """Pairs of rows with the same ``key`` for which ``condition`` holds, without most repetitions of a pair.

    ``shown_a`` and ``shown_b`` hold keys of the same order. Texts that both show a smaller common key meet there. At
    their smallest common key they always meet, so no pair is lost. ``condition`` must be the same at every key of a pair.
    """
    return one.join(two, "key").where(condition).where("coalesce(array_min(array_intersect(shown_a, shown_b)) >= key, true)")


def sharing_prefixes(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts have a ``key`` of ``prefixes`` in common. Only the keys of texts in pairs are compared."""
    one, two = (pairs.join(prefixes.select("key", F.col("id").alias(x)), x).select("a", "b", "key") for x in "ab")
    return one.join(two, ["a", "b", "key"], "left_semi").select("a", "b").distinct()


def not_too_different(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` without those of long texts whose marks show that they can't be similar."""
    one, two = (sets.select(F.col("id").alias(x), F.size("shingles").alias(f"n_{x}"), F.col("marks").alias(f"marks_{x}")) for x in "ab")
    differing = "aggregate(zip_with(marks_a, marks_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    return (pairs.join(two, "b").join(one, "a")
            .where(f"coalesce({100 + percent} * {differing} <= {100 - percent} * (n_a + n_b), true)").select("a", "b").distinct())


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough. Of all sets only those of some ``a`` are sent to meet the others."""
    firsts = sets.join(pairs.select(F.col("a").alias("id")).distinct(), "id", "left_semi")
    one = firsts.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    return (pairs.join(two, "b").join(one, "a")
            .where(100 * common >= percent * (F.size("one") + F.size("two") - common)).select("a", "b"))


def similar_text_groups(spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80,
                        id_column: str = "doc_id", text_column: str = "text", cells: int = 1 << 28) -> DataFrame:
    """``id, n_shingles, component``: every document with the smallest id it is linked to, also over others.

    A set holds the distinct ``shingle``-word sequences of the text with A-Z in lower case; a shorter text
    is one sequence. Texts link when ``100 * common >= percent * all`` of their shingles. NULL, empty and
    blank texts have no shingles and link with nothing, as do rows without an id. Rows that share an id are
    one document with the links of each. Other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    with arrow_rows(spark, 1000):
        return _groups(spark, docs, shingle, percent, cells)


def _groups(spark: SparkSession, docs: DataFrame, shingle: int, percent: int, cells: int) -> DataFrame:
    """:func:`similar_text_groups` of ``id, text``. What reads texts is stored before this returns."""
    common = spark.sparkContext.broadcast(common_shingles(docs, shingle))

    def counted(texts: Texts) -> np.ndarray:
        found = shingle_sets(texts, shingle)[0]
        return found[counted_shingles(found)]

    sketch = repeat_sketch(docs, "text", counted, cells, lanes=1)

    def may_match(found: np.ndarray) -> np.ndarray:
        repeated = np.ones(len(found), bool)
        known = np.flatnonzero(counted_shingles(found))
        repeated[known] = sketch.may_repeat(found[known])
        return repeated

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            found, bounds = shingle_sets(texts, shingle)
            matching = np.append(0, np.cumsum(may_match(found)))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found + np.uint64(k)))]) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column(texts.rows.schema.get_field_index("id")), pa.array(np.diff(bounds)), pa.array(matching[bounds[1:]] - matching[bounds[:-1]]),
                 *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums), *map(pa.array, parity_marks(found, bounds).T.copy())],
                names=["id", "n", "m", "h1", "h2", *marks])

    marks = [f"mark{k}" for k in range(MARKS)]
    every = stored(docs.mapInArrow(describe, "id long, n long, m long, h1 long, h2 long, " + ", ".join(f"{mark} long" for mark in marks)), "shingle-sets")
    live = every.where("id is not null and n > 0")
    same = ["n", "h1", "h2"]
    equal = stored(live.groupBy(*same).agg(F.min("id").alias("a"), F.count("*").alias("rows")), "equal-sets")
    copies = live.select("id", *same).join(equal.where("rows > 1"), same).select("a", F.col("id").alias("b")).where("a < b")
    firsts = id_sketch(equal.select("a"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for texts in _texts_of(batches, firsts):
            found, bounds = shingle_sets(texts, shingle)
            repeated = may_match(found)
            rows, keys = order_prefixes(found, bounds, percent, common.value, repeated)
            entries = np.empty(len(rows), ENTRY)
            entries["key"], entries["id"] = keys & np.uint64(0xFFFFFFFF), np.asarray(texts.rows.column(0))[rows]
            own = np.bincount(np.repeat(np.arange(len(texts)), np.diff(bounds))[~repeated], minlength=len(texts))
            entries["own"], entries["keys"] = (np.minimum(x, 65535)[rows] for x in (own, np.bincount(rows, minlength=len(texts))))
            parts.append((keys, entries))
            held += len(rows)
            if held >= MOST_ENTRIES:
                yield packed_prefixes(parts)
                parts, held = [], 0
        if held:
            yield packed_prefixes(parts)

    packed = docs.where("id is not null").mapInArrow(prefixes, "bucket int, entries binary")
    shared = stored(packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(shared_prefixes, "key long, id long, keys int, a long"), "prefixes")

    orders = [shared.where(F.pmod("key", F.lit(ORDERS)) == turn) for turn in range(ORDERS)]

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidates")
        wanted = id_sketch(pairs.select("a").union(pairs.select("b")).distinct())

        def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in _texts_of(batches, wanted):
                found, bounds = shingle_sets(texts, shingle)
                yield pa.RecordBatch.from_arrays([texts.rows.column(0), _lists(found, np.diff(bounds)), long_text_marks(found, bounds)], names=["id", "shingles", "marks"])

        sets = stored(docs.where("id is not null").mapInArrow(spell_out, "id long, shingles array<long>, marks array<long>"), "shingles")
        return _similar_pairs(stored(not_too_different(pairs, sets, percent), "close-candidates"), sets, percent)

    # Only pairs that look like copies are tried first. The others are compared below, unless their texts end up linked.
    stars = (shared.where("id <> a").groupBy("a", F.col("id").alias("b")).agg(F.count("*").alias("filters"), F.max("keys").alias("keys"))
             .where("2 * filters >= keys").select("a", "b"))
    links = stored(verified(stars).union(copies), "links")
    parts = connected_components(links)

    placed = orders[0].drop("a").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    only = live.groupBy("id").agg(*[F.when(F.count("*") == 1, F.first(mark)).alias(mark) for mark in ("n", "m", *marks)])  # of rows that share an id none
    open_ = stored(placed.join(mixed_keys, "key", "left_semi").join(only.join(shown_prefixes(orders[0]), "id"), "id").withColumn("shown", F.col("shown")[0]), "open-prefixes")
    one, two = (open_.select("key", F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("m").alias(f"m_{x}"), F.col("component").alias(f"c_{x}"),
                             F.col("shown").alias(f"shown_{x}"), *[F.col(mark).alias(f"{mark}_{x}") for mark in marks]) for x in "ab")
    # Similar sets differ in few shingles, so in few marks; most pairs that only share a passage end here.
    differing = " + ".join(f"bit_count({mark}_a ^ {mark}_b)" for mark in marks)
    alike = (f"c_a < c_b and coalesce(100 * least(m_a, m_b) >= {percent} * (n_a + n_b - least(m_a, m_b)), true)"
             f" and coalesce({100 + percent} * ({differing}) <= {100 - percent} * (n_a + n_b), true)")
    cross = stored(meeting_texts(one, two, alike).select("a", "b").distinct(), "meetings")
    for others in orders[1:]:
        cross = sharing_prefixes(cross, others)
    parts = connected_components(links.union(verified(cross)))
    return (every.groupBy("id").agg(F.max("n").alias("n_shingles")).join(parts, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def run_similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 4-word shingles at a Jaccard similarity of 0.85: id, set size and smallest linked id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_text_groups(spark, docs, shingle=4, percent=85).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
