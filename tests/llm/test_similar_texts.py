"""Similar-text groups against all pairs compared one by one, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

import numpy as np
import pyarrow as pa

from strata.llm import similar_texts
from strata.llm.similar_texts import parity_marks, similar_text_groups
from strata.session import arrow_rows
from tests.conftest import data_dir


def plain(rows, size, percent):
    """All pairs compared: {id: (set size, smallest linked id)}."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, found in sets.items():
        for s in found:
            holders.setdefault(s, []).append(i)
    for i, found in sorted(sets.items()):
        common = {}
        for s in found:
            for j in holders[s]:
                common[j] = common.get(j, 0) + (j < i)
        for j, c in common.items():
            if c and 100 * c >= percent * (len(found) + len(sets[j]) - c):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_all_pairs(spark, percent):
    rng = random.Random(percent)
    rows, i = [(0, None), (1, ""), (2, "  "), (3, "one two"), (4, "One TWO"), (5, "one two three"), (6, "x " * 90), (7, "x " * 80)], 10
    for size in (1, 4, 5, 8, 11, 12, 19, 30, 40, 75, 140, 260, 300):
        base = [str(rng.randrange(500)) for _ in range(size)]
        for edits in range(13):
            words = list(base)
            for _ in range(edits * size // 130 + edits % 2):
                words[rng.randrange(len(words))] = str(rng.randrange(10**6))
            rows.append((i, " ".join(words[rng.randrange(2):] + ["end"] * rng.randrange(3))))
            i += 1
    rng.shuffle(rows)
    docs = spark.createDataFrame([(a, b, "clash") for a, b in rows], "doc_id long, text string, component string").repartition(4)
    got = similar_text_groups(spark, docs, shingle=4, percent=percent, cells=1 << 20)
    assert {r.id: (r.n_shingles, r.component) for r in got.collect()} == plain(rows, 4, percent)


def test_empty_table(spark):
    assert similar_text_groups(spark, spark.createDataFrame([], "doc_id long, text string"), cells=1 << 20).count() == 0


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = similar_text_groups(spark, docs, shingle=4, percent=85)
    assert {r.id: (r.n_shingles, r.component) for r in got.collect()} == plain(rows, 4, 85)


def test_marks_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(4)
    for size in (0, 1, 40, 3000):
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        two = np.concatenate([one[size // 5:], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64)])
        marks = parity_marks(np.concatenate([one, two]), np.cumsum([0, len(one), len(two)]))
        bits = sum(int(x).bit_count() for x in (marks[0] ^ marks[1]).view(np.uint64))
        assert bits <= size // 5 + size // 7 and (size != 40 or bits > 5)


def test_only_prefixes_of_several_texts_become_rows():
    keys = np.array([5, 9, 9, 5 + (1 << 62), 7 + (1 << 62), 7 + (1 << 62)], np.uint64)
    entries = np.zeros(6, similar_texts.ENTRY)
    entries["key"], entries["id"], entries["own"], entries["keys"] = keys & np.uint64(0xFFFFFFFF), [1, 1, 2, 2, 3, 3], [4, 4, 1, 1, 2, 2], 3
    halves = [similar_texts.packed_prefixes([(keys[at], entries[at])]) for at in (slice(0, 2), slice(2, 6))]
    rows = pa.Table.from_batches(similar_texts.shared_prefixes(iter(halves))).to_pylist()
    assert [(r["id"], r["keys"], r["a"]) for r in rows] == [(2, 3, 2), (1, 3, 2)]  # 5 occurs once in each bucket, 7 in one text alone
    assert len({r["key"] for r in rows}) == 1


def test_texts_meet_at_few_of_their_common_prefixes(spark):
    rng = random.Random(9)
    keys = {i: rng.sample(range(600), 500) for i in range(12)} | {20: [7, 9, 700], 21: [700, 701], 22: [701]}
    rows = spark.createDataFrame([(k, i) for i, found in keys.items() for k in found], "key long, id long")
    rows = rows.join(similar_texts.shown_prefixes(rows), "id").selectExpr("key", "id", "shown[cast(key % 2 AS int)] AS shown")
    one, two = (rows.selectExpr("key", f"id AS {x}", f"shown AS shown_{x}") for x in "ab")
    met = [(r.a, r.b, r.key % 2) for r in similar_texts.meeting_texts(one, two, "a < b").collect()]
    assert set(met) == {(a, b, k % 2) for a in keys for b in keys if a < b for k in set(keys[a]) & set(keys[b])}
    assert len(met) < 2 * len(set(met))  # about 400 times as many prefixes are shared


def test_long_texts_go_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(3000).selectExpr("id", "'text' AS text").coalesce(1)
    with arrow_rows(spark, 1000):
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long").toArrow()
    assert max(sizes.column("n").to_pylist()) == 1000 and spark.conf.get(name) == before


def test_pairs_that_share_a_prefix_of_another_order(spark):
    prefixes = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 12), (3, 10), (3, 12), (4, 13)], "key long, id long")
    pairs = spark.createDataFrame([(10, 11), (11, 12), (10, 12), (10, 13), (11, 13)], "a long, b long")
    assert sorted(map(tuple, similar_texts.sharing_prefixes(pairs, prefixes).collect())) == [(10, 11), (10, 12), (11, 12)]


def test_sets_of_different_long_texts_are_not_compared(spark):
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 63, 3000, dtype=np.uint64))
    sets = {1: base, 2: base[150:], 3: np.append(base[:900], rng.integers(0, 1 << 63, 2100, dtype=np.uint64)), 4: base[:900]}
    rows = [(i, found.view(np.int64).tolist(), similar_texts.long_text_marks(found, np.array([0, len(found)])).to_pylist()[0]) for i, found in sets.items()]
    stored = spark.createDataFrame(rows, "id long, shingles array<long>, marks array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (1, 4)], "a long, b long")
    # The short text has no marks of its own, so it is left to the comparison of whole sets.
    assert sorted(map(tuple, similar_texts.not_too_different(pairs, stored, 85).collect())) == [(1, 2), (1, 4)]
