"""Source mixing against a plain calculation of the targets, on rows made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from strata.llm.mixing import run_mixed_sources, schedule_sources
from tests.conftest import data_dir


def plain_targets(sizes, most=3):
    """Share by weight, cut at the cap and share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return target


def check(rows, tolerance):
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions)
    expected = plain_targets(total)
    for s in total:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= max(tolerance * target[s], 2)


def test_odd_rows(spark):
    rows = [(i, "w " * (i * 37 % 90), s) for i, s in enumerate(["big"] * 300 + ["é"] * 40 + [None] * 50 + ["Z"] * 9 + ["a"] * 4 + [""] * 20)]
    rows += [(1000, None, "nothing"), (1001, " ", "nothing"), (1002, "", None), (1003, "w", "tiny")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    one = schedule_sources(spark, docs.repartition(3)).collect()
    assert {r.id: r.size for r in one} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    check(one, 0.02)
    again = schedule_sources(spark, docs.repartition(7)).collect()
    assert sorted(map(str, one)) == sorted(map(str, again))


def test_rows_are_sorted_and_ramps_shift_sources(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    rows = [r for r in schedule_sources(spark, docs).collect()]
    first = [r.positions[0] for r in rows if r.copies]
    assert first == sorted(first)
    mean = {s: sum(p for r in rows if r.source == s for p in r.positions) / sum(r.copies for r in rows if r.source == s) for s in "abc"}
    assert mean["a"] < mean["b"] < mean["c"] and mean["b"] == pytest.approx(0.5, abs=0.02)


def test_empty_table(spark):
    assert schedule_sources(spark, spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_whole_table(spark):
    rows = run_mixed_sources(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 1000 and all(0 <= r.taken <= 3 * r.size for r in rows)
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    check(schedule_sources(spark, docs).collect(), 0.06)  # sources of 50 documents, some of which hold a third of their words
