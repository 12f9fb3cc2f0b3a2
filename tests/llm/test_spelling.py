"""Spelling variants against a comparison of all pairs, on small texts made up for the test and on a whole table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import spelling
from strata.llm.spelling import spelling_variants
from tests.conftest import data_dir


def plain(texts, min_length=6, min_count=5, ratio=5):
    """The rule by way of a word's letters left out one at a time."""
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    count = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", lower(text)))
    words = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    shorter, gaps, near = defaultdict(set), defaultdict(set), defaultdict(set)
    for w in words:
        for k in range(len(w)):
            shorter[w[:k] + w[k + 1:]].add(w)
            gaps[w[:k], w[k + 1:]].add(w)
    for less, longer in [*shorter.items(), *((None, group) for group in gaps.values())]:
        for w in longer:
            near[w] |= (longer if less is None else {less} & words.keys()) - {w}
            if less in words:
                near[less].add(w)
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [50, 40_000])
def test_matches_all_pairs_on_odd_rows(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(spelling, "SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    texts = [None, "", " .", "Straße straße STRAßE strasse × ÷", "abc" * 400]
    for _ in range(300):
        stem = "".join(rng.choice("abcé") for _ in range(rng.randrange(2, 7)))
        texts.append(rng.choice(" .1\n").join([stem] * rng.choice([1, 2, 5, 30, 200])))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    for least in ((3, 1, 2), (2, 2, 5)):
        got = spelling_variants(docs, *least).collect()
        assert sorted(map(tuple, got)) == plain(texts, *least)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_forms_lead_to_the_root(spark):
    counts = {"walkin": 2, "walking": 20, "walkings": 200, "talkings": 2000, "talkingly": 1}
    docs = spark.createDataFrame([(f"{w} " * n,) for w, n in counts.items()], "text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(docs, min_count=1).collect()}
    assert got == {"walkin": ("walking", "talkings"), "walking": ("walkings", "talkings"), "walkings": ("talkings", "talkings"),
                   "talkings": (None, "talkings"), "talkingly": (None, "talkingly")}


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert sorted(map(tuple, spelling_variants(docs).collect())) == plain([r.text for r in docs.collect()])
