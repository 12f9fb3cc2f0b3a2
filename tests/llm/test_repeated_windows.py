"""Repeated word windows against a plain statement of the rule, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from strata.llm.repeated_windows import remove_repeated_windows, run_repeated_windows
from tests.conftest import data_dir


def plain(rows, window):
    """The rule, word by word: (id, words, removed, kept text) per row."""
    seen, out = {}, []
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            seen.setdefault(tuple(words[i][k:k + window]), (i, k))
    for i in sorted(words):
        gone = set()
        for k in range(len(words[i]) - window + 1):
            if seen[tuple(words[i][k:k + window])] != (i, k):
                gone.update(range(k, k + window))
        out.append((i, len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone)))
    return out


def test_matches_the_rule_on_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "été", "x y", "the", "日本"]) + str(rng.randrange(40))
    shared = [word() for _ in range(30)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "short text"), (4, "same " * 50)]
    for i in range(5, 60):
        body = [word() for _ in range(rng.randrange(60))]
        at = rng.randrange(len(body) + 1)
        rows.append((i * 7 % 997, " \n ".join(body[:at] + shared[rng.randrange(5):] + body[at:])))
    rows += [(2000, rows[-1][1]), (2001, rows[-1][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_words string").repartition(5)
    for window, gram in ((20, 6), (4, 2)):
        got = remove_repeated_windows(spark, docs, window=window, gram=gram, cells=1 << 16)
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == plain(rows, window)


def test_a_full_sketch_changes_nothing(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(str(rng.randrange(3)) for _ in range(200))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_windows(spark, docs, window=6, gram=3, cells=1 << 16)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == plain(rows, 6)


def test_layout_of_the_rest_is_kept(spark):
    passage = " ".join(f"w{k}" for k in range(25))
    rows = [(1, passage), (2, f"  One\n\ntwo é\t{passage}\nthree \n four\n"), (3, f"{passage} "), (4, None), (5, " a\n")]
    got = remove_repeated_windows(spark, spark.createDataFrame(rows, "doc_id long, text string"), layout=True).collect()
    assert {r.doc_id: r.kept_text for r in got} == {1: passage, 2: "  One\n\ntwo é\tthree \n four\n", 3: "", 4: "", 5: " a\n"}


def test_empty_table_and_null_id(spark):
    assert remove_repeated_windows(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(25)))
    got = remove_repeated_windows(spark, spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {None: 0, 1: 25}


def test_whole_table(spark):
    path = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(rows, 20)]
    assert sorted(tuple(r) for r in run_repeated_windows(spark, path).collect()) == expected
