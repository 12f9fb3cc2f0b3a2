"""Language identification: held-out accuracy, exact marginals, and odd texts made up for the test."""

from __future__ import annotations

import itertools

import numpy as np

from strata.llm import language
from strata.llm.language import identify_languages, run_identified_languages, word_probabilities
from tests.conftest import data_dir


def test_forward_backward_equals_the_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 3)
    rng = np.random.default_rng(0)
    firsts = np.array([0, 0, 7, 8, 13])
    scores, change = rng.standard_normal((13, 2)), rng.standard_normal((2, 2))
    found = word_probabilities(scores, change, firsts)
    for a, b in zip(firsts[:-1], firsts[1:]):
        total = np.zeros((b - a, 2))
        for path in itertools.product(range(2), repeat=b - a):
            if path:
                start = np.log(np.exp(change[:, path[0]]).sum())
                weight = np.exp(start + sum(scores[a + k, x] for k, x in enumerate(path)) + sum(change[x, y] for x, y in zip(path, path[1:])))
                for k, x in enumerate(path):
                    total[k, x] += weight
        if b > a:
            assert np.allclose(found[a:b], total / total.sum(axis=1, keepdims=True))


def test_odd_rows(spark):
    texts = [None, "", "  ", "123 !?", "日本", "the house and the garden " * 3, "das haus und der garten " * 3, "the house is big " * 3000]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    rows += [(100 + i, w * (i % 7 + 1), lang, "y") for i in range(20) for lang, w in (("en", "the garden is in the house and big "), ("de", "der garten ist in das haus und gross "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.id: r for r in identify_languages(spark, docs).collect() if r.id < 100}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and got[4].lang_pred in ("de", "en")
    assert [got[i].lang_pred for i in (5, 6, 7)] == ["en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(spark, docs).collect()] == ["und"]
    assert identify_languages(spark, docs.limit(0)).count() == 0


def test_held_out_accuracy(spark):
    path = data_dir("sf0.1")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in run_identified_languages(spark, path).collect() if r.held_out]
    assert len(rows) > 1500 and np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.98
