"""Document fingerprints: equality, edits found, and the neighbour rule, on texts made up for the test."""

from __future__ import annotations

import hashlib

from strata.llm.fingerprints import differing_branch, fingerprint, fingerprint_edits, likeness
from tests.conftest import data_dir


def test_edits_are_found_in_their_branch():
    text = "One. Two. Three.\nFour. Five.\n\nSix. Seven.\nEight. Nine. Ten."
    changed = fingerprint(text.replace("Nine", "99"))
    assert fingerprint(text) == fingerprint(str(text)) and likeness(fingerprint(text), fingerprint(text)) == 1
    assert differing_branch(fingerprint(text), changed) == (1, 1, 1)
    assert differing_branch(changed, changed) is None
    assert 0.8 <= likeness(fingerprint(text), changed) < 1
    assert likeness(fingerprint(text), fingerprint("Nothing alike")) == 0
    assert len({fingerprint(t) for t in ("", " ", "\n", "\n\n", "a", "a\n", "a.", "a..", "a\n\nb", "a\nb")}) == 10


def check(rows, texts):
    order = sorted(texts, reverse=True)
    assert sorted(r.id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.id] or ""
        after = texts[order[(order.index(r.id) + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert r.near_next == likeness(r.fingerprint, fingerprint(after)) and r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)


def test_odd_rows(spark):
    texts = {i * i - 50: t for i, t in enumerate([None, "", "é" * 7, "日本語. text", "a\nb\n\nc. d", "x" * 5000, None, "same", "same", " "])}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_chars int").repartition(3)
    check(fingerprint_edits(docs).collect(), texts)
    check(fingerprint_edits(docs.where("doc_id = -50")).collect(), {-50: None})
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    check(fingerprint_edits(docs).collect(), {r.doc_id: r.text for r in docs.collect()})
