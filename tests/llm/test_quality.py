"""Quality scoring: probabilities that add up, odd rows, and labels held against the result."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from strata.llm.quality import ORDER, chances, fit_model, gram_counts, gram_counts_of, left_out, most_used, run_scored_quality, score_quality
from tests.conftest import data_dir


def test_probabilities_add_up_to_one(spark):
    tables = most_used(fit_model(gram_counts(spark.createDataFrame([(1, "the cat sat on the mat"), (2, "the dog sat on the log"), (3, None), (4, "é")], "id long, text string"))), 1 << 20)
    for context in (b"the ", b"sat ", b"zzzz", b"\n\n\n\n", b"he l", b"xxse"):
        grams = (int.from_bytes(context) << 8) + np.arange(256)
        assert abs(chances(grams, tables).sum() - 1) < 1e-4
    likely = chances(np.array([int.from_bytes(x) for x in (b"the c", b"the q")]), tables)
    assert likely[0] > 10 * likely[1]


def plain_perplexities(trusted, texts):
    """The same model with every n-gram in a dictionary."""
    grams = lambda text: [(b"\n" * (ORDER - 1) + text)[i:i + ORDER] for i in range(len(text))]
    counts, levels = Counter(g for text in trusted for g in grams(text)), []
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            counts = Counter(g[1:] for g in counts)
        n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else 0
        off = [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 1) for k in range(3)] if all(n) else [0.5, 1.0, 1.5]
        total, rest = Counter(), Counter()
        for g, c in counts.items():
            total[g[:-1]] += c
            rest[g[:-1]] += off[min(c, 3) - 1]
        levels.append((size, counts, off, total, rest))

    def chance(gram):
        p = 1 / 256
        for size, counts, off, total, rest in reversed(levels):
            own = gram[-size:]
            if seen := total[own[:-1]]:
                c = counts[own]
                p = (c - off[min(c, 3) - 1] if c else 0) / seen + rest[own[:-1]] / seen * p
        return p

    return [np.exp(-np.mean([np.log(chance(g)) for g in grams(text)])) for text in texts]


@pytest.mark.parametrize("entries", [1 << 20, 500])
def test_every_ngram_of_varied_text_counts(spark, entries):
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 123, 4000, dtype=np.uint8)) for _ in range(90)]  # random letters: nearly every n-gram occurs once
    docs = spark.createDataFrame([(i, t.decode(), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    got = {r.id: r for r in score_quality(spark, docs, spark.range(80), entries=entries).collect()}
    learned = [texts[r.id] for r in spark.range(80).where(~left_out(F.col("id"), 5)).collect()]
    assert 50 < len(learned) < 80
    assert np.allclose([got[i].perplexity for i in range(90)], plain_perplexities(learned, texts), rtol=1e-6)


def test_counts_of_trusted_texts_are_exact_when_the_id_sketch_is_full(spark):
    docs = spark.range(-5, 60000).selectExpr("id", "concat(hex(id % 97), ' ', id % 89) text").union(spark.createDataFrame([(None, "none"), (8, None), (8, "twice")], "id long, text string"))
    ids = spark.range(0, 60000, 2)
    counts = lambda df: sorted(tuple(r) for r in df.collect())
    assert counts(gram_counts_of(docs, ids, cells=1 << 16)) == counts(gram_counts(docs.join(ids, "id", "left_semi")))


def test_trusted_texts_that_were_not_named_are_kept_as_often_as_learned_ones(spark):
    path = data_dir("sf0.1")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    good = spark.read.parquet(f"{path}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    named = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    kept = {r.id for r in score_quality(spark, docs, good.where(named)).where("keep").collect()}
    others = [r.doc_id in kept for r in good.where(~named).collect()]
    assert len(others) > 1000 and np.mean(others) > 0.985


def test_odd_rows(spark):
    good = "the cat sat on the mat and the dog sat on the log. "
    rows = [(i, good * (i % 3 + 1), "en", "x") for i in range(50)] + [(100, None, "en", "x"), (101, "", None, "x"), (102, "#$%& @@!! ]][[ " * 9, "en", "x"), (103, good * 500, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, keep string")
    ids = spark.range(50)
    got = {r.id: r for r in score_quality(spark, docs, ids).collect()}
    assert len(got) == 54 and all(got[i].keep for i in range(50)) and got[103].perplexity < 1.2
    assert not any(got[i].keep for i in (100, 101, 102)) and got[102].perplexity > 50 and got[100].perplexity is None
    assert score_quality(spark, docs.limit(0), ids).count() == 0
    assert all(r.keep == (r.perplexity is not None) for r in score_quality(spark, docs, ids.limit(0)).collect())


def test_separates_labelled_documents(spark):
    path = data_dir("sf0.1")
    kept = {r.doc_id: r.keep for r in run_scored_quality(spark, path).collect()}
    labels = spark.read.parquet(f"{path}/labels.parquet").where("toxic = 0").collect()
    share = [np.mean([kept[r.doc_id] for r in labels if r.quality == q]) for q in (0, 1)]
    assert share[0] < 0.2 and share[1] > 0.98
