"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from strata.llm.similar_vectors import passes_for, similar_vectors
from tests.conftest import data_dir


def plain(rows, at_least=0.9):
    """All pairs compared: {id: (links, smallest linked id)}."""
    out = {i: (0, i) for i, _ in rows}
    fine = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    for size in {len(v) for _, v in fine}:
        ids = np.array([i for i, v in fine if len(v) == size])
        unit = np.array([v / np.linalg.norm(v) for _, v in fine if len(v) == size])
        near = unit @ unit.T >= at_least
        root = ids.copy()
        for _ in range(len(ids)):
            root = np.where(near, root, root.max()).min(axis=1)
        out |= {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
    return out


def test_matches_all_cosines_on_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(0, None), (1, []), (2, [0.0] * 16), (3, [float("nan")] * 16), (4, [None] + [1.0] * 15), (5, [float("inf")] + [1.0] * 15), (6, [1.0] * 15), (7, [1.0] * 15)]
    for group in range(60):
        base = rng.standard_normal(16)
        for _ in range(1 + group % 7):
            rows.append((len(rows) * 3, [float(x) for x in np.float32(base + rng.standard_normal(16) * 0.15)]))
    rows += [(5000 + k, rows[20][1]) for k in range(30)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n_links int").repartition(5)
    got = {r.id: (r.n_links, r.component) for r in similar_vectors(spark, docs, width=64).collect()}
    assert got == plain(rows)


def test_planted_pairs_and_a_group_larger_than_the_blocks(spark):
    rng = np.random.default_rng(8)
    group = rng.standard_normal(64) + rng.standard_normal((4000, 64)) * 0.1
    firsts = rng.standard_normal((4000, 64))
    seconds = firsts + rng.standard_normal(firsts.shape) * 0.45  # cosines around 0.91
    rows = np.concatenate([group, firsts, seconds])
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>").repartition(5)
    got = {r.id: r for r in similar_vectors(spark, docs, width=64).collect()}
    assert all(got[i].n_links == 3999 and got[i].component == 0 for i in range(4000))
    pairs = np.sum(firsts * seconds, axis=1) / np.linalg.norm(firsts, axis=1) / np.linalg.norm(seconds, axis=1) >= 0.9
    found = np.array([got[8000 + i].component == 4000 + i for i in range(4000)])
    assert pairs.sum() > 1000 and found[pairs].mean() > 0.9 and not found[~pairs].any()


def test_recall_holds_when_the_corpus_outgrows_the_blocks(spark):
    rng = np.random.default_rng(9)
    firsts = rng.standard_normal((8000, 64))
    seconds = firsts + rng.standard_normal(firsts.shape) * 0.47
    cosines = np.sum(firsts * seconds, axis=1) / np.linalg.norm(firsts, axis=1) / np.linalg.norm(seconds, axis=1)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([firsts, seconds]))], "vec_id long, embedding array<double>").repartition(5)
    got = {r.id: r.component for r in similar_vectors(spark, docs, width=4).collect()}  # as many blocks as four million vectors have
    found = np.array([got[8000 + i] == i for i in range(8000)])
    close = (cosines >= 0.9) & (cosines < 0.92)
    assert close.sum() > 500 and found[close].mean() > 0.9
    assert passes_for(10 ** 5, 1024, 0.9) == 12 < passes_for(10 ** 7, 1024, 0.9) < passes_for(10 ** 9, 1024, 0.9) < 100


def test_empty_table(spark):
    assert similar_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_whole_table_has_high_recall_and_no_false_link(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    expected = plain([(r.vec_id, r.embedding) for r in table.collect()])
    got = {r.id: r for r in similar_vectors(spark, table, width=128).collect()}
    assert all(got[i].n_links <= n and got[i].kept == (got[i].component == i) for i, (n, _) in expected.items())
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(n for n, _ in expected.values())
