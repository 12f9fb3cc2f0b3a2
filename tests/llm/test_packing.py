"""Packing as an exact round trip against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents, plan_sequences, run_packed_documents
from tests.conftest import data_dir


def check(rows, texts, length):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted(pieces.pop(i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), length)) and [r.piece for r in own] == list(range(len(own)))
        for r in own:
            part = ids[r.start:r.start + length]
            assert r.length == len(part) and r.ids_crc32 == zlib.crc32(part.tobytes())
    assert not pieces
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences), -(-sum(r.length for r in rows) // length)


def test_round_trip_of_odd_rows(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: " \n ", 3: "<|endoftext|> a<|endoftext|>B <|startoftext|>. it's 12 é́  x ÀB's", 4: "word " * 900, 5: "日本語" * 70, 6: "İΣΑΣ ΟΔΟΣ é a"}
    texts |= {i: " ".join(rng.choice(["alpha", "It's", "x9", "--!", "Été"]) for _ in range(rng.randrange(120))) for i in range(10, 300)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, offset int").repartition(4)
    rows = pack_documents(spark, docs, length=128, with_ids=True).collect()
    used, least = check(rows, texts, 128)
    assert used <= least * 1.05 + 1
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_plan_holds_every_piece_once():
    rng = np.random.default_rng(4)
    for size, top in ((5, 3), (64, 50), (512, 2000)):
        counts = np.append(0, rng.integers(0, top, size) * (rng.random(size) < 0.7))
        found = np.zeros(size + 1, int)
        for pattern, times in plan_sequences(counts):
            assert sum(pattern) <= size
            for n in pattern:
                found[n] += times
        assert (found == counts).all()


def test_sequences_follow_the_order_of_documents(spark):
    rng = random.Random(3)
    texts = {rng.randrange(1 << 40): " ".join(rng.choice("abcdef") for _ in range(rng.randrange(1, 60))) for _ in range(4000)}
    docs = spark.createDataFrame([(i, t, f"{k // 500:03}", k) for k, (i, t) in enumerate(texts.items())], "doc_id long, text string, file string, row long").repartition(5)
    rows = pack_documents(spark, docs, length=128, with_ids=True, order_columns=("file", "row"), stretches=16).collect()
    used, least = check(rows, texts, 128)
    assert used <= least * 1.05 + 1
    place = {i: k / len(texts) for k, i in enumerate(texts)}
    assert np.mean([abs(place[r.id] - r.sequence_id / used) for r in rows]) < 0.08
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    first = sorted((r for r in rows if r.sequence_id == 0), key=lambda r: r.offset)
    ids = [i for r in first for i in r.ids]
    ends = [k for k, i in enumerate(ids) if i == 1]
    found = [model.decode(ids[a:b]).replace("</w>", " ").split() for a, b in zip([0, *(k + 1 for k in ends)], ends)]
    assert found == [texts[r.id].split() for r in first]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 5, "doc_id long, text string")
    assert sorted((r.sequence_id, r.offset) for r in pack_documents(spark, docs, length=8).collect()) == [(0, 0), (0, 4), (1, 0), (1, 4), (2, 0)]
    assert pack_documents(spark, docs.limit(0)).count() == 0


def test_whole_table(spark):
    rows = run_packed_documents(spark, data_dir("sf0.01")).withColumnRenamed("doc_id", "id").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    used, least = check(rows, texts, 4096)
    assert used <= least * 1.02 + 1
