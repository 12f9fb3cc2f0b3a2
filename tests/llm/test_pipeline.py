"""The corpus pipeline stage by stage, on documents made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, keep_known_languages, run
from tests.conftest import data_dir


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage = text(60)
    rows = [(i, text(100), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "123", "en", "s0", 3), (102, rows[5][1], None, "s1", 9), (103, rows[6][1] + " more", "en", None, 9)]
    rows += [(200 + i, text(40) + " " + passage + " " + text(40), None, "s2", 0) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = {}
    for k, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, "")
        out.write.parquet(path := f"{tmp_path}/{k}")
        kept[k] = docs = spark.read.parquet(path)
    ids = [{r.doc_id for r in kept[k].collect()} for k in range(5)]
    clean = set(range(60)) | set(range(200, 204))
    assert ids[0] == clean | {102, 103} and ids[1] == ids[2] == clean and ids[3] <= clean and ids[4] == ids[3]
    assert sum(passage in r.text for r in kept[2].collect()) == 1
    assert all(kept[k].columns == ["doc_id", "text", "lang", "source", "n_chars"] for k in range(4))


def test_unlabelled_languages_are_dropped_and_labels_corrected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    wrong = min(i for i, lang in truth.items() if lang == "de")
    label = F.when(F.col("doc_id") == wrong, "en").when(F.col("lang") != "es", F.col("lang"))
    kept = {r.doc_id: r.lang for r in keep_known_languages(spark, docs.withColumn("lang", label), "").collect()}
    spanish = [i for i, lang in truth.items() if lang == "es"]
    assert len(spanish) > 20 and sum(i in kept for i in spanish) < 0.1 * len(spanish)
    assert sum(kept.get(i) == lang for i, lang in truth.items() if lang != "es") > 0.97 * (len(truth) - len(spanish))
    assert kept[wrong] == "de"


def test_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "日本", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "").collect()} == {1: None, 2: None}


def test_languages_are_named_in_small_batches(spark, monkeypatch):
    def sizes(spark, docs, learn_from, with_rows):
        def count(batches):
            for batch in batches:
                n = len(batch)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([str(n)] * n), pa.array([1.0] * n)], names=[*batch.schema.names, "lang_pred", "score"])
        return docs.mapInArrow(count, "doc_id long, text string, lang string, lang_pred string, score double")

    monkeypatch.setattr(corpus_pipeline, "identify_languages", sizes)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text", "'en' AS lang").coalesce(1)
    assert {r.lang for r in keep_known_languages(spark, docs, "").select("lang").distinct().collect()} == {"1000"}


def test_whole_table(spark):
    rows = run(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.offset + r.length <= 4096 for r in rows)
