"""License notices in texts, found by voting for diagonals.

Every gram of a text (two words, and the two after them for long notices) is joined by its hash with the places of
that gram in a list of known notices.
A hit votes for the diagonal ``place in text - place in notice``: a whole notice gives all its votes to one
diagonal, a notice with inserted or missing words to neighbouring ones, which are merged. What the votes of a
merged diagonal cover of the notice, word by word, decides. The notices are a short fixed list, so they are
broadcast; texts are read once and only votes and one row per text are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHORT_GRAM, LONG_GRAM = 2, 4

# Names by which texts refer to a license: label and words.
LICENSE_NAMES = [
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("gpl", "gnu general public license"),
    ("mit", "mit license"),
]
# Names of further licenses, and sentences of license texts.
LICENSE_NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def _notice_grams(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per gram of each notice, and one (``number`` -1) for the empty word that ends each text."""
    rows = [(-1, "", "", 0, 0, 0, "", None, None, None)]
    for number, (label, notice) in enumerate(notices):
        words = notice.split(" ")
        size = LONG_GRAM if len(words) >= 2 * LONG_GRAM else SHORT_GRAM
        if len(words) < size:
            raise ValueError(f"a notice has two words at least: {notice!r}")
        for at in range(len(words) - size + 1):
            gram = words[at:at + size] + [None] * (LONG_GRAM - size)
            rows.append((number, label, notice, len(words), size, at, *gram))
    return spark.createDataFrame(rows, "number int, label string, notice string, n_notice int, gram_size int, at int, k1 string, k2 string, k3 string, k4 string")


def find_notices(spark: SparkSession, docs: DataFrame, notices: Sequence[tuple[str, str]] = (*LICENSE_NAMES, *LICENSE_NOTICES), least: float = 0.6,
                 block: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_words, found`` per row of ``docs``; ``found`` lists ``start, n_words, label, notice, share``.

    ``notices`` are pairs of label and lower-case words joined by one space. Words are runs of ASCII digits, letters
    and all characters beyond ASCII, with A-Z in lower case. A notice of up to seven words is found where all
    its words stand one after the other. A longer one is found if ``share`` is ``least`` or more: the part of
    it that is there in runs of four words, of the longer of the notice and the stretch that holds it; up to an
    eighth of its length may be missing or inserted between such runs. NULL and empty texts have no words and nothing
    found. Rows that share an id, and repeated rows, keep a row each. An empty table gives an empty result. Long
    texts are taken in blocks of ``block`` words that overlap, so matches across their borders count once.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.array_append(F.array_remove(F.split(text, NOT_WORD), ""), "")
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(block))
    blocks = rows.select("id", "row", F.posexplode(F.transform(starts, lambda start: F.slice("words", start + 1, block + LONG_GRAM - 1))).alias("b", "w1"))
    blocks = blocks.select("id", "row", "b", "w1", *[F.slice("w1", k, block).alias(f"w{k}") for k in range(2, LONG_GRAM + 1)])
    places = blocks.select("id", "row", "b", F.posexplode(F.arrays_zip("w1", "w2", "w3", "w4")).alias("k", "gram")).where(F.col("k") < block)
    places = places.select("id", "row", (F.col("b") * block + F.col("k")).alias("place"), "gram.*")

    known = _notice_grams(spark, notices)
    same = (F.xxhash64("w1", "w2") == F.xxhash64("k1", "k2")) & (F.col("w1") == F.col("k1")) & F.col("w2").eqNullSafe(F.col("k2"))
    same &= F.col("k3").isNull() | (F.col("w3") == F.col("k3")) & (F.col("w4") == F.col("k4"))
    votes = places.join(F.broadcast(known), same).select(
        "id", "row", "number", "label", "notice", "n_notice", "gram_size", "at", (F.col("place") - F.col("at")).alias("diagonal"))

    notice = ["id", "row", "number", "label", "notice", "n_notice", "gram_size"]
    diagonals = votes.repartition("row").groupBy(*notice, "diagonal").agg(F.collect_set("at").alias("hits"))
    along = Window.partitionBy("row", "number").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("n_notice") / 8), F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(along)).groupBy(*notice, "stretch").agg(
        F.min(F.col("diagonal") + F.array_min("hits")).alias("start"), F.max(F.col("diagonal") + F.array_max("hits") + F.col("gram_size")).alias("end"),
        F.flatten(F.collect_list("hits")).alias("hits"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda at: F.sequence(at, at + F.col("gram_size") - 1)))))
    share = covered / F.greatest(F.col("end") - F.col("start"), "n_notice")
    verified = (F.col("number") >= 0) & (share >= F.when(F.col("gram_size") == SHORT_GRAM, 1.0).otherwise(least))
    span = F.struct(F.col("start").cast("long").alias("start"), (F.col("end") - F.col("start")).cast("long").alias("n_words"), "label", "notice", share.alias("share"))
    return merged.groupBy("id", "row").agg(
        F.max(F.when(F.col("number") < 0, F.col("start"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(verified, span))).alias("found")).drop("row")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where it names a license, the labels of all licenses found, and the best match's share."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    named = F.filter("found", lambda x: x["notice"].isin([notice for _, notice in LICENSE_NAMES]))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return find_notices(spark, docs).withColumn("named", named).select(
        F.col("id").alias("doc_id"), "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"), F.array_max("named.start").alias("last_word"),
        labels("named").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
