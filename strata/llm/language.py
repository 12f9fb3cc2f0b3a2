"""Language identification of whole texts, also code-switched ones, by a linear-chain conditional random field.

Every word gets a language. What speaks for a language are the word's byte trigrams, its first and last
letters and its entry in a lexicon of frequent words; learned transitions say how often a text changes
language. Forward-backward gives each word's probabilities, and a text takes the language with the highest
mean. Very long texts are split into stretches whose boundary messages are passed on exactly, so the whole
text counts and the work stays vectorized.

The model is fitted on a bounded sample of labelled texts (``most_texts`` per language, chosen by a hash of
their id). Runs of words of different texts are chained for it, so that it also sees changes of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.spans import SpanHash, Texts, mixed, ranges, symbol_values, text_slices

SLOTS = 1 << 17
STRETCH = 128
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


@dataclass
class LanguageModel:
    """Weights per feature and language, transition scores, and the sorted hashes of the lexicon's words."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    lexicon: np.ndarray


def _word_hashes(texts: Texts) -> tuple[SpanHash, np.ndarray, tuple]:
    words = texts.words()
    spans = SpanHash(symbol_values(0, lower=True)[texts.data])
    return spans, mixed(spans.of(words[0], words[1])), words


def word_features(texts: Texts, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Features of every word as (word number, feature number) pairs, and the words."""
    spans, hashes, words = _word_hashes(texts)
    starts, ends, _ = words
    number = np.arange(len(starts))
    inner = np.maximum(ends - starts - 2, 0)
    at = ranges(starts, inner)
    grams = [(np.repeat(number, inner), at, at + 3, 1), (number, starts, np.minimum(starts + 3, ends), 2), (number, np.maximum(ends - 3, starts), ends, 3)]
    word = [g[0] for g in grams]
    feature = [(mixed(spans.of(a, b) + np.uint64(salt << 56)) % np.uint64(SLOTS)).astype(np.int64) for _, a, b, salt in grams]
    if len(lexicon):
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        known = lexicon[place] == hashes
        word.append(number[known])
        feature.append(SLOTS + place[known])
    return np.concatenate(word), np.concatenate(feature), words


def _scores(word: np.ndarray, feature: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(word, column[feature], n) for column in weights.T], axis=1)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def word_probabilities(scores: np.ndarray, change: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's probability per language; ``firsts`` bounds the texts."""
    n, size = scores.shape
    if not n:
        return scores
    local = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    step = np.exp(change - change.max())
    count = -(-np.diff(firsts) // STRETCH)
    text = np.repeat(np.arange(len(count)), count)
    turn = ranges(np.zeros(len(count), np.int64), count)
    begin = firsts[text] + turn * STRETCH
    length = np.minimum(STRETCH, firsts[text + 1] - begin)
    longest = np.argsort(-length, kind="stable")
    begin, length = begin[longest], length[longest]
    active = [int(np.searchsorted(-length, -t)) for t in range(STRETCH)]  # stretches longer than t

    through = np.broadcast_to(np.eye(size), (len(begin), size, size)).copy()
    for t, k in enumerate(active):
        if k:
            moved = (through[:k] @ step) * local[begin[:k] + t][:, None, :]
            through[:k] = moved / moved.max(axis=(1, 2), keepdims=True)
    place = np.empty(len(longest), np.int64)
    place[longest] = np.arange(len(longest))
    into, out = np.full((len(begin), size), 1 / size), np.full((len(begin), size), 1 / size)
    last = np.cumsum(count)
    for t in range(1, int(count.max())):
        now = np.flatnonzero(count > t)
        here = place[last[now] - count[now] + t - 1]
        into[place[last[now] - count[now] + t]] = _normal((into[here][:, None, :] @ through[here])[:, 0])
        here = place[last[now] - t]
        out[place[last[now] - t - 1]] = _normal((through[here] @ out[here][:, :, None])[:, :, 0])

    ahead = np.empty((n, size))
    for t, k in enumerate(active):
        if k:
            into[:k] = _normal((into[:k] @ step) * local[begin[:k] + t])
            ahead[begin[:k] + t] = into[:k]
    for t in range(STRETCH - 1, -1, -1):
        if k := active[t]:
            ahead[begin[:k] + t] *= out[:k]
            out[:k] = _normal((local[begin[:k] + t] * out[:k]) @ step.T)
    return _normal(ahead)


def fit(texts: list[str], labels: list[str], turns: int = 40, seed: int = 7) -> LanguageModel:
    """Fit the field on labelled texts by gradient steps on the likelihood of their words' languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros((0, 0)), np.zeros(0, np.uint64))
    column = pa.array(texts)
    block = Texts(pa.RecordBatch.from_arrays([column], names=["text"]), column)
    _, hashes, (_, _, firsts) = _word_hashes(block)
    each, counts = np.unique(hashes, return_counts=True)
    lexicon = each[counts >= 5]
    word, feature, _ = word_features(block, lexicon)
    n, size = len(hashes), len(languages)
    label = np.repeat(np.searchsorted(languages, labels), np.diff(firsts))

    rng = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([firsts[:-1], rng.integers(0, n, n // 40), [n]])) if n else np.zeros(1, int)
    runs = rng.permutation(len(cuts) - 1)
    order = ranges(cuts[runs], np.diff(cuts)[runs])  # runs of words in a new order, as one stream
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    word, truth = place[word], label[order]
    bounds = np.append(np.arange(0, n, STRETCH), n)
    weights, change = np.zeros((SLOTS + len(lexicon), size)), np.zeros((size, size))
    seen, seen_change = np.full_like(weights, 1e-6), np.full_like(change, 1e-6)
    target = np.eye(size)[truth]
    pairs = target[:-1].T @ target[1:] if n else change
    for _ in range(turns if n else 0):
        guess = word_probabilities(_scores(word, feature, weights, n), change, bounds)
        slope = _scores_back(word, feature, target - guess, len(weights)) / n
        seen += slope ** 2
        weights += 0.5 * slope / np.sqrt(seen)
        slope = (pairs - guess[:-1].T @ guess[1:]) / n
        seen_change += slope ** 2
        change += 0.1 * slope / np.sqrt(seen_change)
    return LanguageModel(languages, weights, change, lexicon)


def _scores_back(word: np.ndarray, feature: np.ndarray, errors: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(feature, column[word], size) for column in errors.T], axis=1)


def training_sample(docs: DataFrame, most_texts: int) -> tuple[list[str], list[str]]:
    """At most ``most_texts`` labelled texts per language, chosen by a hash of the id."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*(F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, 2 * most_texts / count))))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    some = labelled.withColumn("chance", chance).where(F.col("chance") <= share[F.col("lang")] * (1 << 30))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "id"))
    rows = some.withColumn("place", place).where(F.col("place") <= most_texts).orderBy("lang", "place").select("text", "lang").collect()
    return [r.text for r in rows], [r.lang for r in rows]


def identify_languages(spark: SparkSession, docs: DataFrame, learn_from: Column | None = None, most_texts: int = 60,
                       id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", with_rows: bool = False) -> DataFrame:
    """``id, lang_pred, score``: the language of each whole text and its mean probability over the words.

    ``with_rows`` returns the input's columns instead of ``id`` (those named ``lang_pred`` or ``score`` are replaced).

    Learns from rows with a language for which ``learn_from`` holds (all by default); ids, labels and other
    columns play no part in a prediction. ``lang_pred`` is ``und``, with score 0, for NULL and empty texts,
    texts without a letter, and if there is nothing to learn from. An empty table gives an empty result.
    """
    known = docs.where(learn_from) if learn_from is not None else docs
    known = known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    model = spark.sparkContext.broadcast(fit(*training_sample(known, most_texts)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_column):
            found = model.value
            names = np.array(["und", *found.languages], object)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            letters = np.diff(np.concatenate([[0], np.cumsum(LETTER[texts.data])])[texts.offsets]) > 0
            for row in np.flatnonzero(~letters & (np.diff(texts.offsets) > 0)):
                letters[row] = any(map(str.isalpha, bytes(texts.data[texts.offsets[row]:texts.offsets[row + 1]]).decode()))
            if found.languages and letters.any():
                word, feature, (_, _, firsts) = word_features(texts, found.lexicon)
                each = word_probabilities(_scores(word, feature, found.weights, firsts[-1]), found.change, firsts)
                sums = np.diff(np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])[firsts], axis=0)
                mean = sums / np.maximum(np.diff(firsts), 1)[:, None]
                best, score = np.where(letters, mean.argmax(axis=1) + 1, 0), np.where(letters, np.clip(mean.max(axis=1), 0, 1), 0)
            own = [texts.rows.column(k) for k, name in enumerate(texts.rows.schema.names) if with_rows or name != text_column]
            yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(score)], names=schema.names)

    rows = docs.drop("lang_pred", "score") if with_rows else docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    schema = T.StructType([f for f in rows.schema if with_rows or f.name != text_column]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)


def run_identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(spark, docs, ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
