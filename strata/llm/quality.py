"""Quality filtering by the perplexity of an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes. Its tables hold every n-gram of all
trusted texts and are stored, so the model grows with them. Tasks get a copy of the most used entries and score
what these decide; the other n-grams of each text are joined with the stored tables and their log probabilities
added per text. How many entries are copied changes the speed, never a result. A text is kept if its perplexity
is not above a high quantile of trusted texts in its own language that the model has not learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.sketch import RepeatSketch, id_sketch
from strata.llm.spans import Texts, mixed, ranges, text_slices

ORDER = 5
SCORED_BYTES = 1 << 20


def text_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the ``ORDER`` bytes that end with it, packed into one number, and the rows' bounds.

    Line ends stand before the first byte of a text.
    """
    before = ORDER - 1
    own = texts.offsets + before * np.arange(len(texts.offsets))
    padded = np.full(own[-1] + before, 10, np.int64)
    at = ranges(own[:-1] + before, np.diff(texts.offsets))
    padded[at] = texts.data
    grams = np.zeros(len(at), np.int64)
    for back in range(before, -1, -1):
        grams = grams << 8 | padded[at - back]
    return grams, texts.offsets


def admitted(batches: Iterator[pa.RecordBatch], ids: RepeatSketch) -> Iterator[pa.RecordBatch]:
    """The rows whose id (first column, never NULL) may be one of ``ids``."""
    for batch in batches:
        yield batch.filter(pa.array(ids.may_repeat(mixed(np.asarray(batch.column(0)).view(np.uint64)))))


def gram_counts(docs: DataFrame, ids: RepeatSketch | None = None) -> DataFrame:
    """``gram, n`` over all texts of ``docs`` (``id, text``), or those that ``ids`` admits, counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for texts in text_slices(admitted(batches, ids) if ids else batches):
            more, times = np.unique(text_grams(texts)[0], return_counts=True)
            grams, back = np.unique(np.concatenate([grams, more]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, times]), len(grams)).astype(np.int64)
            if len(grams) > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], names=["gram", "n"])
                grams, counts = grams[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], names=["gram", "n"])

    return docs.select("id", "text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_counts_of(docs: DataFrame, ids: DataFrame, cells: int = 1 << 27) -> DataFrame:
    """``gram, n`` over the texts of ``docs`` whose id is in ``ids`` (``id``, distinct), without shuffling those texts.

    Tasks count the texts that a sketch of the ids admits. Those admitted wrongly are found by a join of ids
    alone and their counts taken off again; only these few texts move. ``cells`` never changes the result.
    """
    docs = docs.where("id is not null")
    sketch = id_sketch(ids, cells)
    counts = gram_counts(docs, sketch)
    found = docs.select("id").mapInArrow(lambda batches: admitted(batches, sketch), "id long")
    wrong = stored(found.join(ids, "id", "left_anti").distinct(), "wrong-ids")
    if wrong.isEmpty():
        return counts
    others = id_sketch(wrong, cells)
    texts = docs.select("id", "text").mapInArrow(lambda batches: admitted(batches, others), "id long, text string").join(wrong, "id", "left_semi")
    less = gram_counts(texts).select("gram", (-F.col("n")).alias("n"))
    return counts.union(less).groupBy("gram").agg(F.sum("n").alias("n")).where("n > 0")


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    found = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n = [found.get(k, 0) for k in range(1, 5)]
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 1) for k in range(3)]


def fit_model(grams: DataFrame) -> dict[tuple[str, int], DataFrame]:
    """The model of counted n-grams (``gram, n``) as stored tables ``gram, value, n``: ``("own", k)`` has the discounted probabilities of k-grams, ``("rest", k)`` the
    weight of the shorter ones after each context. ``n`` says how often an entry was used."""
    tables = {}
    counts = stored(grams, "grams")
    for size in range(ORDER, 0, -1):
        if size < ORDER:  # continuation counts: in how many longer n-grams this one ends
            counts = stored(counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")).agg(F.count("*").alias("n")), "grams")
        off = F.element_at(F.array(*map(F.lit, discounts(counts))), F.least("n", F.lit(3)).cast("int"))
        context = F.shiftright("gram", 8).alias("context")
        totals = stored(counts.groupBy(context).agg(F.sum("n").alias("total"), F.sum(off).alias("off")), "contexts")
        own = counts.select("gram", "n", off.alias("d"), context).join(totals.select("context", "total"), "context")
        tables["own", size] = stored(own.select("gram", ((F.col("n") - F.col("d")) / F.col("total")).alias("value"), "n"), "chances")
        tables["rest", size] = totals.select(F.col("context").alias("gram"), (F.col("off") / F.col("total")).alias("value"), F.col("total").alias("n"))
    return tables


@dataclass
class Entries:
    """Sorted n-grams of one table with their values; ``whole`` if the table has no others."""

    grams: np.ndarray
    values: np.ndarray
    whole: bool

    def of(self, grams: np.ndarray, unseen: float) -> np.ndarray:
        """The value of each n-gram: ``unseen`` if the table lacks it, NaN if only the stored table can tell."""
        missing = unseen if self.whole else np.nan
        if not len(self.grams):
            return np.full(len(grams), missing)
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[place] == grams, self.values[place], missing)


def most_used(tables: dict[tuple[str, int], DataFrame], entries: int) -> dict[tuple[str, int], Entries]:
    """About ``entries`` most used entries of each table at most; smaller tables are taken whole."""
    found = {}
    for key, table in tables.items():
        total = table.count()
        if total > entries:
            least = table.agg(F.percentile_approx("n", F.lit(1 - entries / total), F.lit(10000))).first()[0]
            table = table.where(F.col("n") > least)
        rows = table.select("gram", "value").toPandas().sort_values("gram")
        found[key] = Entries(rows["gram"].to_numpy(np.int64), rows["value"].to_numpy(np.float64), total <= entries)
    return found


def chances(grams: np.ndarray, tables: dict[tuple[str, int], Entries]) -> np.ndarray:
    """Probability of each n-gram's last byte after the others; NaN where the entries at hand don't decide it."""
    chance = np.full(len(grams), 1 / 256)
    for size in range(1, ORDER + 1):
        own = grams & ((1 << 8 * size) - 1)
        chance = tables["own", size].of(own, 0.0) + tables["rest", size].of(own >> 8, 1.0) * chance
    return chance


def joined_chances(grams: DataFrame, tables: dict[tuple[str, int], DataFrame]) -> DataFrame:
    """``gram, chance``: the same probabilities from the stored tables."""
    found = grams.select("gram", F.lit(1 / 256).alias("chance"))
    for size in range(1, ORDER + 1):
        own = F.col("gram").bitwiseAND((1 << 8 * size) - 1)
        for kind, key, length in (("own", own, size), ("rest", F.shiftright(own, 8), size - 1)):
            table = tables[kind, size].select(F.col("gram").alias(f"_{kind}"), F.col("value").alias(kind))
            found = found.join(F.broadcast(table) if length <= 2 else table, key == F.col(f"_{kind}"), "left")  # 65,536 entries at most
        found = found.select("gram", (F.coalesce("own", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("chance")).alias("chance"))
    return found


def perplexities(rows: DataFrame, learned: DataFrame, entries: int) -> DataFrame:
    """``id, lang, perplexity`` (per byte) of each of ``rows`` under a model of those named by ``learned``; NULL for rows without text."""
    tables = fit_model(gram_counts_of(rows, learned))
    common = most_used(tables, entries)
    model = rows.sparkSession.sparkContext.broadcast(common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, size=SCORED_BYTES):
            grams, bounds = text_grams(texts)
            each, back = np.unique(grams, return_inverse=True)
            logs = np.log(chances(each, model.value))
            undecided = np.flatnonzero(np.isnan(logs)[back])
            sums = np.diff(np.concatenate([[0], np.cumsum(np.nan_to_num(logs)[back])])[bounds])
            others = pa.ListArray.from_arrays(pa.array(np.searchsorted(undecided, bounds).astype(np.int32)), pa.array(grams[undecided]))
            yield pa.RecordBatch.from_arrays([texts.rows.column(0), texts.rows.column(2), pa.array(np.diff(bounds)), pa.array(sums), others],
                                             names=["id", "lang", "size", "logs", "others"])

    scores = rows.mapInArrow(score, "id long, lang string, size long, logs double, others array<long>")
    logs = F.col("logs")
    if not all(x.whole for x in common.values()):
        scores = stored(scores.withColumn("row", F.monotonically_increasing_id()), "scores")
        others = scores.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
        found = joined_chances(others.select("gram").distinct(), tables)
        more = others.join(found, "gram").groupBy("row").agg(F.sum(F.col("times") * F.log("chance")).alias("more"))
        scores, logs = scores.join(more, "row", "left"), logs + F.coalesce("more", F.lit(0.0))
    return stored(scores.select("id", "lang", F.when(F.col("size") > 0, F.exp(-logs / F.col("size"))).alias("perplexity")), "perplexities")


def left_out(ids: Column, every: int) -> Column:
    """Whether a trusted document is one of the ``every``-th part that sets thresholds and isn't learned."""
    return F.pmod(F.xxhash64(ids), F.lit(every)) == 0


def score_quality(spark: SparkSession, docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, id_column: str = "doc_id",
                  text_column: str = "text", lang_column: str = "lang", entries: int = 1 << 20, every: int = 5) -> DataFrame:
    """``id, lang, perplexity, threshold, keep`` per document.

    ``trusted_ids`` (first column) names the documents to trust. One in ``every`` of them isn't learned;
    ``threshold`` is the ``quantile`` of their perplexities in the same language, NULL being a language of its own.
    Languages with too few of them to tell (fewer than ``1 / (1 - quantile)``) take the quantile over all
    languages if it is higher. If none could be left out, learned ones are used. NULL and empty texts have a NULL perplexity and aren't kept; without trusted
    documents every text is kept. Rows that share an id are scored each on its own. Other columns are ignored.
    An empty table gives an empty result. ``entries`` is how many entries of each model table tasks hold in memory.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).cast("long").alias("id")).distinct()
    trusted = trusted.where("id is not null")
    scores = perplexities(rows, trusted.where(~left_out(F.col("id"), every)), entries)
    known = scores.join(trusted, "id", "left_semi").where("perplexity is not null").withColumn("new", left_out(F.col("id"), every))
    high = lambda value: F.percentile_approx(value, F.lit(quantile), F.lit(10000))
    unlearned = F.when(F.col("new"), F.col("perplexity"))
    by_language = known.groupBy(F.col("lang").alias("_lang")).agg(high(unlearned).alias("own"), F.count(unlearned).alias("texts"))
    over_all = known.agg(F.coalesce(high(unlearned), high(F.col("perplexity"))).alias("any"))  # one row
    enough = F.col("texts") * (1 - quantile) >= 1
    threshold: Column = F.coalesce(F.when(enough, F.col("own")).otherwise(F.greatest("own", "any")), F.lit(float("inf")))
    return (scores.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(F.broadcast(over_all), F.lit(True), "left")
            .select("id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("keep")))


def run_scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the good, harmless ones, and whether to keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    return score_quality(spark, docs, trusted).withColumnRenamed("id", "doc_id")
