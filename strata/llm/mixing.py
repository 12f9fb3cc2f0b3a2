"""Mixing sources to target token shares along a training run.

Each source gets a target size: its share of the total by weight, at most ``most_epochs`` times its own size;
what the cap takes away is shared among the others by weight. A source's weight changes over the run (a ramp
around its mean). The integral of the schedule up to a moment is the source's cumulative demand; inverting it
turns a document's token offset within its source into the moment when the run reaches it. Documents sorted
by that position mix the sources as scheduled. All of it is DataFrame work on ids and sizes; texts stay put.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import stored

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def running_starts(rows: DataFrame, group: str, order: str, value: str, name: str, slots: int = 4096) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``order`` is a hash. Rows are summed per slot of its range first, then over the slots before, so that the
    rows of one large group are ordered in many tasks.
    """
    rows = rows.withColumn("_slot", F.pmod(F.floor(F.col(order) / F.lit(2.0 ** 64 / slots)), F.lit(slots)).cast("int"))
    sums = rows.groupBy(group, "_slot").agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(group).orderBy("_slot")) - F.col("_sum")
    sums = sums.select(F.col(group).alias("_group"), F.col("_slot").alias("_at"), before.alias("_before"))
    within = F.sum(value).over(Window.partitionBy(group, "_slot").orderBy(order, "id", value).rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    joined = rows.withColumn("_within", within).join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slot") == F.col("_at")))
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_slot", "_sum", "_group", "_at", "_before", "_within")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """``source, source_size, weight, target`` per source of ``sizes`` (``source``, ``size``).

    Sources in code-point order, NULL last, take the ``weights`` in turn. The targets add up to ``share`` of
    all sizes unless every source reaches its cap. Works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * most_epochs
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - (F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - cap)
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("_level", level)
    uncapped = F.when(cap > F.col("_level") * F.col("weight"), F.col("_level"))  # falls with the ratio: the first one holds for all
    sources = sources.withColumn("_all", F.max(uncapped).over(everything))
    target = F.least(cap.cast("double"), F.coalesce(F.col("_all") * F.col("weight"), cap.cast("double")))
    return sources.select("source", "source_size", "weight", target.alias("target"))


def _with_gaps(rows: DataFrame) -> DataFrame:
    """``_gap``: what the documents taken so far (``_more``) leave of their source's partial epoch (``_rest``)."""
    taken = F.sum(F.when(F.col("_more"), F.col("size")).otherwise(0))
    gaps = rows.groupBy(F.col("source").alias("_source")).agg((F.max("_rest") - taken).alias("_gap"))
    return rows.join(gaps, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def schedule_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), ramps: tuple[float, ...] = (-0.5, 0.0, 0.5),
                     share: float = 1.0, most_epochs: int = 3, id_column: str = "doc_id", text_column: str = "text",
                     source_column: str = "source") -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, copies, positions``, sorted by position.

    ``copies`` says how often the mix takes the document (0 to ``most_epochs``), ``positions`` when, from 0
    (start of the run) to 1. A source's ramp (taken in turn like its weight) is the relative change of its
    weight from the middle of the run to its end; the mean stays the same. A source is read in a fixed
    random order, whole epochs first; the last, partial epoch passes over documents that would exceed the
    target and ends with the one that comes closest to it. NULL sources form one source; NULL, empty and blank texts have size 0 and are
    never taken. Reruns give the same schedule. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                               word_count(F.col(text_column)).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most_epochs).withColumnRenamed("source", "_source")
    rows = sizes.withColumn("_hash", F.xxhash64("id", "size"))
    rows = running_starts(rows, "source", "_hash", "size", "start")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("_epochs", epochs).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    rows = rows.withColumn("_more", F.lit(False))
    left = F.when(F.col("_more"), 0).otherwise(F.col("size"))
    for _ in range(2):  # the second turn fills the gap that a large document left
        rows = stored(_with_gaps(rows).withColumn("_fit", F.when(left <= F.col("_gap"), left).otherwise(0)), "mix")
        rows = running_starts(rows, "source", "_hash", "_fit", "_begin")
        rows = rows.withColumn("_more", F.col("_more") | ((F.col("_fit") > 0) & (F.col("_begin") + F.col("_fit") <= F.col("_gap")))).drop("_gap", "_fit", "_begin")
    rows = stored(_with_gaps(rows), "mix")
    closer = (left > 0) & (left < 2 * F.col("_gap"))
    choice = F.struct(F.abs(F.col("_gap") - F.col("size")), "_hash", "id")
    last = rows.where(closer).groupBy(F.col("source").alias("_source")).agg(F.min(choice).alias("_last"))
    rows = rows.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
    added = F.col("_more") | F.coalesce(closer & (choice == F.col("_last")), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("_epochs") + added.cast("int")).otherwise(0).cast("int")

    ramp = F.element_at(F.array(*map(F.lit, ramps)), ((F.col("weight") - 1) % len(ramps) + 1).cast("int"))
    done = lambda k: F.least((F.col("start") + F.col("size") / 2 + k * F.col("source_size")) / F.col("target"), F.lit(1.0))
    # Demand up to moment u is target * (u + ramp * (u * u - u)); this is the root in u.
    moment = lambda q: 2 * q / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * q))
    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: moment(done(k)))).otherwise(F.array().cast("array<double>"))
    rows = rows.withColumn("copies", copies).withColumn("positions", positions)
    place = F.when(F.col("copies") > 0, F.element_at("positions", 1)).otherwise(1 + F.pmod("_hash", F.lit(1 << 20)) / (1 << 20))
    rows = rows.withColumn("_place", place)
    return (rows.repartitionByRange("_place", "id").sortWithinPartitions("_place", "id")
            .select("id", "source", "size", "source_size", "target", "copies", "positions"))


def run_mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's part in a mix of all sources weighted 1, 2, 3 in turn: its size, target and words taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return schedule_sources(spark, docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                                (F.col("size") * F.col("copies")).alias("taken"), "positions")
