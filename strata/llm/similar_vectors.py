"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a word of random hash bits (the sides of random hyperplanes, concatenated)
and orders the vectors by it. Close vectors agree on most bits, so they tend to sort near each other. The
order is cut into blocks of ``width`` vectors; each block is compared with itself and the next one by exact
cosines in double precision. A pair that one pass separates is found by another, and the links of all
passes are united.

A vector with very many links has more partners than the blocks it meets can hold. All partners of a vector lie
in its own component, so the links of such vectors are counted again over their whole component, exactly.

The more vectors there are, the more hash bits a pair must share to sort near each other. The number of passes grows
with the corpus so that a pair at the threshold is still found: 12 up to about a million vectors, about 50 for a billion.
Work per vector is ``passes * 2 * width`` cosines, and one more per member of the component for vectors with many links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components, stored

BITS = 62


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``, each row's place from 0 in the whole order, numbered without one task for all."""
    kept = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")), "ranked")
    parts = kept.groupBy("_part").agg(F.min("_seq").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")  # one row per partition
    parts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return kept.join(parts, "_part").withColumn("rank", F.col("_seq") + F.col("_shift")).drop("_part", "_seq", "_shift")


def passes_for(vectors: int, width: int, at_least: float, recall: float = 0.95) -> int:
    """How many passes find a pair at the cosine ``at_least`` with a chance of ``recall``; 12 at least.

    Two vectors meet in a pass if they share the first ``log2(vectors / width)`` bits or more, each with a chance
    of one less their angle in half turns.
    """
    same = 1 - math.acos(at_least) / math.pi
    once = same ** math.log2(max(vectors / width, 2))
    return max(12, math.ceil(math.log(1 - recall) / math.log(1 - once)))


def _unit_rows(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _block_links(table: pa.Table, at_least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one block (and the next) that link and that no earlier pass compared."""
    column = table.column("embedding").combine_chunks()
    own = np.asarray(table.column("own"))
    blocks = np.asarray(table.column("blocks").combine_chunks().flatten()).reshape(len(own), -1)
    turn = table.column("turn")[0].as_py()
    lengths = np.asarray(column.value_lengths())
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        at = at[np.argsort(~own[at], kind="stable")]
        unit = _unit_rows(column.take(pa.array(at)))
        mine = int(own[at].sum())
        i, j = np.nonzero(np.triu(unit[:mine] @ unit.T >= at_least, 1))
        i, j = at[i], at[j]
        new = np.ones(len(i), bool)
        for earlier in range(turn):
            new &= np.abs(blocks[i, earlier] - blocks[j, earlier]) > 1
        left.append(i[new])
        right.append(j[new])
    return np.concatenate(left), np.concatenate(right)


def crowded_links(vectors: DataFrame, at_least: float, many: int, size: int) -> DataFrame:
    """``a, all_links`` for the vectors with ``many`` links or more, from all cosines inside their components.

    Components are dealt into parts of about ``size`` vectors, and every two parts meet in a group of their own.
    """
    crowded = vectors.where(F.col("links") >= many)
    counts = vectors.join(crowded.select("component").distinct(), "component", "left_semi").groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    members = vectors.join(counts, "component").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["component", "left", "right", "own", "a", "copies", "embedding"]
    own = members.where(F.col("links") >= many).select("*", F.col("part").alias("left"), every.alias("right"), F.lit(True).alias("own"))
    others = members.select("*", every.alias("left"), F.col("part").alias("right"), F.lit(False).alias("own"))

    def count(table: pa.Table) -> pa.Table:
        own, ids, copies = (np.asarray(table.column(name)) for name in ("own", "a", "copies"))
        unit = _unit_rows(table.column("embedding").combine_chunks())
        mine, rest = np.flatnonzero(own), np.flatnonzero(~own)
        links = [np.zeros(0, np.int64)]
        for first in range(0, len(mine), 1024):
            some = mine[first:first + 1024]
            near = (unit[some] @ unit[rest].T >= at_least) & (ids[some][:, None] != ids[rest])
            links.append((near @ copies[rest].astype(np.float64)).astype(np.int64))
        return pa.table({"a": ids[mine], "links": np.concatenate(links)})

    meetings = own.select(columns).union(others.select(columns)).repartition("component", "left", "right")  # parts of one component go to many tasks
    found = meetings.groupBy("component", "left", "right").applyInArrow(count, "a long, links long")
    return found.groupBy("a").agg(F.sum("links").alias("all_links"))


def similar_vectors(spark: SparkSession, vectors: DataFrame, at_least: float = 0.9, passes: int | None = None, width: int = 1024,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, n_links, component, kept`` for every row: vectors linked by a cosine of ``at_least`` or more.

    ``n_links`` counts the other vectors linked directly, copies included; ``component`` is the smallest id
    reachable over links, and ``kept`` marks the rows that are their own component. NULL, empty and zero
    vectors and vectors with NULL or non-finite components link with nothing, nor do vectors of different
    length. ``passes`` follows the number of vectors if not given. Ids must be unique and not NULL. Other columns are ignored. An empty table gives an empty result.
    """
    every = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    usable = every.where(fine & F.col("id").isNotNull())
    distinct = stored(usable.groupBy("embedding").agg(F.min("id").alias("a"), F.count("*").alias("copies")), "vectors")
    total = distinct.count()
    passes = passes or passes_for(total, width, at_least)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                ids, unit = np.asarray(batch.column(0))[at], _unit_rows(batch.column(1).take(pa.array(at)))
                for turn in range(passes):
                    planes = np.random.default_rng([turn, int(size)]).standard_normal((int(size), BITS))
                    sides = (unit @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), turn, np.int32)), pa.array(np.full(len(at), size, np.int32)),
                                                      pa.array(sides.astype(np.int64)), pa.array(ids)], names=["turn", "size", "word", "a"])

    places = ranked(distinct.select("a", "embedding").mapInArrow(hashes, "turn int, size int, word long, a long"), "turn", "size", "word", "a")
    block = F.floor((F.col("rank") - F.col("turn") * F.lit(total)) / F.lit(width)).cast("long")
    blocks = (places.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("turn", block.alias("block")))).alias("found"))
              .select("a", F.col("found.block").alias("blocks")))
    spread = (distinct.join(blocks, "a").select("*", F.posexplode("blocks").alias("turn", "block"))
              .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("own"))
              .withColumn("block", F.when(F.col("own"), F.col("block")).otherwise(F.col("block") - 1)).where("block >= 0"))

    def compare(table: pa.Table) -> pa.Table:
        i, j = _block_links(table, at_least)
        ids, copies = np.asarray(table.column("a")), np.asarray(table.column("copies"))
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = ids.copy()
        while len(i):  # smallest id reachable inside the block
            least = np.minimum(root[i], root[j])
            if (root[i] == root[j]).all():
                break
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        hit = links > 0
        return pa.table({"a": ids[hit], "links": links[hit].astype(np.int64), "b": root[hit]})

    found = stored(spread.groupBy("turn", "block").applyInArrow(compare, "a long, links long, b long"), "vector-links")
    parts = connected_components(found.select("a", "b"))
    counts = distinct.join(found.groupBy("a").agg(F.sum("links").alias("links")), "a", "left").join(parts.withColumnRenamed("id", "a"), "a", "left")
    counts = stored(counts.withColumn("component", F.coalesce("component", "a")), "vector-counts")
    counts = counts.join(crowded_links(counts, at_least, width // 4, 4 * width), "a", "left")
    links = F.coalesce("all_links", "links", F.lit(0))
    classes = counts.select("embedding", (F.col("copies") - 1 + links).alias("links"), F.col("component").alias("part"))
    placed = every.withColumn("embedding", F.when(fine & F.col("id").isNotNull(), F.col("embedding"))).join(classes, "embedding", "left")
    component = F.coalesce("part", "id")
    return placed.select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"),
                         component.eqNullSafe(F.col("id")).alias("kept"))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates, its group and whether it stands for the group."""
    found = similar_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
