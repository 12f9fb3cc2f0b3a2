"""Partitioned Parquet tables rewritten partition by partition, replay-safe.

Plain Parquet has no transactional merge, so an upsert or refresh writes the complete new contents
of the partitions it touches to a staging folder named after the batch, then replaces exactly
those partitions (dynamic partition overwrite). A replay of the same batch reuses a finished
staging folder instead of recomputing from a table that may already be half rewritten.
This needs a single writer per table and is not atomic for concurrent readers; a table format
with ``MERGE`` support removes both limits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


_staged_here: set[str] = set()


def new_batch_tag(name: str) -> str:
    """A batch name that no other batch has, for jobs that are not given one."""
    return f"{name}-{uuid.uuid4().hex}"


def stream_batch_tag(spark: SparkSession, name: str, batch_id: int) -> str:
    """The name of a micro-batch: the same when it is replayed, another for any other stream or checkpoint.

    The query id is kept in the stream's checkpoint. Call this inside ``foreachBatch``.
    """
    return f"{name}-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:010d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (through Hadoop's FileSystem API)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def staging_path(table: str, batch_tag: str, part: str = "rows") -> str:
    """Hidden staging folder of one batch inside ``table`` (readers skip ``_``-prefixed folders)."""
    return f"{table.rstrip('/')}/_staging/{batch_tag}/{part}"


def stage(spark: SparkSession, df_factory, path: str) -> DataFrame:
    """Write ``df_factory()`` to ``path`` unless a finished write (``_SUCCESS``) is already there,
    and return a scan of the staged rows."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df_factory().write.mode("overwrite").parquet(path)
        _staged_here.add(path)
    return spark.read.parquet(path)


def drop_staged(spark: SparkSession, table: str, batch_tag: str) -> None:
    """Remove what this process staged for a batch, once nothing reads it any more.

    Folders that an earlier process left behind stay; they are hidden from readers.
    """
    for path in [p for p in tuple(_staged_here) if p.startswith(staging_path(table, batch_tag, ""))]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _staged_here.discard(path)


def clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by ``partition_col`` before a partitioned write (``REBALANCE`` hint): each
    partition value is written by few tasks instead of every task, and adaptive execution splits a
    value with very many rows and merges small ones, so file sizes stay even."""
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, table: str, partition_col: str) -> None:
    """Create or replace the whole of ``table``, partitioned by ``partition_col``."""
    (clustered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(table))


def replace_partitions(staged: DataFrame, table: str, partition_col: str) -> None:
    """Overwrite the partitions of ``table`` present in ``staged`` (others are untouched)."""
    (clustered(staged, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table))


def read_partitioned(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Scan a partitioned table with an explicit schema (the partition column included)."""
    return spark.read.schema(schema).parquet(table)


def match_partitions(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose partition column ``col`` takes one of the values in ``values[col]``.

    The values are bounded by construction (calendar dates or months, a fixed number of buckets),
    so their distinct list is resolved first and applied as a literal partition filter: Spark
    prunes the scan to those partitions when planning, whatever the join strategy would be.
    """
    wanted = [r[0] for r in values.select(col).distinct().collect()]
    present = [v for v in wanted if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if len(present) < len(wanted):
        cond = cond | F.col(col).isNull()
    return df.where(cond)
