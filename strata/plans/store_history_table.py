"""The store type 2 history as a stored table, kept up to date batch by batch.

Each batch of changes is appended to the stored change log (one folder per batch, so a replay
replaces its own folder), then the stores the batch touches are rebuilt from their whole log, which
puts late changes in order and can revive a change dropped earlier as a no-op. The history is
partitioned by a hash bucket of the store id: only the buckets holding touched stores are rewritten,
and inside them every untouched store keeps its stored versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from strata.plans import stores
from strata.session import work_path
from strata.sources.storage import match_partitions, path_exists, replace_partitions, stage, staging_path, write_partitioned
from strata.sources.tables import read_batches, write_batch

# Number of store buckets the history table is partitioned into.
STORE_BUCKETS = 64
BUCKET = "store_bucket"

CHANGE_LOG_SCHEMA = StructType([
    StructField("change_id", LongType()), StructField("store_id", LongType()),
    StructField("store_name", StringType()), StructField("region", StringType()),
    StructField("store_format", StringType()), StructField("manager_role_name", StringType()),
    StructField("changed_at", TimestampNTZType()), StructField("change_seq", LongType()),
])
HISTORY_COLUMNS = ["store_id", *stores.TRACKED, "valid_from", "valid_to", "is_current", "change_seq"]
HISTORY_TABLE_SCHEMA = StructType([
    StructField("store_id", LongType()), StructField("store_name", StringType()),
    StructField("region", StringType()), StructField("store_format", StringType()),
    StructField("manager_role_name", StringType()), StructField("valid_from", TimestampNTZType()),
    StructField("valid_to", TimestampNTZType()), StructField("is_current", BooleanType()),
    StructField("change_seq", LongType()), StructField(BUCKET, IntegerType()),
])


def store_bucket(store_id: Column) -> Column:
    return F.pmod(F.xxhash64(store_id), F.lit(STORE_BUCKETS)).cast("int")


def read_history_table(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], HISTORY_TABLE_SCHEMA).select(*HISTORY_COLUMNS)
    return spark.read.schema(HISTORY_TABLE_SCHEMA).parquet(table).select(*HISTORY_COLUMNS)


def _stored_with_bucket(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], HISTORY_TABLE_SCHEMA)
    return spark.read.schema(HISTORY_TABLE_SCHEMA).parquet(table)


def apply_change_batch(spark: SparkSession, history_table: str, change_log: str, batch: DataFrame,
                       batch_tag: str) -> None:
    """Append ``batch`` to the change log and rewrite the history of the stores it touches."""
    write_batch(batch.select(*CHANGE_LOG_SCHEMA.fieldNames()), change_log, batch_tag)
    touched = batch.select("store_id").distinct()

    def fresh() -> DataFrame:
        log = read_batches(spark, change_log, CHANGE_LOG_SCHEMA)
        rebuilt = stores.store_history(log.join(touched, "store_id", "left_semi"))
        buckets = touched.select(store_bucket(F.col("store_id")).alias(BUCKET))
        in_buckets = match_partitions(_stored_with_bucket(spark, history_table), buckets, BUCKET).drop(BUCKET)
        kept = in_buckets.join(touched, "store_id", "left_anti")
        return kept.unionByName(rebuilt.select(*HISTORY_COLUMNS)).withColumn(
            BUCKET, store_bucket(F.col("store_id")))

    replace_partitions(stage(spark, fresh, staging_path(history_table, batch_tag)), history_table, BUCKET)


def run_store_history_table(spark: SparkSession, tables_dir: str, history_table: str | None = None) -> DataFrame:
    """Build the store history from the whole change log, store it and return a scan; later batches can be applied to it.

    Without ``history_table`` it goes to a fresh folder under the checkpoint folder.
    """
    path = history_table or work_path(spark, "store_history")
    rows = stores.run_store_history_scd2(spark, tables_dir).select(*HISTORY_COLUMNS)
    write_partitioned(rows.withColumn(BUCKET, store_bucket(F.col("store_id"))), path, BUCKET)
    return read_history_table(spark, path)
