"""The store-day rollup table, kept fresh in place as raw sales batches land.

Raw sales arrive as batches (one folder per landing batch). An hourly stream over the raw table
notices new batch folders and folds each batch's rows into the store-day table exactly once: the
sums of the touched store-days are combined with the batch's sums, the touched dates are rewritten
from a staging folder, and the batch's tag is recorded as folded. A batch folder that is rewritten
by a replay upstream keeps its tag and is not folded again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.standing import create_standing, read_standing
from strata.plans import sales
from strata.plans.standing_tables import fold_sales, store_days
from strata.sources.csv import RAW_SALES_SCHEMA
from strata.sources.storage import drop_staged, path_exists
from strata.sources.tables import batch_path, write_batch

FOLDED_SCHEMA = StructType([StructField("tag", StringType())])
# Batches folded at once: each is a folder of its own to open.
MOST_BATCHES = 500


def create_store_daily_table(raw: DataFrame, table: str) -> None:
    """Full build of the store-day table, partitioned by sales date."""
    create_standing(sales.store_daily(raw), store_days(table))


def read_store_daily_table(spark: SparkSession, table: str) -> DataFrame:
    return read_standing(spark, store_days(table))


def _folded(spark: SparkSession, table: str) -> DataFrame:
    folded = f"{table.rstrip('/')}/_folded"
    if not path_exists(spark, folded):
        return spark.createDataFrame([], FOLDED_SCHEMA)
    return spark.read.schema(FOLDED_SCHEMA).parquet(folded)


def fold_new_batches(spark: SparkSession, raw_table: str, daily_table: str, tags: DataFrame, refresh_log: str | None = None) -> list[str]:
    """Fold the raw batches named in ``tags`` (column ``tag``) that the table has not folded yet."""
    pending = [r.tag for r in tags.select("tag").distinct().join(_folded(spark, daily_table), "tag", "left_anti")
               .orderBy("tag").collect()]
    for first in range(0, len(pending), MOST_BATCHES):
        tags = pending[first:first + MOST_BATCHES]
        refresh_tag = "fold-" + hashlib.sha1("\n".join(tags).encode()).hexdigest()[:16]
        new_sales = spark.read.schema(RAW_SALES_SCHEMA).parquet(*[batch_path(raw_table, t) for t in tags])
        fold_sales(spark, store_days(daily_table), new_sales, refresh_tag, refresh_log)
        write_batch(spark.createDataFrame([(t,) for t in tags], FOLDED_SCHEMA), f"{daily_table.rstrip('/')}/_folded", refresh_tag)
        drop_staged(spark, daily_table, refresh_tag)
    return pending


def start_store_daily_refresh(spark: SparkSession, raw_table: str, daily_table: str, checkpoint: str,
                              trigger: dict | None = None, refresh_log: str | None = None) -> StreamingQuery:
    """Every hour (by default), fold newly landed raw sales batches into the store-day table; log it in ``refresh_log``."""
    stream = (spark.readStream.schema(RAW_SALES_SCHEMA).option("recursiveFileLookup", "true")
              .parquet(raw_table)
              .select(F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([^/]+)/", 1).alias("tag")))

    def process(batch: DataFrame, _batch_id: int) -> None:
        fold_new_batches(spark, raw_table, daily_table, batch, refresh_log)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())
