"""Reading and writing the layer tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.storage import path_exists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<tables_dir>/<name>.parquet`` (lazily; pruning and pushdown apply)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def publish_extract(df: DataFrame, columns: list[str], predicate, path: str) -> DataFrame:
    """Write a separate copy holding only the allowed rows and columns, and return a scan of it.

    Partners receive this copy instead of a view over the governed table, so nothing outside
    ``columns`` or ``predicate`` can be reached from it.
    """
    extract = df.where(predicate).select(*columns)
    extract.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_path(table: str, batch_tag: str) -> str:
    """Folder of one batch's files inside an append-by-batch table."""
    return f"{table.rstrip('/')}/batch={batch_tag}"


def write_batch(df: DataFrame, table: str, batch_tag: str) -> None:
    """Write ``df`` as batch ``batch_tag`` of ``table``, replacing that batch if it was written before.

    Writing the same batch again (a replay after a failure) therefore leaves one copy, which is
    what makes streaming appends exactly-once with a plain Parquet table.
    """
    df.write.mode("overwrite").parquet(batch_path(table, batch_tag))


def read_batches(spark: SparkSession, table: str, schema: StructType,
                 exclude_batch: str | None = None) -> DataFrame:
    """Scan an append-by-batch table (optionally without one batch); empty if nothing is stored."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField("batch", StringType())])
    df = spark.read.schema(full).option("basePath", table).parquet(table)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(exclude_batch))
    return df.select(*schema.fieldNames())
