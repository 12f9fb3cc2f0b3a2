"""Previous and next row per key without putting a whole key in one task.

``lag`` / ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task, which
stalls when one key holds a large share of all rows. Here each key's rows are cut into buckets
(say, days): the neighbour is looked up inside the (key, bucket) partition, and only the first and
last rows of each bucket take their neighbour from the adjacent non-empty bucket, found from one
summary row per (key, bucket). The summary is small (keys x buckets), so its own window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orderable(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_neighbours(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                    value: Column, prev_name: str | None = None, next_name: str | None = None) -> DataFrame:
    """Add ``prev_name`` / ``next_name``: ``value`` of the previous / next row of the same ``key`` in
    ``order`` (NULL at the ends). ``bucket`` must not decrease along ``order`` within a key, and the
    ``order`` columns must not be NULL."""
    order = list(order)
    rows = df.withColumn("__bucket", bucket).withColumn("__value", value)
    local = Window.partitionBy(key, "__bucket").orderBy(*order)
    if prev_name:
        rows = rows.withColumn("__local_prev", F.lag("__value").over(local))
    if next_name:
        rows = rows.withColumn("__local_next", F.lead("__value").over(local))
    rows = rows.withColumn("__pos", F.row_number().over(local))

    summary = rows.groupBy(key, "__bucket").agg(
        F.min_by("__value", _orderable(order)).alias("__first"),
        F.max_by("__value", _orderable(order)).alias("__last"),
        F.count(F.lit(1)).alias("__n"))
    across = Window.partitionBy(key).orderBy("__bucket")
    edges = summary.select(key, "__bucket", "__n",
                           F.lag("__last").over(across).alias("__bucket_prev"),
                           F.lead("__first").over(across).alias("__bucket_next"))
    joined = rows.join(edges, [key, "__bucket"], "inner")
    if prev_name:
        joined = joined.withColumn(prev_name, F.when(F.col("__pos") == 1, F.col("__bucket_prev"))
                                   .otherwise(F.col("__local_prev")))
    if next_name:
        joined = joined.withColumn(next_name, F.when(F.col("__pos") == F.col("__n"), F.col("__bucket_next"))
                                   .otherwise(F.col("__local_next")))
    helper = ["__bucket", "__value", "__local_prev", "__local_next", "__pos", "__n", "__bucket_prev",
              "__bucket_next"]
    return joined.drop(*[c for c in helper if c in joined.columns])
