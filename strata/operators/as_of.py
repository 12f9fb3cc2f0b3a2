"""The last earlier row per key: which version, price or reading was in force when something happened.

Both sides are laid out by key and day. Within a day the match is found in one sorted pass; what the day starts with is
carried over from the last earlier day that has any, from a summary of one row per key and day. So a key that holds
a large share of all rows is spread over one task a day, and no pair of rows is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_earlier(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, name: str) -> DataFrame:
    """``left`` with ``name``: the row of ``right`` (a struct) with the same ``key`` and the latest ``right_time`` at or before ``left_time``.

    It is NULL for rows without such a match, among them rows with a NULL key or time. ``right`` must not repeat a
    time for a key; its rows with a NULL key or time match nothing. Repeated rows of ``left`` stay.
    """
    whole = F.struct(*right.columns)
    searching = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    asked = left.where(searching).select(F.col(key).alias("__key"), F.col(left_time).alias("__time"), F.lit(1).alias("__turn"), F.struct(*left.columns).alias("__left"))
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("__key"), F.col(right_time).alias("__time"), F.lit(0).alias("__turn"), whole.alias("__right"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("__day", F.to_date("__time"))

    so_far = Window.partitionBy("__key", "__day").orderBy("__time", "__turn").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("__found", F.last("__right", ignorenulls=True).over(so_far)).where("__turn = 1")
    days = both.groupBy("__key", "__day").agg(F.max_by("__right", F.when(F.col("__turn") == 0, F.col("__time"))).alias("__last"))
    earlier = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("__key", "__day", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    found = matched.join(carried, ["__key", "__day"]).select("__left.*", F.coalesce("__found", "__carried").alias(name))
    return found.unionByName(left.where(~searching | searching.isNull()), allowMissingColumns=True)
