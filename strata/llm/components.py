"""Connected components of a link table, by repeated joins; nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the session's shared working folder and read again.

    Later steps then start from the files, also after executors are lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``); a component is named by its smallest id.

    Each round links every node to the smallest node around it (large star, small star), until the links
    are stars around the smallest ids. Ids that link to nothing but themselves are left out.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct(), "links")
    state = None
    while True:
        around = stars.union(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = around.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = around.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(least)
        stars = stored(small.distinct(), "links")
        now = stars.agg(F.count("*"), F.sum("hi"), F.sum("lo"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == state:
            return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        state = now
