"""Replays and crashes between a batch's write and its commit leave the same tables as a clean run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.sources import storage
from strata.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_is_reused(spark, scratch_dir):
    path = f"{scratch_dir}/stage"
    first = storage.stage(spark, lambda: spark.range(3).withColumn("v", F.lit(1)), path)
    again = storage.stage(spark, lambda: spark.range(5).withColumn("v", F.lit(2)), path)
    assert sorted(rows(again)) == sorted(rows(first))


def test_store_history_table_replay_and_late_batch(spark, scratch_dir):
    from strata.plans import store_history_table as sht
    from strata.plans import stores

    changes = read_table(spark, data_dir("sf0.01"), "store_changes")
    late = changes.where(F.col("change_seq") % 3 == 0)  # a batch of changes arriving after the rest
    early = changes.where(F.col("change_seq") % 3 != 0)
    hist, log = f"{scratch_dir}/history", f"{scratch_dir}/log"
    sht.apply_change_batch(spark, hist, log, early, "b1")
    sht.apply_change_batch(spark, hist, log, late, "b2")
    sht.apply_change_batch(spark, hist, log, late, "b2")  # replayed batch
    assert_same_rows(rows(sht.read_history_table(spark, hist)), rows(stores.store_history(changes)))
