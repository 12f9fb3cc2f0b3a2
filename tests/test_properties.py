"""Laws of the merge, refresh and history operators, over generated rows (hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.history import apply_diff, scd2_apply, scd2_history, snapshot_diff
from tests.conftest import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", "d"])
small = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


def rows(df):
    return [tuple(r) for r in df.collect()]


upsert_rows = st.lists(st.tuples(keys, small, small), min_size=1, max_size=12)


sales_rows = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["t1", "t2"])),
                                st.one_of(st.none(), st.sampled_from([1, 2])),
                                st.one_of(st.none(), st.integers(min_value=-2, max_value=5)),
                                st.sampled_from([None, "1.50", "9.99"]),
                                st.sampled_from([None, dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 5)])),
                      min_size=1, max_size=12)


changes = st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(["x", "y", None]),
                             st.integers(min_value=0, max_value=4)), min_size=1, max_size=12)


def _log(spark, data):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, store, attr, base + dt.timedelta(days=day), i) for i, (store, attr, day) in enumerate(data)],
        "change_id long, store_id long, attr string, changed_at timestamp_ntz, change_seq long")


@SETTINGS
@given(changes, st.integers(min_value=1, max_value=11))
def test_history_intervals_and_incremental_equal_full(spark, data, cut):
    log = _log(spark, data)
    full = scd2_history(log, "store_id", ["attr"], "changed_at", "change_seq", "change_id")
    got = rows(full.orderBy("store_id", "valid_from"))
    for a, b in zip(got, got[1:]):
        if a[0] == b[0]:
            assert a[3] == b[2]  # valid_to of a version is valid_from of the next: no overlap, no gap
    empty = log.where("false")
    hist, seen = scd2_apply(scd2_history(empty, "store_id", ["attr"], "changed_at", "change_seq"), empty,
                            log.where(F.col("change_seq") >= cut), "store_id", ["attr"], "changed_at", "change_seq")
    hist, seen = scd2_apply(hist, seen, log.where(F.col("change_seq") < cut), "store_id", ["attr"],
                            "changed_at", "change_seq")
    assert_same_rows(rows(hist), rows(full))


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=5), st.sampled_from(["x", "y", None])), max_size=5,
                unique_by=lambda r: r[0]),
       st.lists(st.tuples(st.integers(min_value=1, max_value=5), st.sampled_from(["x", "y", None])), max_size=5,
                unique_by=lambda r: r[0]))
def test_applying_the_diff_gives_the_new_snapshot(spark, old_rows, new_rows):
    old = spark.createDataFrame(old_rows, "store_id long, attr string")
    new = spark.createDataFrame(new_rows, "store_id long, attr string")
    diff = snapshot_diff(old, new, "store_id", ["attr"])
    assert_same_rows(rows(apply_diff(old, diff, "store_id", ["attr"])), rows(new))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(min_value=0, max_value=30)),
                min_size=1, max_size=25, unique=True))
def test_bucketed_neighbours_equal_plain_lag_lead(spark, data):
    from pyspark.sql import Window
    from strata.operators.sequence import with_neighbours

    df = spark.createDataFrame(data, "k long, t long")
    got = with_neighbours(df, "k", ["t"], F.floor(F.col("t") / 7), F.col("t") * 10, "p", "n")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", (F.lag("t").over(w) * 10).alias("p"), (F.lead("t").over(w) * 10).alias("n"))
    assert_same_rows(rows(got.select("k", "t", "p", "n")), rows(expected))
