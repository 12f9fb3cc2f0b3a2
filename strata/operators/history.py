"""Change history of a dimension: current state, type 2 history, snapshot diffs and applying changes.

A change log row carries a key, tracked attributes, a timestamp and a sequence number. Rows that
share a change id are copies. Per key, changes are ordered by timestamp then sequence; of several
changes at the same timestamp only the highest sequence takes effect. Attributes compare exactly,
with NULL equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import with_neighbours


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def effective_changes(changes: DataFrame, key: str, tracked: Sequence[str], ts: str, seq: str,
                      change_id: str | None = None, copies_identical: bool = True) -> DataFrame:
    """One row per (key, ts): the highest-``seq`` change at that time.

    Rows sharing ``change_id`` are whole-row copies, and a copy cannot change a maximum, so by
    default they need no removal (which would cost a shuffle on ``change_id``). Pass
    ``copies_identical=False`` for a log whose rows sharing an id may differ: the first is kept.
    """
    rows = changes if change_id is None or copies_identical else changes.dropDuplicates([change_id])
    # Distinct changes tied on both time and sequence are resolved by change id, so the pick is
    # deterministic.
    rank = F.struct(seq, F.col(change_id)) if change_id else F.col(seq)
    best = F.max_by(F.struct(*tracked, seq), rank).alias("__c")
    return rows.groupBy(key, ts).agg(best).select(key, ts, *[f"__c.{c}" for c in tracked], f"__c.{seq}")



def current_state(changes: DataFrame, key: str, tracked: Sequence[str], ts: str, seq: str,
                  change_id: str | None = None) -> DataFrame:
    """Attributes, ``ts`` and ``seq`` of each key's last change (greatest ``ts``, then ``seq``).

    Copies of a change are identical, so they need no removal here; the aggregate is partial,
    so a key with many changes shuffles one row per task.
    """
    rank = F.struct(ts, seq, F.col(change_id)) if change_id else F.struct(ts, seq)
    last = F.max_by(F.struct(*tracked, ts, seq), rank).alias("__c")
    return changes.groupBy(key).agg(last).select(key, "__c.*")


def scd2_history(changes: DataFrame, key: str, tracked: Sequence[str], ts: str, seq: str,
                 change_id: str | None = None) -> DataFrame:
    """Type 2 history: one row per version with ``valid_from``, ``valid_to`` and ``is_current``.

    A change whose attributes equal the version in force (the previous effective change, since a
    no-op repeats it) starts no version. Intervals are half-open; the last has ``valid_to`` NULL.
    Neighbouring changes are found per (store, day) with day-boundary fix-ups
    (:func:`strata.operators.sequence.with_neighbours`), so one store with a large share of the log
    is spread over one task per day rather than landing in a single task.
    Rebuilding from the whole log (rather than patching) lets a late change revive a change that
    was dropped earlier as a no-op.
    """
    eff = effective_changes(changes, key, tracked, ts, seq, change_id)
    day = F.to_date(F.col(ts))
    with_prev = with_neighbours(eff, key, [ts, seq], day, F.struct(*tracked), prev_name="__prev")
    differs = F.col("__prev").isNull()
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    versions = with_prev.where(differs).drop("__prev")
    with_next = with_neighbours(versions, key, [ts], F.to_date(F.col(ts)), F.col(ts), next_name="valid_to")
    return with_next.select(key, *tracked, F.col(ts).alias("valid_from"), "valid_to",
                            F.col("valid_to").isNull().alias("is_current"), seq)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """INSERT / UPDATE / DELETE rows that turn snapshot ``old`` into ``new``.

    Attributes are the new values (the old ones for DELETE); keys whose attributes are unchanged
    give no row. One full outer join on the key.
    """
    o = old.select(key, *tracked, F.lit(True).alias("__in")).alias("o")
    n = new.select(key, *tracked, F.lit(True).alias("__in")).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old, in_new = F.col("o.__in").isNotNull(), F.col("n.__in").isNotNull()
    change = (F.when(in_old & in_new & ~_same(tracked, "o", "n"), F.lit("UPDATE"))
              .when(in_new & ~in_old, F.lit("INSERT"))
              .when(in_old & ~in_new, F.lit("DELETE")))
    def source(c: str) -> Column:
        return F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
    return (joined.select(source(key).alias(key), change.alias("change_type"),
                          *[source(c).alias(c) for c in tracked])
            .where(F.col("change_type").isNotNull()))


def apply_diff(old: DataFrame, diff: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Apply :func:`snapshot_diff` rows to ``old`` (the inverse law: it gives ``new`` back)."""
    kept = old.join(diff.select(key), key, "left_anti").select(key, *tracked)
    upserts = diff.where(F.col("change_type") != "DELETE").select(key, *tracked)
    return kept.unionByName(upserts)


def scd2_apply(history: DataFrame, change_log: DataFrame, batch: DataFrame, key: str,
               tracked: Sequence[str], ts: str, seq: str,
               change_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold a batch of changes into a type 2 history, rebuilding only the keys the batch touches.

    Returns ``(new_history, new_change_log)``. The touched keys are rebuilt from their whole change
    log (stored plus batch), so late changes land in order; other keys keep their stored versions.
    Replaying a batch adds only copies to the log, which count once, so it changes nothing.
    """
    log = change_log.unionByName(batch)
    touched = batch.select(key).distinct()
    rebuilt = scd2_history(log.join(touched, key, "left_semi"), key, tracked, ts, seq, change_id)
    kept = history.join(touched, key, "left_anti")
    return kept.unionByName(rebuilt), log
