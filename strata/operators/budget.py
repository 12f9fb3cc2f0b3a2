"""Credit budgets: running monthly use against a quota and the first time each threshold is reached.

Running sums are taken in two levels so that no window partition grows with a warehouse's month:
a running sum inside each (warehouse, day), plus the total of the earlier days of that month,
computed from one row per day. A hot warehouse therefore spreads over one task per day instead of
one task per month, and the only month-wide window runs over at most 31 rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Monthly quota of the reporting warehouse and of the whole account, in credits.
WAREHOUSE_QUOTA = 150
ACCOUNT_QUOTA = 2000
# Threshold percentages and what each one triggers.
TRIGGERS = ((75, "NOTIFY"), (90, "NOTIFY"), (100, "SUSPEND"), (110, "SUSPEND_IMMEDIATE"))

RUNNING_TYPE = "decimal(38,6)"


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(ts, "month")


def running_total(usage: DataFrame, keys: Sequence[str], ts: str, tie: str, amount: str,
                  out: str = "running_credits") -> DataFrame:
    """Add ``usage_month`` and ``out``: the sum of ``amount`` over rows with the same ``keys`` and
    month, up to and including this row in (``ts``, ``tie``) order."""
    keys = list(keys)
    rows = usage.withColumn("usage_month", month_start(F.col(ts))).withColumn("__day", F.to_date(ts))
    day_part = keys + ["usage_month", "__day"]
    within_day = F.sum(amount).over(
        Window.partitionBy(*day_part).orderBy(ts, tie)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = (rows.groupBy(*day_part).agg(F.sum(amount).alias("__day_total"))
            .withColumn("__before_day", F.coalesce(
                F.sum("__day_total").over(Window.partitionBy(*keys, "usage_month").orderBy("__day")
                                          .rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)))
            .drop("__day_total"))
    return (rows.withColumn("__within_day", within_day)
            .join(days, day_part, "inner")
            .withColumn(out, (F.col("__before_day") + F.col("__within_day")).cast(RUNNING_TYPE))
            .drop("__day", "__within_day", "__before_day"))


def _level(quota: int, pct: int) -> Decimal:
    """Credits at which ``pct`` percent of ``quota`` is reached (exact)."""
    return Decimal(quota) * Decimal(pct) / Decimal(100)


def highest_threshold(running: Column, quota: int, triggers=TRIGGERS) -> Column:
    """The largest threshold percentage ``running`` has reached, NULL if none."""
    expr = F.lit(None).cast("int")
    for pct, _ in sorted(triggers):
        expr = F.when(running >= F.lit(_level(quota, pct)), F.lit(pct)).otherwise(expr)
    return expr


def first_crossings(running: DataFrame, keys: Sequence[str], quota: int, ts: str, tie: str | None,
                    triggers=TRIGGERS) -> DataFrame:
    """One row per (keys, usage_month, threshold) reached: the first row, in (``ts``, ``tie``) order,
    whose ``running_credits`` reaches the threshold. Fires once per month even if the total later
    drops and rises again; one row may reach several thresholds.

    Rows below the lowest threshold are dropped before the shuffle, and each threshold is a
    conditional ``min`` over an ordering struct, so no join with the threshold list is needed.
    """
    keys = list(keys)
    order_fields = [F.col(ts)] + ([F.col(tie)] if tie else [])
    lowest = min(p for p, _ in triggers)
    hits = [F.min(F.when(F.col("running_credits") >= F.lit(_level(quota, pct)),
                         F.struct(*order_fields, F.col("running_credits")))).alias(f"__t{pct}")
            for pct, _ in triggers]
    per_month = (running.where(F.col("running_credits") >= F.lit(_level(quota, lowest)))
                 .groupBy(*keys, "usage_month").agg(*hits))
    entries = F.array(*[F.struct(F.lit(pct).cast("int").alias("threshold_pct"), F.lit(action).alias("action"),
                                 F.col(f"__t{pct}").alias("hit")) for pct, action in triggers])
    exploded = per_month.select(*keys, "usage_month", F.explode(entries).alias("__e")).where(
        F.col("__e.hit").isNotNull())
    return exploded.select(*keys, "usage_month", "__e.threshold_pct", "__e.action",
                           F.col(f"__e.hit.{ts}").alias("reached_at"),
                           *([F.col(f"__e.hit.{tie}").alias(tie)] if tie else []),
                           F.col("__e.hit.running_credits").alias("running_credits"))


def pct_of_quota(credits: Column, quota: int) -> Column:
    """``credits`` as a percentage of ``quota``, rounded half away from zero to 2 places.

    Operands are exact decimals of small precision (``decimal(30,6)`` by ``decimal(3,0)``), so
    Spark keeps at least 10 decimal places in the quotient and the final rounding to cents is the
    only rounding (integer literals would widen to ``decimal(10,0)`` and cut the scale to 6).
    """
    scaled = credits.cast("decimal(30,6)") * F.lit(Decimal(100))
    return F.round(scaled / F.lit(Decimal(quota)), 2).cast("decimal(38,2)")
