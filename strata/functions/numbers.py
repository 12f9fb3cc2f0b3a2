"""Strict text-to-value casts used by the loaders.

Spark's own casts accept more than the loaders may (exponents, Unicode digits, padding), so every
cast is guarded by a pattern and done with ``try_cast``: a text that fails gives NULL, and callers
treat "non-NULL text, NULL value" as a bad field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional fraction (or a bare fraction).
ASCII_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# yyyy-mm-dd hh:mm:ss with an optional fraction of up to six digits, space or T between date and time.
SQL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def parse_whole_number(text: Column) -> Column:
    """ASCII decimal text rounded half away from zero to a 64-bit integer; NULL if it does not parse or fit.

    Going through ``decimal(38,0)`` rounds ``1.5`` to 2 and ``-1.5`` to -2; a direct cast to
    ``bigint`` would refuse the fraction instead.
    """
    return F.when(text.rlike(ASCII_DECIMAL),
                  text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """ASCII decimal text rounded half away from zero to ``scale`` places; NULL if it overflows."""
    return F.when(text.rlike(ASCII_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp_text(text: Column) -> Column:
    """A valid calendar timestamp written as ``yyyy-mm-dd[ T]hh:mm:ss[.ffffff]``; NULL otherwise."""
    return F.when(text.rlike(SQL_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def round_to_long(value: Column) -> Column:
    """Round a numeric column half away from zero to a whole number as ``bigint``."""
    return value.try_cast("decimal(38,0)").try_cast("bigint")


def utc_now() -> dt.datetime:
    """The current time as a wall-clock time in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal holding ``value``'s wall-clock time (a naive ``datetime``).

    Built from text, so neither the Python process's nor the session's time zone shifts it, as
    happens when a ``datetime`` goes through a zoned ``timestamp`` literal first.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
