"""Anomaly signature of a truck log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first "ERR-" + three digits + ":" code (digits of any script, hence the Unicode flag),
# capturing the text after the colon up to the first white space. Java's Unicode \s leaves out
# the separators U+001C..U+001F, which count as white space here, so they are excluded explicitly.
SIGNATURE_PATTERN = r"(?U)ERR-\d{3}:([^\s\x1c-\x1f]*)"

UNKNOWN_SIGNATURE = "UNKNOWN"


def anomaly_signature(text: Column) -> Column:
    """Upper-cased token after the first ``ERR-nnn:`` code; ``UNKNOWN`` when there is no code.

    A code followed directly by white space or the end of the text gives the empty string.
    ``regexp_extract`` alone would return '' for "no match" too, so the match is tested first.
    """
    return (F.when(text.rlike(SIGNATURE_PATTERN),
                   F.upper(F.trim(F.regexp_extract(text, SIGNATURE_PATTERN, 1))))
            .otherwise(F.lit(UNKNOWN_SIGNATURE)))
