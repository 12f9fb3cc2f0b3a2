"""Revenue tier of a store-day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels and bounds: below 1000 is LOW (negatives included), up to and including 5000 is
# MEDIUM, above is HIGH, and a missing revenue is UNKNOWN.
TIER_LOW_BELOW = 1000
TIER_MEDIUM_UP_TO = 5000

# SQL body of the same rule, registered as a temporary SQL function by ``register_functions``.
REVENUE_TIER_SQL_BODY = (
    "CASE WHEN revenue IS NULL THEN 'UNKNOWN' "
    f"WHEN revenue < {TIER_LOW_BELOW} THEN 'LOW' "
    f"WHEN revenue <= {TIER_MEDIUM_UP_TO} THEN 'MEDIUM' "
    "ELSE 'HIGH' END"
)


def revenue_tier(revenue: Column) -> Column:
    """UNKNOWN / LOW / MEDIUM / HIGH for a revenue rounded to two decimals."""
    r = revenue.cast("decimal(38,2)")
    return (F.when(r.isNull(), F.lit("UNKNOWN"))
            .when(r < TIER_LOW_BELOW, F.lit("LOW"))
            .when(r <= TIER_MEDIUM_UP_TO, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))
