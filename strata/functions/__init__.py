"""Column functions of the pipelines; all are built-in Spark expressions (JVM side, codegen friendly)."""

from strata.functions.numbers import parse_decimal, parse_timestamp_text, parse_whole_number
from strata.functions.revenue import revenue_tier
from strata.functions.signature import anomaly_signature
from strata.functions.registry import register_functions

__all__ = ["parse_decimal", "parse_timestamp_text", "parse_whole_number", "revenue_tier",
           "anomaly_signature", "register_functions"]
