"""Make the column functions callable from Spark SQL.

They are registered as SQL functions whose bodies are plain SQL expressions, so Spark inlines
them into the query plan: no Python worker is involved when SQL calls them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.functions.revenue import REVENUE_TIER_SQL_BODY
from strata.functions.signature import SIGNATURE_PATTERN, UNKNOWN_SIGNATURE


def _sql_string(text: str) -> str:
    """Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``classify_revenue(decimal)`` and ``anomaly_signature(string)`` for this session."""
    pattern = _sql_string(SIGNATURE_PATTERN)
    statements = {
        "classify_revenue": (
            "CREATE OR REPLACE TEMPORARY FUNCTION classify_revenue(revenue DECIMAL(38,2)) "
            f"RETURNS STRING RETURN {REVENUE_TIER_SQL_BODY}"),
        "anomaly_signature": (
            "CREATE OR REPLACE TEMPORARY FUNCTION anomaly_signature(log_text STRING) "
            f"RETURNS STRING RETURN CASE WHEN log_text RLIKE {pattern} "
            f"THEN upper(trim(regexp_extract(log_text, {pattern}, 1))) "
            f"ELSE '{UNKNOWN_SIGNATURE}' END"),
    }
    for statement in statements.values():
        spark.sql(statement)
    return list(statements)
