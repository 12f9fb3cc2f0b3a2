"""strata: layered (bronze, silver, gold) retail and fleet pipelines on Apache Spark.

Sub-packages:

* ``sources``   - loading arriving files (CSV, JSON lines, Parquet) and reading or writing tables.
* ``functions`` - column functions (revenue tier, log signature, strict number casts), also callable from SQL.
* ``operators`` - reusable DataFrame operators: merges, change history, incremental refresh,
  governance policies and budget analytics.
* ``plans``     - the jobs of the two pipelines and their reports, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame.
* ``streaming`` - Structured Streaming wrappers that run the same transforms continuously.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
