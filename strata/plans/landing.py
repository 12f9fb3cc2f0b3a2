"""Jobs over landed file lines: which sales files the load takes and how their lines split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.csv import SALES_FIELDS, SALES_FILE_PATTERN, matches_file_pattern, split_fields
from strata.sources.tables import read_table


def file_selection(lines: DataFrame, pattern: str = SALES_FILE_PATTERN) -> DataFrame:
    """One row per file: whether the sales load takes it, and its number of lines."""
    return (lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
            .select("file_path", matches_file_pattern(F.col("file_path"), pattern).alias("selected"),
                    "line_count"))


def run_sales_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection decision and line count of every arriving sales file."""
    return file_selection(read_table(spark, tables_dir, "sales_files"))


def run_sales_csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six text fields of every data line (header lines skipped) of every arriving file."""
    lines = read_table(spark, tables_dir, "sales_files").where(F.col("line_no") > 1)
    return split_fields(lines.select("file_path", "line_no", "line")).select(
        "file_path", "line_no", *SALES_FIELDS)


SALES_FILE_SELECTION_SQL = r"""
SELECT file_path,
       regexp_full_match(regexp_replace(file_path, '^sales_data/', ''), '.*sales_.*[.]csv') AS selected,
       CAST(count(*) AS BIGINT) AS line_count
FROM sales_files GROUP BY file_path
"""
