"""Governed reads of the employee directory: department row policy, tag masks, email mask, hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators import governance as gov
from strata.session import work_path
from strata.sources.tables import read_table

# Role the directory jobs run as unless told otherwise (a mapped, non-exempt role).
DEFAULT_DIRECTORY_ROLE = "GENERAL_ANALYST"
DEFAULT_HASH_ROLE = "GENERAL_ANALYST"

DIRECTORY_COLUMNS = ["emp_id", "name", "title", "salary", "ssn", "department", "email"]

TAG_LIST_SCHEMA = StructType([StructField("column_name", StringType()),
                              StructField("tag_name", StringType()),
                              StructField("tag_value", StringType())])


def tagged_directory(employees: DataFrame) -> DataFrame:
    """The directory with its sensitivity tags: salary is FINANCIAL, ssn is PII_HIGH."""
    return gov.tag_columns(employees.select(*DIRECTORY_COLUMNS), gov.DIRECTORY_TAGS)


def write_tagged_directory(employees: DataFrame, path: str) -> DataFrame:
    """Store the tagged directory as a Parquet table (tags travel in its schema) and scan it back."""
    tagged_directory(employees).write.mode("overwrite").parquet(path)
    return employees.sparkSession.read.parquet(path)


def run_employee_column_tags(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the tagged directory and list the (column, tag, value) triples its stored schema carries."""
    path = table_path or work_path(spark, "employee_directory")
    stored = write_tagged_directory(read_table(spark, tables_dir, "employees"), path)
    return spark.createDataFrame(gov.column_tags(stored), TAG_LIST_SCHEMA)


def run_employee_department_policy(spark: SparkSession, tables_dir: str,
                                   role: str | None = DEFAULT_DIRECTORY_ROLE) -> DataFrame:
    """The directory rows ``role`` may see."""
    return gov.department_row_policy(read_table(spark, tables_dir, "employees").select(*DIRECTORY_COLUMNS),
                                     read_table(spark, tables_dir, "role_mapping"), role)


def run_employee_email_mask(spark: SparkSession, tables_dir: str,
                            role: str | None = DEFAULT_DIRECTORY_ROLE) -> DataFrame:
    """The directory with the email column masked for ``role``."""
    return gov.mask_email(read_table(spark, tables_dir, "employees").select(*DIRECTORY_COLUMNS), role)


def run_employee_tag_masks(spark: SparkSession, tables_dir: str,
                           role: str | None = DEFAULT_DIRECTORY_ROLE) -> DataFrame:
    """The directory with every tagged column masked for ``role``."""
    return gov.mask_by_tag(tagged_directory(read_table(spark, tables_dir, "employees")), role)


def run_employee_pii_hash(spark: SparkSession, tables_dir: str, salt: str, role: str | None = DEFAULT_HASH_ROLE) -> DataFrame:
    """The directory with ssn and email replaced by salted hashes for ``role``.

    Keep ``salt`` secret: whoever knows it can find the few possible numbers behind the hashes.
    """
    return gov.mask_hash(read_table(spark, tables_dir, "employees").select(*DIRECTORY_COLUMNS), role, salt)


def run_governed_employee_read(spark: SparkSession, tables_dir: str,
                               role: str | None = DEFAULT_DIRECTORY_ROLE) -> DataFrame:
    """The directory as ``role`` may read it: row policy, tag masks, email mask."""
    return gov.governed_directory_read(tagged_directory(read_table(spark, tables_dir, "employees")),
                                       read_table(spark, tables_dir, "role_mapping"), role)


# Reference SQL (DuckDB dialect) for the default role above.
_VISIBLE_SQL = """
WITH visible AS (
  SELECT * FROM employees e
  WHERE EXISTS (SELECT 1 FROM role_mapping m
                WHERE m.role_name = 'GENERAL_ANALYST' AND m.department_access = e.department))
"""
EMPLOYEE_DEPARTMENT_POLICY_SQL = _VISIBLE_SQL + \
    "SELECT emp_id, name, title, salary, ssn, department, email FROM visible"
EMPLOYEE_EMAIL_MASK_SQL = \
    "SELECT emp_id, name, title, salary, ssn, department, '***MASKED***' AS email FROM employees"
EMPLOYEE_TAG_MASKS_SQL = """
SELECT emp_id, name, title, '*** CONFIDENTIAL ***' AS salary, '*** CONFIDENTIAL ***' AS ssn,
       department, email
FROM employees
"""
GOVERNED_EMPLOYEE_READ_SQL = _VISIBLE_SQL + """
SELECT emp_id, name, title, '*** CONFIDENTIAL ***' AS salary, '*** CONFIDENTIAL ***' AS ssn,
       department, '***MASKED***' AS email
FROM visible
"""
# With the salt 'k9-test-salt', which is made up for comparisons.
EMPLOYEE_PII_HASH_SQL = """
SELECT emp_id, name, title, salary, sha256('k9-test-salt' || ssn) AS ssn, department,
       sha256('k9-test-salt' || email) AS email
FROM employees
"""
EMPLOYEE_COLUMN_TAGS_SQL = """
SELECT * FROM (VALUES ('salary', 'SENSITIVE_DATA_CLASSIFICATION', 'FINANCIAL'),
                      ('ssn', 'SENSITIVE_DATA_CLASSIFICATION', 'PII_HIGH'))
       AS t(column_name, tag_name, tag_value)
"""
