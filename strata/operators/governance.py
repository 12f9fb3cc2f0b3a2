"""Row policies, column masks, sensitivity tags and salted hashing.

Policies are DataFrame transforms resolved for one role in the Spark driver program: an exempt role is the
identity, any other role is a semi join against a role mapping, so the role test folds to a
constant and the join is the only work. They are not access control: anyone who can read the
stored files bypasses them, so untrusted readers get a published extract instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that bypass the store row policy.
STORE_POLICY_EXEMPT = ("ACCOUNTADMIN", "SYSADMIN", "DATA_ENGINEER")
# Roles that bypass the department row policy.
DEPARTMENT_POLICY_EXEMPT = ("ACCOUNTADMIN", "HR_PAYROLL")
# Roles that see the email column in clear, and its mask.
EMAIL_CLEAR_ROLES = ("ACCOUNTADMIN", "HR_ADMIN")
EMAIL_MASK = "***MASKED***"
# Tag that marks sensitive columns, its values on the directory, the roles that see tagged
# columns in clear, and the mask.
SENSITIVITY_TAG = "SENSITIVE_DATA_CLASSIFICATION"
DIRECTORY_TAGS = {"salary": {SENSITIVITY_TAG: "FINANCIAL"}, "ssn": {SENSITIVITY_TAG: "PII_HIGH"}}
TAG_CLEAR_ROLES = ("HR_PAYROLL", "ACCOUNTADMIN")
TAG_MASK = "*** CONFIDENTIAL ***"
# Roles that see personal data unhashed, and the columns holding personal data.
HASH_CLEAR_ROLES = ("HR_ROLE", "EXEC_ROLE")
PERSONAL_COLUMNS = ("ssn", "email")

# Key under which a column's tags are kept in its field metadata.
TAGS_METADATA_KEY = "tags"


def _no_rows(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def entitled_rows(df: DataFrame, mapping: DataFrame, df_key: str, mapping_key: str,
                  role_column: str, role: str | None) -> DataFrame:
    """Rows of ``df`` whose ``df_key`` appears in ``mapping`` under ``role`` (exact match).

    A left semi join: a key mapped twice still yields its rows once, and NULL keys never match.
    The mapping side is filtered to one role first; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    if role is None:
        return _no_rows(df)
    allowed = (mapping.where(F.col(role_column) == F.lit(role))
               .select(F.col(mapping_key).alias("__allowed_key")))
    return df.join(allowed, df[df_key] == allowed["__allowed_key"], "left_semi")


def row_policy(df: DataFrame, mapping: DataFrame, df_key: str, mapping_key: str,
               role_column: str, role: str | None, exempt: Iterable[str]) -> DataFrame:
    """Identity for an exempt role, :func:`entitled_rows` for any other, no rows for no role."""
    if role is not None and role in tuple(exempt):
        return df
    return entitled_rows(df, mapping, df_key, mapping_key, role_column, role)


def store_row_policy(daily: DataFrame, managers: DataFrame, role: str | None,
                     exempt: Iterable[str] = STORE_POLICY_EXEMPT) -> DataFrame:
    """Store-days a role may see through the store-to-manager mapping."""
    return row_policy(daily, managers, "store_id", "store_id", "manager_role_name", role, exempt)


def department_row_policy(df: DataFrame, mapping: DataFrame, role: str | None,
                          exempt: Iterable[str] = DEPARTMENT_POLICY_EXEMPT) -> DataFrame:
    """Employee rows a role may see through the role-to-department mapping."""
    return row_policy(df, mapping, "department", "department_access", "role_name", role, exempt)


def mask_columns(df: DataFrame, columns: Iterable[str], role: str | None,
                 exempt: Iterable[str], replacement: str) -> DataFrame:
    """Replace ``columns`` (NULLs too) by ``replacement`` unless ``role`` is exempt.

    Field metadata (tags) is kept on the masked columns.
    """
    if role is not None and role in tuple(exempt):
        return df
    fields = {f.name: f for f in df.schema.fields}
    return df.withColumns({c: F.lit(replacement).cast(fields[c].dataType)
                           .alias(c, metadata=fields[c].metadata) for c in columns})


def mask_email(df: DataFrame, role: str | None, column: str = "email") -> DataFrame:
    """Email in clear for ACCOUNTADMIN and HR_ADMIN, ``***MASKED***`` for everyone else."""
    return mask_columns(df, [column], role, EMAIL_CLEAR_ROLES, EMAIL_MASK)


def tag_columns(df: DataFrame, tags: dict[str, dict[str, str]]) -> DataFrame:
    """Attach ``{column: {tag: value}}`` to the columns' field metadata (kept by Parquet writes)."""
    tagged = df
    for column, column_tags in tags.items():
        metadata = dict(df.schema[column].metadata)
        merged = {**metadata.get(TAGS_METADATA_KEY, {}), **column_tags}
        tagged = tagged.withMetadata(column, {**metadata, TAGS_METADATA_KEY: merged})
    return tagged


def column_tags(df: DataFrame) -> list[tuple[str, str, str]]:
    """``(column, tag, value)`` for every tag in ``df``'s schema (schema only; reads no rows)."""
    return [(f.name.lower(), tag, value)
            for f in df.schema.fields
            for tag, value in sorted(f.metadata.get(TAGS_METADATA_KEY, {}).items())]


def tagged_columns(df: DataFrame, tag: str) -> list[str]:
    """Names of the columns that carry ``tag`` (its value does not matter)."""
    return [f.name for f in df.schema.fields if tag in f.metadata.get(TAGS_METADATA_KEY, {})]


def mask_by_tag(df: DataFrame, role: str | None, tag: str = SENSITIVITY_TAG,
                exempt: Iterable[str] = TAG_CLEAR_ROLES, replacement: str = TAG_MASK) -> DataFrame:
    """Mask every string column carrying ``tag`` unless ``role`` is exempt."""
    columns = [c for c in tagged_columns(df, tag) if dict(df.dtypes)[c] == "string"]
    return mask_columns(df, columns, role, exempt, replacement)


def salted_hash(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the value; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(salt), value), 256)


def mask_hash(df: DataFrame, role: str | None, salt: str,
              columns: Iterable[str] = PERSONAL_COLUMNS,
              exempt: Iterable[str] = HASH_CLEAR_ROLES) -> DataFrame:
    """Replace personal data with salted hashes unless ``role`` is exempt.

    Equal values hash equally, so joins on a hashed column still work; the salt must stay secret
    because values such as SSNs can be enumerated.
    """
    if role is not None and role in tuple(exempt):
        return df
    return df.withColumns({c: salted_hash(F.col(c), salt) for c in columns})


def governed_directory_read(directory: DataFrame, mapping: DataFrame, role: str | None) -> DataFrame:
    """The employee directory as a role may read it: row policy, then tag masks, then email mask.

    The directory must carry its tags (see :func:`tag_columns`). Consumers should build on this
    frame, so that their own expressions only ever see masked values.
    """
    return governed_read(directory, role,
                         row_policy=lambda df, r: department_row_policy(df, mapping, r),
                         column_policies=(mask_by_tag, mask_email))


def governed_read(df: DataFrame, role: str | None, row_policy=None, column_policies=()) -> DataFrame:
    """Apply a table's policies for ``role`` before any consumer transform: the row policy first
    (``row_policy(df, role)``), then each column policy (``policy(df, role)``) in order.

    Consumers build on the returned frame, so every downstream table inherits the policies of the
    table it reads, and consumer expressions only ever see masked values.
    """
    governed = row_policy(df, role) if row_policy is not None else df
    for policy in column_policies:
        governed = policy(governed, role)
    return governed
