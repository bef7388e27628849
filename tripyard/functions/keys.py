"""Hashed identifiers for rows that have no natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schemas import TEXT

NULL_SENTINEL = "<null>"


def row_hash(*columns: Column, separator: str = "") -> Column:
    """Return the MD5 of the columns concatenated as strings, treating nulls as empty strings.

    Without a separator, value boundaries are lost, so (1, 23) and (12, 3) collide.
    """
    string_cols = (F.coalesce(column.cast(TEXT), F.lit("")) for column in columns)
    return F.md5(F.concat_ws(separator, *string_cols))


def surrogate_key(*columns: str) -> Column:
    """Return a non-null MD5 of the delimited values, distinguishing nulls from empty strings."""
    null_safe_cols = (
        F.coalesce(F.col(name).cast(TEXT), F.lit(NULL_SENTINEL)) for name in columns
    )
    return row_hash(*null_safe_cols, separator="|")
