"""Sort order, deduplication and top-N helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest(*columns: Column | str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def largest(*columns: Column | str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null keys are treated as equal.

    Spark applies the window group limit before the shuffle, so each task sends at most one row
    per key to the final ranking, regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_n(df: DataFrame, order_by: Sequence[Column], n: int = 1) -> DataFrame:
    """Return the first `n` rows by `order_by`. Each task keeps only `n`, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the `top_n` rows with their 1-based rank in a leading `place` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return top_n(df, order_by, n).select(rank.alias("place"), "*")
