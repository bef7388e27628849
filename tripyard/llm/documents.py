"""Document keys and helpers for joining operator results back to documents.

A document is identified by its `doc_id` and `text`, either of which may be null. Rows that match on
both are the same document and get the same result. Rows that share only an id are different
documents. Other columns pass through unless a result column of the same name overwrites them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.sieve import join_with_bloom_filter

DOCUMENT_KEY = ["doc_id", "text_key"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return `doc_id` and `text_key`, which identify a document without carrying its text."""
    text_key = F.xxhash64(text_or_empty())
    return [F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")]


def document_sort_key(*extra_cols: str) -> Column:
    """Return a struct that sorts by `doc_id` (nulls last), then `text_key`, then `extra_cols`."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY, *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    documents: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` and add the columns that `derive_columns` builds from each result row.

    `results` must be materialized and have at most one row per document key. The result row is null
    for unmatched documents. If the files of `results` are small, no texts are shuffled. Otherwise,
    only the texts that are likely to have a result are shuffled.
    """
    key_col = unique_column_name(documents, "_key")
    result_col = unique_column_name(documents, "_result")
    doc_id, text_key = document_key_columns()
    keyed_df = documents.withColumn(key_col, text_key)
    join_keys = {"doc_id": doc_id, "text_key": F.col(key_col)}
    joined_df = join_with_bloom_filter(
        keyed_df, results, join_keys, result_col, keep_all=True
    )
    return joined_df.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def join_texts(keys_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join `text` onto a materialized table of document keys, once per matching document row."""
    texts = documents.select(*document_key_columns(), text_or_empty().alias("text"))
    join_keys = {name: F.col(name) for name in DOCUMENT_KEY}
    return join_with_bloom_filter(
        texts, keys_df, join_keys, "wanted", keep_all=False
    ).select("wanted.*", "text")
