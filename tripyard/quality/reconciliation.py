"""Reconcile loaded rows against their source by content to find partitions that need reloading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum(columns: Sequence[str], row_count: Column | int = 1) -> Column:
    """Return an order-independent aggregate checksum that accounts for duplicate rows.

    Two hashes per row are summed as exact decimals, so partial aggregates can merge in any order.
    """
    # The hash skips nulls, so add null flags to distinguish (x, null) from (null, x).
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    weight = F.lit(row_count).cast("decimal(15,0)")
    hashes = (
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(19,0)") for seed in (1, 2)
    )
    return F.md5(
        F.concat_ws(
            " ", *(F.zeroifnull(F.sum(row_hash * weight)) for row_hash in hashes)
        )
    )


def reconcile(
    target_df: DataFrame,
    source_df: DataFrame,
    partition_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return target and source row counts, checksums and unmatched row counts per partition.

    `missing_rows` counts rows only in the source and `surplus_rows` those only in the target.
    The comparison is null-safe. Duplicates are pre-aggregated before the shuffle, with no join.
    """
    unioned_df = target_df.select(
        *partition_columns, *compare_columns, F.lit(True).alias("_is_stored")
    ).unionByName(
        source_df.select(
            *partition_columns, *compare_columns, F.lit(False).alias("_is_stored")
        )
    )
    counts = unioned_df.groupBy(*partition_columns, *compare_columns).agg(
        F.count_if("_is_stored").alias("_stored"),
        F.count_if(~F.col("_is_stored")).alias("_source"),
    )
    target_count = F.col("_stored")
    source_count = F.col("_source")
    matched_count = F.least(target_count, source_count)
    return counts.groupBy(*partition_columns).agg(
        F.sum(target_count).alias("stored_rows"),
        F.sum(source_count).alias("source_rows"),
        F.sum(source_count - matched_count).alias("missing_rows"),
        F.sum(target_count - matched_count).alias("surplus_rows"),
        F.every(target_count == source_count).alias("content_matches"),
        checksum(compare_columns, target_count).alias("stored_checksum"),
        checksum(compare_columns, source_count).alias("source_checksum"),
    )
