"""Strategies for distributing rows across the tasks that write a partitioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.names import quoted
from tripyard.operators.joins import estimate_size_bytes

type Arrangement = Callable[[DataFrame, Sequence[str]], DataFrame]

BYTES_PER_TASK = 16 * 1024 * 1024


def as_given(rows: DataFrame, _partition_columns: Sequence[str]) -> DataFrame:
    """Skip the shuffle for input that is already clustered by partition."""
    return rows


def gathered(rows: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to produce well-sized files. AQE splits skewed partitions."""
    return rows.hint("rebalance", *partition_columns)


def in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, giving each task a similar row count.

    Ranges overlap only at their boundaries, and a long run of duplicates may span several tasks.
    Computing the boundaries requires a sampling pass, so `rows` should be cheap to scan.
    """
    spark = rows.sparkSession
    target = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // BYTES_PER_TASK,
    )
    num_partitions = min(target, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Sort by row hash so that row IDs are deterministic across task retries.
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*map(quoted, rows.columns)))
    numbered_df = sorted_df.withColumn("_number", F.monotonically_increasing_id())
    repartitioned_df = numbered_df.repartitionByRange(num_partitions, *order, "_number")
    return repartitioned_df.drop("_number").sortWithinPartitions(*order)
