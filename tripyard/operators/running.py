"""Running aggregates over a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 50_000


def compute_range_bounds(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Return boundaries that split a numeric column into ranges with roughly equal row counts.

    Defaults to four ranges per shuffle partition so that they are distributed evenly across tasks.
    """
    if num_ranges is None:
        num_ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(num_ranges, MAX_RANGES)
    probabilities = [i / num_ranges for i in range(num_ranges)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_ranges)))


def with_preceding_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    bounds: Sequence[float],
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` over preceding rows. `order_col` must be unique.

    Each range in `bounds` (see `compute_range_bounds`) is a separate window partition, combined with
    the maximum of all earlier ranges. That carry-over has one row per range. `df` is scanned twice.
    """
    splits = [float("-inf"), *(bounds or [0.0]), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(df)

    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        bucketed_df.groupBy("_range")
        .agg(F.max(value_col).alias("_maximum"))
        .select("_range", F.max("_maximum").over(preceding_ranges).alias("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(output_col, F.max(value_col).over(preceding_rows))
        .join(carryover_df, "_range")
        .withColumn(output_col, F.greatest(output_col, "_carried"))
        .drop("_range", "_carried")
    )
