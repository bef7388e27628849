"""Event-time windows over `pickup_datetime`, for both streaming and batch DataFrames.

Results have wall-clock bounds `window_start` (inclusive) and `window_end` (exclusive).
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import EPOCH, timestamp_literal

WATERMARK_DELAY = timedelta(seconds=5)

# Spark's watermark starts at 1970 and would drop older events as late, even in the first batch.
# Shift event time forward by five 400-year Gregorian cycles; progress reports show 2025 as 4025.
_EVENT_TIME_OFFSET_SECONDS = 5 * 146_097 * 86_400


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window functions."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def with_event_time(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add `event_time`, with a watermark that trails the latest event by `delay`."""
    epoch_seconds = (F.col("pickup_datetime") - timestamp_literal(EPOCH)).cast(
        "decimal(18,6)"
    )
    event_time = F.timestamp_seconds(epoch_seconds + _EVENT_TIME_OFFSET_SECONDS)
    return events.withColumn("event_time", event_time).withWatermark(
        "event_time", format_interval(delay)
    )


def aggregate_by_window(
    events: DataFrame,
    size: timedelta,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key in clock-aligned tumbling windows, or sliding windows if `slide` is set."""
    window = F.window(
        "event_time", format_interval(size), format_interval(slide or size)
    )
    return with_window_bounds(
        with_event_time(events).groupBy(window, *keys).agg(*aggregations), "window"
    )


def count_distinct_by_window(
    events: DataFrame, size: timedelta, keys: Sequence[str], dedup_key: Column
) -> DataFrame:
    """Count distinct `dedup_key` values per group in tumbling windows, as `num_trips`.

    Each value stays in state until its window closes. Duplicates after that are dropped as late.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # Deduplicate each Arrow batch first to limit skew. Streaming deduplication has no map-side
    # step, so every duplicate of a repeatedly retried message would be shuffled to one task.
    projected = events.select("pickup_datetime", *keys, dedup_key.alias("identity"))
    locally_deduplicated = with_event_time(
        projected.mapInArrow(deduplicate_batches, projected.schema)
    )
    window = F.window("event_time", format_interval(size))
    deduplicated = locally_deduplicated.select(
        window, *keys, "identity"
    ).dropDuplicates()
    return with_window_bounds(
        deduplicated.groupBy("window", *keys).agg(F.count("*").alias("num_trips")),
        "window",
    )


def count_by_session(
    events: DataFrame, gap: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Compute `num_trips` per key and session. Events at most `gap` apart share a session."""
    df = with_event_time(events)
    if df.isStreaming:
        session = F.session_window("event_time", format_interval(gap))
        trip_count = F.count("*")
    else:
        # Pre-aggregate into gap-sized buckets, whose events always share a session. Only buckets
        # reach a key's task, so its load is bounded by the time range, even for a hot key.
        df = df.groupBy(F.window("event_time", format_interval(gap)), *keys).agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("n"),
        )
        duration_micros = (
            F.unix_micros("last")
            - F.unix_micros("first")
            + gap // timedelta(microseconds=1)
        )
        duration_seconds = duration_micros.cast("decimal(18,0)") / 1_000_000
        session = F.session_window("first", F.make_interval(secs=duration_seconds))
        trip_count = F.sum("n")
    session_counts = df.groupBy(session, *keys).agg(trip_count.alias("num_trips"))
    return with_window_bounds(session_counts, "session_window")


def with_window_bounds(df: DataFrame, window_column: str) -> DataFrame:
    """Replace an event-time window struct with its wall-clock bounds."""

    def to_wall_clock(bound: str) -> Column:
        micros = (
            F.unix_micros(F.col(window_column)[bound])
            - _EVENT_TIME_OFFSET_SECONDS * 1_000_000
        )
        return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH)).alias(
            f"window_{bound}"
        )

    return df.select(to_wall_clock("start"), to_wall_clock("end"), "*").drop(
        window_column
    )
