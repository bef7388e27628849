"""Measure how far out of order the green topic is, to help choose a watermark delay.

A message's high-water mark is the maximum event time at any earlier offset. The message is late if
its event time precedes that mark, and dropped if the watermark (the mark minus the delay) has
reached the end of its window.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numbers import fraction_where
from tripyard.functions.times import day_of, epoch_seconds
from tripyard.operators.reshape import aggregate_to_rows
from tripyard.operators.running import compute_range_bounds, with_preceding_max
from tripyard.streaming.rides import green_events
from tripyard.streaming.window_jobs import FIVE_MINUTES
from tripyard.streaming.windows import WATERMARK_DELAY
from tripyard.workspace import materialize


def lateness_by_day(
    messages: DataFrame,
    window: timedelta = FIVE_MINUTES,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count messages per arrival day that are in order, late for an open window, or dropped."""
    lateness = (
        F.when(F.col("lag") == 0, "in_order")
        .when(F.col("overdue") >= watermark_delay.total_seconds(), "window_closed")
        .otherwise("window_open")
    )
    return (
        _compute_watermark_lag(messages, window)
        .groupBy("received_day", lateness.alias("lateness"))
        .agg(F.count("*").alias("messages"), F.max("lag").alias("max_lag_seconds"))
    )


def count_dropped_by_watermark_delay(
    messages: DataFrame, delays_seconds: Sequence[int], window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Count the messages that would arrive after their window closed, for each candidate delay."""
    drop_conditions = {
        seconds: F.col("overdue") >= seconds for seconds in delays_seconds
    }
    return aggregate_to_rows(
        _compute_watermark_lag(messages, window),
        (
            {
                "patience_seconds": seconds,
                "messages": F.count("*"),
                "lost_messages": F.count_if(condition),
                "lost_share": fraction_where(condition),
            }
            for seconds, condition in drop_conditions.items()
        ),
    )


def _compute_watermark_lag(messages: DataFrame, window: timedelta) -> DataFrame:
    """Compute seconds from event time (`lag`) and window end (`overdue`) to the high-water mark."""
    events = materialize(
        green_events(messages).select(
            "msg_offset",
            day_of(F.col("received_at")).alias("received_day"),
            epoch_seconds(F.col("pickup_datetime")).alias("second"),
        )
    )
    bounds = compute_range_bounds(events, "msg_offset")
    events_with_max = with_preceding_max(events, "msg_offset", "second", "mark", bounds)

    event_time = F.col("second")
    max_event_time = F.col("mark")
    window_seconds = int(window.total_seconds())
    window_end = event_time - F.pmod(event_time, window_seconds) + window_seconds
    lag = F.greatest(max_event_time - event_time, F.lit(0))
    return events_with_max.select(
        "received_day", lag.alias("lag"), (max_event_time - window_end).alias("overdue")
    )
