"""Streaming jobs and reports over the recorded topics in a dataset folder.

A job reads the recorded topic as one backlog, using a new checkpoint and a new database. A report
applies the same transformation as a batch query, which produces the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import GREEN
from tripyard.sources.dataset import read_table, read_trips, table_path
from tripyard.streaming import copy_jobs, reports, session_job, window_jobs
from tripyard.streaming.consumer import Consumer
from tripyard.streaming.lateness import (
    lateness_by_day,
    count_dropped_by_watermark_delay,
)
from tripyard.streaming.rides import (
    GREEN_RIDE_SCHEMA,
    decode_green,
    select_ride_fields,
    parse_payload_fields,
)
from tripyard.streaming.topics import FolderTopic
from tripyard.streaming.window_jobs import WindowJob
from tripyard.workspace import create_temp_database, create_temp_folder

GREEN_TOPIC = "green_ride_messages"
YELLOW_TOPIC = "yellow_ride_messages"


def rides_to_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trips as they would be published, with defaults for missing values."""
    return select_ride_fields(read_trips(spark, data_dir, GREEN))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every green message with its parseable fields and rejection reason, if any."""
    return decode_green(read_table(spark, data_dir, GREEN_TOPIC)).drop(
        "received_at", "payload"
    )


def stream_publish_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green trips to a new topic and return each payload with its parsed fields."""
    messages = _publish_to_new_topic(spark, data_dir).read(spark).select("payload")
    return parse_payload_fields(messages, GREEN_RIDE_SCHEMA).drop("is_object")


def publish_drain_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green trips, consume them into a table and return summary counts."""
    rides, _ = _drain_topic(spark, _publish_to_new_topic(spark, data_dir))
    return reports.summarize_drained_rides(rides)


def stream_drain_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the green topic into a typed table and return the valid rides."""
    rides, _ = _drain_topic(spark, _get_recorded_topic(data_dir, GREEN_TOPIC))
    return rides


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the green topic into a typed table and return the rejected messages."""
    _, rejects = _drain_topic(spark, _get_recorded_topic(data_dir, GREEN_TOPIC))
    return rejects


def stream_zone_counts_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green rides per pickup zone and five-minute window."""
    return _run(window_jobs.ZONE_COUNTS, spark, data_dir, GREEN_TOPIC)


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute zone counts, deduplicating producer retries and replays."""
    return _run(window_jobs.DISTINCT_ZONE_COUNTS, spark, data_dir, GREEN_TOPIC)


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tips on green rides per hour."""
    return _run(window_jobs.HOURLY_TIPS, spark, data_dir, GREEN_TOPIC)


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow ride counts and revenue per pickup zone and hour."""
    return _run(window_jobs.HOURLY_ZONE_REVENUE, spark, data_dir, YELLOW_TOPIC)


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow rides per pickup zone in sliding one-hour windows."""
    return _run(window_jobs.SLIDING_ZONE_DEMAND, spark, data_dir, YELLOW_TOPIC)


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize green rides by pickup zone."""
    consumer = _create_consumer(spark, _get_recorded_topic(data_dir, GREEN_TOPIC))
    return session_job.run_sessions(
        consumer, create_temp_database(spark, "stream")
    ).drop("closed")


def stream_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order green messages per day, and how many the watermark would drop."""
    return lateness_by_day(read_table(spark, data_dir, GREEN_TOPIC))


def watermark_patience_losses(
    spark: SparkSession,
    data_dir: str,
    seconds: Sequence[int] = (0, 5, 60, 300, 3600, 86_400),
) -> DataFrame:
    """Count the green messages the five-minute job would drop at each watermark delay."""
    return count_dropped_by_watermark_delay(
        read_table(spark, data_dir, GREEN_TOPIC), seconds
    )


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green ride counts by hour of day, busiest first."""
    return reports.hours_by_demand(_compute_zone_counts(spark, data_dir))


def busiest_zone_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten (five-minute window, zone) pairs with the most green rides."""
    return reports.busiest_slots(_compute_zone_counts(spark, data_dir))


def slots_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five zone counts, ordered by hour of day and then by window start."""
    return reports.earliest_slots_of_day(_compute_zone_counts(spark, data_dir))


def longest_zone_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone session with the most green rides."""
    messages = read_table(spark, data_dir, GREEN_TOPIC)
    return reports.longest_session(session_job.zone_sessions(messages))


def best_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the highest total tips on green rides."""
    messages = read_table(spark, data_dir, GREEN_TOPIC)
    return reports.most_tipped_hour(window_jobs.HOURLY_TIPS.rows(messages))


def zone_peak_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's busiest sliding one-hour window of yellow rides."""
    messages = read_table(spark, data_dir, YELLOW_TOPIC)
    return reports.peak_window_per_zone(window_jobs.SLIDING_ZONE_DEMAND.rows(messages))


def _get_recorded_topic(data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, name))


def _publish_to_new_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(create_temp_folder(spark, "topic"))
    copy_jobs.publish_trips(read_trips(spark, data_dir, GREEN), topic)
    return topic


def _create_consumer(spark: SparkSession, topic: FolderTopic) -> Consumer:
    return Consumer(spark, topic, checkpoint=create_temp_folder(spark, "position"))


def _run(job: WindowJob, spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return job.run(
        _create_consumer(spark, _get_recorded_topic(data_dir, topic)),
        create_temp_database(spark, "stream"),
    )


def _drain_topic(
    spark: SparkSession, topic: FolderTopic
) -> tuple[DataFrame, DataFrame]:
    database = create_temp_database(spark, "stream")
    rides = copy_jobs.drain_green_rides(_create_consumer(spark, topic), database)
    return rides, copy_jobs.rejects_table(database).read()


def _compute_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_jobs.ZONE_COUNTS.rows(read_table(spark, data_dir, GREEN_TOPIC))
