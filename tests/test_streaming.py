"""Tests for streaming jobs across micro-batches, restarts and crashes. All messages are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.settings import session_settings
from tripyard.schemas import GREEN, MESSAGES_SCHEMA
from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sources.dataset import read_table
from tripyard.sources.jdbc import embedded_database, read_query
from tripyard.streaming import (
    copy_jobs,
    queries,
    revision_job,
    session_job,
    sql,
    window_jobs,
)
from tripyard.streaming.consumer import Consumer, await_all
from tripyard.streaming.rides import GREEN_RIDE_SCHEMA, decode_green
from tripyard.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    topic_at,
)


def at(time_of_day):
    return datetime.fromisoformat(f"2025-10-01 {time_of_day}")


def green(pickup_time, zone=1):
    ride = dict.fromkeys(GREEN_RIDE_SCHEMA.names) | {
        GREEN.pickup: str(at(pickup_time)),
        "PULocationID": zone,
    }
    return json.dumps(ride)


def yellow(pickup_time, amount):
    epoch_millis = int(at(pickup_time).replace(tzinfo=UTC).timestamp() * 1000)
    return json.dumps({"tpep_pickup_datetime": epoch_millis, "total_amount": amount})


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(spark, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/position")


@pytest.fixture
def deliver(consumer, frame):
    offsets = count()

    def append_messages(*payloads):
        rows = ((next(offsets), "2025-10-01", payload) for payload in payloads)
        consumer.topic.append(frame(MESSAGES_SCHEMA, *rows))

    return append_messages


def delete_checkpoint_commits(consumer, since):
    """Roll back the checkpoint to simulate a crash between writing and committing batch `since`."""
    for log_dir, first_deleted_batch in (("commits", since), ("offsets", since + 1)):
        for entry in Path(consumer.checkpoint, log_dir).iterdir():
            if int(entry.name.strip(".crc")) >= first_deleted_batch:
                entry.unlink()


def test_restart_restores_open_windows_and_does_not_reopen_closed_windows(
    consumer, deliver, database
):
    deliver(green("00:01"), green("00:05:05", zone=None))
    window_jobs.ZONE_COUNTS.run(consumer, database)
    deliver(green("00:04:59"), green("00:05:00", zone=None))
    counts_df = window_jobs.ZONE_COUNTS.run(consumer, database)
    assert collect_sorted_rows(counts_df) == [
        (at("00:00"), 1, 1),
        (at("00:05"), None, 2),
    ]


def test_batch_replay_after_crash_does_not_double_count(consumer, deliver, database):
    deliver(green("00:01"), green("00:02"))
    window_jobs.ZONE_COUNTS.run(consumer, database)
    delete_checkpoint_commits(consumer, since=0)
    assert collect_sorted_rows(window_jobs.ZONE_COUNTS.run(consumer, database)) == [
        (at("00:00"), 1, 2)
    ]


def test_append_mode_emits_window_when_watermark_reaches_window_end(
    consumer, deliver, database
):
    deliver(green("00:01"), green("00:05:04"))
    assert window_jobs.CLOSED_ZONE_COUNTS.run(consumer, database).isEmpty()
    deliver(green("00:02"), green("00:05:05"))
    assert collect_sorted_rows(
        window_jobs.CLOSED_ZONE_COUNTS.run(consumer, database)
    ) == [(at("00:00"), 1, 2)]


def test_processing_time_trigger_keeps_table_up_to_date(consumer, deliver, database):
    table = window_jobs.ZONE_COUNTS.table(database)
    query = window_jobs.ZONE_COUNTS.start(
        replace(consumer, every="100 milliseconds"), table
    )
    try:
        for expected_count in (1, 2):
            deliver(green("00:01"))
            query.processAllAvailable()
            assert collect_sorted_rows(table.read()) == [
                (at("00:00"), 1, expected_count)
            ]
    finally:
        query.stop()


def test_window_job_upserts_into_jdbc_sink(spark, consumer, deliver):
    with embedded_database(spark) as connection:
        for _ in range(2):
            deliver(green("00:01", zone=None))
            await_all(
                window_jobs.ZONE_COUNTS.start(
                    consumer, DatabaseTable(connection, "counts")
                )
            )
        counts_df = read_query(spark, connection, "SELECT * FROM counts")
        assert collect_sorted_rows(counts_df, "pulocationid", "num_trips") == [
            (None, 2)
        ]


def test_jdbc_ride_and_session_writes_are_idempotent_on_batch_replay(
    spark, consumer, deliver
):
    deliver(green("00:00"), green("00:00"), "{}", green("00:09"))
    drain_consumer = consumer.branch("drain")
    session_consumer = consumer.branch("sessions")
    with embedded_database(spark) as connection:

        def run_jobs():
            copy_jobs.drain(drain_consumer, DatabaseTable(connection, "rides"))
            session_job.keep_sessions(
                session_consumer, DatabaseTable(connection, "sessions")
            )

        def read_rows(table, *columns):
            return collect_sorted_rows(
                read_query(spark, connection, f"SELECT * FROM {table}"), *columns
            )

        run_jobs()
        delete_checkpoint_commits(drain_consumer.branch("rides"), since=0)
        delete_checkpoint_commits(session_consumer, since=1)
        deliver(green("00:10"))
        run_jobs()
        assert read_rows("rides", "msg_offset") == [(0,), (1,), (3,), (4,)]
        assert read_rows("rides_rejects", "reason") == [("missing_field",)]
        assert read_rows("sessions", "closed", "num_trips") == [(False, 2), (True, 2)]


@pytest.mark.parametrize(
    ("run", "table"),
    [
        (window_jobs.HOURLY_ZONE_REVENUE.run, "hourly_zone_revenue_rejects"),
        (revision_job.run_revisions, "revised_zone_revenue_rejects"),
    ],
)
def test_message_with_microsecond_timestamp_is_quarantined(
    consumer, deliver, database, run, table
):
    invalid_payload = json.dumps({"tpep_pickup_datetime": 1_759_276_800_000_000})
    deliver(yellow("00:10", 10**14), invalid_payload)
    assert collect_sorted_rows(run(consumer, database), "num_trips") == [(1,)]
    assert collect_sorted_rows(database.table(table).refresh().read(), "payload") == [
        (invalid_payload,)
    ]


def test_state_partition_count_matches_shuffle_partitions(
    spark, consumer, deliver, database
):
    deliver(green("00:01"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        initial_conf = spark.conf.getAll
        window_jobs.ZONE_COUNTS.run(consumer, database)
        assert spark.conf.getAll == initial_conf
    assert len(list(Path(consumer.checkpoint).glob("state/0/[0-9]*"))) == 11


def test_deduplicates_messages_across_restarts(consumer, deliver, database):
    deliver(green("00:01"), green("00:01"), green("00:06"), green("00:09"))
    window_jobs.DISTINCT_ZONE_COUNTS.run(consumer, database)
    deliver(green("00:01"), green("00:06"), green("00:06") + " ")
    counts_df = window_jobs.DISTINCT_ZONE_COUNTS.run(consumer, database)
    assert collect_sorted_rows(counts_df) == [(at("00:00"), 1, 1), (at("00:05"), 1, 3)]


def test_open_session_extends_across_restarts_without_stale_rows(
    consumer, deliver, database
):
    assert session_job.run_sessions(consumer, database).isEmpty()
    deliver(green("00:00"))
    initial_sessions = [(at("00:00"), at("00:05"), 1, 1, False)]
    assert (
        collect_sorted_rows(session_job.run_sessions(consumer, database))
        == initial_sessions
    )
    assert (
        collect_sorted_rows(session_job.run_sessions(consumer, database))
        == initial_sessions
    )

    deliver(green("00:05"), green("00:10:06"))
    assert collect_sorted_rows(session_job.run_sessions(consumer, database)) == [
        (at("00:00"), at("00:10"), 1, 2, True),
        (at("00:10:06"), at("00:15:06"), 1, 1, False),
    ]


def test_batch_sessions_match_streaming_reference_sql(spark, any_dir):
    sessions_df = session_job.zone_sessions(
        read_table(spark, any_dir, queries.GREEN_TOPIC)
    )
    assert_matches_sql(sessions_df, sql.ZONE_SESSIONS, any_dir)


def test_late_rides_update_totals_exactly_once(consumer, deliver, database):
    deliver(yellow("00:10", 0.004), yellow("09:00", None))
    revision_job.run_revisions(consumer, database)
    deliver(yellow("00:20", 0.004))
    revision_job.run_revisions(consumer, database)
    delete_checkpoint_commits(consumer, since=1)

    totals_df = revision_job.run_revisions(consumer, database)
    assert collect_sorted_rows(totals_df) == [
        (at("00:00"), None, 2, 0.01, 2),
        (at("09:00"), None, 1, None, 1),
    ]
    reprocessed_df = revision_job.run_revisions(consumer.branch("afresh"), database)
    assert collect_sorted_rows(reprocessed_df, "num_trips", "deliveries") == [
        (1, 1),
        (2, 1),
    ]


def test_rides_are_copied_exactly_once_after_crash(consumer, deliver, database):
    deliver(yellow("00:10", 1.0), "[]", "{}")
    copy_jobs.copy_yellow_rides(consumer, database)
    delete_checkpoint_commits(consumer, since=0)
    deliver(yellow("00:10", 1.0))
    for _ in range(2):
        rides_df = copy_jobs.copy_yellow_rides(consumer, database)
    assert collect_sorted_rows(rides_df, "msg_offset") == [(0,), (2,), (3,)]


def test_drain_commits_each_batch_and_new_checkpoint_resets_tables(
    consumer, deliver, database
):
    deliver(green("00:01"), None)
    deliver("{}", green("00:02"))
    small_batch_consumer = replace(
        consumer, topic=replace(consumer.topic, batch_bytes=1)
    )
    for run_consumer in (
        small_batch_consumer,
        small_batch_consumer,
        consumer.branch("fresh"),
    ):
        assert collect_sorted_rows(
            copy_jobs.drain_green_rides(run_consumer, database), "msg_offset"
        ) == [(0,), (3,)]
        rejects = collect_sorted_rows(copy_jobs.rejects_table(database).read())
        assert rejects == [(1, None, "not_an_object"), (2, "{}", "missing_field")]
    assert Path(consumer.checkpoint, "rides/commits/1").exists()


def test_decode_accepts_only_json_objects_with_exact_ride_fields(frame):
    ride = json.loads(green("00:01"))
    expected_reasons = {
        json.dumps(ride): None,
        json.dumps(ride, sort_keys=True, indent=1): None,
        json.dumps(ride | {"note": 1}): "extra_field",
        json.dumps(ride).lower(): "missing_field",
        json.dumps(ride).replace("null", "{,}", 1): "not_an_object",
        json.dumps([ride]): "not_an_object",
    }
    decoded_df = decode_green(
        frame("payload string", *((payload,) for payload in expected_reasons))
    )
    assert (
        dict(collect_sorted_rows(decoded_df, "payload", "reason")) == expected_reasons
    )


def test_checkpoint_overrides_starting_offsets(consumer, deliver, database):
    deliver("before")
    assert copy_jobs.archive_messages(
        replace(consumer, start="latest"), database
    ).isEmpty()
    deliver("while stopped")
    archive_df = copy_jobs.archive_messages(
        replace(consumer, start="earliest"), database
    )
    assert collect_sorted_rows(archive_df, "payload") == [("while stopped",)]
    with pytest.raises(ValueError, match="start"):
        replace(consumer, start="middle")


def test_published_json_payloads_match_column_values(spark, any_dir):
    messages_df = queries.stream_publish_rides(spark, any_dir)
    for payload, *values in messages_df.collect():
        assert json.loads(payload) == dict(zip(GREEN_RIDE_SCHEMA.names, values))
    assert_matches_sql(
        messages_df.drop("payload").toDF(*GREEN_RIDE_SCHEMA.names),
        sql.RIDES_TO_SEND,
        any_dir,
    )


def test_offsets_increase_across_publishes(spark, consumer, frame):
    for distance in (float("nan"), 2.0):
        trips_df = frame(GREEN.schema, *[{"trip_distance": distance}] * 3)
        copy_jobs.publish_trips(trips_df, consumer.topic)
    payload_by_offset = dict(
        collect_sorted_rows(consumer.topic.read(spark), "msg_offset", "payload")
    )
    assert [
        json.loads(payload)["trip_distance"] for payload in payload_by_offset.values()
    ] == [0] * 3 + [2] * 3


def test_converts_kafka_records_to_messages(spark):
    assert topic_at("kafka://a:9092,b:9092/rides") == KafkaTopic(
        "a:9092,b:9092", "rides"
    )
    records_df = spark.range(1).selectExpr(
        "7L AS offset", "timestamp_millis(0) AS timestamp", "binary('é') AS value"
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (7, datetime(1970, 1, 1), "é")
    ]
