"""Tests for table operations and load strategies."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import list_data_files, collect_sorted_rows, get_scan_metric
from tripyard.sinks import loads
from tripyard.sinks.partitions import by_column, by_month, by_text
from tripyard.sinks.tables import Table

SCHEMA = "id int, at timestamp_ntz, note string"
JANUARY = "2022-01-10"
FEBRUARY = "2022-02-10"
MARCH = "2022-03-10"


@pytest.fixture
def table(database, frame):
    table = database.table("notes", by_month("at", "month"))
    table.replace(
        frame(SCHEMA, (1, JANUARY, "old"), (2, FEBRUARY, "old"), (3, None, "old"))
    )
    return table


def collect_notes(table):
    return collect_sorted_rows(table.read(), "id", "note")


def test_derived_partition_columns_are_hidden_and_enable_pruning(table):
    assert table.read().columns == ["id", "at", "note"]
    assert (
        get_scan_metric(table.read_around("at", "2022-02-20", "2022-05-01"), "numFiles")
        == 1
    )
    assert table.latest("at") == datetime(2022, 2, 10)


def test_replace_overwrites_schema_and_refill_preserves_it(database, frame):
    table = database.table("plain")
    table.replace(frame("old int", (1,)))
    table.replace(frame("a bigint, b string", (1, "x")))
    stored_df = table.refill(frame("b string, a int", ("y", 2)))
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        [("a", "bigint"), ("b", "string")],
        [(2, "y")],
    )


def test_text_partitions_distinguish_empty_string_from_null(database, frame):
    table = database.table("kinds", by_text("kind", "folder"))
    schema = "kind string, run int"
    table.replace(frame(schema, ("", 1), (None, 1), ("a/b=c", 1)))
    table.replace_partitions(frame(schema, ("", 2)))
    assert collect_sorted_rows(table.read()) == [("", 2), ("a/b=c", 1), (None, 1)]


@pytest.mark.parametrize("declared", [(), (by_column("id"),)])
def test_replace_partitions_rejects_unpartitioned_table(database, frame, declared):
    database.table("plain").replace(frame(SCHEMA, (1, JANUARY, "old")))
    with pytest.raises(ValueError, match="partitioned"):
        database.table("plain", *declared).replace_partitions(
            frame(SCHEMA, (2, MARCH, "new"))
        )
    assert collect_notes(database.table("plain")) == [(1, "old")]


def test_insert_new_keeps_duplicates_within_batch_and_never_updates(table, frame):
    batch_df = frame(SCHEMA, (1, MARCH, "new"), (4, MARCH, "new"), (4, MARCH, "new"))
    for _ in range(2):
        loads.insert_new(batch_df, table, ["id"])
    assert collect_notes(table) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (4, "new"),
        (4, "new"),
    ]


def test_insert_new_uses_earliest_load_per_key(table, frame):
    batch_df = frame(
        SCHEMA, (1, MARCH, "a"), (4, MARCH, "b"), (4, MARCH, "a"), (5, MARCH, "b")
    )
    loads.insert_new(batch_df, table, ["id"], load_order="note")
    assert collect_notes(table) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (4, "a"),
        (5, "b"),
    ]


@pytest.mark.parametrize("broadcast_limit", [-1, 2**30])
def test_insert_new_matches_null_keys_and_sorts_null_load_order_last(
    table, frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "tripyard.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    incoming_rows = [
        (1, None),
        (2, "c"),
        (4, None),
        (4, "b"),
        (5, None),
        (None, "b"),
        (None, "a"),
    ]
    batch_df = frame(SCHEMA, *((key, MARCH, note) for key, note in incoming_rows))
    for _ in range(2):
        loads.insert_new(batch_df, table, ["id"], load_order="note")
    assert collect_notes(table) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (4, "b"),
        (5, None),
        (None, "a"),
    ]


def test_upsert_rewrites_only_affected_partitions(table, frame):
    files_before = list_data_files(table)
    loads.upsert(
        frame(SCHEMA, (3, None, None), (4, FEBRUARY, "new")), table, ["id", "at"]
    )
    assert collect_notes(table) == [(1, "old"), (2, "old"), (3, None), (4, "new")]
    assert files_before & list_data_files(table) == {
        path for path in files_before if "2022-01" in path
    }


def test_upsert_moves_updated_key_to_new_partition(table, frame):
    loads.upsert(frame(SCHEMA, (1, MARCH, "moved"), (3, MARCH, "moved")), table, ["id"])
    assert collect_notes(table) == [(1, "moved"), (2, "old"), (3, "moved")]


def test_upsert_evolves_schema_without_dropping_columns(table, frame):
    batch_df = frame("fee double, id int, at timestamp_ntz", (2.5, 2, FEBRUARY))
    loads.upsert(batch_df, table, ["id", "at"])
    stored_rows = collect_sorted_rows(table.read(), "id", "note", "fee")
    assert stored_rows == [(1, "old", None), (2, None, 2.5), (3, "old", None)]


def test_replace_interval_includes_start_and_excludes_end(table, frame):
    loads.replace_interval(
        frame(SCHEMA, (9, MARCH, "outside")), table, "at", JANUARY, FEBRUARY
    )
    assert collect_notes(table) == [(2, "old"), (3, "old")]


@pytest.mark.parametrize(
    "load",
    [
        lambda df, table: loads.upsert(df, table, ["at"]),
        lambda df, table: loads.replace_interval(df, table, "at", JANUARY, MARCH),
        lambda df, table: table.replace_partitions(df),
    ],
    ids=["upsert", "interval", "partitions"],
)
def test_failed_write_leaves_table_unchanged(table, frame, load):
    files_before = list_data_files(table)
    bigint_schema = "id bigint, at timestamp_ntz, note string"
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        load(frame(bigint_schema, (1, JANUARY, "new"), (2**40, FEBRUARY, "new")), table)
    assert list_data_files(table.refresh()) == files_before
    assert collect_notes(table) == [(1, "old"), (2, "old"), (3, "old")]


def test_failed_replace_preserves_rows_and_leaves_no_staging_table(
    database, table, frame
):
    failing_df = frame(SCHEMA, (0, MARCH, "new")).withColumn("id", F.expr("1 div id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_notes(table) == [(1, "old"), (2, "old"), (3, "old")]
    tables_df = database.spark.sql(f"SHOW TABLES IN {database.name}").filter(
        "NOT isTemporary"
    )
    assert collect_sorted_rows(tables_df, "tableName") == [("notes",)]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("id > 1"))
    assert collect_notes(table) == [(2, "old"), (3, "old")]


def test_merge_newer_preserves_rows_of_externally_written_table(table, frame):
    restored_table = loads.back_up_table(table, "restored")
    loads.merge_newer(
        frame(SCHEMA, (5, MARCH, "new")), restored_table, ["id", "at"], "at"
    )
    assert collect_notes(restored_table) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (5, "new"),
    ]


def test_merge_newer_loads_only_rows_after_high_watermark(table, frame):
    initial_df = frame(SCHEMA, (1, FEBRUARY, "first"))
    loads.merge_newer(initial_df, table, ["id", "at"], "at", full_refresh=True)
    batch_df = frame(
        SCHEMA, (2, JANUARY, "-"), (3, FEBRUARY, "-"), (4, None, "-"), (5, MARCH, "new")
    )
    for _ in range(2):
        loads.merge_newer(batch_df, table, ["id", "at"], "at")
    assert collect_notes(table) == [(1, "first"), (5, "new")]


def test_merge_newer_rebuilds_table_when_all_timestamps_are_null(table, frame):
    table.replace(frame(SCHEMA, (1, None, "first")))
    loads.merge_newer(frame(SCHEMA, (2, None, "second")), table, ["id", "at"], "at")
    assert collect_notes(table) == [(2, "second")]


def test_merge_newer_recovers_from_partial_write_of_latest_rows(
    table, frame, monkeypatch
):
    source_df = frame(SCHEMA, (1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, MARCH, "c"))
    loads.merge_newer(
        source_df.filter("id = 1"), table, ["id", "at"], "at", full_refresh=True
    )
    original_append = Table.append

    def interrupted_append(self, batch_df):
        original_append(self, batch_df.filter("id = 3"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", interrupted_append)
        loads.merge_newer(source_df, table, ["id", "at"], "at")
    loads.merge_newer(source_df, table, ["id", "at"], "at")
    assert collect_notes(table) == [(1, "a"), (2, "b"), (3, "c")]


def test_latest_skips_cleared_partition(table):
    table.clear((date(2022, 2, 1),))
    assert table.latest("at") == datetime(2022, 1, 10)


def test_backup_is_never_overwritten(table, frame):
    backup_table = loads.reload_with_backup(
        frame(SCHEMA, (7, MARCH, "new")), table, "2022_04"
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        loads.reload_with_backup(frame(SCHEMA), table, "2022_04")
    assert collect_notes(backup_table) == [(1, "old"), (2, "old"), (3, "old")]
    assert collect_notes(table) == [(7, "new")]


def test_published_view_is_not_materialized(database, table, frame):
    database.publish_view("dated", table.read().filter(F.col("at").isNotNull()))
    table.append(frame(SCHEMA, (4, MARCH, "new")))
    assert database.spark.table(f"{database.name}_dated").count() == 3
