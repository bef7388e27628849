"""Tests for the JDBC source and sink, using an embedded Derby database."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import collect_sorted_rows
from tripyard.schemas import GREEN
from tripyard.sinks.jdbc import DatabaseTable
from tripyard.sources.dataset import read_trips
from tripyard.sources.jdbc import embedded_database, read_query

SCHEMA = "at timestamp_ntz, zone bigint, trips bigint"


@pytest.fixture
def table(spark):
    with embedded_database(spark) as connection:
        yield DatabaseTable(
            replace(connection, time_type="TIMESTAMP"), "trips", batch_size=100
        )


def stored(spark, table, predicates=None):
    return read_query(
        spark, table.connection, f"SELECT * FROM {table.name}", predicates
    )


def test_replace_overwrites_table_and_round_trips_schema_and_rows(
    spark, table, data_dir
):
    trips_df = read_trips(spark, data_dir, GREEN)
    table.replace(spark.range(3))
    table.replace(trips_df)
    partitioned_df = stored(
        spark, table, ['"vendorid" IS NULL', '"vendorid" IS NOT NULL']
    )
    assert partitioned_df.dtypes == trips_df.dtypes
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(trips_df)


def test_upsert_matches_null_keys(spark, table, frame):
    table.upsert(
        frame(SCHEMA, ("2025-10-01", None, 1), ("2025-10-01", 7, 1)), ["at", "zone"]
    )
    table.upsert(frame(SCHEMA, ("2025-10-01", None, 5)), ["at", "zone"])
    midnight = datetime(2025, 10, 1)
    assert collect_sorted_rows(stored(spark, table)) == [
        (midnight, 7, 1),
        (midnight, None, 5),
    ]
    indexes_query = "SELECT conglomeratename FROM sys.sysconglomerates"
    indexes_df = read_query(spark, table.connection, indexes_query)
    assert ("TRIPS_KEY",) in collect_sorted_rows(indexes_df)


def test_failed_load_preserves_target_and_leaves_no_staging_table(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(2).selectExpr("1 / id AS ratio"))
    assert collect_sorted_rows(stored(spark, table)) == [(0,), (1,)]
    tables_query = (
        "SELECT tablename FROM sys.systables WHERE CAST(tabletype AS CHAR) = 'T'"
    )
    assert collect_sorted_rows(read_query(spark, table.connection, tables_query)) == [
        ("TRIPS",)
    ]


def test_staging_is_reloaded_when_task_retry_inserts_duplicates(
    spark, table, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(self, url, name, mode, properties):
        monkeypatch.undo()
        original_jdbc(self, url, name, mode, properties)
        original_jdbc(self, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    table.replace(spark.range(2))
    assert collect_sorted_rows(stored(spark, table)) == [(0,), (1,)]
