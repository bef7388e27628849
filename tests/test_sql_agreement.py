"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripyard.analytics import queries as analytics
from tripyard.analytics import sql as analytics_sql
from tripyard.ingest import queries as ingest
from tripyard.ingest import sql as ingest_sql
from tripyard.ml import queries as ml
from tripyard.ml import sql as ml_sql
from tripyard.plans.extracts import queries as extracts
from tripyard.plans.extracts import sql as extracts_sql
from tripyard.plans.star_schema import queries as star
from tripyard.plans.star_schema import sql as star_sql
from tripyard.quality import queries as quality
from tripyard.quality import sql as quality_sql
from tripyard.streaming import queries as streaming
from tripyard.streaming import sql as streaming_sql
from tripyard.warehouse import queries as warehouse
from tripyard.warehouse import sql as warehouse_sql
from tripyard.workspace import scratch_space

REFERENCE_SQL_BY_QUERY = {
    star.star_schema_build: star_sql.MONTHLY_REVENUE,
    star.star_schema_tests: star_sql.DATA_TEST_RESULTS,
    star.dev_sample_build: star_sql.DEV_MODEL_SIZES,
    star.stage_fhv_trips: star_sql.STAGED_FOR_HIRE_TRIPS,
    star.staged_trips_union: star_sql.UNIONED_TRIPS,
    star.duplicate_trip_keys: star_sql.DUPLICATE_TRIP_KEYS,
    star.trip_fact_build: star_sql.TRIP_FACT,
    star.trip_fact_incremental: star_sql.INCREMENTAL_TRIP_FACT,
    star.vendor_dimension: star_sql.VENDORS,
    star.top_zones_in_year: star_sql.TOP_GREEN_ZONES_OF_2020,
    star.trips_in_month: star_sql.GREEN_TRIPS_OF_OCTOBER_2019,
    star.staged_green_trips: star_sql.STAGED_GREEN_TRIPS,
    star.staged_yellow_trips: star_sql.STAGED_YELLOW_TRIPS,
    star.identified_trips: star_sql.IDENTIFIED_TRIPS,
    star.revenue_rows: star_sql.MONTHLY_REVENUE,
    star.trips_behind_mark: star_sql.TRIPS_BEHIND_WATERMARK,
    extracts.ingest_column_checks: extracts_sql.CHECK_RESULTS,
    extracts.ingest_failing_rows: extracts_sql.FAILING_ROWS,
    extracts.unseen_trips: extracts_sql.NEW_TRIPS,
    extracts.interval_staging_reload: extracts_sql.RELOADED_STAGING,
    extracts.daily_report_reload: extracts_sql.RELOADED_DAILY_REPORT,
    extracts.trips_upsert: extracts_sql.UPSERTED_TRIPS,
    extracts.month_delete_insert: extracts_sql.RELOADED_MONTHS,
    extracts.backup_then_refill: extracts_sql.BACKUP_AND_RELOAD_METRICS,
    extracts.harmonized_trips: extracts_sql.HARMONIZED_TRIPS,
    extracts.cleaned_extracts: extracts_sql.CLEANED_EXTRACTS,
    extracts.full_daily_report: extracts_sql.FULL_DAILY_REPORT,
    ingest.csv_reject_quarantine: ingest_sql.REJECTED_CSV_LINES,
    ingest.csv_load_profile: ingest_sql.CSV_LOAD_PROFILE,
    ingest.api_rides_summary: ingest_sql.API_RIDES_SUMMARY,
    ingest.validated_month_publish: ingest_sql.MONTH_VALIDATION_RESULTS,
    ingest.database_load_and_query: ingest_sql.PICKUP_LOCATION_STATS,
    ingest.recorded_api_rides: ingest_sql.API_RIDES,
    ingest.trips_with_row_ids: ingest_sql.GREEN_TRIPS_WITH_IDS,
    ingest.shared_row_ids: ingest_sql.DUPLICATE_ROW_IDS,
    warehouse.pickup_clustered_vendor_trips: warehouse_sql.VENDOR_TRIPS_BY_PICKUP_DAY,
    warehouse.dropoff_clustered_vendors: warehouse_sql.VENDORS_BY_DROPOFF_TIME,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.unaccepted_codes: quality_sql.UNACCEPTED_CODES,
    quality.orphan_locations: quality_sql.ORPHAN_LOCATIONS,
    quality.trip_column_profile: quality_sql.FOR_HIRE_COLUMN_PROFILE,
    analytics.short_trip_count: analytics_sql.SHORT_TRIP_COUNT,
    analytics.zero_fare_count: analytics_sql.ZERO_FARE_COUNT,
    analytics.longest_trip_day: analytics_sql.LONGEST_TRIP_DAY,
    analytics.top_pickup_zone_of_day: analytics_sql.TOP_PICKUP_ZONE_OF_DAY,
    analytics.largest_tip_dropoff_zone: analytics_sql.LARGEST_TIP_DROPOFF_ZONE,
    analytics.trips_per_pickup_zone: analytics_sql.TRIPS_PER_PICKUP_ZONE,
    analytics.rows_by_file_name: analytics_sql.ROWS_BY_FILE_NAME,
    streaming.publish_drain_long_trips: streaming_sql.ROUND_TRIP_METRICS,
    streaming.stream_drain_to_table: streaming_sql.VALID_RIDES,
    streaming.stream_message_rejects: streaming_sql.REJECTED_MESSAGES,
    streaming.stream_zone_counts_5min: streaming_sql.ZONE_COUNTS,
    streaming.stream_replay_dedup: streaming_sql.DISTINCT_ZONE_COUNTS,
    streaming.stream_hourly_tips: streaming_sql.HOURLY_TIPS,
    streaming.stream_hourly_zone_revenue: streaming_sql.HOURLY_ZONE_REVENUE,
    streaming.stream_sliding_zone_demand: streaming_sql.SLIDING_ZONE_DEMAND,
    streaming.stream_zone_sessions: streaming_sql.ZONE_SESSIONS,
    streaming.stream_lateness_audit: streaming_sql.LATENESS_BY_DAY,
    streaming.peak_hour_profile: streaming_sql.HOURS_BY_DEMAND,
    streaming.busiest_zone_slots: streaming_sql.BUSIEST_WINDOWS,
    streaming.slots_by_time_of_day: streaming_sql.EARLIEST_WINDOWS_OF_DAY,
    streaming.longest_zone_session: streaming_sql.LONGEST_SESSION,
    streaming.best_tip_hour: streaming_sql.MOST_TIPPED_HOUR,
    streaming.zone_peak_sliding_hour: streaming_sql.PEAK_WINDOW_PER_ZONE,
    streaming.rides_to_send: streaming_sql.RIDES_TO_SEND,
    streaming.decoded_messages: streaming_sql.DECODED_MESSAGES,
    streaming.watermark_patience_losses: streaming_sql.DROPPED_EVENTS_BY_WATERMARK_DELAY,
    ml.tip_feature_table: ml_sql.TIP_FEATURES,
    ml.tip_feature_info: ml_sql.FEATURE_STATISTICS,
}


@pytest.fixture(scope="module", autouse=True)
def own_scratch_space():
    """Share one scratch space across the module, because its queries outlive individual tests."""
    with scratch_space():
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, because each mostly waits on small Spark jobs."""

    def compare(query, dataset_dir):
        assert_matches_sql(
            query(spark.newSession(), dataset_dir),
            REFERENCE_SQL_BY_QUERY[query],
            dataset_dir,
        )

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, dataset): pool.submit(compare, query, request.getfixturevalue(dataset))
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
