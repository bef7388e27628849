"""Tests for the DataFrame operators and their query plans under key skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import get_final_plan, collect_sorted_rows, get_shuffle_row_counts
from tests.settings import NO_AUTOMATIC_BROADCAST, session_settings
from tripyard.operators.joins import (
    broadcast_if_small,
    anti_join,
    with_lookup,
    anti_join_sparse,
)
from tripyard.operators.ranking import deduplicate_by_key, largest, rank_top_n, smallest
from tripyard.operators.reshape import aggregate_to_rows, union_all
from tripyard.operators.running import compute_range_bounds, with_preceding_max

# Lower the adaptive query execution (AQE) size thresholds to suit small test datasets.
LOW_SKEW_THRESHOLD_CONF = NO_AUTOMATIC_BROADCAST | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in eight partitions, where a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")


def test_deduplicate_by_key_treats_null_keys_as_equal_and_sorts_nulls_last(frame):
    df = frame("key int, value int", (None, None), (None, 2), (1, 5), (1, 5), (1, 7))
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], smallest("value"))) == [
        (1, 5),
        (None, 2),
    ]


def test_deduplicate_by_key_applies_group_limit_before_shuffle(skewed):
    plan = get_final_plan(deduplicate_by_key(skewed, ["key"], smallest("id")))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_rank_top_n_breaks_ties_without_full_sort(skewed):
    top_df = rank_top_n(skewed, smallest("key") + largest("id"), 2)
    assert collect_sorted_rows(top_df) == [(1, 59_997, 0), (2, 59_994, 0)]
    assert "TakeOrderedAndProject" in get_final_plan(top_df)


@pytest.mark.parametrize(("nulls_match", "extra"), [(True, []), (False, [(None,)])])
def test_anti_join_preserves_duplicates(frame, nulls_match, extra):
    left_df = frame("key int", (1,), (2,), (2,), (None,))
    right_df = frame("key int", (1,), (1,), (None,))
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"], nulls_match)) == [
        (2,),
        (2,),
        *extra,
    ]


def test_anti_join_splits_skewed_partition(spark, skewed):
    right_df = spark.range(0, 60_000, 2).selectExpr("nullif(id, 2) AS key")
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(anti_join(skewed, right_df, ["key"]))


@pytest.mark.parametrize(("hot", "kept"), [("1", 20_000), ("2", 0), ("NULL", 20_000)])
def test_anti_join_does_not_shuffle_hot_key_in_single_input_partition(spark, hot, kept):
    left_df = spark.range(0, 60_000, 1, 1).selectExpr(
        f"int(IF(id < 20000, {hot}, id)) AS key"
    )
    right_df = spark.range(0, 60_000, 2).toDF("key")
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        unmatched_df = anti_join(
            left_df, right_df, ["key"], nulls_match=False, skewed=True
        )
        assert len(unmatched_df.collect()) == 20_000 + kept
    assert (
        get_shuffle_row_counts(unmatched_df)
        and max(get_shuffle_row_counts(unmatched_df)) == 40_000
    )


def test_anti_join_sparse_shuffles_only_candidates_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("tripyard.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    df = spark.range(60_000).selectExpr("int(id) AS key")
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        unmatched_df = anti_join_sparse(df, spark.range(0, 60_000, 100).toDF("key"))
        assert collect_sorted_rows(unmatched_df) == [
            (key,) for key in range(60_000) if key % 100
        ]
    assert max(get_shuffle_row_counts(unmatched_df)) < 3000


def test_with_lookup_keeps_unmatched_rows(frame):
    df = frame("id int", (1,), (9,), (None,))
    lookup_df = frame("id int, name string", (1, "one"))
    enriched_df = with_lookup(df, "id", lookup_df, "id", label="name")
    assert collect_sorted_rows(enriched_df) == [(1, "one"), (9, None), (None, None)]


@pytest.mark.parametrize(("limit", "broadcast"), [(8000, True), (7999, False)])
def test_broadcast_if_small_respects_size_limit(spark, skewed, limit, broadcast):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = skewed.join(broadcast_if_small(spark.range(1000), limit), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast


def test_union_all_fills_missing_columns_and_widens_types(frame):
    union_df = union_all(
        [frame("a bigint", (1,)), frame("b string, a double", ("x", 0.5))]
    )
    assert collect_sorted_rows(union_df) == [(0.5, "x"), (1.0, None)]


def test_aggregate_to_rows_returns_rows_for_empty_input(frame):
    aggregations = [{"name": name, "filled": F.count(name)} for name in "ab"]
    assert collect_sorted_rows(
        aggregate_to_rows(frame("a int, b int"), aggregations)
    ) == [("a", 0), ("b", 0)]


@pytest.mark.parametrize("ranges", [1, 7, 500])
def test_with_preceding_max_is_independent_of_range_count(frame, ranges):
    rng = random.Random(ranges)
    positions = sorted(
        rng.sample(range(-(2**60), 2**60), 100) + [2**62 + n for n in range(20)]
    )
    values = [i + rng.randrange(-20, 20) for i in range(len(positions))]
    df = frame("position bigint, value bigint", *zip(positions, values))

    bounds = compute_range_bounds(df, "position", ranges)
    result_df = with_preceding_max(df, "position", "value", "mark", bounds)
    assert collect_sorted_rows(result_df) == list(
        zip(positions, values, [None, *accumulate(values, max)])
    )
