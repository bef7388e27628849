"""Tests that Bloom filter joins match regular joins while shuffling few rows."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    bag,
    generate_text,
    with_conflicting_columns,
)
from tests.settings import session_settings
from tripyard.llm.decontamination import remove_contaminated
from tripyard.llm.jaccard_join import remove_near_duplicates
from tripyard.llm.line_dedup import remove_duplicate_lines
from tripyard.llm.runtime import stored
from tripyard.llm.sieve import join_with_bloom_filter


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all exchanges in an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("max_words", [1, 1 << 21])
@pytest.mark.parametrize("keep_all", [False, True])
def test_join_keeps_all_matches_regardless_of_filter_saturation(
    frame, monkeypatch, large_results, keep_all, max_words
):
    monkeypatch.setattr("tripyard.llm.sieve.MAX_WORDS", max_words)
    ids = [None, None, 7, 7, -(2**63), *range(300)]
    lookup_rows = [
        (None, "a"),
        (7, "b"),
        (7, "c"),
        (-(2**63), "d"),
        *((n, "e") for n in range(99, 150)),
    ]
    df = frame("id long", *zip(ids))
    lookup_df = stored(frame("key long, x string", *lookup_rows), "table")

    expected = [(key, row) for key in ids for row in lookup_rows if row[0] == key]
    if keep_all:
        expected += [(key, None) for key in ids if key not in dict(lookup_rows)]
    assert bag(
        join_with_bloom_filter(df, lookup_df, {"key": F.col("id")}, "m", keep_all)
    ) == bag(expected)
    unmatched_df = join_with_bloom_filter(
        df, lookup_df.limit(0), {"key": F.col("id")}, "m", keep_all
    )
    assert unmatched_df.count() == len(ids) * keep_all


def test_most_unmatched_rows_are_not_shuffled(spark, large_results):
    lookup_df = stored(spark.range(0, 100_000, 100).toDF("key"), "table")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_with_bloom_filter(
            spark.range(100_000), lookup_df, {"key": F.col("id")}, "m", True
        )
        counts_df = joined_df.agg(F.count("*"), F.count("m"))
        assert counts_df.collect() == [(100_000, 1000)]
        assert (
            2000
            <= count_shuffled_rows(counts_df._jdf.queryExecution().executedPlan())
            < 4000
        )


def test_operator_results_match_with_bloom_filter_and_broadcast_joins(frame, request):
    shared_line_rows = [
        (n, f"{generate_text(n)}\n{generate_text(n % 2, 12)}") for n in range(6)
    ]
    input_df = frame(
        DOCUMENT_SCHEMA, *shared_line_rows, (7, generate_text(3)), *EDGE_CASE_ROWS[:-1]
    )
    documents_df = stored(
        with_conflicting_columns(input_df, "wanted", "_earlier", "word", "bits"),
        "documents",
    )
    benchmark_df = frame(
        "item_id string, text string",
        *((str(n), generate_text(n)) for n in (2, 901, 903)),
    )

    def run_operators():
        return [
            bag(remove_duplicate_lines(documents_df).drop("removed_lines")),
            bag(remove_near_duplicates(documents_df)),
            bag(remove_contaminated(documents_df, benchmark_df, block_bytes=500)),
        ]

    expected = run_operators()
    request.getfixturevalue("large_results")
    assert run_operators() == expected and bag(documents_df) not in expected
