"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tripyard.llm import queries
from tripyard.llm.centroids import (
    CentroidGraph,
    compute_balanced_centroids,
    squared_distances,
)
from tripyard.llm.nearest import IndexSettings, PostingIndex

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that the returned scores and ranks are exact."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], 1e-12)
            for row in neighbours
        )
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_search_probes_few_lists_on_clustered_vectors_with_many_duplicates(frame):
    rng = np.random.default_rng(0)
    centres = 5 * rng.normal(size=(40, 12))
    vectors = centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 12))
    vectors[::3] = vectors[0]
    embeddings_df = frame(EMBEDDING_SCHEMA, *enumerate(vectors.tolist()))
    index = PostingIndex.build(
        embeddings_df, IndexSettings(cell_rows=32, sample_values=12 * 2000)
    )
    results = index.search(embeddings_df.filter("vec_id % 50 = 0")).collect()

    assert compute_recall(results, vectors, range(0, 6000, 50)) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 150] == list(
        range(0, 30, 3)
    )
    assert index.graph.select(vectors[::50], index.ratio).mean() < 0.35
    replica_counts = [
        len(row.lists) for row in index.postings.select("lists").collect()
    ]
    assert (
        len(replica_counts) == 6000
        and min(replica_counts) == 1 < max(replica_counts) <= 4
    )


def test_posting_lists_are_balanced_and_graph_selects_nearest_centroids():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(6000, 4)) * rng.choice([0.2, 3.0], (6000, 1))
    graph = CentroidGraph.over(compute_balanced_centroids(sample, 200))
    distances = np.sqrt(squared_distances(sample, graph.centroids))
    assert np.bincount(distances.argmin(axis=1)).max() < 3 * 30
    expected_mask = distances <= 1.3 * distances.min(axis=1, keepdims=True)
    assert (graph.select(sample, 1.3) == expected_mask).all(axis=1).mean() > 0.98


def test_invalid_vectors_are_ignored_and_small_tables_return_all_candidates(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 0.0]),
    ]
    valid_rows += [(3, [1e30, 0.0]), (4, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    embeddings_df = frame(
        EMBEDDING_SCHEMA,
        *valid_rows,
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10)
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "vector", "score", "rank", "lists"
    )
    result_df = PostingIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    expected = [(0, 1, 4, 0.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0), (0, 4, 3, 1e30)]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(frame, rows):
    embeddings_df = frame(EMBEDDING_SCHEMA, *rows)
    assert PostingIndex.build(embeddings_df).search(embeddings_df).collect() == []


def test_recall_on_a_dataset(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    result_df = queries.nearest_neighbours(spark, data_dir)
    expected_schema = "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    assert result_df.schema.simpleString() == expected_schema
    vectors = np.array([row.embedding for row in rows])
    assert compute_recall(result_df.collect(), vectors, range(0, len(rows), 100)) >= 0.9
