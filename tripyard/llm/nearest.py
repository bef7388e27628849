"""Approximate nearest neighbour search with balanced posting lists (after Chen et al., 2021).

Centroids are fitted on a bounded sample using equal-sized clusters. Each vector is assigned to its
nearest posting list, and boundary vectors are replicated to several. A query looks up centroids in
an in-memory graph and scans the lists within `ratio` times the distance to the nearest one. The
ratio is calibrated at build time by measuring recall against brute-force search.

Only centroids, list sizes and a few calibration queries are collected or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.centroids import (
    CentroidGraph,
    compute_balanced_centroids,
    row_slices,
    squared_distances,
)
from tripyard.llm.ragged import Ragged, concat_ranges, run_offsets
from tripyard.llm.runtime import ship_code, stored
from tripyard.operators.joins import broadcast_if_small
from tripyard.session import create_literal_df

MAX_LISTS = 4096

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEY = ("list", "shard", "block")


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building the index.

    `lists` is the number of posting lists, by default half the square root of the row count, capped
    at `MAX_LISTS`. Centroids are fitted on a sample of at most `sample_values` scalar values. Each
    vector is assigned to at most `replicas` lists, all within `boundary_ratio` of its nearest. The
    pruning ratio is the smallest that achieves the target `recall` at `k` on `probes` sampled
    vectors. Large lists and query groups are split so that a task compares about `cell_rows` of
    each at a time.
    """

    k: int = 10
    recall: float = 0.98
    probes: int = 256
    lists: int | None = None
    replicas: int = 4
    boundary_ratio: float = 1.1
    sample_values: int = 1 << 22
    cell_rows: int = 4096


@dataclass(frozen=True)
class PostingIndex:
    """Materialized vectors with their posting `lists`, and the centroid graph for query routing.

    A row is indexed if it has a `vec_id` and a non-zero, finite `embedding` of the most common
    dimension. Other columns are ignored. If no rows are valid, the index is empty and searches
    return no results.
    """

    postings: DataFrame
    graph: CentroidGraph | None
    ratio: float
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Build an index over all valid embeddings."""
        ship_code(embeddings.sparkSession)
        valid_embeddings = _filter_valid_embeddings(embeddings)
        dim_counts = valid_embeddings.groupBy(F.size("vector").alias("length")).count()
        most_common = dim_counts.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return cls(valid_embeddings, None, 1.0, settings)
        dim, num_rows = most_common
        valid_embeddings = valid_embeddings.filter(F.size("vector") == dim)

        ids, sample = _sample_vectors(
            valid_embeddings, num_rows, max(settings.sample_values // dim, 1)
        )
        unique_vectors = np.unique(sample, axis=0)
        num_lists = settings.lists or min(math.ceil(math.sqrt(num_rows) / 2), MAX_LISTS)
        num_lists = max(min(num_lists, len(unique_vectors) // 2), 1)
        graph = CentroidGraph.over(
            compute_balanced_centroids(unique_vectors, num_lists)
        )

        def assign_lists(
            centroid_graph: CentroidGraph, vectors: np.ndarray
        ) -> np.ndarray:
            return centroid_graph.assign(
                vectors, settings.replicas, settings.boundary_ratio
            )

        postings = stored(
            _assign_posting_lists(valid_embeddings, graph, assign_lists), "postings"
        )
        probe_slice = slice(settings.probes)
        ratio = _calibrate_ratio(
            postings, graph, ids[probe_slice], sample[probe_slice], settings
        )
        return cls(postings, graph, ratio, settings)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`.

        Queries have `vec_id` and `embedding` and are validated like indexed rows. A query never
        matches its own id. The score is the double-precision Euclidean distance, with ties broken
        by the smaller id. Rows are deduplicated by id, keeping the smallest distance. A query whose
        lists hold fewer than `k` rows falls back to scanning all lists.
        """
        if self.graph is None:
            return _rank_top_k(
                create_literal_df(queries.sparkSession, [], _PAIR_SCHEMA),
                self.settings.k,
            )
        (num_lists, dim), ratio = self.graph.centroids.shape, self.ratio
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("vector") == dim
        )
        routed_queries = _assign_posting_lists(
            valid_queries,
            self.graph,
            lambda graph, vectors: graph.select(vectors, ratio),
        )
        routed_queries = stored(routed_queries, "routed_queries")
        neighbours = stored(self._scan(routed_queries), "neighbours")

        complete_ids = neighbours.filter(F.col("rank") == self.settings.k).select(
            "query_id"
        )
        incomplete_queries = stored(
            routed_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"),
            "short_queries",
        )
        if incomplete_queries.count() == 0:
            return neighbours
        full_scan_queries = incomplete_queries.withColumn(
            "lists", F.sequence(F.lit(0), F.lit(num_lists - 1))
        )
        return neighbours.join(complete_ids, "query_id", "left_semi").union(
            self._scan(full_scan_queries)
        )

    def _scan(self, routed_queries: DataFrame) -> DataFrame:
        """Scan each query's posting lists, in cells of one list shard and one query block."""
        k = self.settings.k
        columns = ("vec_id", "vector", F.explode("lists").alias("list"))
        list_postings = self.postings.select(*columns)
        list_queries = routed_queries.select(*columns)

        def count_buckets(df: DataFrame, name: str) -> DataFrame:
            num_buckets = F.ceil(F.count("*") / self.settings.cell_rows)
            return df.groupBy("list").agg(num_buckets.alias(name))

        bucket_counts = count_buckets(list_postings, "shards").join(
            count_buckets(list_queries, "blocks"), "list"
        )
        bucket_counts = create_literal_df(
            routed_queries.sparkSession, bucket_counts.collect(), bucket_counts.schema
        )

        def assign_cells(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return df.join(broadcast_if_small(bucket_counts), "list").select(
                "list",
                F.pmod(F.xxhash64("vec_id", "vector"), f"{hashed_axis}s").alias(
                    hashed_axis
                ),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)).alias(
                    replicated_axis
                ),
                "vec_id",
                "vector",
            )

        def search_cell(queries: pa.Table, postings: pa.Table) -> pa.Table:
            return pa.table(
                _find_k_nearest(
                    *_to_ids_and_matrix(queries), *_to_ids_and_matrix(postings), k
                )
            )

        query_groups = assign_cells(list_queries, "block", "shard").groupBy(*_CELL_KEY)
        posting_groups = assign_cells(list_postings, "shard", "block").groupBy(
            *_CELL_KEY
        )
        return _rank_top_k(
            query_groups.cogroup(posting_groups).applyInArrow(
                search_cell, _PAIR_SCHEMA
            ),
            k,
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("vector")
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample_vectors(
    df: DataFrame, num_rows: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most `sample_size` rows in a deterministic pseudorandom order."""
    hashed = df.withColumn("draw", F.xxhash64("vec_id", "vector") / 2.0**64 + 0.5)
    candidates = hashed.filter(F.col("draw") <= 2 * sample_size / num_rows)
    return _to_ids_and_matrix(candidates.orderBy("draw").limit(sample_size).toArrow())


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), _stack_vectors(table["vector"].combine_chunks())


def _stack_vectors(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def _assign_posting_lists(
    df: DataFrame,
    graph: CentroidGraph,
    select_lists: Callable[[CentroidGraph, np.ndarray], np.ndarray],
) -> DataFrame:
    broadcast_graph = df.sparkSession.sparkContext.broadcast(graph)

    def compute_list_ids(vectors: pa.Array) -> pa.Array:
        matrix = _stack_vectors(vectors)
        results = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in row_slices(
            len(matrix), len(broadcast_graph.value.centroids)
        ):
            list_mask = select_lists(broadcast_graph.value, matrix[batch_slice])
            list_ids = np.nonzero(list_mask)[1].astype(np.int32)
            results.append(
                Ragged.from_lengths(list_ids, list_mask.sum(axis=1)).to_lists()
            )
        return pa.concat_arrays(results)

    return df.withColumn("lists", F.arrow_udf(compute_list_ids, "array<int>")("vector"))


def _calibrate_ratio(
    postings: DataFrame,
    graph: CentroidGraph,
    probe_ids: np.ndarray,
    probes: np.ndarray,
    settings: IndexSettings,
) -> float:
    """Find the probes' exact neighbours in one scan and return the ratio for the target recall."""
    probe_ids, first_indices = np.unique(probe_ids, return_index=True)
    probes = probes[first_indices]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _find_k_nearest(
                    probe_ids, probes, *_to_ids_and_matrix(pa.table(batch)), settings.k
                )
            )

    ground_truth = _rank_top_k(
        postings.select("vec_id", "vector").mapInArrow(search_batches, _PAIR_SCHEMA),
        settings.k,
    )
    assignments = postings.join(F.broadcast(ground_truth), "vec_id").withColumn(
        "list", F.explode("lists")
    )
    neighbours = (
        assignments.groupBy("query_id", "vec_id").agg(F.collect_set("list")).collect()
    )

    distances = np.sqrt(squared_distances(probes, graph.centroids)).clip(min=1e-150)
    ratios = distances / distances.min(axis=1, keepdims=True)
    required_ratios = [
        ratios[np.searchsorted(probe_ids, probe_id), list_ids].min()
        for probe_id, _, list_ids in neighbours
    ]
    return float(
        np.quantile([1.0, *required_ratios], settings.recall, method="higher")
    ) * (1 + 1e-9)


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Return each query's `k` nearest ids among the given vectors, with exact distances."""
    results = [(query_ids[:0], ids[:0], np.empty(0))]
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    # Over-fetch so that duplicate ids cannot displace distinct ids from the top k.
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    for query_slice in row_slices(len(queries) if len(ids) else 0, len(ids)):
        query_idx, vector_idx = _select_candidate_pairs(
            queries[query_slice], vectors, query_ids[query_slice, None] == ids, limit
        )
        query_idx += query_slice.start
        scores = np.empty(len(query_idx))
        for pair_slice in row_slices(len(query_idx), vectors.shape[1]):
            scores[pair_slice] = np.linalg.norm(
                queries[query_idx[pair_slice]] - vectors[vector_idx[pair_slice]], axis=1
            )
        top_idx = np.lexsort((vector_idx, scores, query_idx))
        top_idx = top_idx[
            concat_ranges(0, np.diff(run_offsets(query_idx[top_idx]))) < limit
        ]
        results.append(
            (query_ids[query_idx[top_idx]], ids[vector_idx[top_idx]], scores[top_idx])
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _select_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may be in the top `k`, allowing for rounding in the fast distances."""
    sq_distances = np.where(is_self_match, np.inf, squared_distances(queries, vectors))
    sq_norm_sums = np.add.outer(
        *(np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, vectors))
    )
    tolerance = 1e-12 * sq_norm_sums
    threshold = np.partition(sq_distances + tolerance, k - 1)[:, k - 1 : k]
    return np.nonzero(~(sq_distances - tolerance > threshold) & ~is_self_match)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return unique_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
