"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.runtime import stored
from tripyard.operators.joins import join_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node ID in its component.

    `input_edges` has two columns of node IDs. Each iteration links a node's smaller neighbours to
    its minimum neighbour, then points the node at that neighbour's own minimum (pointer jumping),
    halving path lengths. Only minima are aggregated, so no task needs a full adjacency list.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = join_aggregate(edges, min_neighbours, ["node"])
        joined = join_aggregate(
            joined, min_neighbours.toDF("root", "beyond"), ["root"], "left"
        )
        is_min_neighbour = F.col("root") == F.col("lowest")
        updated_edges = joined.select(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.coalesce(F.when(is_min_neighbour, F.col("beyond")), "lowest").alias(
                "root"
            ),
            (~is_min_neighbour | F.col("beyond").isNotNull()).alias("has_moved"),
        )
        distinct_edges = updated_edges.groupBy("node", "root").agg(
            F.max("has_moved").alias("is_new")
        )
        materialized = stored(distinct_edges, "links")
        edges = materialized.drop("is_new")
        if not materialized.agg(F.max("is_new")).first()[0]:
            return edges
