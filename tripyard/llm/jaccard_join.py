"""An exact Jaccard self-join of shingle sets using count-vector R-trees.

1. Rows with identical shingle sets are deduplicated to one representative.
2. Sets are grouped into *neighbourhoods* by their rarest shingles (prefix filtering), so any two
   similar sets share at least one. Large neighbourhoods are split into *cells* of bounded size.
3. An R-tree over each cell's count vectors prunes pairs whose overlap bound is too low. The texts
   of the remaining candidates are fetched, and pairs that are not already connected are verified.
   Each cell emits a spanning forest rather than all its similar pairs.
4. The forests are merged into connected components. In a neighbourhood with multiple cells, sets
   outside the largest component are then compared with all other sets. No edge between components
   is missed, and the cost of a large cluster of near-duplicates stays linear in its size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.count_tree import CountTree
from tripyard.llm.documents import (
    DOCUMENT_KEY,
    document_sort_key,
    unique_column_name,
    join_results,
    join_texts,
)
from tripyard.llm.ragged import unpack
from tripyard.llm.runtime import ship_code, stored, rebatch_by_key
from tripyard.llm.shingles import (
    FIRST_FREQUENT_TOKEN,
    SimilaritySettings,
    build_set_profiles,
)
from tripyard.operators.joins import broadcast_if_small, join_aggregate

# Target number of sets per cell. A large set counts once per SHINGLES_PER_SET shingles.
SETS_PER_CELL = 256
SHINGLES_PER_SET = 4096

_POINT_COLUMNS = ("set_id", *DOCUMENT_KEY, "size", "counts", "earlier_hub")


def find_similarity_components(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each row's document key, `n_shingles`, `component_id`, `component_size` and `is_first`.

    Components are the connected components of the similarity graph. A component's id is its
    smallest `doc_id`, or null if it has none. `is_first` flags that document, with ties broken by
    text hash. Texts that are null or contain no words have no shingles and match nothing. Long
    texts are not truncated. Duplicate rows are all returned and counted. Other columns are ignored.
    Empty input returns no rows. `cell_sets` limits memory per task and does not affect the result.
    """
    members, points = _prepare_shingle_sets(documents, similarity)
    roots = _find_components(points, documents, similarity, cell_sets)
    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    agg_exprs = F.min(document_sort_key()).alias("first"), F.count("*").alias("n")
    component_stats = members.groupBy("root").agg(*agg_exprs)
    return join_aggregate(members, component_stats, ["root"]).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("n").alias("component_size"),
        (document_sort_key() == F.col("first")).alias("is_first"),
    )


def count_similar_documents(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each row's document key and `n_links`, the number of other rows directly similar to it.

    Edge cases are handled as in `find_similarity_components`, but here every candidate pair of
    distinct sets must be verified. The work is distributed over cells of bounded size and pairs are
    never shuffled, but the cost is quadratic in the size of a near-duplicate cluster.
    """
    members, points = _prepare_shingle_sets(documents, similarity)
    row_counts = members.groupBy(F.col("node").alias("set_id")).agg(
        F.count("*").alias("copies")
    )
    hubs = (
        points.groupBy("set_id")
        .agg(F.collect_list("hub").alias("hubs"))
        .join(row_counts, "set_id")
    )
    chunk = F.pmod(F.xxhash64("set_id"), "chunks")
    partner_chunk = F.col("partner")
    # Sets in the same chunk are compared only in the cell that pairs the chunk with itself.
    label = F.when(chunk == partner_chunk, F.col("set_id")).otherwise(chunk)
    cell_points = (
        join_aggregate(
            points.join(hubs, "set_id"),
            _count_chunks_per_hub(points, cell_sets),
            ["hub"],
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            *_POINT_COLUMNS,
            _cell_key(chunk),
            label.alias("label"),
            "hub",
            "hubs",
            "copies",
        )
    )
    link_counts = _filter_and_verify_cells(
        cell_points, documents, similarity, _count_links, "set_id long, n long"
    )
    duplicate_counts = row_counts.select("set_id", F.col("copies") - 1)
    totals = (
        link_counts.union(duplicate_counts)
        .groupBy("set_id")
        .sum("n")
        .toDF("node", "n_links")
    )
    return join_aggregate(members, totals, ["node"]).select(*DOCUMENT_KEY, "n_links")


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per component from `find_similarity_components`, with columns unchanged.

    The component's first document is kept. If it has multiple rows, the one that sorts first as
    JSON is selected. Rows with no words are never treated as duplicates and are all kept.
    """
    clustered_df = find_similarity_components(documents, similarity).filter(
        F.col("component_size") > 1
    )
    row_counts = clustered_df.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicates = stored(
        row_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "surplus_rows"
    )

    flag_col = unique_column_name(documents, "_is_first")
    flagged_df = join_results(
        documents, duplicates, lambda result: {flag_col: result["is_first"]}
    )
    unique_df = flagged_df.filter(F.col(flag_col).isNull()).drop(flag_col)
    if not duplicates.agg(F.max("is_first")).first()[0]:
        return unique_df
    tied_df = (
        flagged_df.filter(flag_col)
        .drop(flag_col)
        .select("doc_id", "text", F.struct("*").alias("row"))
    )
    deduplicated_df = tied_df.groupBy("doc_id", "text").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _prepare_shingle_sets(
    documents: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its representative set (`node`), and those sets' neighbourhoods."""
    ship_code(documents.sparkSession)
    profiles = build_set_profiles(documents, similarity)
    non_empty_df = profiles.filter(F.col("size") > 0)
    representatives = non_empty_df.groupBy("digest").agg(
        F.min("set_id").alias("original")
    )
    duplicates = join_aggregate(
        non_empty_df.select("digest", "set_id"), representatives, ["digest"]
    ).drop("digest")
    duplicates = broadcast_if_small(
        stored(duplicates.filter("set_id != original"), "equal_sets")
    )

    node = F.coalesce("original", "set_id").alias("node")
    members = profiles.join(duplicates, "set_id", "left").select(
        *DOCUMENT_KEY, "size", node
    )
    return members, _build_neighbourhoods(
        non_empty_df.join(duplicates, "set_id", "left_anti"), similarity
    )


def _build_neighbourhoods(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per set and `hub`, with the set's count vector. Isolated sets are omitted.

    A shingle's hub is the lowest-id set with that shingle in its short prefix. Near-duplicates
    share many shingles but few hubs, so they co-occur in few neighbourhoods. Two sets with the same
    `earlier_hub` also co-occur in that neighbourhood and are not compared again.
    """
    size = F.col("size")
    threshold = similarity.fraction
    is_short = F.col("is_short")
    postings = sets.select("*", F.posexplode("prefix").alias("at", "token")).select(
        "token", "set_id", size, (F.col("at") < F.col("short_prefix")).alias("is_short")
    )
    agg_exprs = {
        "hub": F.min(F.when(is_short, F.col("set_id"))),
        "least": F.min(F.when(is_short, size)),
        "most": F.max(F.when(is_short, size)),
    }
    # A rare token's postings fit in one task, so use a window. Frequent tokens are aggregated
    # first and joined back to avoid skew.
    is_rare = F.col("token") < FIRST_FREQUENT_TOKEN
    token_window = Window.partitionBy("token")
    rare_df = postings.filter(is_rare)
    frequent_df = postings.filter(~is_rare)
    rare_df = rare_df.withColumns(
        {name: expr.over(token_window) for name, expr in agg_exprs.items()}
    )
    hubs = frequent_df.groupBy("token").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    enriched_df = rare_df.unionByName(join_aggregate(frequent_df, hubs, ["token"]))

    size_filter = (size >= F.col("least")) & (
        size * threshold.numerator <= F.col("most") * threshold.denominator
    )
    candidates = enriched_df.filter(size_filter & (F.col("set_id") != F.col("hub")))
    members = candidates.select(
        "hub", F.explode(F.array("hub", "set_id")).alias("set_id")
    ).distinct()
    previous_hub = F.lag("hub").over(Window.partitionBy("set_id").orderBy("hub"))
    members = members.withColumn(
        "earlier_hub", F.coalesce(previous_hub, -1 - F.col("set_id"))
    )
    return stored(
        members.join(sets, "set_id").select("hub", *_POINT_COLUMNS), "neighbourhoods"
    )


def _find_components(
    points: DataFrame,
    documents: DataFrame,
    similarity: SimilaritySettings,
    cell_sets: int,
) -> DataFrame:
    """Return the `root` of every `node` (a set) that is connected to a set with a smaller id."""

    def find_edges(cell_points: DataFrame) -> DataFrame:
        cells = cell_points.select(*_POINT_COLUMNS, "cell", "label")
        return _filter_and_verify_cells(
            cells, documents, similarity, _build_spanning_forest, "node long, root long"
        )

    large_hubs = stored(
        _count_chunks_per_hub(points, cell_sets).filter("chunks > 1"), "large_hubs"
    )
    points = points.join(broadcast_if_small(large_hubs), "hub", "left")

    # Hash-partition oversized neighbourhoods into small cells twice, with different salts. The
    # cells overlap, so they connect a large duplicate cluster with few comparisons per set.
    is_split = F.col("chunks").isNotNull()
    salt = F.explode(F.when(is_split, F.lit([1, 2])).otherwise(F.lit([1])))
    num_cells = F.when(is_split, 4 * F.col("chunks")).otherwise(1)
    cell = F.xxhash64(
        "hub", "deal", F.pmod(F.xxhash64("set_id", "hub", "deal"), num_cells)
    )
    cell_points = points.withColumn("deal", salt).withColumns(
        {"cell": cell, "label": F.col("set_id")}
    )
    roots = connected_components(find_edges(cell_points))

    if large_hubs.isEmpty():
        return roots
    labelled_df = points.filter(is_split).join(
        roots.toDF("set_id", "root"), "set_id", "left"
    )
    labelled_df = labelled_df.withColumn("label", F.coalesce("root", "set_id"))
    extra_edges = find_edges(_build_exhaustive_cells(labelled_df, cell_sets))
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _build_exhaustive_cells(points: DataFrame, cell_sets: int) -> DataFrame:
    """Build cells that pair each set outside a neighbourhood's largest component with all others."""
    component_weights = points.groupBy("hub", "label").agg(
        F.sum(_set_weight()).alias("weight")
    )
    chunk_plans = component_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        _chunk_count(F.sum("weight") - F.max("weight"), cell_sets).alias("outer"),
        _chunk_count(F.max("weight"), cell_sets).alias("inner"),
    )
    is_main = F.col("label") == F.col("main")
    outer_chunks = F.col("outer")
    inner_chunks = F.col("inner")
    set_hash = F.xxhash64("set_id")
    chunk = F.when(is_main, outer_chunks + F.pmod(set_hash, inner_chunks)).otherwise(
        F.pmod(set_hash, outer_chunks)
    )
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(is_main, outer_chunks).otherwise(outer_chunks + inner_chunks) - 1,
    )
    return (
        join_aggregate(points, chunk_plans.filter(outer_chunks > 0), ["hub"])
        .withColumn("partner", F.explode(partner_chunks))
        .withColumn("cell", _cell_key(chunk))
    )


def _set_weight() -> Column:
    return F.ceil(F.col("size") / SHINGLES_PER_SET)


def _chunk_count(weight: Column, cell_sets: int) -> Column:
    return F.ceil(weight / cell_sets)


def _count_chunks_per_hub(points: DataFrame, cell_sets: int) -> DataFrame:
    return points.groupBy("hub").agg(
        _chunk_count(F.sum(_set_weight()), cell_sets).alias("chunks")
    )


def _cell_key(chunk: Column) -> Column:
    """Return the cell key for the unordered pair of `chunk` and `partner` in a neighbourhood."""
    return F.xxhash64(
        "hub", F.least(chunk, "partner"), F.greatest(chunk, "partner")
    ).alias("cell")


def _filter_and_verify_cells(
    points: DataFrame,
    documents: DataFrame,
    similarity: SimilaritySettings,
    verify: Callable[[pa.RecordBatch, SimilaritySettings], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Filter each `cell` by its count vectors, join the candidates' texts, and `verify` them."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_batches(batch, similarity):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (verify(batch, similarity) for batch in rebatch_by_key(batches, "cell"))

    def partition_by_cell(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell", "size")

    candidates = stored(
        partition_by_cell(points).mapInArrow(filter_candidates, points.schema),
        "close_sets",
    )
    cells = partition_by_cell(
        join_texts(candidates, documents).dropDuplicates(["cell", "set_id"])
    )
    return stored(cells.mapInArrow(verify_batches, output_schema), "verified_links")


def _iter_candidate_batches(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of R-tree candidate pairs, skipping pairs that share a label or earlier hub."""
    counts = np.array(
        [unpack(packed, similarity.groups) for packed in batch["counts"].to_pylist()]
    )
    cells, labels, hubs = (
        batch[name].to_numpy() for name in ("cell", "label", "earlier_hub")
    )
    for left, right in CountTree(cells, counts).candidate_pairs(similarity.fraction):
        should_compare = (labels[left] != labels[right]) & (hubs[left] != hubs[right])
        yield left[should_compare], right[should_compare]


def _iter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    for left, right in _iter_candidate_batches(batch, similarity):
        yield from zip(left.tolist(), right.tolist())


def _build_spanning_forest(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    """Verify candidates on their shingles and map each label to the smallest in its component."""
    sets = list(similarity.shingles(batch["text"]))
    labels, nodes = np.unique(batch["label"].to_numpy(), return_inverse=True)
    parents = list(range(len(labels)))
    nodes = nodes.tolist()

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for left, right in _iter_candidate_pairs(batch, similarity):
        left_root = find_root(nodes[left])
        right_root = find_root(nodes[right])
        if left_root != right_root and similarity.links(sets[left], sets[right]):
            parents[max(left_root, right_root)] = min(left_root, right_root)

    roots = labels[[find_root(node) for node in range(len(labels))]]
    return pa.record_batch({"node": labels, "root": roots}).filter(labels != roots)


def _count_links(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    """Count the rows similar to each set. A pair counts only in its first shared neighbourhood."""
    sets = list(similarity.shingles(batch["text"]))
    hubs = list(map(set, batch["hubs"].to_pylist()))
    current_hubs = batch["hub"].to_pylist()
    row_counts = batch["copies"].to_pylist()
    link_counts = np.zeros(len(batch), np.int64)
    for left, right in _iter_candidate_pairs(batch, similarity):
        if min(hubs[left] & hubs[right]) == current_hubs[left] and similarity.links(
            sets[left], sets[right]
        ):
            link_counts[left] += row_counts[right]
            link_counts[right] += row_counts[left]
    return pa.record_batch({"set_id": batch["set_id"], "n": link_counts})
