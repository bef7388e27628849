"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document's copy count
is drawn from a Poisson distribution with that mean, so one step handles both downsampling and
upsampling. All randomness comes from hashing the seed and the document, so the result is
deterministic across partitionings and retries.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import (
    document_key_columns,
    unique_column_name,
    text_or_empty,
)
from tripyard.llm.ragged import Ragged, run_offsets
from tripyard.llm.runtime import ship_code, stored
from tripyard.operators.joins import broadcast_if_small, join_aggregate
from tripyard.session import create_literal_df

# Copies are generated in runs of this size. Runs of sources with a higher rate are repartitioned
# across all tasks to avoid skew.
COPIES_PER_RUN = 32


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size`, target `share` and sampling `rate` of each `source`.

    The target mix is `epochs` times the corpus size. Size is text bytes plus one per document, so
    empty and null texts also count. `weights` are normalized to sum to 1 over the sources present,
    and unlisted sources get zero weight. Without `weights`, each source is weighted by
    `size ** (1 / temperature)`. Null is treated as a regular source.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    by_source = documents.groupBy(F.col("source").cast("string").alias("source"))
    sizes = by_source.agg(F.sum(F.octet_length(text_or_empty()) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(1 / temperature)))
    else:
        weights_df = create_literal_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = join_aggregate(sizes, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weighted = stored(weighted, "source_sizes")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times and randomize the global order.

    `rates` has one `rate` per `source`, as returned by `compute_sampling_rates`; unlisted sources
    are dropped. `copy_column` holds the 1-based copy number and overwrites any column of that name.
    All other values are unchanged, including null, empty and long texts. Duplicate rows get the
    same copy count, and null ids are hashed like any other. Empty input gives empty output.
    """
    ship_code(documents.sparkSession)
    temp_names = ("_rate", "_n", "_run", "_copy")
    lookup_column, count_column, run_column, index_column = (
        unique_column_name(documents, name) for name in temp_names
    )
    lookup = broadcast_if_small(rates).select(
        F.struct("source", "rate").alias(lookup_column)
    )
    join_condition = (
        F.col("source").cast("string").eqNullSafe(F.col(lookup_column)["source"])
    )
    with_rates = documents.join(lookup, join_condition)
    rate = F.col(lookup_column)["rate"].cast("double")
    uniform_sample = (
        F.shiftrightunsigned(_seeded_document_hash(seed, F.lit(0)), 12) + 0.5
    ) / 2.0**52
    poisson_udf = F.arrow_udf(poisson_quantiles, "long").asNondeterministic()

    def generate_runs(condition: Column) -> DataFrame:
        with_counts = with_rates.filter(condition).withColumn(
            count_column, poisson_udf(rate, uniform_sample)
        )
        run_starts = F.sequence(F.lit(1), F.col(count_column), F.lit(COPIES_PER_RUN))
        return with_counts.filter(F.col(count_column) > 0).withColumn(
            run_column, F.explode(run_starts)
        )

    runs = generate_runs(rate <= COPIES_PER_RUN)
    if not rates.filter(F.col("rate") > COPIES_PER_RUN).isEmpty():
        runs = runs.union(
            generate_runs(rate > COPIES_PER_RUN).repartition(
                _seeded_document_hash(seed, F.col(run_column))
            )
        )
    copy_indices = F.sequence(
        run_column, F.least(F.col(run_column) + (COPIES_PER_RUN - 1), count_column)
    )
    mixed = runs.withColumn(index_column, F.explode(copy_indices)).orderBy(
        _seeded_document_hash(seed, F.col(index_column))
    )
    result = (
        mixed.withColumn(copy_column, F.col(index_column)) if copy_column else mixed
    )
    return result.drop(lookup_column, count_column, run_column, index_column)


def poisson_quantiles(means: pa.Array, chances: pa.Array) -> pa.Array:
    """Return the smallest count whose Poisson CDF reaches the given probability, for each mean."""
    means = means.to_numpy()
    chances = chances.to_numpy()
    order = np.argsort(means)
    counts = np.zeros(len(means), np.int64)
    for indices in Ragged(order, run_offsets(means[order])).each():
        if (mean := means[indices[0]]) > 0:
            # Less than 1e-20 of the probability mass lies outside this range.
            half_width = 10 * math.sqrt(mean) + 30
            support = np.arange(int(max(mean - half_width, 0)), int(mean + half_width))
            log_weights = np.append(0.0, np.cumsum(np.log(mean / support[1:])))
            cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
            counts[indices] = support[
                np.searchsorted(cumulative, chances[indices] * cumulative[-1])
            ]
    return pa.array(counts)


def _seeded_document_hash(seed: int, salt: Column) -> Column:
    return F.xxhash64(
        F.lit(seed).cast("long"), salt.cast("long"), *document_key_columns()
    )
