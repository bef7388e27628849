"""Join helpers for lookup tables and large tables."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# A key is hot if it spans about two or more of this many quantiles and has at least this many rows.
HOT_KEY_QUANTILES = 1000

# One key per 64-bit word gives a 1 in 64 false positive rate. The rate rises once this cap is hit.
MAX_BITMAP_WORDS = 1 << 21


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the optimizer's size estimate is within the limit.

    Inputs that are larger or of unknown size fall back to a shuffle join, where AQE handles skew.
    """
    return F.broadcast(rows) if estimate_size_bytes(rows) <= limit_bytes else rows


def with_lookup(
    rows: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    how: str = "left",
    **added: str,
) -> DataFrame:
    """Add columns from a lookup with unique keys. `added` maps new names to lookup columns."""
    added_cols = (F.col(source).alias(name) for name, source in added.items())
    lookup_df = broadcast_if_small(lookup).select(
        F.col(lookup_key).alias("_lookup_key"), *added_cols
    )
    return rows.join(lookup_df, F.col(key) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per key, using null-safe equality.

    The null-safe condition also forces a separate shuffle of the aggregate. AQE can split a skewed
    partition of `rows` across tasks only when both join sides read directly from a shuffle.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join `rows` to distinct keys without shuffling rows that have hot keys.

    Hot keys are detected in one pass over `rows`, as repeated quantiles of the key hash. There are
    at most `HOT_KEY_QUANTILES / 2`, so their entries in `keys_df` can be broadcast.
    """
    keys = keys_df.columns
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    # The quantile sketch uses doubles, so keep only the 53 bits they can represent exactly.
    key_hash = F.shiftright(F.xxhash64(*cast_keys), 11)
    probabilities = F.expr(
        f"array({', '.join(f'{n / HOT_KEY_QUANTILES}D' for n in range(HOT_KEY_QUANTILES))})"
    )
    row_count, quantiles = rows.agg(
        F.count("*"), F.percentile_approx(key_hash, probabilities)
    ).first()
    min_repeats = max(2, HOT_KEY_QUANTILES**2 / max(row_count, 1))
    hot_hashes = [
        value
        for value, repeats in Counter(quantiles or ()).items()
        if repeats >= min_repeats
    ]
    if not hot_hashes:
        return join_aggregate(rows, keys_df, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_df = join_aggregate(
        rows.filter(is_hot), F.broadcast(keys_df.filter(is_hot)), keys, how
    )
    return join_aggregate(rows.filter(~is_hot), keys_df, keys, how).union(hot_df)


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = True,
    skewed: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in `other`, preserving duplicates.

    If `nulls_match` is false, keys containing a null never match, as in SQL, and bypass the
    join. Set `skewed` when `rows` may contain hot keys; see `filter_by_keys`.
    """
    if not nulls_match:
        has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
        unmatched_df = anti_join(
            rows.filter(~has_null), other.filter(~has_null), keys, skewed=skewed
        )
        return unmatched_df.union(rows.filter(has_null))
    keys_df = other.select(*keys).distinct()
    if skewed:
        return filter_by_keys(rows, keys_df, "left_anti")
    return join_aggregate(rows, keys_df, keys, "left_anti")


def anti_join_sparse(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an `anti_join` optimized for few matches. `keys_df` should be cached or materialized.

    A small key set is broadcast. For a larger one, a bitmap of the key hashes is broadcast as a
    prefilter, and only rows whose bit is set are shuffled and compared.
    """
    keys, key_count = keys_df.columns, keys_df.count()
    if not key_count:
        return rows
    if estimate_size_bytes(keys_df) <= BROADCAST_LIMIT_BYTES:
        return join_aggregate(rows, F.broadcast(keys_df), keys, "left_anti")

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word_index = F.shiftrightunsigned(key_hash, 6) % min(key_count, MAX_BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    false_positives = anti_join(
        rows.join(bitmap, might_match, "left_semi"), keys_df, keys, skewed=True
    )
    return rows.join(bitmap, might_match, "left_anti").union(false_positives)
