"""Bloom filter join of wide rows, such as texts, to a table that matches only some of them.

A small table is broadcast directly. For a larger one, a Bloom filter of its join keys is broadcast
and only the rows that pass it are shuffled. The filter is a table of 64-bit words, so everything
runs in the JVM. It has no false negatives; saturation only raises the false positive rate.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.runtime import stored
from tripyard.operators.joins import BROADCAST_LIMIT_BYTES, estimate_size_bytes

# Four keys per word give a false positive rate of about 1%.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 21


def join_with_bloom_filter(
    df: DataFrame,
    table: DataFrame,
    join_keys: Mapping[str, Column],
    output_col: str,
    keep_all: bool,
) -> DataFrame:
    """Join to a materialized `table`, adding each match as the struct `output_col` (must be new).

    `join_keys` maps each key column of `table` to an expression of the same type over `df`. Keys
    are compared null-safely. With `keep_all`, this is a left join and `df` may be scanned twice.
    """
    struct_col = F.col(output_col)
    join_type = "left" if keep_all else "inner"
    join_condition = [
        expr.eqNullSafe(struct_col[key]) for key, expr in join_keys.items()
    ]
    lookup_df = table.select(F.struct("*").alias(output_col))
    if estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(lookup_df), join_condition, join_type)

    num_words = min(table.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    word, mask = _bloom_word_and_mask(map(F.col, join_keys), num_words)
    bloom_df = stored(
        table.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")), "sieve"
    )
    bloom_df = F.broadcast(bloom_df.select(F.struct("*").alias(output_col)))

    word, mask = _bloom_word_and_mask(join_keys.values(), num_words)
    might_match = (word == struct_col["word"]) & (
        mask.bitwiseAND(F.bitwise_not(struct_col["bits"])) == 0
    )
    joined_df = df.join(bloom_df, might_match, "left_semi").join(
        lookup_df, join_condition, join_type
    )
    if not keep_all:
        return joined_df
    return joined_df.union(
        df.join(bloom_df, might_match, "left_anti").withColumn(output_col, F.lit(None))
    )


def _bloom_word_and_mask(
    key_cols: Iterable[Column], num_words: int
) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits in that word."""
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    return F.shiftrightunsigned(key_hash, 18) % num_words, first.bitwiseOR(
        second
    ).bitwiseOR(third)
