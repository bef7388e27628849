"""Incremental load strategies.

Parquet tables do not support MERGE or DELETE, so a load reads the partitions affected by its batch
and overwrites or appends to them. Cost scales with the batch size rather than the table size.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import Moment, in_interval, timestamp_literal
from tripyard.operators.joins import join_aggregate, anti_join, anti_join_sparse
from tripyard.operators.reshape import union_all
from tripyard.session import cached
from tripyard.sinks.tables import PartitionKey, Table

_PROGRESS = "tripyard.merge_progress"
_FINISHED = "finished"


def insert_new(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    load_order: str | None = None,
    short_forms: Mapping[str, Column] | None = None,
) -> None:
    """Append rows whose key is not yet in the table. Duplicates within a load are preserved.

    With `load_order`, the batch is treated as one load per value of that column, in ascending
    order, and each key is inserted only from the first load that contains it.

    Keys are compared in a single shuffle without the other columns, and loads with no new keys are
    skipped. `short_forms` maps key columns to lossless encodings that are cheaper to shuffle.
    """
    table.create(df.schema)
    if _keys_determine_partition(table, keys):
        existing_df = table.read_partitions(table.partitions_of(df))
    else:
        existing_df = table.read()
    key_cols = {f"_key_{key}": (short_forms or {}).get(key, F.col(key)) for key in keys}
    batch_df = df.withColumns(
        key_cols | {"_load": F.col(load_order) if load_order else F.lit(0)}
    )
    existing_keys_df = existing_df.withColumns(key_cols).select(*key_cols)
    with cached(_resolve_key_conflicts(batch_df, existing_keys_df)) as resolved_df:
        new_loads = {
            load
            for (load,) in resolved_df.filter("_admitted").select("_load").collect()
        }
        if not new_loads:
            return
        is_new = F.col("_load").isin(sorted(new_loads - {None}))
        loads_df = batch_df.filter(
            is_new | F.col("_load").isNull() if None in new_loads else is_new
        )
        rejected_df = resolved_df.filter("NOT _admitted").drop("_admitted")
        table.append(anti_join_sparse(loads_df, rejected_df).drop(*rejected_df.columns))


def upsert(df: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Delete existing rows whose key occurs in `df`, then insert `df`.

    Key matching is null-safe. New columns in `df` are added to the table schema and are null for
    existing rows.
    """
    if not table.exists():
        table.replace_partitions(df)
        return
    table.add_columns(df.schema)
    with cached(df):
        batch_partitions = table.partitions_of(df)
        if not batch_partitions:
            return
        delete_only = set()
        if not _keys_determine_partition(table, keys):
            matches = join_aggregate(
                table.read(), df.select(*keys).distinct(), keys, "left_semi"
            )
            delete_only = table.partitions_of(matches) - batch_partitions
        retained_df = anti_join(
            table.read_partitions(batch_partitions | delete_only), df, keys
        )
        _rewrite_table(table, retained_df, df, delete_only)


def merge_newer(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    column: str,
    full_refresh: bool = False,
) -> None:
    """Merge rows above the high watermark of `column` by key, without rewriting existing rows.

    A table with no watermark is rebuilt from all of `df`. The watermark is saved as a table
    property for the duration of the merge, because an interrupted merge may have written later
    rows before earlier ones. The next run then resumes from the saved watermark.
    """
    watermark = None
    if table.exists() and not full_refresh:
        checkpoint = table.get_property(_PROGRESS)
        watermark = (
            table.latest(column) if checkpoint in (None, _FINISHED) else checkpoint
        )
    if watermark is None:
        table.replace(df)
        return
    table.set_property(_PROGRESS, str(watermark))
    is_newer = F.col(column) > timestamp_literal(watermark)
    already_merged_df = table.read_around(column, watermark, datetime.max).filter(
        is_newer
    )
    table.append(anti_join(df.filter(is_newer), already_merged_df, keys))
    table.set_property(_PROGRESS, _FINISHED)


def replace_interval(
    df: DataFrame, table: Table, column: str, start: Moment, end: Moment
) -> None:
    """Overwrite the interval `start <= column < end` with the rows of `df` in that interval."""
    in_range = in_interval(F.col(column), start, end)
    if not table.exists():
        table.replace_partitions(df.filter(in_range))
        return
    with cached(df.filter(in_range)) as batch_df:
        batch_partitions = table.partitions_of(batch_df)
        delete_only = (
            table.partitions_of(table.read_around(column, start, end).filter(in_range))
            - batch_partitions
        )
        retained_df = table.read_partitions(batch_partitions | delete_only).filter(
            ~in_range | F.col(column).isNull()
        )
        _rewrite_table(table, retained_df, batch_df, delete_only)


def back_up_table(table: Table, label: str) -> Table:
    """Copy a table to `<name>_backup_<label>`, failing if that backup already exists.

    The backup is registered in the catalog only after the write completes.
    """
    backup = Table(table.spark, f"{table.name}_backup_{label}", table.partitions)
    table.scan().write.saveAsTable(
        backup.name, "parquet", "errorifexists", table.partition_names or None
    )
    return backup


def reload_with_backup(df: DataFrame, table: Table, label: str) -> Table:
    """Back up a table, overwrite its data with `df` and return the backup."""
    backup = back_up_table(table, label)
    table.refill(df)
    return backup


def _resolve_key_conflicts(
    batch_df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    """Return an `_admitted` row per `_load` that adds keys, plus a row per key rejected from it."""
    keys = existing_keys_df.columns
    load = F.col("_load")
    # Existing keys have a null `_claim`, which sorts first. A null load's `_claim` sorts last.
    keys_df = batch_df.select(
        *keys, F.struct(load.isNull().alias("last"), load).alias("_claim")
    )
    ranked_loads = F.sort_array(F.collect_set(F.struct("_claim")))
    resolved_df = (
        union_all([keys_df, existing_keys_df])
        .groupBy(*keys)
        .agg(ranked_loads.alias("_claims"))
        .select(*keys, F.posexplode_outer("_claims._claim").alias("_place", "_claim"))
        .filter(F.col("_claim").isNotNull())
        .select(*keys, "_claim._load", (F.col("_place") == 0).alias("_admitted"))
    )
    new_loads_df = resolved_df.filter("_admitted").select("_load").distinct()
    rejected_df = join_aggregate(
        resolved_df.filter("NOT _admitted"),
        F.broadcast(new_loads_df),
        ["_load"],
        "left_semi",
    )
    return union_all([rejected_df, new_loads_df.withColumn("_admitted", F.lit(True))])


def _keys_determine_partition(table: Table, keys: Sequence[str]) -> bool:
    return bool(table.partitions) and all(
        part.source in keys for part in table.partitions
    )


def _rewrite_table(
    table: Table,
    retained_df: DataFrame,
    batch_df: DataFrame,
    delete_only: Collection[PartitionKey],
) -> None:
    """Write the retained and batch rows, then clear `delete_only` partitions left with no rows."""
    empty_partitions = (
        set(delete_only) - table.partitions_of(retained_df) if delete_only else ()
    )
    table.replace_partitions(union_all([retained_df, batch_df]))
    for partition in empty_partitions:
        table.clear(partition)
