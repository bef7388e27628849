"""Parquet tables in the Spark catalog.

A `Table` pairs a name with its partition spec, so derived partition columns are added on write and
hidden on read. Each table is assumed to have a single writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions.names import (
    format_sql_properties,
    format_column_definitions,
    quoted,
    text_literal,
)
from tripyard.functions.times import Moment
from tripyard.session import create_literal_df
from tripyard.sinks.arrangement import Arrangement, gathered
from tripyard.sinks.partitions import Partition

type PartitionKey = tuple

_APPEND = "INSERT INTO {table}"
_OVERWRITE_ALL = "INSERT OVERWRITE {table} WITH ('partitionOverwriteMode' = 'static')"
_OVERWRITE_WRITTEN = (
    "INSERT OVERWRITE {table} WITH ('partitionOverwriteMode' = 'dynamic')"
)


@dataclass(frozen=True)
class Table:
    """A managed table. Writes resolve columns by name and apply `arrange` if it is partitioned."""

    spark: SparkSession
    name: str
    partitions: tuple[Partition, ...] = ()
    arrange: Arrangement = gathered
    parquet_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition_names(self) -> list[str]:
        """The names of the partition columns."""
        return [partition.name for partition in self.partitions]

    @property
    def identifier(self) -> str:
        """The table name as a quoted SQL identifier."""
        return ".".join(map(quoted, self.name.split(".")))

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def refresh(self) -> "Table":
        """Invalidate the table's cached data and metadata after an external write."""
        self.spark.catalog.refreshTable(self.identifier)
        return self

    def scan(self) -> DataFrame:
        """Read the table, including all partition columns."""
        return self.spark.table(self.identifier)

    def read(self) -> DataFrame:
        """Read the table without its derived partition columns."""
        return self._without_derived(self.scan())

    def read_around(self, column: str, start: Moment, end: Moment) -> DataFrame:
        """Read only the partitions that can contain rows with `start <= column <= end`."""
        df = self.scan()
        for partition in self.partitions:
            if partition.source == column:
                df = df.filter(partition.covers(start, end))
        return self._without_derived(df)

    def read_partitions(self, keys: Collection[PartitionKey]) -> DataFrame:
        """Read partitions, filtering each partition column separately by its values in `keys`."""
        df = self.scan()
        for index, name in enumerate(self.partition_names):
            values = {key[index] for key in keys}
            predicate = F.col(name).isin(sorted(values - {None}))
            df = df.filter(
                predicate | F.col(name).isNull() if None in values else predicate
            )
        return self._without_derived(df)

    def partitions_of(self, df: DataFrame) -> set[PartitionKey]:
        """Return the partition keys in `df`. Only one small tuple per partition is collected."""
        keys_df = df.select(
            *(partition.value() for partition in self.partitions)
        ).distinct()
        return {tuple(key) for key in keys_df.collect()}

    def latest(self, column: str) -> datetime | None:
        """Return the max timestamp in `column`, scanning only the latest partition if possible."""
        candidates = [self.read()]
        if [partition.source for partition in self.partitions] == [column]:
            specs = self.spark.sql(f"SHOW PARTITIONS {self.identifier}")
            latest_df = specs.agg(
                F.max(F.substring_index("partition", "=", -1).try_cast("date"))
            )
            candidates.insert(0, self.read_partitions([tuple(latest_df.first())]))
        max_values = (df.agg(F.max(column)).first()[0] for df in candidates)
        return next(filter(None, max_values), None)

    def get_property(self, key: str) -> str | None:
        """Return a table property from the catalog, or None if it is not set."""
        properties_df = self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}")
        return dict(properties_df.collect()).get(key)

    def set_property(self, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        assignment = format_sql_properties({key: value})
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET TBLPROPERTIES ({assignment})"
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._create_for(create_literal_df(self.spark, [], schema))

    def add_columns(self, schema: StructType) -> None:
        """Add any columns of `schema` missing from the table, without rewriting data files."""
        existing_names = {name.lower() for name in self.scan().columns}
        new_columns = [
            column for column in schema if column.name.lower() not in existing_names
        ]
        if new_columns:
            columns_ddl = format_column_definitions(new_columns)
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({columns_ddl})")

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        self._insert(_APPEND, df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's schema and data with those of `df`, and return the new contents.

        Data is written to a staging table that is renamed once the write completes. As a result,
        `df` may read from the existing table, and a failed write leaves that table unchanged.
        """
        suffix = uuid.uuid4().hex[:12]
        new, old = (
            replace(self, name=f"{self.name}_{role}_{suffix}")
            for role in ("new", "old")
        )
        try:
            new.append(df)
            if table_existed := self.exists():
                self._rename(old)
            try:
                new._rename(self)
            except Exception:
                if table_existed:
                    old._rename(self)
                raise
        except Exception:
            new._drop()
            raise
        if table_existed:
            old._drop()
        return self.refresh().read()

    def refill(self, df: DataFrame) -> DataFrame:
        """Overwrite all rows, preserving the table definition, and return the new contents."""
        self._insert(_OVERWRITE_ALL, df)
        return self.read()

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, which may read from this table.

        Spark stages the new files and commits them once every task has succeeded, so a failed
        write leaves the table unchanged.
        """
        actual_names = (
            self._stored_partition_names() if self.exists() else self.partition_names
        )
        if not actual_names or actual_names != self.partition_names:
            raise ValueError(
                f"{self.name} must be partitioned as declared to be rewritten in part"
            )
        self._insert(_OVERWRITE_WRITTEN, df)

    def clear(self, partition: PartitionKey = ()) -> None:
        """Delete all rows, or those whose leading partition columns have the given values."""
        statement = _OVERWRITE_ALL.format(table=self.identifier)
        if partition:
            names = list(map(quoted, self.partition_names))
            static = [
                f"{name} = {text_literal(value)}"
                for name, value in zip(names, partition)
            ]
            statement += f" PARTITION ({', '.join(static + names[len(static) :])})"
        nulls = ", ".join(["NULL"] * (len(self.scan().columns) - len(partition)))
        self.spark.sql(f"{statement} SELECT {nulls} WHERE false")

    def location(self) -> str:
        """Return the table's storage location."""
        return self._description()["location"]

    def _stored_partition_names(self) -> list[str]:
        return self._description().get("partition_columns", [])

    def _description(self) -> dict:
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).collect()
        return json.loads(description[0])

    def _rename(self, target: "Table") -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {target.identifier}")
        if self.partitions and target._stored_partition_names():
            # The in-memory catalog loses track of moved partitions whose paths need escaping.
            show_partitions_sql = f"SHOW PARTITIONS {target.identifier}"
            count_before = len(self.spark.sql(show_partitions_sql).collect())
            self.spark.sql(f"REPAIR TABLE {target.identifier} DROP PARTITIONS")
            if len(self.spark.sql(show_partitions_sql).collect()) < count_before:
                self.spark.sql(f"REPAIR TABLE {target.identifier} ADD PARTITIONS")

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Add any partition columns missing from `df`."""
        missing = (
            partition
            for partition in self.partitions
            if partition.name not in df.columns
        )
        return df.withColumns(
            {partition.name: partition.value() for partition in missing}
        )

    def _without_derived(self, df: DataFrame) -> DataFrame:
        return df.drop(
            *(part.name for part in self.partitions if part.name != part.source)
        )

    def _create_for(self, df: DataFrame) -> None:
        columns_ddl = format_column_definitions(self._with_partition_columns(df).schema)
        statement = f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns_ddl}) USING parquet"
        if self.parquet_options:
            statement += f" OPTIONS ({format_sql_properties(self.parquet_options)})"
        if self.partitions:
            statement += (
                f" PARTITIONED BY ({', '.join(map(quoted, self.partition_names))})"
            )
        self.spark.sql(statement)

    def _insert(self, template: str, df: DataFrame) -> None:
        df = self._with_partition_columns(df)
        if not self.exists():
            self._create_for(df)
        if self.partitions:
            df = self.arrange(df, self.partition_names)
        # Only SQL supports a per-statement overwrite mode; `insertInto` uses the session config.
        statement = (
            template.format(table=self.identifier) + " BY NAME SELECT * FROM {rows}"
        )
        df.sparkSession.sql(statement, rows=df)
        self.refresh()


@dataclass(frozen=True)
class Database:
    """A Spark catalog namespace containing the tables and views of one environment."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Database":
        """Create the database if it does not exist."""
        location_clause = f" LOCATION {text_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")
        return cls(spark, name)

    @property
    def location(self) -> str:
        """The root storage location of the database's tables."""
        return self.spark.catalog.getDatabase(self.name).locationUri.rstrip("/")

    def sibling(self, suffix: str) -> "Database":
        """Get or create a database with this name and location plus a suffix, e.g. `trips_dev`."""
        return Database.create(
            self.spark, f"{self.name}_{suffix}", f"{self.location}_{suffix}"
        )

    def table(
        self, name: str, *partitions: Partition, arrange: Arrangement = gathered
    ) -> Table:
        """Return a reference to a table in this database. The table need not exist yet."""
        return Table(self.spark, f"{self.name}.{name}", partitions, arrange)

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create temp view `<database>_<name>`. Use `DefinitionCatalog` for persistent views."""
        view_name = quoted(f"{self.name}_{name}")
        df.createOrReplaceTempView(view_name)
        return self.spark.table(view_name)
