"""External table and view definitions that persist across sessions.

Each object is registered in the metastore. Its DDL is also logged under the database location, so
that a session without access to that metastore can load it with `register_definitions`.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripyard import storage
from tripyard.functions.names import (
    format_sql_properties,
    format_column_definitions,
    quoted,
)
from tripyard.sinks.tables import Database, Table

# Placeholder for the database qualifier in a stored query, which may be registered without one.
_DATABASE_PLACEHOLDER = "<database>."


class Projection(NamedTuple):
    """SQL select expressions and a filter condition, usable as a view query."""

    columns: list[str]
    condition: str = "true"

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filter and projection to a DataFrame."""
        return df.filter(self.condition).selectExpr(*self.columns)

    def sql(self, source: str) -> str:
        """Return the equivalent SELECT statement over the relation `source`."""
        return f"SELECT {', '.join(self.columns)} FROM {source} WHERE {self.condition}"


def definition_ref(name: str) -> str:
    """Return a reference to another definition for use in a view query."""
    return _DATABASE_PLACEHOLDER + quoted(name)


@dataclass(frozen=True)
class DefinitionCatalog:
    """Creates or replaces persistent tables and views, returning each as a DataFrame."""

    database: Database

    @property
    def folder(self) -> str:
        """The append-only definition log directory. The latest entry per name takes precedence."""
        return f"{self.database.location}/definitions.log"

    def files(
        self,
        name: str,
        pattern: str,
        schema: StructType,
        fmt: str,
        options: Mapping[str, str],
    ) -> DataFrame:
        """Create an external table over the files that match a glob pattern at read time."""
        table = self.database.table(name)
        options = {**options, "path": pattern}
        self._vacate(table)
        # Without this option, a Hive metastore would create a directory named after the pattern.
        clause = _build_source_clause(
            schema, fmt, {**options, "skipHiveMetadata": "true"}
        )
        table.spark.sql(f"CREATE TABLE {table.identifier} {clause}")
        self._record(name, _build_source_clause(schema, fmt, options))
        return table.read()

    def view(self, name: str, query: str) -> DataFrame:
        """Create a non-materialized view. Use `definition_ref` to reference other definitions."""
        view = self.database.table(name)
        self._vacate(view)
        qualified_query = query.replace(
            _DATABASE_PLACEHOLDER, f"{quoted(self.database.name)}."
        )
        view.spark.sql(f"CREATE OR REPLACE VIEW {view.identifier} AS {qualified_query}")
        self._record(name, f"AS {query}")
        return view.read()

    def copy(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a snapshot of `df` as a managed table."""
        table = self.database.table(name)
        snapshot_df = table.replace(df)
        self._record(
            name,
            _build_source_clause(
                snapshot_df.schema, "parquet", {"path": table.location()}
            ),
        )
        return snapshot_df

    def _vacate(self, table: Table) -> None:
        """Drop any external table or view with this name. Raise if it is a managed table."""
        table_type = (
            table.exists() and table.spark.catalog.getTable(table.identifier).tableType
        )
        if table_type == "MANAGED":
            raise ValueError(f"{table.name} is a stored table")
        if table_type == "EXTERNAL":
            table.spark.sql(f"DROP TABLE {table.identifier}")
        if table_type == "VIEW":
            table.spark.sql(f"DROP VIEW {table.identifier}")

    def _record(self, name: str, clause: str) -> None:
        spark, log_dir = self.database.spark, self.folder
        version = len(_list_definition_files(spark, log_dir)) + 1
        storage.write_text_atomic(
            spark, f"{log_dir}/{version:08}.json", json.dumps([name, clause])
        )


def register_definitions(spark: SparkSession, log_dir: str) -> list[str]:
    """Register each definition in `log_dir` as an unqualified temp view and return the names."""
    clauses: dict[str, str] = {}
    for path in _list_definition_files(spark, log_dir):
        name, clause = json.loads(storage.read_text(spark, path))
        clauses[name] = clause
    if not clauses:
        raise FileNotFoundError(f"{log_dir} holds no definitions")

    deps = {
        name: [dep for dep in clauses if definition_ref(dep) in clauses[name]]
        for name in clauses
    }
    for name in TopologicalSorter(deps).static_order():
        clause = clauses[name].replace(_DATABASE_PLACEHOLDER, "")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} {clause}")
    return list(clauses)


def _list_definition_files(spark: SparkSession, log_dir: str) -> list[str]:
    return storage.glob_paths(spark, f"{log_dir}/*.json")


def _build_source_clause(
    schema: StructType, fmt: str, options: Mapping[str, str]
) -> str:
    return f"({format_column_definitions(schema)}) USING {fmt} OPTIONS ({format_sql_properties(options)})"
