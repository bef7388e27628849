"""JDBC sink for relational databases.

Executors insert into a staging table, then the database copies the rows to the target in one
transaction. Readers never see a partial load, and a failed load leaves the target unchanged.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripyard.schemas import NUMBER, TEXT, TIME
from tripyard.session import cached
from tripyard.sources.jdbc import TIME_AS_TEXT, Connection, read_query, sql_name

STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC target table, written using at most `connections` concurrent connections."""

    connection: Connection
    name: str
    batch_size: int = 100_000
    connections: int = 16

    def replace(self, df: DataFrame) -> None:
        """Replace the table's schema and data with those of `df`."""
        spark = df.sparkSession
        with self._staged(df) as staging_table:
            drop_sql = (
                [f"DROP TABLE {self.name}"] if self._exists(spark, self.name) else []
            )
            self._execute(
                spark, *drop_sql, self._definition(df), self._copy(df, staging_table)
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace rows whose key occurs in `df` and insert the rest. Key matching is null-safe.

        A newly created table is indexed on the key. Each combination of null key columns gets a
        separate DELETE, because a null-safe comparison could not use that index.
        """
        spark = df.sparkSession
        if not self._exists(spark, self.name):
            index_clause = f"{self.name.rpartition('.')[2]}_key ON {self.name}"
            create_index_sql = (
                f"CREATE INDEX {index_clause} ({', '.join(map(sql_name, keys))})"
            )
            self._execute(spark, self._definition(df), create_index_sql)

        def build_key_predicate(key: str, is_null: bool) -> str:
            target = f"{self.name}.{sql_name(key)}"
            source = self._staged_value(df.schema[key])
            return (
                f"{target} IS NULL AND {source} IS NULL"
                if is_null
                else f"{target} = {source}"
            )

        with cached(df), self._staged(df) as staging_table:
            delete_statements = (
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged "
                f"WHERE {' AND '.join(map(build_key_predicate, keys, null_flags))})"
                for null_flags in df.select(*map(F.isnull, keys)).distinct().collect()
            )
            self._execute(spark, *delete_statements, self._copy(df, staging_table))

    def clear(self, spark: SparkSession, condition: str = "1 = 1") -> None:
        """Delete all rows, or those matching a condition in the database's SQL dialect."""
        if self._exists(spark, self.name):
            self._execute(spark, f"DELETE FROM {self.name} WHERE {condition}")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        try:
            self._fill(staging_table, df)
            yield staging_table
        finally:
            if self._exists(df.sparkSession, staging_table):
                self._execute(df.sparkSession, f"DROP TABLE {staging_table}")

    def _fill(self, table: str, df: DataFrame) -> None:
        """Load the staging table in batches, retrying on a row count mismatch.

        A task that is lost just after committing is rerun and inserts duplicates.
        """
        timestamp_columns = (
            field.name for field in df.schema if field.dataType == TIME
        )
        staging_df = df.withColumns(
            {name: F.col(name).cast(TEXT) for name in timestamp_columns}
        )
        writer = staging_df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        expected = df.count()
        count_query = f"SELECT SUM(CAST(1 AS BIGINT)) AS row_count FROM {table}"
        for _ in range(STAGING_ATTEMPTS):
            writer.jdbc(
                self.connection.url,
                table,
                "overwrite",
                dict(self.connection.properties),
            )
            actual = (
                read_query(df.sparkSession, self.connection, count_query).first()[0]
                or 0
            )
            if actual == expected:
                return
        raise RuntimeError(f"{table} holds {actual} rows, but {expected} were sent")

    def _definition(self, df: DataFrame) -> str:
        sql_types = {
            TIME: self.connection.time_type,
            TEXT: self.connection.text_type,
            NUMBER: "DOUBLE PRECISION",
        }
        columns = (
            f"{sql_name(field.name)} {sql_types.get(field.dataType, field.dataType.simpleString())}"
            for field in df.schema
        )
        return f"CREATE TABLE {self.name} ({', '.join(columns)})"

    def _copy(self, df: DataFrame, staging_table: str) -> str:
        columns = ", ".join(map(sql_name, df.columns))
        values = ", ".join(map(self._staged_value, df.schema))
        return f"INSERT INTO {self.name} ({columns}) SELECT {values} FROM {staging_table} staged"

    def _staged_value(self, field: StructField) -> str:
        column_ref = f"staged.{sql_name(field.name)}"
        if field.dataType == TIME:
            return f"CAST(CAST({column_ref} AS {TIME_AS_TEXT}) AS {self.connection.time_type})"
        return column_ref

    def _connect(self, spark: SparkSession) -> closing:
        # A JDBC driver supplied through `--jars` is only visible once Spark has registered it.
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        properties = spark._jvm.java.util.Properties()
        for key, value in self.connection.properties.items():
            if key == "driver":
                jdbc.DriverRegistry.register(value)
            else:
                properties.setProperty(key, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        return closing(driver_manager.getConnection(self.connection.url, properties))

    def _exists(self, spark: SparkSession, table: str) -> bool:
        with self._connect(spark) as conn:
            metadata = conn.getMetaData()
            normalized = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = normalized.rpartition(".")
            tables = metadata.getTables(None, schema or conn.getSchema(), name, None)
            with closing(tables) as result_set:
                return result_set.next()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect(spark) as conn:
            conn.setAutoCommit(False)
            try:
                with closing(conn.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
