"""Read from a relational database over JDBC.

JDBC converts timestamps through the JVM's time zone, which shifts wall-clock times. They are
therefore transferred as strings, here and in `tripyard.sinks.jdbc`.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import TIME

TIME_AS_TEXT = "VARCHAR(32)"


@dataclass(frozen=True)
class Connection:
    """A JDBC URL and its connection properties, such as user and password."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    time_type: str = "TIMESTAMP"

    @property
    def text_type(self) -> str:
        """The database's SQL type for unbounded text."""
        return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Connection]:
    """Create an in-memory Derby database and drop it on exit. Requires a local session.

    Derby's native timestamps skip the JVM's daylight-saving gaps, so timestamps are stored as ISO
    strings, which sort in the same order.
    """
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Connection(url, time_type=TIME_AS_TEXT)
    finally:
        # Derby reports even a successful drop as an error.
        with suppress(Py4JJavaError):
            driver_manager.getConnection(f"{url};drop=true")


def sql_name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return '"' + column.replace('"', '""') + '"'


def read_query(
    spark: SparkSession,
    connection: Connection,
    query: str,
    partition_predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Push a query down to the database and return its result.

    For a large result, pass disjoint SQL conditions as `partition_predicates`, one per read task.
    """
    properties = {**connection.properties, "preferTimestampNTZ": "true"}
    schema = spark.read.jdbc(
        connection.url, f"({query}) answer", properties=properties
    ).schema
    timestamp_columns = [column.name for column in schema if column.dataType == TIME]

    def build_select_expr(name: str) -> str:
        column = sql_name(name)
        return (
            f"CAST({column} AS {TIME_AS_TEXT}) AS {column}"
            if name in timestamp_columns
            else column
        )

    subquery = f"(SELECT {', '.join(map(build_select_expr, schema.names))} FROM ({query}) answer) sent"
    predicates = list(partition_predicates) if partition_predicates else None
    df = spark.read.jdbc(
        connection.url, subquery, predicates=predicates, properties=properties
    )
    return df.withColumns({name: F.col(name).cast(TIME) for name in timestamp_columns})
