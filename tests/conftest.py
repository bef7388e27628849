"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.awkward import write_dataset
from tripyard.schemas import DATE, TIME
from tripyard.session import create_literal_df, build_local_session
from tripyard.sinks.tables import Database
from tripyard.workspace import create_temp_database, scratch_space

# Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST. Results must not depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        8,
        {
            "spark.log.level": "OFF",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={folder}",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_scratch_space() -> Iterator[None]:
    with scratch_space():
        yield


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return create_temp_database(spark, "test")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a realistic dataset of about 20,000 yellow taxi trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds DataFrames from tuples or dicts. Missing dict keys become null.

    Pass dates and timestamps as ISO-format strings.
    """
    parsers = {DATE: date.fromisoformat, TIME: datetime.fromisoformat}

    def create_df(schema: str | StructType, *rows: tuple | dict) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema

        def parse_row(row: tuple | dict) -> list:
            values = map(row.get, struct_type.names) if isinstance(row, dict) else row
            return [
                (
                    parsers.get(field.dataType, str)(value)
                    if isinstance(value, str)
                    else value
                )
                for field, value in zip(struct_type, values, strict=True)
            ]

        return create_literal_df(spark, map(parse_row, rows), struct_type)

    return create_df
