"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.settings import NO_AUTOMATIC_BROADCAST, session_settings


@pytest.fixture
def large_results(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to simulate per-document results that exceed the broadcast limit."""
    monkeypatch.setattr("tripyard.llm.sieve.BROADCAST_LIMIT_BYTES", -1)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        yield
