"""Registry of predefined queries by name. Each takes a SparkSession and a dataset folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripyard.analytics import queries as analytics
from tripyard.ingest import queries as ingest
from tripyard.ml import queries as ml
from tripyard.plans.extracts import queries as extracts
from tripyard.plans.star_schema import queries as star_schema
from tripyard.quality import queries as quality
from tripyard.streaming import queries as streaming
from tripyard.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingest,
        warehouse,
        star_schema,
        extracts,
        quality,
        analytics,
        streaming,
        ml,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
