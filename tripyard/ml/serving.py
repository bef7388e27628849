"""Tip model persistence and batch scoring of JSON prediction requests."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import json_values
from tripyard.ml.features import CATEGORICAL, FEATURES
from tripyard.ml.model import PREDICTION, TipModel
from tripyard.operators.reshape import evaluate_once
from tripyard.sinks.tables import Database, Table

log = logging.getLogger(__name__)

# Maps feature names to request field names where the two differ.
REQUEST_FIELDS = {"pulocationid": "PULocationID", "dolocationid": "DOLocationID"}


def store_model(
    model: TipModel, metrics: DataFrame, database: Database, name: str
) -> TipModel:
    """Create or replace the model table and `<name>_metrics`, then return the reloaded model."""
    database.table(f"{name}_metrics").replace(metrics)
    return TipModel.from_rows(
        database.table(name).replace(model.to_rows(database.spark))
    )


@dataclass(frozen=True)
class ModelFolder:
    """A registry of exported models, with one subdirectory per immutable version."""

    spark: SparkSession
    root: str

    def export(self, model: TipModel, version: int) -> None:
        """Save a model as a new version. Fails if the version already exists."""
        model.to_rows(self.spark).write.parquet(
            f"{self.root}/{version}", mode="errorifexists"
        )

    def load(self, version: int) -> TipModel:
        """Load the given model version."""
        return TipModel.from_rows(self.spark.read.parquet(f"{self.root}/{version}"))


def extract_request_instances(requests: DataFrame) -> DataFrame:
    """Explode each request's `instances` into one feature row per trip, numbered from 1."""
    exploded = _with_instances(requests).select(
        "request_id", F.posexplode("instances").alias("index", "instance")
    )
    return exploded.select(
        "request_id",
        (F.col("index") + 1).alias("instance_number"),
        *(_extract_feature(F.col("instance"), name).alias(name) for name in FEATURES),
    )


def unreadable_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose body is not a JSON object with an `instances` array."""
    return (
        _with_instances(requests).filter(F.col("instances").isNull()).drop("instances")
    )


def score_requests(
    requests: DataFrame, registry: ModelFolder, version: int, quarantine_table: Table
) -> DataFrame:
    """Score every instance with an exported model and quarantine malformed requests."""
    if malformed_count := quarantine_table.replace(
        unreadable_requests(requests)
    ).count():
        log.warning(
            "%d requests are unreadable; see %s", malformed_count, quarantine_table.name
        )
    scored = registry.load(version).predict(extract_request_instances(requests))
    return scored.select(
        "request_id",
        "instance_number",
        F.lit(version).alias("model_version"),
        PREDICTION,
    )


def _with_instances(requests: DataFrame) -> DataFrame:
    instances = json_values.array_elements(
        json_values.field(F.col("document"), "instances")
    )
    return (
        requests.withColumn("document", json_values.parse(F.col("body")))
        .withColumn("instances", evaluate_once(instances))
        .drop("document")
    )


def _extract_feature(instance: Column, name: str) -> Column:
    value = json_values.field(instance, REQUEST_FIELDS.get(name, name))
    if name in CATEGORICAL:
        return json_values.as_text(value)
    numeric_value = json_values.as_number(value)
    return F.when(F.abs(numeric_value) < float("inf"), numeric_value)
