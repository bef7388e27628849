"""Tip model queries over a dataset's yellow trips. Output tables are written to a new database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.ml import features, serving, training
from tripyard.ml.training import Penalty
from tripyard.schemas import YELLOW
from tripyard.session import cached
from tripyard.sources.dataset import read_table, read_trips
from tripyard.workspace import create_temp_database, create_temp_folder


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed feature table used for training."""
    features_df = features.select_features(read_trips(spark, data_dir, YELLOW))
    return (
        create_temp_database(spark, "tips").table("tip_features").replace(features_df)
    )


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each feature to help detect corrupt values."""
    return features.compute_feature_statistics(_read_examples(spark, data_dir))


def tip_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and tail percentiles of each numeric feature and the tip."""
    return features.compute_feature_quantiles(_read_examples(spark, data_dir))


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, save it with its holdout metrics, and return its weights."""
    database = create_temp_database(spark, "tips")
    with cached(_read_examples(spark, data_dir)) as examples:
        model, holdout = training.train(examples)
        saved_model = serving.store_model(
            model, model.evaluate(holdout), database, "tip_model"
        )
        return database.table("tip_model_report").replace(
            training.build_weight_report(saved_model, examples)
        )


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and evaluate it on all examples."""
    examples = _read_examples(spark, data_dir)
    model, _ = training.train(examples)
    return model.evaluate(examples)


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and predict the tip for every example."""
    examples = _read_examples(spark, data_dir)
    model, _ = training.train(examples)
    return model.predict(examples)


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the top three feature attributions for each prediction."""
    examples = _read_examples(spark, data_dir)
    model, _ = training.train(examples)
    return model.explain(examples)


def tip_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try five penalties, save the model with the lowest holdout error, and return the trials."""
    best_model, trials = training.tune(_read_examples(spark, data_dir))
    serving.store_model(
        best_model, trials, create_temp_database(spark, "tips"), "tuned_tip_model"
    )
    return trials


def tip_model_penalized_fit(
    spark: SparkSession, data_dir: str, penalty: Penalty = Penalty(l1=20.0, l2=10.0)
) -> DataFrame:
    """Fit on all examples with the given penalty and return the weights and objective value."""
    model, objective = training.fit_penalized(_read_examples(spark, data_dir), penalty)
    return (
        model.to_rows(spark)
        .fillna({"category": training.NULL_CATEGORY})
        .select("feature", "category", "weight")
        .withColumn("objective", F.lit(objective))
    )


def tip_model_export_score(
    spark: SparkSession, data_dir: str, version: int = 1
) -> DataFrame:
    """Train and export the model, then score the recorded requests with the exported copy."""
    model, _ = training.train(_read_examples(spark, data_dir))
    registry = serving.ModelFolder(spark, create_temp_folder(spark, "tip_model"))
    registry.export(model, version)
    requests = read_table(spark, data_dir, "tip_requests")
    quarantine_table = create_temp_database(spark, "tips").table("unreadable_requests")
    return serving.score_requests(requests, registry, version, quarantine_table)


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_labelled(
        features.select_features(read_trips(spark, data_dir, YELLOW))
    )
