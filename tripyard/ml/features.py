"""Feature selection and summary statistics for the tip model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.reshape import aggregate_to_rows
from tripyard.schemas import INTEGER, NUMBER, TEXT

LABEL = "tip_amount"
NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("pulocationid", "dolocationid", "payment_type")
FEATURES = (
    "passenger_count",
    "trip_distance",
    *CATEGORICAL,
    "fare_amount",
    "tolls_amount",
)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def select_features(trips: DataFrame) -> DataFrame:
    """Select features and label for trips with a non-zero fare, casting categorical ids to text."""
    columns = (
        F.col(name).cast(TEXT) if name in CATEGORICAL else name for name in FEATURES
    )
    return trips.filter(F.col("fare_amount") != 0).select(*columns, LABEL)


def filter_labelled(features: DataFrame) -> DataFrame:
    """Return the feature rows with a non-null label."""
    return features.filter(F.col(LABEL).isNotNull())


def compute_feature_statistics(examples: DataFrame) -> DataFrame:
    """Compute summary statistics for each feature.

    Numeric features get min, max, mean and standard deviation, categorical features get a distinct
    count, and both get a null count.
    """

    def build_stats_exprs(name: str) -> dict:
        is_numeric = name in NUMERIC
        numeric_value = (F.col(name) if is_numeric else F.lit(None)).cast(NUMBER)
        return {
            "feature": name,
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean_value": F.avg(numeric_value),
            "stddev_value": F.stddev_samp(numeric_value),
            "category_count": (
                F.lit(None).cast(INTEGER) if is_numeric else F.count_distinct(name)
            ),
            "null_count": F.count_if(F.col(name).isNull()),
        }

    return aggregate_to_rows(examples, map(build_stats_exprs, FEATURES))


def compute_feature_quantiles(
    examples: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each numeric feature and the label using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_quantile_exprs(name: str) -> dict:
        values = F.percentile_approx(
            F.col(name).cast(NUMBER), probabilities, QUANTILE_ACCURACY
        )
        return {"feature": name, "value_count": F.count(name), "values": values}

    quantiles = aggregate_to_rows(
        examples, map(build_quantile_exprs, (*NUMERIC, LABEL))
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    )
    value = F.get("values", F.col("index")).alias("approx_value")
    return exploded.select("feature", "percent", "value_count", value)
