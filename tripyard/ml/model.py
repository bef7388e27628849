"""A fitted tip model, stored as a small coefficient table and scored with column expressions."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.ml.features import CATEGORICAL, FEATURES, LABEL, NUMERIC
from tripyard.operators.joins import with_lookup
from tripyard.operators.reshape import array_of_structs
from tripyard.session import create_literal_df

PREDICTION = "predicted_tip_amount"
INTERCEPT = "intercept"

_TERM_SCHEMA = "feature string, category string, weight double, mean double"
_WEIGHT_SCHEMA = "category string, weights array<double>"


class Term(NamedTuple):
    """A model coefficient and the training mean of its input.

    For numeric features, `category` is empty and `mean` is also used to impute nulls. For
    categorical features, `mean` is the fraction of training rows in `category`, which may be None.
    """

    feature: str
    category: str | None
    weight: float
    mean: float


@dataclass(frozen=True)
class TipModel:
    """A linear model: intercept plus per-feature contributions. Unseen categories contribute 0."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_rows(cls, df: DataFrame) -> "TipModel":
        """Deserialise a model from the output of `to_rows`."""
        terms = [Term(*row) for row in df.select(*Term._fields).collect()]
        (intercept,) = (term.weight for term in terms if term.feature == INTERCEPT)
        return cls(
            intercept, tuple(term for term in terms if term.feature != INTERCEPT)
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialise the model, including its preprocessing parameters, as one row per term."""
        terms = (Term(INTERCEPT, "", self.intercept, 1.0), *self.terms)
        return create_literal_df(spark, terms, _TERM_SCHEMA)

    def mean_effect(self, feature: str) -> float:
        """Return a feature's mean contribution to the prediction over the training set."""
        return sum(term.weight * term.mean for term in self._terms_of(feature))

    def centred(self) -> "TipModel":
        """Return the model with zero-mean category weights, so unseen categories score as average."""
        offsets = {feature: self.mean_effect(feature) for feature in CATEGORICAL}
        terms = (
            term._replace(weight=term.weight - offsets.get(term.feature, 0.0))
            for term in self.terms
        )
        return TipModel(self.intercept + sum(offsets.values()), tuple(terms))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted tip column."""
        with_weights, effects = self._with_effects(df)
        return with_weights.select(*df.columns, self._prediction(effects))

    def explain(self, df: DataFrame, top: int = 3) -> DataFrame:
        """Add the predicted tip and the `top` attributions by magnitude, relative to `baseline`."""
        with_weights, effects = self._with_effects(df)
        attributions = {
            name: effect - self.mean_effect(name) for name, effect in effects.items()
        }
        attribution_array = array_of_structs(
            {"rank": -F.abs(value), "feature": name, "value": value}
            for name, value in attributions.items()
        )
        ranked = F.col("_ranked")
        other_attributions = (
            ranked[index]["value"] for index in range(top, len(FEATURES))
        )
        return (
            with_weights.withColumn("_ranked", F.sort_array(attribution_array))
            .select(*df.columns, self._prediction(effects), "_ranked")
            .withColumns(
                {
                    "baseline": F.lit(
                        self.intercept + sum(map(self.mean_effect, FEATURES))
                    ),
                    "top_features": F.slice(ranked["feature"], 1, top),
                    "top_attributions": F.slice(ranked["value"], 1, top),
                    "other_attribution": sum(other_attributions, F.lit(0.0)),
                }
            )
            .drop("_ranked")
        )

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Return a single row of regression metrics for the examples."""
        error = F.col(PREDICTION) - F.col(LABEL)
        metrics = self.predict(examples).agg(
            F.count("*").alias("examples"),
            F.var_pop(LABEL).alias("tip_variance"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.avg(error * error).alias("mean_squared_error"),
        )
        unexplained_fraction = F.try_divide("mean_squared_error", "tip_variance")
        return metrics.withColumn("r2_score", 1 - unexplained_fraction)

    def _terms_of(self, feature: str) -> list[Term]:
        return [term for term in self.terms if term.feature == feature]

    def _prediction(self, effects: dict[str, Column]) -> Column:
        return sum(effects.values(), F.lit(self.intercept)).alias(PREDICTION)

    def _with_effects(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` joined to its category weights, and a contribution expression per feature."""
        effects = {}
        for feature in NUMERIC:
            (term,) = self._terms_of(feature)
            effects[feature] = F.coalesce(feature, F.lit(term.mean)) * term.weight

        # All three joins use one table, with a weight per feature, so it is broadcast only once.
        weights = defaultdict(lambda: [0.0] * len(CATEGORICAL))
        for term in self.terms:
            if term.feature in CATEGORICAL:
                weights[term.category][CATEGORICAL.index(term.feature)] = term.weight
        lookup = create_literal_df(df.sparkSession, weights.items(), _WEIGHT_SCHEMA)
        for index, feature in enumerate(CATEGORICAL):
            df = with_lookup(
                df, feature, lookup, "category", **{f"_{feature}": "weights"}
            )
            category_weight = F.zeroifnull(F.col(f"_{feature}")[index])
            effects[feature] = F.nvl2(
                feature, category_weight, F.lit(weights[None][index])
            )
        return df, effects
