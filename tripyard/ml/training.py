"""Fitting, validating and tuning the tip model with MLlib's linear regression.

The examples are cached for the duration of a fit or search, so the source is scanned only once.
"""

import logging
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.ml.features import CATEGORICAL, FEATURES, LABEL, NUMERIC
from tripyard.ml.model import INTERCEPT, PREDICTION, Term, TipModel
from tripyard.operators.joins import join_aggregate
from tripyard.operators.reshape import array_of_structs
from tripyard.schemas import NUMBER
from tripyard.session import cached, create_literal_df, run_concurrently

log = logging.getLogger(__name__)

NULL_CATEGORY = "null"

HOLDOUT_FOLDS = 10
MAX_HOLDOUT_FRACTION = 0.25

L1_RANGE = (0.0, 20.0)
L2_CANDIDATES = (0.0, 0.1, 1.0, 10.0)

# Each feature's one-hot columns are collinear with the intercept, which makes ordinary least
# squares singular. A small L2 penalty selects one of the equivalent solutions.
_MIN_L2 = 1e-4

_TRIAL_SCHEMA = (
    "trial_id int, l1_reg double, l2_reg double, examples bigint, holdout_mse double, "
    "overall_mse double, is_best boolean"
)


class Penalty(NamedTuple):
    """Elastic net penalty added to half the squared error sum: `l1 * sum|w| + l2 / 2 * sum(w^2)`."""

    l1: float = 0.0
    l2: float = 0.0

    def cost(self, model: TipModel) -> float:
        """Compute the penalty on a model's unscaled weights, excluding the intercept."""
        weights = [term.weight for term in model.terms]
        return self.l1 * sum(map(abs, weights)) + self.l2 / 2 * sum(
            w * w for w in weights
        )


@dataclass(frozen=True)
class TrainingSet:
    """Examples encoded as feature vectors with one element per term, reusable across fits."""

    vectors: DataFrame
    terms: tuple[Term, ...]
    size: int
    label_spread: float

    @classmethod
    def encode(cls, examples: DataFrame) -> "TrainingSet":
        """Compute feature means and categories, then use them to encode the examples."""
        stats = {
            (row.feature, row.category): row
            for row in _compute_term_statistics(examples).collect()
        }
        if not stats:
            return cls(
                examples, tuple(Term(name, "", 0.0, 0.0) for name in NUMERIC), 0, 0.0
            )
        label_stats = stats.pop((INTERCEPT, ""))
        terms = [
            Term(name, "", 0.0, stats.pop((name, "")).average or 0.0)
            for name in NUMERIC
        ]
        for key in sorted(
            stats, key=lambda key: (CATEGORICAL.index(key[0]), _format_category(key[1]))
        ):
            terms.append(Term(*key, 0.0, stats[key].examples / label_stats.examples))
        return cls(
            _assemble_vectors(examples, terms),
            tuple(terms),
            label_stats.examples,
            label_stats.spread,
        )

    def fit(self, penalty: Penalty = Penalty()) -> TipModel:
        """Fit a model that minimises half the sum of squared errors plus the penalty."""
        if not self.size:
            return TipModel(0.0, self.terms)
        # MLlib adds its penalty to the mean loss, and divides L2 by the label's standard deviation.
        l1 = penalty.l1 / self.size
        l2 = max(penalty.l2, _MIN_L2) * (self.label_spread or 1.0) / self.size
        lr_model = LinearRegression(
            labelCol=LABEL,
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2),
            standardization=False,
            maxIter=1000,
            tol=1e-8,
        ).fit(self.vectors)
        weights = lr_model.coefficients.toArray().tolist()
        terms = (
            term._replace(weight=w) for term, w in zip(self.terms, weights, strict=True)
        )
        return TipModel(lr_model.intercept, tuple(terms))


class Trial(NamedTuple):
    """The result of a tuning trial: its penalty, fitted model and mean squared errors."""

    penalty: Penalty
    model: TipModel
    examples: int
    holdout_error: float
    overall_error: float


def build_holdout_condition(examples: DataFrame) -> Column | None:
    """Build a predicate that selects about 10% of the examples, independent of partitioning.

    Examples are hashed into folds, so duplicates share a fold. The smallest fold is held out, so a
    heavily duplicated row cannot inflate the holdout. Rows with a numeric feature larger in
    magnitude than any in the other folds stay in the training set, because extrapolating to such
    outliers gives equally large errors. Returns None if there are too few distinct examples.
    """
    fold = F.pmod(F.xxhash64(*FEATURES, LABEL), HOLDOUT_FOLDS)
    magnitudes = {
        name: F.zeroifnull(F.abs(F.col(name).cast(NUMBER))) for name in NUMERIC
    }
    maxima = (F.max(magnitude).alias(name) for name, magnitude in magnitudes.items())
    folds = (
        examples.groupBy(fold.alias("fold"))
        .agg(F.count("*").alias("rows"), *maxima)
        .collect()
    )
    folds.sort(key=lambda row: (row.rows, row.fold))
    if not folds or folds[0].rows > MAX_HOLDOUT_FRACTION * sum(
        row.rows for row in folds
    ):
        return None
    is_holdout = fold == folds[0].fold
    for name, magnitude in magnitudes.items():
        is_holdout &= magnitude <= max(row[name] for row in folds[1:])
    return is_holdout


def train(examples: DataFrame) -> tuple[TipModel, DataFrame]:
    """Fit by least squares on the training split. Returns the model and the holdout set."""
    with cached(examples):
        if (is_holdout := build_holdout_condition(examples)) is None:
            log.warning(
                "too few different examples for a holdout; the model is not validated"
            )
            is_holdout = F.lit(False)
        model = TrainingSet.encode(examples.filter(~is_holdout)).fit()
    return model.centred(), examples.filter(is_holdout)


def fit_penalized(examples: DataFrame, penalty: Penalty) -> tuple[TipModel, float]:
    """Fit on all examples. Returns the model and its objective value (SSE / 2 + penalty)."""
    with cached(examples):
        model = TrainingSet.encode(examples).fit(penalty)
        sse = model.predict(examples).agg(F.sum(_squared_error())).first()[0] or 0.0
    return model, sse / 2 + penalty.cost(model)


def sample_penalties(trials: int, seed: int = 0) -> list[Penalty]:
    """Sample distinct penalties across the search space, with one L1 per equal-width stratum."""
    rng = random.Random(seed)
    low, high = L1_RANGE
    l2_values = rng.sample(L2_CANDIDATES, len(L2_CANDIDATES))
    l1_values = (
        low + (high - low) * (stratum + rng.random()) / trials
        for stratum in range(trials)
    )
    return list(map(Penalty, l1_values, cycle(l2_values)))


def tune(
    examples: DataFrame, trials: int = 5, parallelism: int = 2
) -> tuple[TipModel, DataFrame]:
    """Evaluate penalties on a shared holdout set. Returns the best model and a row per trial."""
    spark = examples.sparkSession
    with cached(examples):
        is_holdout = build_holdout_condition(examples)
        if is_holdout is None or examples.filter(is_holdout).isEmpty():
            raise ValueError(
                "too few different examples for a holdout, so no trial can be best"
            )
        training_set = TrainingSet.encode(examples.filter(~is_holdout))

        def run_trial(penalty: Penalty) -> Trial:
            model = training_set.fit(penalty)
            squared_error = _squared_error()
            metrics = (
                F.count("*"),
                F.avg(F.when(is_holdout, squared_error)),
                F.avg(squared_error),
            )
            return Trial(penalty, model, *model.predict(examples).agg(*metrics).first())

        tasks = (partial(run_trial, penalty) for penalty in sample_penalties(trials))
        results = run_concurrently(spark, tasks, at_most=parallelism)

    best = min(results, key=lambda trial: trial.holdout_error)
    report_rows = (
        (
            trial_id,
            *trial.penalty,
            trial.examples,
            trial.holdout_error,
            trial.overall_error,
            trial is best,
        )
        for trial_id, trial in enumerate(results, start=1)
    )
    return best.model, create_literal_df(spark, report_rows, _TRIAL_SCHEMA)


def build_weight_report(model: TipModel, examples: DataFrame) -> DataFrame:
    """Report the example count, weight and imputation value of each term in the examples."""
    default_rows = ((name, "", 0) for name in (INTERCEPT, *NUMERIC))
    counts = _compute_term_statistics(examples).select(
        "feature", "category", "examples"
    )
    with_defaults = counts.union(
        create_literal_df(examples.sparkSession, default_rows, counts.schema)
    )
    totals = with_defaults.groupBy("feature", "category").agg(
        F.sum("examples").alias("examples")
    )
    terms = model.to_rows(examples.sparkSession)
    return join_aggregate(totals, terms, ["feature", "category"], "left").select(
        "feature",
        F.coalesce("category", F.lit(NULL_CATEGORY)).alias("category"),
        "examples",
        F.zeroifnull("weight").alias("weight"),
        F.when(F.col("feature").isin(*NUMERIC), F.col("mean")).alias("fill_value"),
    )


def _format_category(category: str | None) -> str:
    return NULL_CATEGORY if category is None else category


def _compute_term_statistics(examples: DataFrame) -> DataFrame:
    """Compute each term's example count, mean and standard deviation in a single aggregation.

    The intercept row holds the label statistics.
    """
    numeric_cols = {INTERCEPT: F.col(LABEL)} | {
        name: F.col(name).cast(NUMBER) for name in NUMERIC
    }
    terms = [
        *(
            {"feature": name, "category": "", "value": value}
            for name, value in numeric_cols.items()
        ),
        *(
            {"feature": name, "category": F.col(name), "value": 1.0}
            for name in CATEGORICAL
        ),
    ]
    return (
        examples.select(F.inline(array_of_structs(terms)))
        .groupBy("feature", "category")
        .agg(
            F.count("value").alias("examples"),
            F.avg("value").alias("average"),
            F.stddev_pop("value").alias("spread"),
        )
    )


def _squared_error() -> Column:
    error = F.col(PREDICTION) - F.col(LABEL)
    return error * error


def _assemble_vectors(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return the label and an imputed, one-hot encoded `features` vector ordered by `terms`."""
    fill_values = {term.feature: term.mean for term in terms if term.feature in NUMERIC}
    df = df.fillna(fill_values | dict.fromkeys(CATEGORICAL, NULL_CATEGORY))
    index_cols = [f"{name}_index" for name in CATEGORICAL]
    for name, index_col in zip(CATEGORICAL, index_cols):
        labels = [
            _format_category(term.category) for term in terms if term.feature == name
        ]
        df = StringIndexerModel.from_labels(labels, name, index_col).transform(df)

    one_hot_cols = [f"{name}_flags" for name in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
    ).fit(df)
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(encoder.transform(df)).select("features", LABEL)
