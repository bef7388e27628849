"""Tests for the tip model, using dense least squares in NumPy as the reference."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import connect_duckdb, collect_sorted_rows
from tripyard.ml import features, queries, serving, sql, training
from tripyard.ml.features import CATEGORICAL, FEATURES, LABEL, NUMERIC
from tripyard.ml.model import PREDICTION, Term, TipModel
from tripyard.schemas import TIP_REQUESTS_SCHEMA, YELLOW
from tripyard.sources.dataset import read_trips

SAMPLE_TIP_MODEL = TipModel(
    intercept=1.0,
    terms=(
        Term("passenger_count", "", 0.0, 1.0),
        Term("trip_distance", "", 0.5, 2.0),
        Term("fare_amount", "", 0.25, 8.0),
        Term("tolls_amount", "", 0.0, 0.0),
        Term("payment_type", "1", 2.0, 0.5),
        Term("payment_type", None, -1.0, 0.5),
    ),
)


def build_design_matrix(examples_pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the design matrix, with one column per (feature, category), and the tip labels."""
    columns = {("intercept", ""): np.ones(len(examples_pdf))}
    for name in NUMERIC:
        values = examples_pdf[name].astype(float)
        columns[name, ""] = values.fillna(values.mean())
    for name in CATEGORICAL:
        values = examples_pdf[name].fillna("null")
        columns |= {
            (name, category): values == category for category in sorted(set(values))
        }
    return pd.DataFrame(columns).astype(float), examples_pdf[LABEL].to_numpy()


def least_squares_error(design: pd.DataFrame, labels: np.ndarray) -> float:
    scaled = design / np.linalg.norm(design, axis=0)
    return np.mean((scaled @ np.linalg.lstsq(scaled, labels)[0] - labels) ** 2)


def penalized_objective(
    design: pd.DataFrame, labels: np.ndarray, weights=None
) -> float:
    """Return the elastic net objective (l1=20, l2=10), by default for a coordinate descent fit."""
    l1, l2 = (np.r_[0, np.full(design.shape[1] - 1, strength)] for strength in (20, 10))
    if weights is None:
        gram = (design.T @ design).to_numpy()
        xty = (design.T @ labels).to_numpy()
        weights = np.zeros(len(xty))
        for j in list(range(len(weights))) * 300:
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - l1[j], 0) / (gram[j, j] + l2[j])
    return (
        np.sum((design @ weights - labels) ** 2) / 2
        + l1 @ abs(weights)
        + l2 @ weights**2 / 2
    )


def get_aligned_weights(design: pd.DataFrame, weight_rows: list) -> np.ndarray:
    weights = {(row.feature, row.category): row.weight for row in weight_rows}
    assert set(weights) == set(design.columns)
    return np.array([weights[term] for term in design.columns])


@pytest.fixture(scope="module")
def problem(data_dir):
    return build_design_matrix(connect_duckdb(data_dir).sql(sql.TIP_EXAMPLES).df())


@pytest.fixture(scope="module")
def best_error(problem):
    return least_squares_error(*problem)


@pytest.fixture
def examples(spark, data_dir):
    return features.filter_labelled(
        features.select_features(read_trips(spark, data_dir, YELLOW))
    )


@pytest.mark.parametrize(
    ("column", "amount", "in_holdout_fold"),
    [
        ("fare_amount", 1e11, False),
        ("tolls_amount", 1e12, False),
        ("fare_amount", 1e14, True),
    ],
)
def test_fit_stays_near_optimal_with_extreme_outlier(
    examples, column, amount, in_holdout_fold
):
    fold = F.pmod(F.xxhash64(*FEATURES, LABEL), training.HOLDOUT_FOLDS)
    smallest_fold = examples.groupBy(fold).count().orderBy("count").first()[0]
    typical_df = examples.where("pulocationid = 147 AND payment_type = 1").orderBy(
        examples.columns
    )
    candidates_df = typical_df.limit(1).withColumn(
        column, F.explode(F.lit([amount + n for n in range(99)]))
    )
    outlier = (
        candidates_df.where((fold == smallest_fold) == in_holdout_fold)
        .limit(1)
        .toArrow()
    )
    with_outlier_df = examples.union(examples.sparkSession.createDataFrame(outlier))
    design, labels = build_design_matrix(with_outlier_df.toPandas())
    optimal_mse = least_squares_error(design, labels)

    model, _ = training.train(with_outlier_df)
    assert (
        model.evaluate(with_outlier_df).first().mean_squared_error < 1.015 * optimal_mse
    )

    model, objective = training.fit_penalized(
        with_outlier_df, training.Penalty(20.0, 10.0)
    )
    weight_rows = (
        model.to_rows(with_outlier_df.sparkSession)
        .fillna({"category": "null"})
        .collect()
    )
    recomputed_objective = penalized_objective(
        design, labels, get_aligned_weights(design, weight_rows)
    )
    assert objective == pytest.approx(recomputed_objective)
    assert objective <= 1.002 * penalized_objective(design, labels)

    model, trials_df = training.tune(with_outlier_df, trials=2)
    overall_mse = trials_df.where("is_best").first().overall_mse
    assert overall_mse == pytest.approx(
        model.evaluate(with_outlier_df).first().mean_squared_error
    )
    assert overall_mse < 1.04 * optimal_mse


def test_unpenalized_fit_reaches_least_squares_minimum(examples, problem, best_error):
    _, objective = training.fit_penalized(examples, training.Penalty())
    assert 2 * objective / len(problem[1]) == pytest.approx(best_error, rel=1e-6)


def test_reported_weights_achieve_near_optimal_mse(
    spark, data_dir, problem, best_error
):
    design, labels = problem
    weight_rows = queries.tip_model_train(spark, data_dir).collect()
    assert (
        np.mean((design @ get_aligned_weights(design, weight_rows) - labels) ** 2)
        < 1.015 * best_error
    )
    for row in weight_rows:
        assert (row.fill_value is not None) == (row.feature in NUMERIC)
        if row.feature not in NUMERIC:
            assert row.examples == design[row.feature, row.category].sum()


def test_evaluation_metrics_match_predictions(spark, any_dir):
    predictions_df = queries.tip_model_predict(spark, any_dir)
    expected_rows = connect_duckdb(any_dir).sql(sql.TIP_EXAMPLES).fetchall()
    assert Counter(collect_sorted_rows(predictions_df.drop(PREDICTION))) == Counter(
        expected_rows
    )

    labels, predictions = np.array(
        collect_sorted_rows(predictions_df, LABEL, PREDICTION)
    ).T
    mse = np.mean((predictions - labels) ** 2)
    mae = np.mean(abs(predictions - labels))
    expected_metrics = [len(labels), labels.var(), mae, mse, 1 - mse / labels.var()]
    assert list(queries.tip_model_evaluate(spark, any_dir).first()) == pytest.approx(
        expected_metrics
    )


def test_penalized_fit_reaches_coordinate_descent_minimum(spark, any_dir):
    design, labels = build_design_matrix(
        connect_duckdb(any_dir).sql(sql.TIP_EXAMPLES).df()
    )
    weight_rows = queries.tip_model_penalized_fit(spark, any_dir).collect()
    recomputed_objective = penalized_objective(
        design, labels, get_aligned_weights(design, weight_rows)
    )
    assert weight_rows[0].objective == pytest.approx(recomputed_objective, rel=1e-9)
    assert recomputed_objective <= 1.0002 * penalized_objective(design, labels)


def test_tuning_selects_trial_with_lowest_holdout_mse(
    spark, data_dir, problem, best_error
):
    trials = queries.tip_model_tune(spark, data_dir).collect()
    assert len({(trial.l1_reg, trial.l2_reg) for trial in trials}) == 5
    assert all(
        0 <= trial.l1_reg <= 20 and trial.l2_reg in (0, 0.1, 1, 10) for trial in trials
    )
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert best_trial.holdout_mse == min(trial.holdout_mse for trial in trials)
    assert best_trial.examples == len(problem[1])
    assert best_error < best_trial.overall_mse < 1.04 * best_error


def test_holdout_split_is_robust_to_repartitioning_and_duplicates(spark, examples):
    def select_holdout(df):
        return df.where(training.build_holdout_condition(df))

    holdout_df = select_holdout(examples)
    assert collect_sorted_rows(holdout_df) == collect_sorted_rows(
        select_holdout(examples.repartition(7))
    )
    duplicates_df = holdout_df.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    )
    skewed_df = examples.union(duplicates_df.drop("copy"))
    assert 0 < select_holdout(skewed_df).count() <= 0.1 * skewed_df.count()


@pytest.mark.parametrize(("copies", "tip"), [(0, 0.0), (1, 2.0), (5, 2.0)])
def test_training_handles_degenerate_input(frame, copies, tip, caplog):
    trips_df = frame(YELLOW.schema, *[{"fare_amount": 9.0, "tip_amount": 2.0}] * copies)
    model, _ = training.train(features.select_features(trips_df))
    unseen_df = features.select_features(
        frame(YELLOW.schema, {"fare_amount": 1.0, "pulocationid": 5})
    )
    assert model.predict(unseen_df).first()[PREDICTION] == pytest.approx(tip)
    assert "not validated" in caplog.text
    with pytest.raises(ValueError, match="holdout"):
        training.tune(features.select_features(trips_df))


def test_attributions_are_ranked_by_magnitude_then_feature_name(frame):
    trip = {"trip_distance": 6.0, "fare_amount": 16.0, "payment_type": None}
    row = SAMPLE_TIP_MODEL.explain(
        features.select_features(frame(YELLOW.schema, trip)), top=2
    ).first()
    assert (row.top_features, row.top_attributions) == (
        ["fare_amount", "trip_distance"],
        [2, 2],
    )
    assert (row.baseline, row.other_attribution, row[PREDICTION]) == (4.5, -1.5, 7.0)


def test_baseline_and_attributions_sum_to_prediction(spark, data_dir):
    explanations_pdf = queries.tip_model_explain(spark, data_dir).toPandas()
    top_attributions = np.array(explanations_pdf.top_attributions.tolist())
    total = (
        explanations_pdf.baseline
        + top_attributions.sum(axis=1)
        + explanations_pdf.other_attribution
    )
    assert np.allclose(total, explanations_pdf[PREDICTION])
    assert (np.diff(abs(top_attributions)) <= 0).all()
    assert set(explanations_pdf.top_features.explode()) <= set(FEATURES)
    assert explanations_pdf.baseline[0] == pytest.approx(
        explanations_pdf[PREDICTION].mean(), abs=0.05
    )


def test_exported_model_scores_requests(spark, frame, database, tmp_path):
    registry = serving.ModelFolder(spark, str(tmp_path))
    registry.export(SAMPLE_TIP_MODEL, 3)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        registry.export(SAMPLE_TIP_MODEL, 3)

    # Synthetic requests, two of which are deliberately malformed.
    instances = [
        {"fare_amount": 4, "payment_type": "1"},
        {"payment_type": 1},
        {"payment_type": "7"},
    ]
    bodies = [
        json.dumps({"instances": instances}),
        '{"instances": []}',
        '{"instances": [',
        None,
    ]
    rejects_table = database.table("unreadable")
    scores_df = serving.score_requests(
        frame(TIP_REQUESTS_SCHEMA, *enumerate(bodies)), registry, 3, rejects_table
    )
    assert collect_sorted_rows(scores_df) == [
        (0, 1, 3, 5.0),
        (0, 2, 3, 3.0),
        (0, 3, 3, 4.0),
    ]
    assert collect_sorted_rows(rejects_table.read(), "request_id") == [(2,), (3,)]


def test_every_recorded_instance_gets_a_finite_score(spark, any_dir):
    instances_query = """
        SELECT request_id, unnest(generate_series(1, json_array_length(doc, 'instances')::INT))
        FROM (SELECT request_id, TRY_CAST(body AS JSON) AS doc FROM tip_requests)
    """
    scores = collect_sorted_rows(queries.tip_model_export_score(spark, any_dir))
    assert [score[:2] for score in scores] == sorted(
        connect_duckdb(any_dir).sql(instances_query).fetchall()
    )
    assert np.isfinite([score[-1] for score in scores]).all()


def test_exported_predictions_approximate_least_squares_reference(
    spark, data_dir, problem
):
    design, labels = problem
    weights = dict(zip(design.columns, np.linalg.lstsq(design, labels)[0]))
    bodies = dict(connect_duckdb(data_dir).sql("FROM tip_requests").fetchall())
    means = dict(design.mean())
    request_fields = dict(
        zip(CATEGORICAL, ("PULocationID", "DOLocationID", "payment_type"))
    )

    def predict_reference(request_id: int, instance_number: int) -> float:
        trip = json.loads(bodies[request_id])["instances"][instance_number - 1] or {}
        numeric_values = {
            name: value for name, value in trip.items() if type(value) in (int, float)
        }
        contributions = [
            weights[name, ""] * numeric_values.get(name, means[name, ""])
            for name in NUMERIC
        ]
        contributions += [
            weights.get((name, str(trip.get(field))), 0)
            for name, field in request_fields.items()
        ]
        return weights["intercept", ""] + sum(contributions)

    scores = queries.tip_model_export_score(spark, data_dir).collect()
    assert (
        np.mean(
            [abs(score[-1] - predict_reference(*score[:2])) <= 0.25 for score in scores]
        )
        > 0.8
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, any_dir):
    examples_pdf = connect_duckdb(any_dir).sql(sql.TIP_EXAMPLES).df()
    quantile_rows = queries.tip_feature_quantiles(spark, any_dir).collect()
    assert len(quantile_rows) == 25
    for feature, percentile, count, estimate in quantile_rows:
        values = examples_pdf[feature].dropna().to_numpy(float)
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1
