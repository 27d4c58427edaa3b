"""Tests for ridge, lasso and logistic models and their hyperparameter searches against NumPy reference fits."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.models import linear, logistic
from tabwright.models.linear import RegressionData
from tabwright.models.logistic import logistic_data
from tabwright.models.polynomial import Candidate, random_candidates
from tabwright.plans import passenger_models as jobs
from tabwright.runtime import NotConvergedError, create_small_dataframe
from tests import brute_force
from tests.brute_force import polynomial_features, standardize
from tests.support import collect_as_pandas, read_input, read_output


def read_complete_passengers(source, *extra_required_cols):
    return brute_force.filter_complete_rows(
        read_input(source, "ship_passengers"),
        ["age", "fare", *extra_required_cols],
        "passenger_id",
    )


def r2(actual, predicted) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def quadratic_terms(rows) -> np.ndarray:
    return np.column_stack(
        [rows.age, rows.fare, rows.age**2, rows.age * rows.fare, rows.fare**2]
    )


def test_ridge_fit(spark, source):
    rows = read_complete_passengers(source)
    result = collect_as_pandas(jobs.fare_ridge_fit(spark, source), "degree", "power")
    assert len(result) == 14 and set(result.n) == {len(rows)}
    for degree, fitted in result.groupby("degree"):
        features = standardize(polynomial_features(rows.age, degree))
        fare = rows.fare.to_numpy()
        weights = brute_force.fit_ridge(features, fare, 1.0)
        np.testing.assert_allclose(
            fitted.coefficient, [fare.mean(), *weights], rtol=1e-8
        )
        np.testing.assert_allclose(
            fitted.r2, r2(fare, fare.mean() + features @ weights), rtol=1e-8
        )


def test_lasso_fit(spark, source):
    rows = read_complete_passengers(source)
    result = collect_as_pandas(jobs.fare_lasso_fit(spark, source), "alpha")
    assert result.alpha.tolist() == list(jobs.ALPHAS)
    for fitted in result.itertuples():
        objective, weights = brute_force.fit_lasso(
            standardize(polynomial_features(rows.age, 4)),
            rows.fare.to_numpy(),
            fitted.alpha,
        )
        assert fitted.objective == pytest.approx(objective, rel=1e-10)
        np.testing.assert_allclose(
            [fitted.w1, fitted.w2, fitted.w3, fitted.w4], weights, rtol=1e-6
        )


def test_ridge_cross_validation(spark, source):
    rows = read_complete_passengers(source)
    result = collect_as_pandas(jobs.fare_ridge_cross_validation(spark, source))
    for candidate in result.itertuples():
        scores = []
        for fold in np.array_split(np.arange(len(rows)), 5):
            train = rows.drop(fold)
            validation = rows.loc[fold]
            terms = polynomial_features(train.age, candidate.degree)
            weights = brute_force.fit_ridge(
                standardize(terms), train.fare.to_numpy(), candidate.alpha
            )
            predicted = (
                train.fare.mean()
                + standardize(
                    polynomial_features(validation.age, candidate.degree), terms
                )
                @ weights
            )
            scores.append(r2(validation.fare, predicted))
        assert candidate.mean_r2 == pytest.approx(np.mean(scores), abs=1e-9)
    assert len(result) == 24 and result.mean_r2[result.is_best].tolist() == [
        result.mean_r2.max()
    ]


def test_prediction_curves(spark, source):
    rows = read_complete_passengers(source)
    result = collect_as_pandas(jobs.fare_prediction_curves(spark, source), "point_no")
    features = standardize(polynomial_features(rows.age, 4))
    fare = rows.fare.to_numpy()
    np.testing.assert_allclose(
        result.age, np.linspace(rows.age.min(), rows.age.max(), 200)
    )
    grid = standardize(
        polynomial_features(result.age, 4), polynomial_features(rows.age, 4)
    )
    ridge_weights, (_, lasso_weights) = brute_force.fit_ridge(
        features, fare, 0.1
    ), brute_force.fit_lasso(features, fare, 0.1)
    np.testing.assert_allclose(
        result.ridge_fare, fare.mean() + grid @ ridge_weights, atol=1e-6
    )
    np.testing.assert_allclose(
        result.lasso_fare, fare.mean() + grid @ lasso_weights, atol=1e-6
    )


def test_regression_search_reports_test_metrics_for_best_models(
    spark, source, tmp_path
):
    result = collect_as_pandas(
        jobs.fare_regression_search(spark, source, str(tmp_path))
    ).set_index("model")
    rows = read_complete_passengers(source).merge(
        read_output(tmp_path, "passenger_splits.parquet")
    )
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    optimal_r2 = r2(
        rows.fare, np.polynomial.Polynomial.fit(rows.age, rows.fare, 4)(rows.age)
    )
    for best_model in result.itertuples():
        polynomial = np.polynomial.Polynomial(best_model.coefficients)
        assert (best_model.n_train, best_model.n_test) == (
            len(train),
            -(-len(rows) // 5),
        )
        assert best_model.test_r2 == pytest.approx(r2(test.fare, polynomial(test.age)))
        assert best_model.test_mae == pytest.approx(
            (test.fare - polynomial(test.age)).abs().mean()
        )
        assert r2(rows.fare, polynomial(rows.age)) > optimal_r2 - 0.01

    ridge = result.loc["ridge"]
    features = standardize(polynomial_features(train.age, ridge.degree))
    expected_predictions = train.fare.mean() + features @ brute_force.fit_ridge(
        features, train.fare.to_numpy(), ridge.alpha
    )
    np.testing.assert_allclose(
        np.polynomial.Polynomial(ridge.coefficients)(train.age),
        expected_predictions,
        rtol=1e-7,
    )
    assert len(read_output(tmp_path, "prediction_curves.csv")) == 200


@pytest.mark.parametrize("penalty", ["ridge", "lasso"])
def test_constant_feature_gets_zero_weight(spark, penalty):
    df = create_small_dataframe(
        spark, [(0.1, float(y)) for y in range(9)], "x double, y double"
    ).repartition(3)
    model = RegressionData.summarize(df, ["x"], "y", 3).fit(penalty, Candidate(3, 0.01))
    assert model.weights.tolist() == [0, 0, 0] and model.intercept == pytest.approx(4)


def test_lasso_with_perfectly_collinear_polynomial_features(spark):
    x = np.array([1.0, 1, 3, 3, 3])
    y = np.array([1.0, 2, 7, 9, 8])
    data = RegressionData.summarize(
        create_small_dataframe(spark, zip(x, y), "x double, y double"), ["x"], "y", 4
    )
    model = data.fit("lasso", Candidate(4, 0.1))
    objective = data.total.squared_error(model) / 10 + 0.1 * np.abs(model.weights).sum()
    assert objective == pytest.approx(
        brute_force.fit_lasso(standardize(polynomial_features(x, 4)), y, 0.1)[0]
    )


def test_logistic_fit_and_decision_grid(spark, source):
    rows = read_complete_passengers(source, "survived")
    weights = brute_force.fit_logistic(
        standardize(quadratic_terms(rows)), rows.survived.to_numpy(), 1.0
    )
    coefficients = (
        collect_as_pandas(jobs.survival_logistic_fit(spark, source))
        .set_index("term")
        .coefficient
    )
    np.testing.assert_allclose(
        coefficients[["intercept", "age", "fare", "age2", "age_fare", "fare2"]],
        weights,
        atol=1e-8,
    )

    grid = collect_as_pandas(
        jobs.survival_decision_grid(spark, source), "age_no", "fare_no"
    )
    np.testing.assert_allclose(
        grid.fare[:200], np.linspace(rows.fare.min(), rows.fare.max(), 200), atol=1e-9
    )
    np.testing.assert_allclose(
        grid.age[::200], np.linspace(rows.age.min(), rows.age.max(), 200)
    )
    log_odds = (
        weights[0]
        + standardize(quadratic_terms(grid), quadratic_terms(rows)) @ weights[1:]
    )
    np.testing.assert_allclose(grid.prob, brute_force.sigmoid(log_odds), atol=1e-7)
    assert (grid.predicted == (grid.prob > 0.5)).all()


def test_logistic_jobs_return_no_rows_for_single_class_input(
    spark, tiny_tables, tmp_path
):
    survivors_df = spark.read.parquet(f"{tiny_tables}/ship_passengers.parquet").filter(
        "survived = 1"
    )
    survivors_df.write.parquet(f"{tmp_path}/ship_passengers.parquet")
    assert jobs.survival_logistic_fit(spark, str(tmp_path)).isEmpty()
    assert jobs.survival_decision_grid(spark, str(tmp_path)).isEmpty()


def test_logistic_cross_validation_standardizes_within_each_fold(spark):
    rng = np.random.default_rng(0)
    fold = np.arange(300) % 3
    x = rng.normal(size=300) * np.array([1, 1, 8])[fold]
    y = (rng.random(300) < brute_force.sigmoid(x - 1)).astype(int)
    df = create_small_dataframe(
        spark, zip(x.tolist(), y.tolist(), fold.tolist()), "x double, y int, fold int"
    )
    candidates = [Candidate(1, 0.02), Candidate(2, 0.05), Candidate(3, 30.0)]

    def compute_fold_accuracy(
        candidate: Candidate, validation_mask: np.ndarray
    ) -> float:
        terms = polynomial_features(x, candidate.degree)
        weights = brute_force.fit_logistic(
            standardize(terms[~validation_mask]),
            y[~validation_mask],
            candidate.strength,
        )
        log_odds = (
            weights[0]
            + standardize(terms[validation_mask], terms[~validation_mask]) @ weights[1:]
        )
        return ((log_odds > 0) == y[validation_mask]).mean()

    with logistic_data(df, ["x"], "y", 3, col("fold"), 3) as data:
        scores = list(data.search(candidates).accuracies.values())
    assert scores == pytest.approx(
        [
            np.mean([compute_fold_accuracy(c, fold == f) for f in range(3)])
            for c in candidates
        ]
    )


def test_classifier_search(spark, tables, tmp_path):
    rows = read_complete_passengers(tables, "survived")
    (best_model,) = collect_as_pandas(
        jobs.survival_classifier_search(spark, tables, str(tmp_path))
    ).itertuples()
    features = standardize(quadratic_terms(rows))
    weights = brute_force.fit_logistic(features, rows.survived.to_numpy(), 1.0)
    quadratic_accuracy = (
        (weights[0] + features @ weights[1:] > 0) == rows.survived
    ).mean()
    assert best_model.accuracy == pytest.approx(quadratic_accuracy, abs=0.04)
    assert (
        best_model.tn + best_model.fp + best_model.fn + best_model.tp
        == best_model.n_test
        == -(-len(rows) // 5)
    )
    assert best_model.n_train + best_model.n_test == len(rows)
    assert (best_model.degree, best_model.c) in random_candidates(jobs.SURVIVAL_DEGREES)
    assert len(read_output(tmp_path, "decision_grid.parquet")) == 200 * 200


def test_fit_raises_when_not_converged(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(linear, "SIGN_CHANGES_PER_TERM", 0)
    for job in (jobs.survival_logistic_fit, jobs.fare_lasso_fit):
        with pytest.raises(NotConvergedError):
            job(spark, tiny_tables)
