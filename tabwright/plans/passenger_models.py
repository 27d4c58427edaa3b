"""Polynomial models on the passenger data that predict fare from age, and survival from age and fare."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.evaluation.binary import CONFUSION_COUNTS, threshold_metrics
from tabwright.evaluation.regression import regression_metrics
from tabwright.functions.hashing import DEFAULT_SEED, random_sort_key
from tabwright.models.linear import RegressionData
from tabwright.models.logistic import classify, logistic_data
from tabwright.models.polynomial import (
    Candidate,
    PolynomialModel,
    build_uniform_grid,
    random_candidates,
    value_ranges,
)
from tabwright.operators.sampling import assign_folds, holdout_split
from tabwright.plans.passengers import KEYS, MEASURES, read_complete_passengers
from tabwright.runtime import create_small_dataframe
from tabwright.sources.tables import write_outputs

FARE_DEGREES = (1, 2, 3, 4)
SURVIVAL_DEGREES = (1, 2, 3)
QUARTIC_DEGREE = 4
ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
PENALTIES = ("ridge", "lasso")
QUADRATIC_SURVIVAL_CANDIDATE = Candidate(degree=2, strength=1.0)
NUM_FOLDS = 5
GRID_SCHEMA = (
    "age_no int, fare_no int, age double, fare double, prob double, predicted int"
)


def fare_ridge_fit(
    spark: SparkSession, source: str, *, alpha: float = 1.0
) -> DataFrame:
    """Fit ridge regressions of fare on standardised powers of age and return coefficients and R2 per degree."""
    data = _load_fare_regression_data(spark, source)
    rows = []
    for degree in FARE_DEGREES if data.folds else ():
        model = data.fit("ridge", Candidate(degree, alpha))
        coefficients = [model.intercept, *model.weights.tolist()]
        rows += [
            (degree, power, model.n, value, data.total.r2(model))
            for power, value in enumerate(coefficients)
        ]
    return create_small_dataframe(
        spark, rows, "degree int, power int, n bigint, coefficient double, r2 double"
    )


def fare_lasso_fit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the regularisation path of a quartic lasso of fare on age, showing which coefficients stay nonzero."""
    data = _load_fare_regression_data(spark, source)
    rows = []
    for alpha in ALPHAS if data.folds else ():
        model = data.fit("lasso", Candidate(QUARTIC_DEGREE, alpha))
        objective = (
            data.total.squared_error(model) / (2 * model.n)
            + alpha * np.abs(model.weights).sum()
        )
        rows.append(
            (alpha, model.n, model.intercept, *model.weights.tolist(), float(objective))
        )
    weights_schema = "w1 double, w2 double, w3 double, w4 double"
    return create_small_dataframe(
        spark,
        rows,
        f"alpha double, n bigint, intercept double, {weights_schema}, objective double",
    )


def fare_ridge_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Run a ridge grid search with unshuffled 5-fold cross-validation and flag the best candidate."""
    passengers = read_complete_passengers(spark, source)
    data = RegressionData.summarize(
        passengers,
        ["age"],
        "fare",
        QUARTIC_DEGREE,
        assign_folds(passengers, col("passenger_id"), NUM_FOLDS),
    )
    scores = {
        params: data.cross_validate("ridge", Candidate(*params))
        for params in product(FARE_DEGREES, ALPHAS)
    }
    best_params = max(scores, key=scores.get)
    return create_small_dataframe(
        spark,
        [(*params, score, params == best_params) for params, score in scores.items()],
        "degree int, alpha double, mean_r2 double, is_best boolean",
    )


def fare_prediction_curves(
    spark: SparkSession, source: str, *, alpha: float = 0.1
) -> DataFrame:
    """Predict fares across the age range with quartic ridge and lasso models."""
    data = _load_fare_regression_data(spark, source)
    if not data.folds:
        return create_small_dataframe(
            spark, [], "point_no int, age double, ridge_fare double, lasso_fare double"
        )
    models = {
        penalty: data.fit(penalty, Candidate(QUARTIC_DEGREE, alpha))
        for penalty in PENALTIES
    }
    return _predict_fare_curves(build_uniform_grid(spark, data.input_ranges), models)


def fare_regression_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    candidates: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune ridge and lasso models of fare on age by cross-validated random search and evaluate on the test set.

    The 20% holdout is not used for scaler fitting, search or refitting. Writes each passenger's split assignment and
    the best models' prediction curves.
    """
    split_df = holdout_split(read_complete_passengers(spark, source), KEYS, seed=seed)
    train_df = split_df.filter(col("split") == "train")
    test_df = split_df.filter(col("split") == "test")
    fold = assign_folds(train_df, random_sort_key(KEYS, seed, "folds"), NUM_FOLDS)
    data = RegressionData.summarize(train_df, ["age"], "fare", QUARTIC_DEGREE, fold)
    if not data.folds:
        raise ValueError("There are no passengers with an age and a fare to train on.")

    models, best_results = {}, []
    for penalty in PENALTIES:
        scores = {
            params: data.cross_validate(penalty, params)
            for params in random_candidates(FARE_DEGREES, candidates, seed=seed)
        }
        best_params = max(scores, key=scores.get)
        models[penalty] = data.fit(penalty, best_params)
        best_results.append(
            (
                penalty,
                data.total.n,
                *best_params,
                scores[best_params],
                models[penalty].unscaled_coefficients(),
            )
        )
        test_df = models[penalty].predict(test_df, penalty)

    write_outputs(
        spark,
        output,
        {
            "passenger_splits.parquet": split_df.select(*KEYS, "split"),
            "prediction_curves.csv": lambda: _predict_fare_curves(
                build_uniform_grid(spark, value_ranges(split_df, ["age"])), models
            ),
        },
    )
    predictions = test_df.unpivot(
        col("fare").alias("actual"), list(PENALTIES), "model", "predicted"
    )
    test_metrics = regression_metrics(predictions, ["model"]).toDF(
        "model", "n_test", "test_r2", "test_mae"
    )
    schema = "model string, n_train bigint, degree int, alpha double, cv_r2 double, coefficients array<double>"
    return (
        create_small_dataframe(spark, best_results, schema)
        .join(test_metrics, "model")
        .select(
            "model",
            "n_train",
            "n_test",
            "degree",
            "alpha",
            "cv_r2",
            "coefficients",
            "test_r2",
            "test_mae",
        )
    )


def survival_logistic_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a quadratic logistic model of survival on age and fare and return its standardised coefficients."""
    model = _fit_quadratic_survival_model(_read_labelled_passengers(spark, source))
    coefficients = (
        zip(["intercept", *model.terms], [model.intercept, *model.weights.tolist()])
        if model
        else ()
    )
    rows = [(term, model.n, value) for term, value in coefficients]
    return create_small_dataframe(
        spark, rows, "term string, n bigint, coefficient double"
    )


def survival_decision_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compute the decision regions of the quadratic survival model on a 200 by 200 grid of ages and fares."""
    passengers = _read_labelled_passengers(spark, source)
    model = _fit_quadratic_survival_model(passengers)
    if model is None:
        return create_small_dataframe(spark, [], GRID_SCHEMA)
    return classify(
        model, build_uniform_grid(spark, value_ranges(passengers, MEASURES))
    )


def survival_classifier_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    candidates: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a polynomial logistic model of survival by cross-validated random search and evaluate on the test set.

    The 20% holdout is not used for scaler fitting, search or refitting. Writes the best model's decision grid.
    """
    split_df = holdout_split(_read_labelled_passengers(spark, source), KEYS, seed=seed)
    train_df = split_df.filter(col("split") == "train")
    test_df = split_df.filter(col("split") == "test")
    fold = assign_folds(
        train_df, random_sort_key(KEYS, seed, "folds"), NUM_FOLDS, stratify="survived"
    )
    candidate_params = random_candidates(SURVIVAL_DEGREES, candidates, seed=seed)
    with logistic_data(
        train_df, MEASURES, "survived", max(SURVIVAL_DEGREES), fold, NUM_FOLDS
    ) as data:
        if not data.has_both_classes:
            raise ValueError(
                "The training passengers must include both survivors and victims."
            )
        search_result = data.search(candidate_params)
    best_params = search_result.best
    model = search_result.model

    write_outputs(
        spark,
        output,
        {
            "decision_grid.parquet": classify(
                model, build_uniform_grid(spark, value_ranges(train_df, MEASURES))
            )
        },
    )
    return threshold_metrics(
        classify(model, test_df).withColumnRenamed("survived", "label")
    ).select(
        lit(model.n).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        lit(best_params.degree).alias("degree"),
        lit(best_params.strength).alias("c"),
        lit(search_result.accuracies[best_params]).alias("cv_accuracy"),
        "accuracy",
        "f1",
        *CONFUSION_COUNTS,
    )


def _load_fare_regression_data(spark: SparkSession, source: str) -> RegressionData:
    return RegressionData.summarize(
        read_complete_passengers(spark, source), ["age"], "fare", QUARTIC_DEGREE
    )


def _predict_fare_curves(
    age_grid: DataFrame, models: dict[str, PolynomialModel]
) -> DataFrame:
    curves = age_grid.withColumnRenamed("age_no", "point_no")
    for penalty, model in models.items():
        curves = model.predict(curves, f"{penalty}_fare")
    return curves


def _read_labelled_passengers(spark: SparkSession, source: str) -> DataFrame:
    return read_complete_passengers(spark, source).filter(col("survived").isin(0, 1))


def _fit_quadratic_survival_model(rows: DataFrame) -> PolynomialModel | None:
    """Fit the quadratic logistic model. Return ``None`` if either class is absent, as no finite optimum exists."""
    with logistic_data(
        rows, MEASURES, "survived", QUADRATIC_SURVIVAL_CANDIDATE.degree
    ) as data:
        return data.fit(QUADRATIC_SURVIVAL_CANDIDATE) if data.has_both_classes else None


JOBS = (
    fare_ridge_fit,
    fare_lasso_fit,
    fare_ridge_cross_validation,
    fare_prediction_curves,
    fare_regression_search,
    survival_logistic_fit,
    survival_decision_grid,
    survival_classifier_search,
)
