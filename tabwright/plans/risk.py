"""Financial-risk classifiers trained on the finance panel."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.evaluation.binary import ScoreLevels, round_report
from tabwright.evaluation.comparison import compare_to_baseline, rank_models
from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.models.boosting import BoostedClassifier, BoostingConfig
from tabwright.models.decision_trees import fit_balanced_trees
from tabwright.models.training import TrainingSet
from tabwright.operators.relational import union_all
from tabwright.operators.sampling import stratified_split
from tabwright.operators.scaling import fit_median_imputer
from tabwright.plans.panel import KEYS, fit_accounts_preprocessor
from tabwright.runtime import run_in_parallel, materialize
from tabwright.sources.storage import Location
from tabwright.sources.tables import write_outputs, resolve_output_location, read_table
from tabwright.sources.versions import get_current_paths, new_version

MIN_LEAF_ROWS = 20
FILING_KEYS = ("filing_id",)


def risk_boosting_early_stop(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rounds: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a boosted risk model with early stopping on validation loss and return its learning curve.

    Saves the model truncated to its best round.
    """
    split_df = stratified_split(
        _read_labelled_panel(spark, source), KEYS, "label", seed=seed
    )
    train = _build_unscaled_training_set(_filter_split(split_df, "train"))
    validation_df = train.preprocessor.vectorize(_filter_split(split_df, "valid"), KEYS)
    model, learning_curve = BoostingConfig(rounds, seed=seed).fit_with_early_stop(
        train, validation_df
    )
    with new_version(
        resolve_output_location(spark, output) / "early_stop_model"
    ) as version_dir:
        model.save(version_dir)
    return learning_curve


def risk_feature_importance(
    spark: SparkSession, source: str, *, rounds: int = 100
) -> DataFrame:
    """Train a boosted risk model and return its feature importances by mean gain and split count."""
    train = _build_unscaled_training_set(_read_labelled_panel(spark, source))
    return BoostingConfig(rounds).fit(train).feature_importance(train)


def risk_decision_trees(spark: SparkSession, source: str) -> DataFrame:
    """Fit class-balanced decision trees of depth 2, 3 and 4 to explain financial risk and return their nodes."""
    return fit_balanced_trees(
        _build_unscaled_training_set(_read_labelled_panel(spark, source))
    )


def filing_risk_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rounds: int = 100,
    retrain: bool = False,
) -> DataFrame:
    """Predict each filing's risk probability with the saved model, training one if none exists.

    Set ``retrain`` when the panel or the settings have changed.
    """
    model = load_or_train_risk_model(
        spark, source, resolve_output_location(spark, output), rounds, retrain
    )
    scored_df = model.score(
        read_table(spark, source, "finance_filings").distinct(), FILING_KEYS
    )
    return scored_df.select(
        *FILING_KEYS, "unit_id", "anio", "label", "prob", "predicted"
    )


def load_or_train_risk_model(
    spark: SparkSession,
    source: str,
    folder: Location,
    rounds: int,
    retrain: bool = False,
) -> BoostedClassifier:
    """Load the model saved in ``folder``, or train a new one on the full panel and save it.

    Raises ``ValueError`` if the saved model has different settings, unless ``retrain`` is set.
    """
    model_dir = folder / "risk_model"
    config = BoostingConfig(rounds, min_leaf_rows=MIN_LEAF_ROWS)
    if not retrain and (paths := get_current_paths(model_dir)):
        model = BoostedClassifier.load(Location(spark, paths[0]))
        if model.settings != config:
            raise ValueError(
                f"{model_dir.path} was trained with {model.settings}, not {config}; retrain to replace it."
            )
        return model
    model = config.fit(
        _build_unscaled_training_set(_read_labelled_panel(spark, source))
    )
    with new_version(model_dir) as version_dir:
        model.save(version_dir)
    return model


def risk_model_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rounds: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train boosted risk models with and without early stopping and return their metrics per split.

    Writes the rounded report, the baseline comparison, the model ranking and curves on the test set,
    each model's top features, and three explanatory decision trees.
    """
    baseline = read_table(spark, source, "baseline_metrics")
    split_df = stratified_split(
        _read_labelled_panel(spark, source), KEYS, "label", seed=seed
    )
    train = TrainingSet.of(
        _filter_split(split_df, "train"),
        KEYS,
        "label",
        fit_accounts_preprocessor(_filter_split(split_df, "train")),
    )
    validation_df = train.preprocessor.vectorize(_filter_split(split_df, "valid"), KEYS)
    (early_stop_model, _), full_model, trees = run_in_parallel(
        spark,
        lambda: BoostingConfig(rounds, seed=seed).fit_with_early_stop(
            train, validation_df
        ),
        lambda: BoostingConfig(rounds, min_leaf_rows=MIN_LEAF_ROWS, seed=seed).fit(
            train
        ),
        lambda: fit_balanced_trees(train),
    )

    models = {"early_stop": early_stop_model, "full": full_model}
    score_levels = ScoreLevels.of(
        _union_model_tables(models, lambda model: model.score(split_df, KEYS)),
        ["model", "split"],
    )
    report = materialize(score_levels.report())
    is_test = col("split") == "test"
    write_outputs(
        spark,
        output,
        {
            "model_report.csv": round_report(report),
            "baseline_verdicts.csv": compare_to_baseline(report, baseline),
            "model_ranking.csv": rank_models(
                report.filter(is_test).select("model", "roc_auc"), digits=None
            ),
            "test_roc_curves.parquet": score_levels.roc_curve().filter(is_test),
            "test_pr_curves.parquet": score_levels.pr_curve().filter(is_test),
            "top_features.csv": lambda: _union_model_tables(
                models, lambda model: model.feature_importance(train)
            ),
            "decision_trees.csv": trees,
        },
    )
    return report


def _read_labelled_panel(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "finance_panel").filter(col("label").isin(0, 1))


def _filter_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(col("split") == split).drop("split")


def _build_unscaled_training_set(accounts: DataFrame) -> TrainingSet:
    return TrainingSet.of(
        accounts, KEYS, "label", fit_accounts_preprocessor(accounts, fit_median_imputer)
    )


def _union_model_tables(
    models: dict[str, BoostedClassifier],
    build_table: Callable[[BoostedClassifier], DataFrame],
) -> DataFrame:
    return union_all(
        *[
            build_table(model).select(lit(name).alias("model"), "*")
            for name, model in models.items()
        ]
    )


JOBS = (
    risk_boosting_early_stop,
    risk_feature_importance,
    risk_decision_trees,
    filing_risk_scoring,
    risk_model_report,
)
