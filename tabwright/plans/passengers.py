"""Exploratory analysis and preprocessing of the passenger data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.numbers import finite, log_transform
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import histograms
from tabwright.operators.encoding import encode_by_first_occurrence
from tabwright.operators.outliers import (
    Fences,
    fit_fences,
    outlier_cells,
    outlier_counts,
    remove_outliers,
)
from tabwright.operators.polynomial import polynomial_features
from tabwright.operators.profiling import column_modes, summary_table
from tabwright.operators.quantiles import (
    QUARTILES,
    REPORTED_QUANTILES,
    Quantiles,
    exact_quantiles,
    compute_percentiles,
)
from tabwright.operators.relational import filter_complete_rows
from tabwright.operators.sampling import (
    build_class_balance_report,
    build_undersampling_mask,
    assign_folds,
    holdout_split,
    sample_per_class,
)
from tabwright.operators.scaling import compute_column_moments, build_standard_scaler
from tabwright.runtime import run_in_parallel, materialize
from tabwright.sources.tables import write_outputs, read_table

KEYS = ("passenger_id",)
MEASURES = ("age", "fare")
NUMERIC_COLUMNS = ("survived", *MEASURES)
MODE_COLUMNS = (*NUMERIC_COLUMNS, "sex")
ENCODED_COLUMNS = (*NUMERIC_COLUMNS, "sex_male", "embarked_label")
PLOT_COLUMNS = (*MEASURES, "fare_log")
HISTOGRAM_BINS = 20
MAX_OUTLIERS_SHOWN = 5


def _read_passengers(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "ship_passengers")


def read_complete_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Read the passengers, dropping rows with a missing age or fare."""
    return filter_complete_rows(_read_passengers(spark, source), MEASURES)


def trim_passengers(passengers: DataFrame) -> DataFrame:
    """Drop age outliers and then fare outliers, replace non-finite values with null, and add ``fare_log``."""
    finite_exprs = {name: finite(name) for name in MEASURES}
    return remove_outliers(passengers, MEASURES).withColumns(
        finite_exprs | {"fare_log": log_transform("fare")}
    )


def encode_passengers(passengers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``sex_male``, ``embarked_label`` and ``embarked_bits``; return the rows and the port code lookup table."""
    indexed_df, port_codes = encode_by_first_occurrence(
        passengers.fillna({"embarked": "Missing"}), "passenger_id", "embarked"
    )
    encoded_df = indexed_df.withColumnsRenamed(
        {"code": "embarked_label", "bits": "embarked_bits"}
    ).withColumns(
        {
            "embarked_label": col("embarked_label").cast("int"),
            "sex_male": col("sex").eqNullSafe("male").cast("int"),
        }
    )
    return encoded_df, port_codes


def passenger_summary_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for survival, age and fare."""
    passengers = _read_passengers(spark, source)
    return summary_table(
        passengers, exact_quantiles(passengers, NUMERIC_COLUMNS, QUARTILES)
    )


def passenger_modes(spark: SparkSession, source: str) -> DataFrame:
    """Return the modes of survival, age, fare and sex, including ties."""
    return column_modes(_read_passengers(spark, source), MODE_COLUMNS)


def passenger_iqr_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the passengers whose age or fare lies outside the IQR fences."""
    passengers = _read_passengers(spark, source)
    return outlier_cells(passengers, fit_fences(passengers, MEASURES), KEYS)


def passenger_trimmed_preview(
    spark: SparkSession, source: str, *, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` passengers by id after outlier removal, for spot-checking."""
    return (
        trim_passengers(_read_passengers(spark, source))
        .drop("fare_log")
        .orderBy(*KEYS)
        .limit(rows)
    )


def passenger_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of age, fare and log fare after outlier removal."""
    trimmed_df = trim_passengers(_read_passengers(spark, source))
    return _histograms(trimmed_df, compute_column_moments(trimmed_df, PLOT_COLUMNS))


def passenger_survival_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations among survival, age, fare, encoded sex and encoded port after outlier removal."""
    encoded_df, _ = encode_passengers(trim_passengers(_read_passengers(spark, source)))
    return correlation_matrix(encoded_df, ENCODED_COLUMNS)


def passenger_scatter_sample(
    spark: SparkSession, source: str, *, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of age and fare points per survival class, small enough to plot."""
    sampled_df = sample_per_class(
        read_complete_passengers(spark, source), KEYS, "survived", size, seed
    )
    return sampled_df.select("survived", "draw_no", *KEYS, *MEASURES, "group_rows")


def passenger_polynomial_features(
    spark: SparkSession, source: str, *, degree: int = 3
) -> DataFrame:
    """Expand age and fare into polynomial features up to ``degree``."""
    passengers = read_complete_passengers(spark, source).select(
        *KEYS, lit(1.0).alias("bias"), *MEASURES
    )
    return polynomial_features(passengers, MEASURES, degree)


def passenger_holdout_split(
    spark: SparkSession, source: str, *, test: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split passengers into training and test sets of exact size."""
    return holdout_split(
        read_complete_passengers(spark, source).select(*KEYS, *MEASURES),
        KEYS,
        test,
        seed,
    )


def passenger_undersample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the passengers retained by randomly undersampling each survival class to the minority class size."""
    labelled_df = _read_passengers(spark, source).select(*KEYS, "survived").dropna()
    flagged_df = labelled_df.withColumn(
        "kept", build_undersampling_mask(labelled_df, KEYS, "survived", seed)
    )
    write_outputs(
        spark,
        output,
        {"class_sizes.csv": build_class_balance_report(flagged_df, "survived", "kept")},
    )
    return flagged_df


def passenger_cv_folds(
    spark: SparkSession, source: str, *, folds: int = 5
) -> DataFrame:
    """Assign passengers to cross-validation folds in id order, both unstratified and stratified by survival."""
    passengers = (
        read_complete_passengers(spark, source).select(*KEYS, "survived").dropna()
    )
    plain_fold, stratified_fold = run_in_parallel(
        spark,
        lambda: assign_folds(passengers, col("passenger_id"), folds),
        lambda: assign_folds(
            passengers, col("passenger_id"), folds, stratify="survived"
        ),
    )
    return passengers.withColumns(
        {"plain_fold": plain_fold, "stratified_fold": stratified_fold}
    )


def passenger_explore_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove outliers from the passenger data, encode categorical columns and scale numeric features.

    Writes the profile and outlier reports for the raw data, and the port codes, correlations and histograms
    for the trimmed data. The source is read once.
    """
    passengers = materialize(_read_passengers(spark, source).drop("full_name"))
    trimmed_df, quantiles = run_in_parallel(
        spark,
        lambda: trim_passengers(passengers),
        lambda: exact_quantiles(passengers, NUMERIC_COLUMNS, REPORTED_QUANTILES),
    )
    fences = {name: Fences.around(quantiles[name]) for name in MEASURES}
    (encoded_df, port_codes), moments = run_in_parallel(
        spark,
        lambda: encode_passengers(trimmed_df),
        lambda: compute_column_moments(trimmed_df, PLOT_COLUMNS),
    )
    scaler = build_standard_scaler(moments, MEASURES)
    outliers = outlier_cells(passengers, fences, KEYS).withColumn(
        "position", row_number().over(Window.partitionBy("feature").orderBy(*KEYS))
    )
    write_outputs(
        spark,
        output,
        {
            "summary.csv": summary_table(passengers, quantiles),
            "modes.csv": column_modes(passengers, MODE_COLUMNS),
            "percentiles.csv": compute_percentiles(
                spark, {name: quantiles[name] for name in MEASURES}
            ),
            "outlier_counts.csv": outlier_counts(passengers, fences),
            "first_outliers.csv": outliers.filter(
                col("position") <= MAX_OUTLIERS_SHOWN
            ),
            "port_codes.csv": port_codes,
            "correlations.csv": correlation_matrix(encoded_df, ENCODED_COLUMNS),
            "histograms.csv": _histograms(trimmed_df, moments),
        },
    )
    return scaler.transform(encoded_df).select(
        *KEYS,
        *NUMERIC_COLUMNS,
        "sex_male",
        "embarked",
        "embarked_label",
        "embarked_bits",
        *scaler.outputs,
        "fare_log"
    )


def _histograms(trimmed_df: DataFrame, moments: Mapping[str, Row]) -> DataFrame:
    bounds = {
        name: Quantiles(stats.n, {0: stats.low, 1: stats.high})
        for name, stats in moments.items()
    }
    return histograms(
        trimmed_df,
        dict.fromkeys(PLOT_COLUMNS, Quantiles(0, {})) | bounds,
        HISTOGRAM_BINS,
    )


JOBS = (
    passenger_summary_stats,
    passenger_modes,
    passenger_iqr_outliers,
    passenger_trimmed_preview,
    passenger_histograms,
    passenger_survival_correlations,
    passenger_scatter_sample,
    passenger_polynomial_features,
    passenger_holdout_split,
    passenger_undersample,
    passenger_cv_folds,
    passenger_explore_encode,
)
