"""Profiling, preprocessing and incremental upserts for the finance panel."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.numbers import finite
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.outliers import fit_fences, outlier_counts
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.profiling import (
    column_overview,
    group_profile,
    ordered_value_counts,
    split_summary,
)
from tabwright.operators.quantiles import (
    REPORTED_QUANTILES,
    compute_approximate_percentiles,
    exact_quantiles,
    compute_percentiles,
)
from tabwright.operators.relational import infer_column_roles, get_latest_per_key
from tabwright.operators.sampling import stratified_split, add_balanced_weights
from tabwright.operators.scaling import Scaler, fit_robust_scaler
from tabwright.runtime import run_in_parallel
from tabwright.sources.schemas import PANEL_MEASURES
from tabwright.sources.storage import Location
from tabwright.sources.tables import (
    write_outputs,
    load,
    resolve_output_location,
    read_table,
    write_table,
    overwrite_partitions,
)
from tabwright.sources.upsert import upsert
from tabwright.sources.versions import get_current_paths, new_version

KEYS = ("record_id",)
ID_COLUMNS = ("record_id", "unit_id")
UNIT_YEAR_KEYS = ("unit_id", "anio")
FILING_ORDER = ("filed_at", "filing_id")
MIN_UNIT_BUCKETS = 4


def _read_panel(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "finance_panel")


def fit_accounts_preprocessor(
    accounts: DataFrame,
    fit_scaler: Callable[[DataFrame, Sequence[str]], Scaler] = fit_robust_scaler,
) -> Preprocessor:
    """Fit a preprocessor on panel rows: median imputation, scaling and drop-first one-hot encoding."""
    roles = infer_column_roles(accounts, "label", ID_COLUMNS)
    numeric_columns, categorical_columns = (
        [name for name in roles if roles[name] == role]
        for role in ("numeric", "categorical")
    )
    return Preprocessor.fit(
        accounts,
        numeric_columns,
        categorical_columns,
        fit_scaler,
        drop_first=True,
        missing="missing",
    )


def panel_column_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return the modelling role, missing count and distinct count of each panel column."""
    return column_overview(_read_panel(spark, source), "label", ID_COLUMNS)


def panel_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count panel rows per year and per risk label, with values in numeric order."""
    return ordered_value_counts(_read_panel(spark, source), ["anio", "label"])


def panel_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of all finance measures."""
    return compute_percentiles(
        spark,
        exact_quantiles(_read_panel(spark, source), PANEL_MEASURES, REPORTED_QUANTILES),
    )


def panel_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate percentiles of all finance measures in a single pass, within a rank error of 0.1%."""
    return compute_approximate_percentiles(
        _read_panel(spark, source), PANEL_MEASURES, REPORTED_QUANTILES
    )


def panel_outlier_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the IQR fences and outlier count of each finance measure."""
    panel = _read_panel(spark, source)
    return outlier_counts(panel, fit_fences(panel, PANEL_MEASURES))


def panel_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations among the finance measures and the risk label, using pairwise-complete rows."""
    return correlation_matrix(_read_panel(spark, source), [*PANEL_MEASURES, "label"])


def unit_label_composition(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, label proportions and measure means for each unit name."""
    return group_profile(
        _read_panel(spark, source).filter(col("unidad").isNotNull()),
        "unidad",
        PANEL_MEASURES,
        "label",
    )


def panel_stratified_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    valid: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the panel into train, validation and test sets, stratified by label."""
    split_df = stratified_split(
        _read_panel(spark, source).select(*KEYS, "label"),
        KEYS,
        "label",
        valid,
        test,
        seed,
    )
    write_outputs(
        spark, output, {"split_summary.csv": split_summary(split_df, "label")}
    )
    return split_df


def panel_balanced_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute sample weights that give every risk class equal total weight in training."""
    return add_balanced_weights(
        _read_panel(spark, source).select(*KEYS, "label"), KEYS, "label"
    )


def panel_preprocessor_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit imputation, robust scaling and one-hot encoding on the panel and return the feature metadata.

    Saves the fitted preprocessor for use on other data.
    """
    preprocessor = fit_accounts_preprocessor(_read_panel(spark, source))
    with new_version(
        resolve_output_location(spark, output) / "preprocessor"
    ) as version_dir:
        preprocessor.save(version_dir)
    return preprocessor.features(spark).withColumnRenamed("centre", "median")


def filing_feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate new filings and transform them into features with a preprocessor fitted on the panel only."""
    preprocessor = fit_accounts_preprocessor(_read_panel(spark, source))
    scaled_columns = preprocessor.scaler.outputs
    features = preprocessor.transform(
        read_table(spark, source, "finance_filings").distinct(), ["filing_id"]
    )
    return features.select(
        "filing_id",
        *scaled_columns,
        (col("unidad_position") - len(scaled_columns)).alias("unit_position"),
    )


def panel_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rows_per_bucket: int = 10_000_000,
) -> DataFrame:
    """Upsert new and corrected filings, keeping the latest per unit and year, and return the updated panel.

    The first run copies the panel into ``output`` and later runs update that copy. The table is partitioned by year
    and ``unit_id`` hash bucket, and only partitions with filings are rewritten. The first run fixes the bucket count,
    targeting ``rows_per_bucket`` rows per bucket across all years. Filings without a year are quarantined.
    """
    output_dir = resolve_output_location(spark, output)
    panel_path = output_dir / "current_panel.parquet"
    rejects_path = output_dir / "rejected_filings.parquet"
    partition_key = _build_partition_key(
        spark, source, output_dir / "current_panel.buckets", rows_per_bucket
    )
    if not get_current_paths(panel_path):
        initial_df = get_latest_per_key(
            _read_panel(spark, source), UNIT_YEAR_KEYS, KEYS
        ).withColumns(
            {
                "filed_at": lit(None).cast("timestamp"),
                "filing_id": lit(None).cast("bigint"),
            }
        )
        overwrite_partitions(
            _select_account_columns(initial_df).repartition(partition_key),
            panel_path,
            partition_key,
        )

    filings = read_table(spark, source, "finance_filings")
    updates = _select_account_columns(filings.filter(col("anio").isNotNull()))
    rejected_df = (
        load(rejects_path, filings.schema)
        .union(filings.filter(col("anio").isNull()))
        .distinct()
    )
    run_in_parallel(
        spark,
        lambda: upsert(
            panel_path, updates, UNIT_YEAR_KEYS, FILING_ORDER, partition_key
        ),
        lambda: write_table(rejected_df, rejects_path),
    )
    return load(panel_path, updates.schema).drop("filed_at")


def _build_partition_key(
    spark: SparkSession, source: str, setting: Location, rows_per_bucket: int
) -> Column:
    if not setting.exists():
        num_buckets = max(
            MIN_UNIT_BUCKETS,
            math.ceil(_read_panel(spark, source).count() / rows_per_bucket),
        )
        setting.write_text_at_once(str(num_buckets))
    return concat_ws(
        "_", "anio", pmod(xxhash64("unit_id"), lit(int(setting.read_text())))
    )


def _select_account_columns(accounts: DataFrame) -> DataFrame:
    measures = [finite(name).alias(name) for name in PANEL_MEASURES]
    return accounts.select(*UNIT_YEAR_KEYS, *FILING_ORDER, "unidad", *measures, "label")


JOBS = (
    panel_column_overview,
    panel_value_counts,
    panel_percentiles,
    panel_percentiles_approx,
    panel_outlier_counts,
    panel_correlation_matrix,
    unit_label_composition,
    panel_stratified_split,
    panel_balanced_weights,
    panel_preprocessor_fit,
    filing_feature_matrix,
    panel_upsert,
)
