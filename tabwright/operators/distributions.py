"""Histograms and kernel density estimates for plotting."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from tabwright.operators.quantiles import Quantiles
from tabwright.operators.relational import unpivot_numeric_columns, union_all
from tabwright.runtime import SizeLimitExceededError, create_small_dataframe

MAX_BIN_NUMBER = 2**31 - 1
# Densities below the floor are reported as 0. Kernel values below the cutoff cannot affect a density
# above the floor at double precision, so they are not computed.
DENSITY_FLOOR = 1e-30
KERNEL_CUTOFF = 1e-47


def histograms(
    df: DataFrame, quantiles: Mapping[str, Quantiles], bins: int | None = None
) -> DataFrame:
    """Return (feature, bin, bin_start, bin_end, n) for equal-width bins between each column's 0 and 1 quantiles.

    Empty bins are included, and the last bin includes its upper edge. If ``bins`` is omitted, the bin count is
    chosen per column, which also requires the quartiles.
    """
    spark = df.sparkSession
    bin_specs = []
    for name, stats in quantiles.items():
        if stats.n:
            low, high = stats.at[0], stats.at[1]
            n_bins = bins or automatic_bin_count(
                stats.n, high - low, stats.at[0.75] - stats.at[0.25]
            )
            if n_bins > MAX_BIN_NUMBER:
                raise SizeLimitExceededError(
                    f"{name} would need {n_bins} bins; trim its outliers or give a number of bins."
                )
            margin = 0.5 if low == high else 0.0
            bin_specs.append((name, low - margin, high + margin, n_bins))
    bin_specs_df = broadcast(
        create_small_dataframe(
            spark, bin_specs, "feature string, low double, high double, bins int"
        )
    )

    low = col("low")
    span = col("high") - col("low")
    n_bins = col("bins")
    bin_index = least(floor(n_bins * (col("value") - low) / span), n_bins - 1)
    values_df = unpivot_numeric_columns(df, list(quantiles)).dropna()
    binned_df = values_df.join(bin_specs_df, "feature").select(
        "feature", bin_index.alias("bin"), "value"
    )
    all_bins = [
        spark.range(n).toDF("bin").withColumn("feature", lit(name))
        for name, _, _, n in bin_specs
    ]
    counts_df = (
        union_all(binned_df, *all_bins)
        .groupBy("feature", "bin")
        .agg(count("value").alias("n"))
    )
    return counts_df.join(bin_specs_df, "feature").select(
        "feature",
        col("bin").cast("int"),
        (low + col("bin") * span / n_bins).alias("bin_start"),
        (low + (col("bin") + 1) * span / n_bins).alias("bin_end"),
        "n",
    )


def automatic_bin_count(n: int, value_range: float, interquartile_range: float) -> int:
    """Return the bin count using the smaller of the Sturges and Freedman-Diaconis bin widths."""
    if value_range == 0:
        return 1
    width = value_range / (math.log2(n) + 1)
    if interquartile_range > 0:
        width = min(width, 2 * interquartile_range / math.cbrt(n))
    return math.ceil(value_range / width)


def density_curves(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Return (feature, point_no, x, density) from a Gaussian kernel density estimate with Scott's bandwidth.

    Duplicate values are pre-aggregated, and each value contributes only to grid points within the kernel's
    cutoff radius. Columns with fewer than two distinct values are omitted.
    """
    values_df = unpivot_numeric_columns(df, columns).dropna()
    stats_df = values_df.groupBy("feature").agg(
        count("*"), F.min("value"), F.max("value"), stddev_samp("value")
    )
    kde_params = []
    for name, n, low, high, stddev in stats_df.collect():
        if low < high:
            bandwidth = stddev * n**-0.2
            peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
            cutoff_radius = bandwidth * math.sqrt(
                2 * max(1.0, math.log(peak) - math.log(KERNEL_CUTOFF))
            )
            kde_params.append(
                (
                    name,
                    low,
                    high,
                    (high - low) / (n_points - 1),
                    bandwidth,
                    peak / n,
                    cutoff_radius,
                )
            )
    schema = "feature string, low double, high double, step double, bandwidth double, height double, reach double"
    kde_params_df = create_small_dataframe(df.sparkSession, kde_params, schema)

    point_no = col("point_no")
    offset = col("value") - col("low")
    x = when(point_no == n_points - 1, col("high")).otherwise(
        col("low") + point_no * col("step")
    )
    first_point = greatest(lit(0), floor((offset - col("reach")) / col("step"))).cast(
        "int"
    )
    last_point = least(
        lit(n_points - 1), ceil((offset + col("reach")) / col("step"))
    ).cast("int")
    z = (x - col("value")) / col("bandwidth")
    kernel_sums_df = (
        values_df.groupBy("feature", "value")
        .count()
        .join(broadcast(kde_params_df), "feature")
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("feature", "point_no")
        .agg(F.sum(col("count") * exp(-0.5 * z * z)).alias("kernels"))
    )
    density = col("kernels") * col("height")
    grid_df = kde_params_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    return grid_df.join(kernel_sums_df, ["feature", "point_no"], "left").select(
        "feature",
        "point_no",
        x.alias("x"),
        when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
    )
