"""Exact-size splits, folds and samples.

Rows are ordered by a hash of their keys, or by an id, and divided into contiguous ranges. The range boundaries
are found by histogram passes and inlined in the plan as literals, so the rows themselves are never shuffled and
membership does not depend on row order, partitioning or retries. Keys must be unique.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, row_number, when

from tabwright.functions.hashing import DEFAULT_SEED, random_sort_key
from tabwright.functions.literals import array_literal, map_lookup
from tabwright.operators.joins import join_lookup
from tabwright.operators.selection import OrderStatistics
from tabwright.runtime import (
    SizeLimitExceededError,
    collect_bounded,
    materialize_with_metrics,
)

MAX_CLASSES = 1000

ClassCounts = dict[Hashable, int]
SplitSizes = dict[Hashable, Sequence[int]]


def assign_split_index(
    df: DataFrame,
    sort_key: Column,
    label_col: str | None,
    sizes_fn: Callable[[ClassCounts], SplitSizes],
) -> Column:
    """Return each row's 0-based split index, dividing every class into given sizes along the bigint ``sort_key``.

    ``sizes_fn`` receives the row count of each class, in class order. Without ``label_col``, all rows form one
    class. Rows with a null label get a null index.
    """
    group = col(label_col) if label_col else lit(0)
    order_stats = OrderStatistics(df.filter(group.isNotNull()), group, sort_key)
    if len(order_stats.counts) > MAX_CLASSES:
        raise SizeLimitExceededError(
            f"Expected at most {MAX_CLASSES} classes in {label_col}."
        )
    if not order_stats.counts:
        return lit(None).cast("int")
    counts = dict(sorted(order_stats.counts.items()))
    sizes = sizes_fn(counts)
    start_ranks = {
        c: [rank for rank in accumulate(sizes[c]) if rank < counts[c]] for c in counts
    }
    values = order_stats.select(start_ranks)
    boundaries = map_lookup(
        group,
        {c: [values[c, rank] for rank in start_ranks[c]] for c in counts},
        "array<bigint>",
    )
    boundary_flags = [
        when(sort_key >= get(boundaries, i), 1).otherwise(0)
        for i in range(max(map(len, start_ranks.values())))
    ]
    return when(group.isNotNull(), sum(boundary_flags, lit(0)))


def holdout_split(
    df: DataFrame, keys: Sequence[str], test: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(test * n) random rows and 'train' for the others."""
    return three_way_split(df, keys, 0.0, test, seed)


def three_way_split(
    df: DataFrame,
    keys: Sequence[str],
    valid: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, holding out ceil((valid + test) * n) rows. The 'test' portion of the holdout is rounded up."""
    valid_fraction, test_fraction = _to_exact_fractions(valid, test)

    def compute_sizes(counts: ClassCounts) -> SplitSizes:
        ((group, n),) = counts.items()
        n_holdout = math.ceil((valid_fraction + test_fraction) * n)
        n_test = (
            math.ceil(n_holdout * test_fraction / (valid_fraction + test_fraction))
            if n_holdout
            else 0
        )
        return {group: (n - n_holdout, n_holdout - n_test, n_test)}

    return _add_split_column(df, keys, None, seed, compute_sizes)


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    valid: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, preserving the class proportions in each set. 'test' is allocated first, then 'valid'."""
    valid_fraction, test_fraction = _to_exact_fractions(valid, test)

    def compute_sizes(counts: ClassCounts) -> SplitSizes:
        test_counts = allocate_class_counts(counts, test_fraction)
        remaining_counts = {c: counts[c] - test_counts[c] for c in counts}
        valid_counts = allocate_class_counts(
            remaining_counts, valid_fraction / (1 - test_fraction)
        )
        return {
            c: (remaining_counts[c] - valid_counts[c], valid_counts[c], test_counts[c])
            for c in counts
        }

    return _add_split_column(df, keys, label_col, seed, compute_sizes)


def allocate_class_counts(counts: ClassCounts, fraction: Fraction) -> ClassCounts:
    """Allocate ceil(fraction * n) rows across classes by largest remainder, breaking ties by lowest class label."""
    total = sum(counts.values())
    target_count = math.ceil(fraction * total)
    quotas = {c: divmod(target_count * n, max(1, total)) for c, n in counts.items()}
    shortfall = target_count - sum(base_count for base_count, _ in quotas.values())
    rounded_up_classes = sorted(quotas, key=lambda c: (-quotas[c][1], c))[:shortfall]
    return {
        c: base_count + (c in rounded_up_classes)
        for c, (base_count, _) in quotas.items()
    }


def assign_folds(
    df: DataFrame, sort_key: Column, num_folds: int = 5, stratify: str | None = None
) -> Column:
    """Assign cross-validation folds as contiguous ranges of ``sort_key``; the first folds take any remainder rows.

    With ``stratify``, each class is split separately and the remainder rows are assigned round-robin, continuing
    from one class to the next, so that fold sizes still differ by at most one.
    """

    def compute_sizes(counts: ClassCounts) -> SplitSizes:
        class_offsets = accumulate(counts.values(), initial=0)
        return {
            c: [
                n // num_folds + ((fold - offset) % num_folds < n % num_folds)
                for fold in range(num_folds)
            ]
            for (c, n), offset in zip(counts.items(), class_offsets)
        }

    return assign_split_index(df, sort_key, stratify, compute_sizes)


def build_undersampling_mask(
    df: DataFrame, keys: Sequence[str], label_col: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a boolean mask over ``df`` that randomly undersamples every class to the minority class size."""
    sort_key = random_sort_key(keys, seed, "undersample")
    return (
        assign_split_index(
            df,
            sort_key,
            label_col,
            lambda counts: dict.fromkeys(counts, [min(counts.values())]),
        )
        == 0
    )


def build_class_balance_report(
    df: DataFrame, label_col: str, mask_col: str
) -> DataFrame:
    """Count the rows of each class before and after applying the sampling mask in ``mask_col``."""
    return df.groupBy(label_col).agg(
        count("*").alias("n_before"), count_if(mask_col).alias("n_after")
    )


def sample_per_class(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``size`` rows per class, adding ``draw_no`` and the class's total row count ``group_rows``."""
    sort_key = random_sort_key(keys, seed, "sample")
    class_counts: ClassCounts = {}

    def compute_sizes(counts: ClassCounts) -> SplitSizes:
        class_counts.update(counts)
        return dict.fromkeys(counts, [size])

    sample_df = df.filter(
        assign_split_index(df, sort_key, label_col, compute_sizes) == 0
    )
    return sample_df.withColumns(
        {
            "draw_no": row_number().over(
                Window.partitionBy(label_col).orderBy(sort_key)
            ),
            "group_rows": map_lookup(col(label_col), class_counts, "bigint"),
        }
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample like :func:`sample_per_class`, but with no limit on the number of groups.

    For ``size`` up to 1,000, Spark applies the per-group limit within each task before the shuffle.
    """
    draw_no = row_number().over(
        Window.partitionBy(group_col).orderBy(
            random_sort_key(keys, seed, "sample"), *keys
        )
    )
    sample_df = df.withColumn("draw_no", draw_no).filter(col("draw_no") <= size)
    return join_lookup(
        sample_df,
        df.groupBy(group_col).agg(count("*").alias("group_rows")),
        [group_col],
        keys,
    )


def add_balanced_weights(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``weight``, balancing any number of classes. The weights sum to the number of labelled rows."""
    counts_df = df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    materialized_df, num_classes, row_count = materialize_with_metrics(
        counts_df, count("*"), F.sum("count")
    )
    weights_df = materialized_df.select(
        label_col, (row_count / max(1, num_classes) / col("count")).alias("weight")
    )
    return join_lookup(df, weights_df, [label_col], keys)


def count_rows_per_class(df: DataFrame, label_col: str) -> ClassCounts:
    """Return the row count of each non-null class."""
    counts_df = df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(
        sorted(collect_bounded(counts_df, MAX_CLASSES, f"classes in {label_col}"))
    )


def _to_exact_fractions(valid: float, test: float) -> tuple[Fraction, Fraction]:
    """Validate the ratios and return them as exact fractions, so floating-point error cannot round a size up."""
    fractions = Fraction(str(valid)), Fraction(str(test))
    if min(fractions) < 0 or sum(fractions) >= 1:
        raise ValueError(
            "The valid and test shares must not be negative and must leave rows for training."
        )
    return fractions


def _add_split_column(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str | None,
    seed: int,
    sizes_fn: Callable[[ClassCounts], SplitSizes],
) -> DataFrame:
    split_index = assign_split_index(
        df, random_sort_key(keys, seed, "split"), label_col, sizes_fn
    )
    return df.withColumn(
        "split", get(array_literal(("train", "valid", "test"), "string"), split_index)
    )
