"""Exact order statistics without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value of a column in one task. Here each pass only builds a
histogram with map-side aggregation, and the next pass subdivides the bins that contain a requested rank.
Two passes handle about a hundred thousand rows and five handle a trillion, regardless of distribution or ties.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, inline_outer, log2, signum, when

from tabwright.functions.literals import map_lookup
from tabwright.runtime import SizeLimitExceededError

BINS_PER_OCTAVE = 32
BINS_PER_PASS = 1024
MAX_HISTOGRAM_ROWS = 2_000_000


@dataclass(frozen=True)
class _Bin:
    """A group's histogram bin: ``size`` values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    group: Hashable
    low: float
    high: float
    first_rank: int
    size: int


class OrderStatistics:
    """Find the k-th smallest ``value`` in each of a few groups, such as the columns or classes of a table.

    The constructor runs the first pass, after which ``counts`` and ``missing`` hold each group's non-null and
    null counts. Values must be finite.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Column,
        value: Column,
        bins_per_pass: int = BINS_PER_PASS,
    ):
        self._values = df.select(group.alias("group"), value.alias("value"))
        self._bins_per_pass = bins_per_pass
        # Logarithmic bins do not need the value range up front, which saves a pass.
        log_bin = floor(log2(F.abs(col("value").cast("double"))) * BINS_PER_OCTAVE)
        histograms = _histograms(self._values, "group", [signum("value"), log_bin])
        self._bins = {
            group: _build_ranked_bins(group, rows, 0)
            for group, rows in histograms.items()
        }
        self.counts = {
            group: sum(bin_.size for bin_ in bins) for group, bins in self._bins.items()
        }
        self.missing = {
            group: sum(n for low, _, n in rows if low is None)
            for group, rows in histograms.items()
        }

    def select(
        self, ranks: Mapping[Hashable, Iterable[int]]
    ) -> dict[tuple[Hashable, int], float]:
        """Return the value at each requested 0-based rank, keyed by (group, rank)."""
        rank_bins = {
            (group, rank): _find_bin_for_rank(self._bins[group], rank)
            for group in ranks
            for rank in ranks[group]
        }
        while unresolved_bins := list(
            {bin_ for bin_ in rank_bins.values() if bin_.low != bin_.high}
        ):
            sub_bins = self._subdivide(unresolved_bins)
            rank_bins = {
                key: _find_bin_for_rank(sub_bins.get(bin_, [bin_]), key[1])
                for key, bin_ in rank_bins.items()
            }
        return {key: bin_.low for key, bin_ in rank_bins.items()}

    def _subdivide(self, bins: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
        """Split small bins by distinct value and large bins into equal-width sub-bins, in a single pass."""
        ranges = defaultdict(list)
        for parent_id, bin_ in enumerate(bins):
            is_small = bin_.size <= 4 * self._bins_per_pass
            ranges[bin_.group].append(
                {
                    "parent": parent_id,
                    "low": bin_.low,
                    "high": bin_.high,
                    "small": is_small,
                }
            )
        dtype = dict(self._values.dtypes)["value"]
        group_ranges = map_lookup(
            col("group"),
            ranges,
            f"array<struct<parent: int, low: {dtype}, high: {dtype}, small: boolean>>",
        )
        value = col("value")
        low = col("low")
        high = col("high")
        in_range_df = self._values.select("value", inline_outer(group_ranges)).filter(
            value.between(low, high)
        )
        bin_key = when(col("small"), value).otherwise(
            floor((value - low) / (high - low) * self._bins_per_pass)
        )
        histograms = _histograms(in_range_df, "parent", [bin_key])
        return {
            bin_: _build_ranked_bins(bin_.group, histograms[i], bin_.first_rank)
            for i, bin_ in enumerate(bins)
        }


def _histograms(
    df: DataFrame, group_col: str, bin_keys: Sequence[Column]
) -> dict[Hashable, list[tuple]]:
    """Collect (min, max, count) for every non-empty bin, grouped by ``group_col``."""
    bins_df = df.groupBy(group_col, *bin_keys).agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        count("*").alias("n"),
    )
    table = (
        bins_df.select(group_col, "least", "most", "n")
        .limit(MAX_HISTOGRAM_ROWS + 1)
        .toArrow()
    )
    if table.num_rows > MAX_HISTOGRAM_ROWS:
        raise SizeLimitExceededError(
            "Too many groups or ranks for one selection; number the rows instead."
        )
    histograms = defaultdict(list)
    for key, *bounds_and_size in zip(*table.to_pydict().values()):
        histograms[key].append(bounds_and_size)
    return histograms


def _build_ranked_bins(
    group: Hashable, histogram: Iterable[tuple], first_rank: int
) -> list[_Bin]:
    bins = []
    for low, high, size in sorted(row for row in histogram if row[0] is not None):
        bins.append(_Bin(group, low, high, first_rank, size))
        first_rank += size
    return bins


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    """Return the narrowest known bin containing ``rank``. A bin's first and last ranks resolve to its bounds."""
    bin_ = bins[bisect_right(bins, rank, key=lambda bin_: bin_.first_rank) - 1]
    bounds = {bin_.first_rank: bin_.low, bin_.first_rank + bin_.size - 1: bin_.high}
    return (
        _Bin(bin_.group, bounds[rank], bounds[rank], rank, 1)
        if rank in bounds
        else bin_
    )
