"""DuckDB SQL fragments shared by the queries of several jobs."""

from collections.abc import Sequence

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"


def finite_or_null_sql(column: str) -> str:
    """Build an expression that casts the column to double and replaces non-finite values with null."""
    return f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def all_finite_sql(columns: Sequence[str]) -> str:
    """Build a predicate that is true when no column is null, NaN or infinite."""
    return " AND ".join(f"isfinite({name})" for name in columns)


def strip_whitespace_sql(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def split_tags_sql(column: str) -> str:
    """Build an expression that splits a comma-separated column into a list of trimmed, lowercase tags."""
    return f"[{strip_whitespace_sql('item')} FOR item IN string_split(lower({column}), ',')]"


def binary_encode_sql(code: str, n_codes: str) -> str:
    """Build an expression that encodes ``code`` as a list of bits, most significant first."""
    bit_width = f"greatest(1, ceil(log2({n_codes})))::INT"
    return f"[(({code} >> place) & 1)::INT FOR place IN range({bit_width} - 1, -1, -1)]"


def unpivot_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots the columns to (feature, value), replacing non-finite values with null."""
    selects = [
        f"SELECT '{name}' AS feature, {finite_or_null_sql(name)} AS value FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def standardized(table: str, key: str, columns: Sequence[str]) -> str:
    """Build an (id, point) subquery of standardized feature vectors for rows where all ``columns`` are finite."""
    z_scores = [
        f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0)"
        for c in columns
    ]
    return f"(SELECT {key} AS id, [{', '.join(z_scores)}] AS point FROM {table} WHERE {all_finite_sql(columns)})"


def summary(unpivoted_table: str) -> str:
    """Build a subquery for each feature's descriptive statistics, IQR fences and outlier count."""
    return f"""(
    SELECT feature, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        var_samp(value) AS variance, stddev_samp(value) AS std, min(value) AS minimum,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, max(value) AS maximum,
        maximum - minimum AS value_range, min(lower_fence) AS lower_fence, min(upper_fence) AS upper_fence,
        count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
    FROM {unpivoted_table} JOIN (
        SELECT feature, quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high,
            low - 1.5 * (high - low) AS lower_fence, high + 1.5 * (high - low) AS upper_fence
        FROM {unpivoted_table} GROUP BY feature
    ) USING (feature) GROUP BY feature)"""


def histogram_sql(unpivoted_table: str, bin_count: str) -> str:
    """Build a query for equal-width histograms; ``bin_count`` is an aggregate expression over a feature's values."""
    return f"""
    WITH present AS (FROM {unpivoted_table} WHERE value IS NOT NULL), layout AS (
        SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo,
            max(value) + margin AS hi, ({bin_count})::INT AS k
        FROM present GROUP BY feature
    ), counts AS (
        SELECT feature, least(floor(k * (value - lo) / (hi - lo)), k - 1)::INT AS bin, count(*) AS n
        FROM present JOIN layout USING (feature) GROUP BY ALL
    )
    SELECT feature, bin, lo + bin * (hi - lo) / k AS bin_start, lo + (bin + 1) * (hi - lo) / k AS bin_end,
        coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM layout) LEFT JOIN counts USING (feature, bin)"""


def correlation_sql(table: str, key: str, columns: Sequence[str]) -> str:
    """Build a query for the Pearson correlation of each ordered column pair, over rows where both are finite."""
    unpivot_query = " UNION ALL ".join(
        f"SELECT {key}, '{c}' AS feature, {finite_or_null_sql(c)} AS value FROM {table}"
        for c in columns
    )
    return f"""
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
        {finite_or_null_sql("corr(a.value, b.value)")} AS r
    FROM ({unpivot_query}) a JOIN ({unpivot_query}) b USING ({key}) GROUP BY ALL"""
