"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.passengers`."""

from tabwright.plans.shared_sql import (
    binary_encode_sql,
    unpivot_sql,
    correlation_sql,
    finite_or_null_sql,
    histogram_sql,
    summary,
)

_SUMMARY = summary(unpivot_sql("ship_passengers", ["survived", "age", "fare"]))
_COMPLETE_PASSENGERS = "(FROM ship_passengers WHERE isfinite(age) AND isfinite(fare))"

PASSENGER_SUMMARY_STATS = (
    f"SELECT * EXCLUDE (lower_fence, upper_fence, n_outliers) FROM {_SUMMARY}"
)

PASSENGER_MODES = f"""
SELECT feature, value AS number_value, text_value, count(*) AS n
FROM (
    FROM {unpivot_sql("ship_passengers", ["survived", "age", "fare"])}
    UNION ALL BY NAME SELECT 'sex' AS feature, sex AS text_value FROM ship_passengers
)
WHERE value IS NOT NULL OR text_value IS NOT NULL
GROUP BY feature, value, text_value QUALIFY n = max(n) OVER (PARTITION BY feature)
"""

PASSENGER_IQR_OUTLIERS = f"""
SELECT feature, passenger_id, value, lower_fence, upper_fence
FROM (FROM ship_passengers UNPIVOT (value FOR feature IN (age, fare))) JOIN {_SUMMARY} USING (feature)
WHERE isfinite(value) AND value NOT BETWEEN lower_fence AND upper_fence
"""


def _remove_outliers_sql(table: str, column: str) -> str:
    return f"""(
    SELECT {table}.* FROM {table}, {summary(unpivot_sql(table, [column]))}
    WHERE {column} IS NULL OR {column} BETWEEN lower_fence AND upper_fence)"""


_ENCODED_CTE = f"""
WITH cleaned AS (SELECT * REPLACE ({finite_or_null_sql("age")} AS age, {finite_or_null_sql("fare")} AS fare) FROM ship_passengers),
by_age AS {_remove_outliers_sql("cleaned", "age")},
by_fare AS {_remove_outliers_sql("by_age", "fare")},
filled AS (SELECT * REPLACE (coalesce(embarked, 'Missing') AS embarked) FROM by_fare),
ports AS (
    SELECT embarked, (row_number() OVER (ORDER BY min(passenger_id)) - 1)::INT AS embarked_label, count(*) OVER () AS k
    FROM filled GROUP BY embarked
), encoded AS (
    SELECT passenger_id, survived, age, fare, (sex IS NOT DISTINCT FROM 'male')::INT AS sex_male,
        embarked, embarked_label, {binary_encode_sql("embarked_label", "k")} AS embarked_bits,
        (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_scaled,
        (fare - avg(fare) OVER ()) / coalesce(nullif(stddev_pop(fare) OVER (), 0), 1) AS fare_scaled,
        ln(if(fare > -1, 1 + fare, NULL)) AS fare_log
    FROM filled JOIN ports USING (embarked)
)
"""

PASSENGER_TRIMMED_PREVIEW = (
    f"{_ENCODED_CTE} SELECT * FROM by_fare ORDER BY passenger_id LIMIT 5"
)

PASSENGER_EXPLORE_ENCODE = f"{_ENCODED_CTE} SELECT * FROM encoded"

PASSENGER_HISTOGRAMS = f"{_ENCODED_CTE} SELECT * FROM ({histogram_sql(unpivot_sql('encoded', ['age', 'fare', 'fare_log']), '20')})"

PASSENGER_SURVIVAL_CORRELATIONS = _ENCODED_CTE + correlation_sql(
    "encoded", "passenger_id", ["survived", "age", "fare", "sex_male", "embarked_label"]
)

PASSENGER_POLYNOMIAL_FEATURES = f"""
SELECT passenger_id, 1::DOUBLE AS bias, age, fare, age ** 2 AS age2, age * fare AS age_fare, fare ** 2 AS fare2,
    age ** 3 AS age3, age * age * fare AS age2_fare, age * fare * fare AS age_fare2, fare ** 3 AS fare3
FROM {_COMPLETE_PASSENGERS}
"""

PASSENGER_CV_FOLDS = f"""
WITH ranked AS (
    SELECT passenger_id, survived, (ntile(5) OVER (ORDER BY passenger_id) - 1)::INT AS plain_fold,
        row_number() OVER (ORDER BY survived, passenger_id) AS place
    FROM {_COMPLETE_PASSENGERS} WHERE survived IS NOT NULL
), dealt AS (
    SELECT ((place - 1) % 5)::INT AS stratified_fold, row_number() OVER (ORDER BY survived, (place - 1) % 5) AS seat
    FROM ranked
)
SELECT passenger_id, survived, plain_fold, stratified_fold FROM ranked JOIN dealt ON place = seat
"""
