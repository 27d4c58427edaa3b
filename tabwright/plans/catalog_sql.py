"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.catalog`."""

from tabwright.plans.catalog import CATEGORICAL, NUMERIC
from tabwright.plans.shared_sql import (
    unpivot_sql,
    finite_or_null_sql,
    strip_whitespace_sql,
    summary,
    split_tags_sql,
)

CATALOG_MERGE = rf"""
SELECT show_id, rating_id, t.type AS type_base, t.title AS title_base, director, country, t.release_year, rating,
    duration, listed_in, r.title AS title_external, r.type AS type_external, description, age_certification,
    if(isnan(imdb_score), NULL, imdb_score) AS imdb_score, if(isnan(imdb_votes), NULL, imdb_votes) AS imdb_votes
FROM catalog_titles t JOIN title_ratings r
    ON coalesce(lower({strip_whitespace_sql("t.title")}), '') = coalesce(lower({strip_whitespace_sql("r.title")}), '')
    AND t.release_year::DOUBLE IS NOT DISTINCT FROM
        try_cast(regexp_extract(r.release_year, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
"""

_TEXT_COLUMNS = (
    "type_base",
    "title_base",
    "director",
    "country",
    "rating",
    "duration",
    "listed_in",
    "title_external",
    "description",
    "age_certification",
)

CATALOG_REWRITE = f"""
SELECT * EXCLUDE (type_external) REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({CATALOG_MERGE})
"""

_CLEANED_CTE = f"""
WITH survivors AS (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country, {finite_or_null_sql("imdb_score")} AS imdb_score)
    FROM ({CATALOG_MERGE}) WHERE director IS DISTINCT FROM 'Not Given' AND listed_in IS NOT NULL
), cleaned AS MATERIALIZED (
    SELECT show_id, rating_id, type_base,
        if(count(*) OVER (PARTITION BY country) = 1, 'others', country) AS country,
        release_year, rating, coalesce(age_certification, 'unknown') AS age_certification,
        coalesce(imdb_score, quantile_cont(imdb_score, 0.5) OVER ()) AS imdb_score,
        coalesce({finite_or_null_sql("imdb_votes")}, 0) AS imdb_votes,
        try_cast(regexp_extract(duration, '[0-9]+') AS DOUBLE) AS duration_num,
        {split_tags_sql("listed_in")} AS genres
    FROM survivors
)
"""

# The prepared catalog without its split column, because split assignment is pseudo-random.
PREPARED_CATALOG_WITHOUT_SPLIT = f"""{_CLEANED_CTE}
SELECT cleaned.*, [list_contains(genres, tag)::INT FOR tag IN known] AS genre_flags
FROM cleaned, (SELECT list(DISTINCT tag ORDER BY tag) AS known FROM cleaned, unnest(genres) t(tag))
"""

_SCALED_EXPRS = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}_scaled"
    for name in NUMERIC
)

CATALOG_FEATURE_MATRIX = f"""{_CLEANED_CTE}, positions AS (
    SELECT show_id, rating_id,
        (3 + dense_rank() OVER (ORDER BY list_position({list(CATEGORICAL)}, feature), value NULLS LAST))::INT AS hot
    FROM cleaned UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(CATEGORICAL)}))
)
SELECT show_id, rating_id, {_SCALED_EXPRS}, hot_positions, (SELECT max(hot) + 1 FROM positions) AS n_features
FROM cleaned JOIN (SELECT show_id, rating_id, list(hot ORDER BY hot) AS hot_positions FROM positions GROUP BY ALL)
    USING (show_id, rating_id)
"""

CATALOG_PROFILE_REPORT = f"""{_CLEANED_CTE}
SELECT feature, n, mean, median, std, variance, minimum, q1, q3, maximum, n_outliers
FROM {summary(unpivot_sql("cleaned", NUMERIC))}
"""
