"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.titles`."""

from tabwright.plans.shared_sql import (
    binary_encode_sql,
    unpivot_sql,
    histogram_sql,
    split_tags_sql,
)

_UNPIVOTED_RATINGS = unpivot_sql("title_ratings", ["imdb_score", "imdb_votes"])
_TAGGED_CTE = f"WITH tagged AS (SELECT show_id, {split_tags_sql('listed_in')} AS tags FROM catalog_titles)"

CATALOG_VALUE_COUNTS = """
SELECT feature, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS "position"
FROM catalog_titles UNPIVOT (value FOR feature IN (type, director, country, rating))
GROUP BY feature, value
"""

CATALOG_GENRE_MATRIX = f"""{_TAGGED_CTE}
SELECT show_id, coalesce(tags[1], 'unknown') AS main_genre,
    [code::INT FOR code IN range(len(known)) IF list_contains(tags, known[code + 1])] AS genre_ids,
    len(known)::INT AS n_genres
FROM tagged, (SELECT coalesce(list(DISTINCT tag ORDER BY tag), []) AS known FROM tagged, unnest(tags) t(tag))
"""

CATALOG_FILTER_RARE_GENRES = f"""{_TAGGED_CTE},
common AS (SELECT tag FROM tagged, unnest(tags) t(tag) GROUP BY tag HAVING count(*) >= 30)
SELECT show_id, genres, (len(tags) - len(genres))::INT AS n_removed
FROM (
    SELECT *, [tag FOR tag IN tags IF list_contains(kept, tag)] AS genres
    FROM tagged, (SELECT list(tag) AS kept FROM common)
) WHERE len(genres) > 0
"""

DIRECTOR_BINARY_CODES = f"""
WITH named AS (SELECT show_id, coalesce(director, 'Missing') AS director FROM catalog_titles),
codes AS (
    SELECT director, row_number() OVER (ORDER BY min(show_id)) - 1 AS code, count(*) OVER () AS k
    FROM named GROUP BY director
)
SELECT show_id, director, code, {binary_encode_sql("code", "k")} AS bits FROM named JOIN codes USING (director)
"""

RATING_AUTO_HISTOGRAMS = histogram_sql(
    _UNPIVOTED_RATINGS,
    """if(min(value) = max(value), 1, ceil((max(value) - min(value)) / least(
        (max(value) - min(value)) / (log2(count(*)) + 1),
        nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / cbrt(count(*)), 0))))""",
)

RATING_DENSITY_CURVES = f"""
WITH present AS (FROM {_UNPIVOTED_RATINGS} WHERE value IS NOT NULL), grid AS (
    SELECT feature, point_no::INT AS point_no, lo + point_no * (hi - lo) / 199 AS x, h
    FROM (
        SELECT feature, min(value) AS lo, max(value) AS hi, stddev_samp(value) * count(*) ** -0.2 AS h
        FROM present GROUP BY feature HAVING lo < hi
    ), range(200) points(point_no)
)
SELECT feature, point_no, x, if(estimate < 1e-30, 0, estimate) AS density
FROM (
    SELECT feature, point_no, x, avg(exp(-0.5 * ((x - value) / h) ** 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN present USING (feature) GROUP BY ALL
)
"""
