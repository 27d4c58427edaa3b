"""DuckDB reference queries for the output of :mod:`tabwright.streaming.jobs` after all input is processed."""

from tabwright.plans.catalog_sql import CATALOG_MERGE
from tabwright.plans.scores_sql import THRESHOLD_AGGREGATES, VALID_SCORES

CATALOG_MATCHES = f"SELECT show_id, rating_id, title_base, release_year, imdb_score, imdb_votes FROM ({CATALOG_MERGE})"

DAILY_SCORE_METRICS = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {THRESHOLD_AGGREGATES}
FROM {VALID_SCORES} GROUP BY model, score_day
"""
