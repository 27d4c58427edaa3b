"""DuckDB reference queries for the peer-group jobs in :mod:`tabwright.plans.audits`."""

from tabwright.plans.shared_sql import all_finite_sql
from tabwright.sources.schemas import INDICATOR_MEASURES

_STDDEV_EXPRS = ", ".join(
    f"coalesce(nullif(stddev_pop({name}), 0), 1) AS {name}"
    for name in INDICATOR_MEASURES
)
_SQUARED_DISTANCE_EXPR = " + ".join(
    f"((s.{name} - p.{name}) / d.{name}) ** 2" for name in INDICATOR_MEASURES
)

_PEER_GROUPS_CTE = f"""
WITH samples AS (FROM finance_indicators WHERE {all_finite_sql(INDICATOR_MEASURES)}),
members AS (
    SELECT sample_id, profile_id, profile_name, sqrt({_SQUARED_DISTANCE_EXPR}) AS distance, label
    FROM samples s, peer_profiles p, (SELECT {_STDDEV_EXPRS} FROM samples) d
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, profile_id) = 1
), majorities AS (
    SELECT profile_id, label AS majority_label,
        count(*) / sum(count(*)) OVER (PARTITION BY profile_id) AS majority_share
    FROM members GROUP BY profile_id, label
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, label DESC) = 1
)
"""

INDICATOR_NEAREST_PROFILE = f"{_PEER_GROUPS_CTE} SELECT * EXCLUDE (label) FROM members"

PROFILE_SUSPECT_LABELS = f"""{_PEER_GROUPS_CTE}
SELECT sample_id, profile_id, label, majority_label, majority_share
FROM members JOIN majorities USING (profile_id) WHERE label <> majority_label
"""

PROFILE_LABEL_AGREEMENT = f"""{_PEER_GROUPS_CTE}
SELECT label, count(*) AS n, count(*) FILTER (label = majority_label) AS n_agree, 100 * n_agree / n AS pct
FROM members JOIN majorities USING (profile_id) GROUP BY label
"""
