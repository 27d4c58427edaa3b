"""Brute-force DuckDB SQL equivalents of the distance joins in :mod:`tabwright.plans.clusters`."""

from tabwright.plans.shared_sql import standardized
from tabwright.sources.schemas import INDICATOR_MEASURES, PANEL_MEASURES

PANEL_RADIUS_PAIRS = f"""
WITH points AS MATERIALIZED {standardized("finance_panel", "record_id", PANEL_MEASURES)}
SELECT a.id AS record_a, b.id AS record_b, list_distance(a.point, b.point) AS distance
FROM points a JOIN points b ON a.id < b.id WHERE distance <= 1.5
"""

INDICATOR_NEIGHBOR_GRAPH = f"""
WITH points AS MATERIALIZED {standardized("finance_indicators", "sample_id", INDICATOR_MEASURES)}
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbor_id))::INT AS "position",
    neighbor_id, distance
FROM (
    SELECT a.id AS sample_id, b.id AS neighbor_id, list_distance(a.point, b.point) AS distance
    FROM points a JOIN points b ON a.id <> b.id
) QUALIFY "position" <= 15
"""
