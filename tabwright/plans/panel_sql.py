"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.panel`."""

from tabwright.plans.shared_sql import (
    unpivot_sql,
    correlation_sql,
    finite_or_null_sql,
    summary,
)
from tabwright.sources.schemas import PANEL_MEASURES

_UNPIVOTED_MEASURES = unpivot_sql("finance_panel", PANEL_MEASURES)
_FEATURES = ("anio", *PANEL_MEASURES)
_COLUMN_ROLES = {
    "record_id": "id",
    "unit_id": "id",
    "anio": "numeric",
    "unidad": "categorical",
    **dict.fromkeys(PANEL_MEASURES, "numeric"),
    "label": "target",
}


def _column_overview_sql(position: int, name: str) -> str:
    value_expr = finite_or_null_sql(name) if name in PANEL_MEASURES else name
    return f"""
    SELECT '{name}' AS column_name, {position} AS "position", '{_COLUMN_ROLES[name]}' AS role, count(*) AS n_rows,
        count(*) - count({value_expr}) AS n_missing, count(DISTINCT {value_expr}) AS n_distinct FROM finance_panel"""


PANEL_COLUMN_OVERVIEW = " UNION ALL ".join(
    _column_overview_sql(position, name) for position, name in enumerate(_COLUMN_ROLES)
)

PANEL_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name} AS value, count(*) AS n, row_number() OVER (ORDER BY {name}) AS "position"
    FROM finance_panel GROUP BY {name}"""
    for name in ("anio", "label")
)

PANEL_PERCENTILES = " UNION ALL ".join(
    f"SELECT feature, {pct} AS pct, count(value) AS n, quantile_cont(value, {pct / 100}) AS value "
    f"FROM {_UNPIVOTED_MEASURES} GROUP BY feature"
    for pct in (10, 25, 50, 75, 90)
)

PANEL_OUTLIER_COUNTS = f"SELECT feature, n, lower_fence, upper_fence, n_outliers FROM {summary(_UNPIVOTED_MEASURES)}"

PANEL_CORRELATION_MATRIX = correlation_sql(
    "finance_panel", "record_id", [*PANEL_MEASURES, "label"]
)

UNIT_LABEL_COMPOSITION = f"""
SELECT unidad, count(*) AS n, avg((label = 0)::INT) AS share_0, avg((label = 1)::INT) AS share_1,
    {", ".join(f"avg({finite_or_null_sql(name)}) AS {name}" for name in PANEL_MEASURES)}
FROM finance_panel WHERE unidad IS NOT NULL GROUP BY unidad
"""

PANEL_BALANCED_WEIGHTS = """
SELECT record_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM finance_panel
"""

_PREPROCESSOR_CTE = f"""
WITH scalings AS (
    SELECT feature, median,
        coalesce(nullif(quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25), 0), 1) AS scale
    FROM (
        SELECT feature, coalesce(quantile_cont(value, 0.5) OVER (PARTITION BY feature), 0) AS median,
            coalesce(value, median) AS filled
        FROM {unpivot_sql("finance_panel", _FEATURES)}
    ) GROUP BY feature, median
), names AS (
    SELECT name, (row_number() OVER (ORDER BY name) - 2)::INT AS unit_position
    FROM (SELECT DISTINCT coalesce(unidad, 'missing') AS name FROM finance_panel) QUALIFY unit_position >= 0
)
"""

PANEL_PREPROCESSOR_FIT = f"""{_PREPROCESSOR_CTE}
SELECT list_position({list(_FEATURES)}, feature) - 1 AS "position", feature, median, scale FROM scalings
UNION ALL SELECT {len(_FEATURES)} + unit_position, 'unidad_' || name, NULL, NULL FROM names
"""

_SCALED_EXPRS = ", ".join(
    f"(SELECT (coalesce({finite_or_null_sql(name)}, median) - median) / scale FROM scalings WHERE feature = '{name}') "
    f"AS {name}_scaled"
    for name in _FEATURES
)

FILING_FEATURE_MATRIX = f"""{_PREPROCESSOR_CTE}
SELECT filing_id, {_SCALED_EXPRS}, unit_position
FROM (SELECT DISTINCT * FROM finance_filings) LEFT JOIN names ON coalesce(unidad, 'missing') = name
"""

PANEL_UPSERT = f"""
SELECT unit_id, anio, filing_id, unidad, {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in PANEL_MEASURES)}, label
FROM (FROM finance_panel UNION ALL BY NAME FROM finance_filings WHERE anio IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY unit_id, anio ORDER BY filed_at DESC NULLS LAST, filing_id DESC, record_id DESC
) = 1
"""
