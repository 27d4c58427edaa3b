"""Schema definitions for all job input tables."""

from pyspark.sql.types import StructType

# Measure columns of a unit's annual accounts, in schema order.
PANEL_MEASURES = (
    "ingresos_totales",
    "gastos_personal",
    "liquidez",
    "dias_efectivo",
    "cfo",
    "participacion_ley30",
    "participacion_regalias",
    "participacion_servicios",
    "participacion_matriculas",
    "hhi_fuentes",
    "endeudamiento",
    "tendencia_ingresos",
    "gp_ratio",
)

# Measure columns of the anonymous indicator samples and peer profiles, in schema order.
INDICATOR_MEASURES = (
    "liquidez",
    "dias_efectivo",
    "cfo",
    "participacion_ley30",
    "hhi_fuentes",
    "gastos_personal",
    "tendencia_ingresos",
)

_PANEL_DOUBLES = ", ".join(f"{name} double" for name in PANEL_MEASURES)
_INDICATOR_DOUBLES = ", ".join(f"{name} double" for name in INDICATOR_MEASURES)
_ACCOUNTS_SCHEMA = (
    f"unit_id bigint, anio int, unidad string, {_PANEL_DOUBLES}, label int"
)

TABLE_SCHEMAS = {
    "catalog_titles": (
        "show_id bigint, type string, title string, director string, country string, release_year int, "
        "rating string, duration string, listed_in string"
    ),
    "title_ratings": (
        "rating_id bigint, title string, type string, description string, release_year string, "
        "age_certification string, imdb_score double, imdb_votes double"
    ),
    "merged_catalog": (
        "show_id bigint, rating_id bigint, type_base string, title_base string, director string, "
        "country string, release_year int, rating string, duration string, listed_in string, "
        "title_external string, type_external string, description string, age_certification string, "
        "imdb_score double, imdb_votes double"
    ),
    "ship_passengers": (
        "passenger_id bigint, survived int, full_name string, sex string, age double, fare double, "
        "embarked string"
    ),
    "finance_panel": f"record_id bigint, {_ACCOUNTS_SCHEMA}",
    "finance_filings": f"filing_id bigint, filed_at timestamp, {_ACCOUNTS_SCHEMA}",
    "finance_indicators": f"sample_id bigint, {_INDICATOR_DOUBLES}, label int",
    "peer_profiles": f"profile_id bigint, profile_name string, {_INDICATOR_DOUBLES}",
    "csv_files": "file_id bigint, feed string, csv_text string",
    "risk_scores": (
        "case_id bigint, model string, split string, unit_id bigint, label int, prob double, "
        "scored_at timestamp"
    ),
    "segment_predictions": "case_id bigint, model string, split string, actual string, predicted string",
    "fare_estimates": "case_id bigint, model string, split string, actual double, predicted double",
    "baseline_metrics": "metric string, split string, baseline double",
}

# Tables written as CSV for downstream jobs. Strings such as 'N/A' are literal values here, not missing-value markers.
VERBATIM_TABLES = ("merged_catalog",)

# Maps each CSV feed to the table whose columns it delivers, excluding the ID column.
FEED_TABLES = {
    "catalog": "catalog_titles",
    "finance": "finance_panel",
    "passengers": "ship_passengers",
}


def get_table_schema(name: str) -> StructType:
    """Return the schema of the named table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def get_feed_schema(feed: str) -> StructType:
    """Return the record schema of a CSV feed."""
    return StructType(get_table_schema(FEED_TABLES[feed]).fields[1:])
