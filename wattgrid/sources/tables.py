"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across landings and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L, _F = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "zone_demand": _schema(
        ("series_id", _S), ("zone", _S), ("date", _D), ("period", _I), ("demand", _F),
        ("tcl", _F), ("transmission_loss", _F), ("solar", _F), ("source", _S), ("fetched_at", _TS)),
    "issued_forecasts": _schema(
        ("forecast_id", _L), ("series_id", _S), ("date", _D), ("period", _I),
        ("predicted_demand", _F), ("issued_at", _TS), ("model_name", _S)),
    "market_raw": _schema(
        ("payload_id", _L), ("fetched_at", _TS), ("issue_date", _D), ("issue_period", _I),
        ("market_id", _S), ("feed", _S), ("status", _I), ("run_type", _S), ("run_id", _S),
        ("load_scenario", _S), ("body", _S)),
    "demand_archive": _schema(
        ("line_id", _L), *[(c, _S) for c in ("series_id", "year", "month", "day", "period", "demand_sum")]),
    "weather_raw": _schema(
        ("payload_id", _L), ("fetched_at", _TS), ("site", _S), ("feed", _S), ("status", _I),
        ("body", _S)),
    "facility_register": _schema(
        ("snapshot_date", _D), ("row_no", _I), ("market_participant", _S), ("facility_name", _S),
        ("information_type", _S), ("info_date", _S), ("facility_registration_status", _S),
        ("facility_generation_type", _S), ("commissioning_generation_facility", _S),
        ("embedded_status", _S), ("max_generation_capacity_mw", _S), ("min_stable_load_mw", _S),
        ("max_load_curtailment_capacity_mw", _S), ("max_regulation_capacity_mw", _S),
        ("max_primary_reserve_capacity_mw", _S), ("max_secondary_reserve_capacity_mw", _S),
        ("max_contingency_reserve_capacity_mw", _S), ("frequency_responsive_status", _S),
        ("last_change_date", _S)),
    "notice_pages": _schema(
        ("doc_id", _L), ("page_no", _I), ("published_at", _TS), ("text", _S)),
    "maintenance_grid": _schema(
        ("grid_id", _L), ("row_no", _I),
        *[(f"col_{c}", _S) for c in "abcdefghijklm"]),
    "model_reports": _schema(
        ("report_id", _L), ("model_name", _S), ("trained_at", _TS), ("path", _S), ("body", _S)),
    "repair_requests": _schema(("request_id", _L), ("market_id", _S), ("line", _S)),
    "contract_period": _schema(
        ("year", _I), ("quarter", _I), ("period", _I), ("tcq_weekday", _F), ("tcq_weekend_ph", _F)),
    "public_holidays": _schema(("holiday_date", _D), ("holiday_name", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
