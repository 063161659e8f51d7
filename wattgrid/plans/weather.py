"""Weather jobs over landed weather-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.slot_weather import MEASURES, slot_weather
from wattgrid.plans.market import ingest_dispatch
from wattgrid.sinks.tables import job_dir, replace_table, upsert_table
from wattgrid.sources import weather_json as wj
from wattgrid.sources.tables import read_table

FORECAST_COLUMNS = wj.OBSERVATION_COLUMNS + ["pop"]


def weather_fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed weather responses, set aside so they never overwrite stored readings."""
    return wj.fetch_failures(read_table(spark, base_dir, "weather_raw"))


def store_readings(readings: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Readings upserted into the table at ``path``: the latest landing of each site and local time stays."""
    return upsert_table(readings, path, ["site", "date", "time"], F.struct("fetched_at", "payload_id"), "date", number)


def _ingest(spark, base_dir, out_dir, name, reader, columns):
    raw = read_table(spark, base_dir, "weather_raw")
    folder = job_dir(spark, name, out_dir)
    replace_table(wj.fetch_failures(raw), f"{folder}/quarantine")
    return store_readings(reader(raw), f"{folder}/table").select(*columns)


def ingest_weather_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole weather job: current-weather documents to the keyed observation table."""
    return _ingest(spark, base_dir, out_dir, "weather_obs", wj.observations, wj.OBSERVATION_COLUMNS)


def ingest_weather_forecasts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole weather job: forecast documents to the keyed forecast table, newer forecasts winning."""
    return _ingest(spark, base_dir, out_dir, "weather_forecast", wj.forecast_readings, FORECAST_COLUMNS)


def demand_weather(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: the dispatch table with the weather of every slot, averaged over all sites.

    Slots without weather stay, with no sites.
    """
    slots = ingest_dispatch(spark, base_dir, out_dir).select("market_id", "date", "period", "demand", "is_provisional")
    weather = slot_weather(ingest_weather_observations(spark, base_dir, out_dir),
                           ingest_weather_forecasts(spark, base_dir, out_dir))
    return slots.join(weather, ["date", "period"], "left").fillna(0, ["sites", "observed_sites"]).select(
        "market_id", "date", "period", "demand", "is_provisional", "sites", "observed_sites", *MEASURES)
