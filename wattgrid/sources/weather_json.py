"""Landed weather-service responses (JSON) to readings on the half-hour grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.slots import epoch_local_parts

_READING = ("dt LONG, main STRUCT<temp DOUBLE, feels_like DOUBLE, temp_min DOUBLE, temp_max DOUBLE, "
            "pressure DOUBLE, humidity DOUBLE>, weather ARRAY<STRUCT<main STRING, description STRING>>, "
            "wind STRUCT<speed DOUBLE, deg DOUBLE>, clouds STRUCT<`all` DOUBLE>")
CURRENT_SCHEMA = (f"{_READING}, coord STRUCT<lat DOUBLE, lon DOUBLE>, timezone LONG, "
                  "rain STRUCT<`1h` DOUBLE>, _corrupt_record STRING")
FORECAST_SCHEMA = (f"city STRUCT<coord STRUCT<lat DOUBLE, lon DOUBLE>, timezone LONG>, "
                   f"list ARRAY<STRUCT<{_READING}, pop DOUBLE, rain STRUCT<`3h` DOUBLE>>>, _corrupt_record STRING")
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

OBSERVATION_COLUMNS = ["site", "date", "time", "period", "lat", "lon", "main", "description", "temp",
                       "feels_like", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg",
                       "rain", "clouds"]


def is_object(body):
    """True when the body is a JSON object."""
    return F.json_object_keys(body).isNotNull()


def _usable(body: Column) -> Column:
    """Whether a response arrived well: status 200 and a JSON object with a ``dt`` (current) or a ``list`` array (forecast)."""
    items = F.get_json_object(body, "$.list")
    complete = (F.when(F.col("feed") == "current", F.get_json_object(body, "$.dt").isNotNull())
                .when(F.col("feed") == "forecast", items.isNotNull() & F.trim(items).startswith("[")).otherwise(True))
    return F.coalesce((F.col("status") == 200) & is_object(body) & complete, F.lit(False))


def fetch_failures(raw: DataFrame) -> DataFrame:
    """Responses that are not usable, with the code and message that they state."""
    body = F.col("body")
    return raw.where(~_usable(body)).select(
        "payload_id", "site", "feed", "fetched_at", "status",
        F.when(is_object(body), F.get_json_object(body, "$.cod")).alias("code"),
        F.when(is_object(body), F.get_json_object(body, "$.message")).alias("message"))


def _good(raw: DataFrame, feed: str) -> DataFrame:
    return raw.where((F.col("feed") == feed) & _usable(F.col("body")))


def _reading_fields(r, rain_key: str, offset):
    local = epoch_local_parts(r["dt"], offset)
    first = F.get(r["weather"], 0)
    return [
        local["date"].alias("date"), local["time"].alias("time"), local["period"].alias("period"),
        first["main"].alias("main"), first["description"].alias("description"),
        r["main"]["temp"].alias("temp"), r["main"]["feels_like"].alias("feels_like"),
        r["main"]["temp_min"].alias("temp_min"), r["main"]["temp_max"].alias("temp_max"),
        r["main"]["pressure"].alias("pressure"), r["main"]["humidity"].alias("humidity"),
        r["wind"]["speed"].alias("wind_speed"), r["wind"]["deg"].alias("wind_deg"),
        F.coalesce(r["rain"][rain_key], F.lit(0.0)).alias("rain"), r["clouds"]["all"].alias("clouds"),
    ]


def observations(raw: DataFrame) -> DataFrame:
    """One reading per usable current-weather document, with its landing order."""
    g = _good(raw, "current").select("payload_id", "fetched_at", "site",
                                     F.from_json("body", CURRENT_SCHEMA, _OPTS).alias("_d"))
    d = F.col("_d")
    return g.where(d["dt"].isNotNull()).select(
        "payload_id", "fetched_at", "site", d["coord"]["lat"].alias("lat"), d["coord"]["lon"].alias("lon"),
        *_reading_fields(d, "1h", d["timezone"]))


def forecast_readings(raw: DataFrame) -> DataFrame:
    """One reading per element of each usable forecast document's list."""
    g = _good(raw, "forecast").select("payload_id", "fetched_at", "site",
                                      F.from_json("body", FORECAST_SCHEMA, _OPTS).alias("_d"))
    e = g.select("payload_id", "fetched_at", "site", F.col("_d.city").alias("_city"),
                 F.explode("_d.list").alias("_r"))
    r = F.col("_r")
    return e.where(r["dt"].isNotNull()).select(
        "payload_id", "fetched_at", "site", F.round(F.col("_city.coord.lat"), 3).alias("lat"),
        F.round(F.col("_city.coord.lon"), 3).alias("lon"),
        *_reading_fields(r, "3h", F.col("_city.timezone")), r["pop"].alias("pop"))
