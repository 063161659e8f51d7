"""Forecast evaluation jobs over issued forecasts and demand readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.operators import forecasts as fc
from wattgrid.sinks.tables import job_dir, replace_table
from wattgrid.sources.tables import read_table


def forecast_errors(spark: SparkSession, base_dir: str, as_of_date=None, as_of_period=None) -> DataFrame:
    """Actual minus predicted for every latest stored forecast."""
    return fc.forecast_errors(read_table(spark, base_dir, "issued_forecasts"),
                              read_table(spark, base_dir, "zone_demand"), as_of_date, as_of_period)


def forecast_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of live forecasts per series and model."""
    return fc.forecast_rmse(forecast_errors(spark, base_dir))


def forecast_performance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole evaluation job: writes the per-slot error table, returns the per-series summary."""
    folder = job_dir(spark, "forecast_performance", out_dir)
    return fc.forecast_performance(replace_table(forecast_errors(spark, base_dir), f"{folder}/errors", ["date"]))
