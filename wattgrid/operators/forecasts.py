"""Live forecast evaluation: stored forecasts against actual total demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.slots import slot_index
from wattgrid.operators.readings import DEMAND_TERMS, total_demand


def latest_forecasts(issued: DataFrame) -> DataFrame:
    """One forecast per series and slot: the latest issued (ties: larger forecast_id)."""
    pick = F.max_by(F.struct("model_name", "predicted_demand"), F.struct("issued_at", "forecast_id"))
    return issued.groupBy("series_id", "date", "period").agg(pick.alias("f")).select(
        "series_id", "date", "period", "f.model_name", F.col("f.predicted_demand").alias("predicted"))


def forecast_errors(issued: DataFrame, zone_demand: DataFrame, as_of_date=None, as_of_period=None,
                    terms=DEMAND_TERMS) -> DataFrame:
    """Actual total demand against each latest forecast; error = actual - predicted.

    The scan of actuals is bounded below by the first forecast date, and above
    by ``as_of`` when given, so only the needed date partitions are read.
    """
    fc = latest_forecasts(issued)
    first = issued.agg(F.min("date")).first()[0]
    zd = zone_demand
    if first is not None:
        zd = zd.where(F.col("date") >= F.lit(first))
    if as_of_date is not None:
        zd = zd.where(F.col("date") <= F.lit(as_of_date).cast("date")).where(
            slot_index() <= slot_index(F.lit(as_of_date).cast("date"), F.lit(int(as_of_period))))
    actual = total_demand(zd, terms).select("series_id", "date", "period", F.col("total_demand").alias("actual"))
    j = fc.join(actual, ["series_id", "date", "period"], "left")
    return j.select("series_id", "date", "period", "model_name", "predicted", "actual",
                    (F.col("actual") - F.col("predicted")).alias("error"))


def forecast_rmse(errors: DataFrame) -> DataFrame:
    """RMSE of matched forecasts per series and model."""
    e = errors.where(F.col("error").isNotNull())
    return e.groupBy("series_id", "model_name").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def forecast_performance(errors: DataFrame) -> DataFrame:
    """Per-series tracking summary: counts, date bounds, RMSE, bias and MAPE."""
    matched = F.col("error").isNotNull()
    ape = F.when(matched & (F.col("actual") != 0), F.abs(F.col("error")) / F.abs(F.col("actual")))
    return errors.groupBy("series_id").agg(
        F.count("*").alias("forecasts"), F.count_if(matched).alias("matched"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sqrt(F.avg(F.when(matched, F.col("error") * F.col("error")))).alias("rmse"),
        F.avg(F.when(matched, F.col("error"))).alias("bias"), F.avg(ape).alias("mape"))
