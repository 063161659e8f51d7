"""Weather of every half-hourly slot, from observations where there are any and forecasts otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.slots import slot_date, slot_index, slot_period

MEASURES = ["temp", "humidity", "wind_speed", "clouds"]
#: Slots that start within three hours from a forecast's time.
SLOTS_AHEAD = 6


def slot_weather(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Means over all sites for each (date, period), with the number of ``sites`` and ``observed_sites``.

    A site's observation within the slot counts, the latest if there are several. Without one,
    the latest forecast for a time up to the slot's start and less than three hours before it
    does. Each forecast is laid out on the slots it can serve, so no range has to be joined.
    """
    starts = F.substring("time", 4, 5).isin("00:00", "30:00")
    first = slot_index("date", "period") + F.when(starts, 0).otherwise(1)
    ahead = forecasts.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_AHEAD - 1))).alias("_k"))
    readings = observations.select("site", slot_index("date", "period").alias("slot"), F.lit(True).alias("observed"),
                                   "date", "time", *MEASURES).unionByName(
        ahead.select("site", (first + F.col("_k")).alias("slot"), F.lit(False).alias("observed"), "date", "time", *MEASURES))
    chosen = readings.groupBy("site", "slot").agg(
        F.max_by(F.struct("observed", *MEASURES), F.struct("observed", "date", "time")).alias("r")).select("slot", "r.*")
    slots = chosen.groupBy("slot").agg(F.count("*").cast("int").alias("sites"),
                                       F.count_if("observed").cast("int").alias("observed_sites"),
                                       *[F.avg(m).alias(m) for m in MEASURES])
    return slots.select(slot_date("slot").alias("date"), slot_period("slot").alias("period"), "sites", "observed_sites", *MEASURES)
