"""Demand readings: latest landed value per slot, totals, coverage and gaps.

``zone_demand`` is landed as received: repeated rows, revisions with a later
``fetched_at``, late rows and missing slots. Every query over demand starts
from :func:`latest_readings`, which keeps one reading per series and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.numeric import nan_to_null, rank_key, rank_key_text, zero_if_missing
from wattgrid.functions.slots import slot_date, slot_index, slot_period, utc_date

SLOT_KEY = ["series_id", "date", "period"]
READING_COLUMNS = ["series_id", "zone", "date", "period", "demand", "tcl", "transmission_loss",
                   "solar", "source", "fetched_at"]
DEMAND_TERMS = ("demand", "tcl", "transmission_loss", "solar")


def reading_order():
    """Which reading of a slot wins: latest fetched_at, then the larger measures
    and source, NULL and NaN ranking lowest."""
    return F.struct(
        F.col("fetched_at"), rank_key("demand"), rank_key("tcl"), rank_key("transmission_loss"),
        rank_key("solar"), rank_key_text("source"))


def latest_readings(zone_demand: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One reading per (series_id, date, period): the latest landed one.

    Written as a grouped ``max_by`` so that repeated rows and revisions are
    combined map-side before the shuffle on the slot key; a hot series or zone
    is pre-aggregated instead of sorted in one task.
    """
    cols = columns or READING_COLUMNS
    payload = F.struct(*[F.col(c) for c in cols if c not in SLOT_KEY])
    return (zone_demand.groupBy(*SLOT_KEY)
            .agg(F.max_by(payload, reading_order()).alias("r"))
            .select(*SLOT_KEY, "r.*")
            .select(*cols))


def total_demand_column(terms=DEMAND_TERMS):
    """Sum of the chosen terms, each NULL or NaN counting as 0."""
    total = None
    for t in terms:
        part = zero_if_missing(t)
        total = part if total is None else total + part
    return total


def total_demand(zone_demand: DataFrame, terms=DEMAND_TERMS) -> DataFrame:
    """Total demand per series and slot from the latest reading."""
    need = ["series_id", "zone", "date", "period", *DEMAND_TERMS, "source", "fetched_at"]
    latest = latest_readings(zone_demand, [c for c in READING_COLUMNS if c in need])
    return latest.select("series_id", "zone", "date", "period",
                         total_demand_column(terms).alias("total_demand"))


def latest_measures(zone_demand: DataFrame) -> DataFrame:
    """Measures of the latest reading per series and slot, and when it landed."""
    measures = [nan_to_null(t).alias(t) for t in DEMAND_TERMS]
    return zone_demand.groupBy(*SLOT_KEY).agg(F.max(F.struct("fetched_at", *measures)).alias("r")).select(*SLOT_KEY, "r.*")


def slot_totals(zone_demand: DataFrame, terms=DEMAND_TERMS) -> DataFrame:
    """As :func:`total_demand`, but without the zone.

    Only what decides the total is shuffled: readings that land together with equal measures have the same total.
    """
    return latest_measures(zone_demand).select(*SLOT_KEY, total_demand_column(terms).alias("total_demand"))


def date_bounds(zone_demand: DataFrame) -> DataFrame:
    """First and last reading date and day coverage of each series."""
    agg = zone_demand.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").cast("int").alias("distinct_dates"))
    span = (F.date_diff("last_date", "first_date") + 1).cast("int")
    return agg.select("series_id", "first_date", "last_date", "distinct_dates",
                      span.alias("span_days"), (span - F.col("distinct_dates")).cast("int").alias("missing_days"))


def series_gaps(zone_demand: DataFrame) -> DataFrame:
    """Slots missing from each series between its first and last reading.

    Only the missing ranges are generated: each present slot is compared with
    the previous present slot and the hole between them is expanded, so the
    output grows with the gaps, not with the span of the series.
    """
    present = zone_demand.select("series_id", slot_index().alias("slot")).distinct()
    w = Window.partitionBy("series_id").orderBy("slot")
    holes = (present.withColumn("prev", F.lag("slot").over(w))
             .where(F.col("slot") - F.col("prev") > 1)
             .select("series_id", F.explode(F.sequence(F.col("prev") + 1, F.col("slot") - 1)).alias("slot")))
    return holes.select("series_id", slot_date("slot").alias("date"), slot_period("slot").alias("period"))


def upsert_counts(zone_demand: DataFrame) -> DataFrame:
    """Rows added and updated by each daily (UTC) batch upserted into the slot table."""
    keyed = zone_demand.select(*SLOT_KEY, utc_date("fetched_at").alias("batch_date")).distinct()
    first = F.min("batch_date").over(Window.partitionBy(*SLOT_KEY))
    flagged = keyed.withColumn("is_new", F.col("batch_date") == first)
    return flagged.groupBy("batch_date").agg(
        F.count_if("is_new").alias("rows_added"), F.count_if(~F.col("is_new")).alias("rows_updated"))


def combined_history(archive: DataFrame, live: DataFrame, terms=DEMAND_TERMS) -> DataFrame:
    """One total-demand history from archived and live readings.

    Each side is reduced to its latest reading per slot; where both hold a slot
    the live one is kept. ``origin`` tells which side a row came from.
    """
    def side(df, origin, pref):
        t = total_demand(df, terms)
        return t.withColumn("origin", F.lit(origin)).withColumn("_pref", F.lit(pref))

    both = side(archive, "archive", 0).unionByName(side(live, "live", 1))
    pick = F.max_by(F.struct("zone", "total_demand", "origin"), F.col("_pref"))
    return both.groupBy(*SLOT_KEY).agg(pick.alias("r")).select(*SLOT_KEY, "r.*")
