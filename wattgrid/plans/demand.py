"""Demand preparation jobs over ``zone_demand``, contracts and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import archive, calendar, netdemand, readings
from wattgrid.sinks.tables import export_csv, job_dir, replace_table, upsert_table
from wattgrid.sources.tables import read_table


def _demand(spark, base_dir):
    return read_table(spark, base_dir, "zone_demand")


def _contracts(spark, base_dir):
    return (read_table(spark, base_dir, "contract_period"),
            read_table(spark, base_dir, "public_holidays"))


def dedup_zone_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest landed reading per series and slot, all columns unchanged."""
    return readings.latest_readings(_demand(spark, base_dir))


def total_demand(spark: SparkSession, base_dir: str, terms=readings.DEMAND_TERMS) -> DataFrame:
    """Total demand per series and slot (demand + TCL + loss + solar by default)."""
    return readings.total_demand(_demand(spark, base_dir), terms)


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date and day coverage per series."""
    return readings.date_bounds(_demand(spark, base_dir).select("series_id", "date"))


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing slots of each series between its first and last reading."""
    return readings.series_gaps(_demand(spark, base_dir).select("series_id", "date", "period"))


def upsert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows added and updated by each daily batch of landed readings."""
    return readings.upsert_counts(_demand(spark, base_dir).select(*readings.SLOT_KEY, "fetched_at"))


def day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working day or weekend/holiday for every demand date."""
    _, hol = _contracts(spark, base_dir)
    return calendar.day_type(_demand(spark, base_dir).select("date"), hol)


def contract_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract quantity (MW) for every demand slot."""
    cp, hol = _contracts(spark, base_dir)
    return calendar.contract_by_period(_demand(spark, base_dir).select("date", "period"), cp, hol)


def contract_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract quantity per quarter from its first period's row (training variant)."""
    return calendar.contract_by_quarter(read_table(spark, base_dir, "contract_period"))


def net_demand(spark: SparkSession, base_dir: str, after=None, before=None) -> DataFrame:
    """Net demand per series and slot, without storing it."""
    cp, hol = _contracts(spark, base_dir)
    return netdemand.net_demand(_demand(spark, base_dir), cp, hol, after=after, before=before)


def prepare_net_demand(spark: SparkSession, base_dir: str, after=None, before=None,
                       out_dir: str | None = None) -> DataFrame:
    """Whole preparation job: readings to the stored net-demand table.

    Replaces the stored table, partitioned by date, and its headed CSV export, and returns
    the stored table. The CSV is in time order within each series.
    """
    nd = net_demand(spark, base_dir, after, before)
    folder = job_dir(spark, "net_demand", out_dir)
    stored = replace_table(nd, f"{folder}/table", ["date"]).select(*netdemand.NET_COLUMNS)
    export_csv(stored.repartition("series_id").sortWithinPartitions("series_id", "date", "period"), f"{folder}/csv")
    return stored


def load_demand_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole archive job: lines of old demand files to one stored half-hourly history.

    The last usable line of a slot counts. Lines that name no real slot or number are stored
    in ``unusable_lines``.
    """
    folder = job_dir(spark, "demand_archive", out_dir)
    lines = read_table(spark, base_dir, "demand_archive")
    slots = archive.archive_slots(lines)
    usable = F.col("date").isNotNull() & F.col("period").isNotNull() & F.col("demand").isNotNull()
    replace_table(lines.join(slots.where(~usable).select("line_id"), "line_id", "left_semi"), f"{folder}/unusable_lines")
    table = upsert_table(slots.where(usable), f"{folder}/table", readings.SLOT_KEY, F.col("line_id"), "date")
    return table.select(*readings.SLOT_KEY, "slot_start", "demand")


def net_series(spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    """Non-NULL net-demand values per series and slot (columns series_id, date, period, value)."""
    cp, hol = _contracts(spark, base_dir)
    return netdemand.net_series(_demand(spark, base_dir), cp, hol, **kwargs)


def combined_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One total-demand history from archived (estimated) and live (metered or revised) readings.

    The archive is the part of ``zone_demand`` landed as estimates; live rows are
    meter readings and revisions. Live rows are preferred where both hold a slot.
    """
    zd = _demand(spark, base_dir)
    archive = zd.where(F.col("source") == "estimate")
    live = zd.where(F.col("source") != "estimate")
    return readings.combined_history(archive, live)
