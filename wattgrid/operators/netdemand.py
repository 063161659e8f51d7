"""Net demand: total demand minus the contract quantity of the slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.operators.calendar import with_contract
from wattgrid.operators.readings import DEMAND_TERMS, slot_totals

NET_COLUMNS = ["series_id", "date", "period", "total_demand", "tcq", "net_demand"]


def net_demand(zone_demand: DataFrame, contract_period: DataFrame, public_holidays: DataFrame,
               after=None, before=None, terms=DEMAND_TERMS) -> DataFrame:
    """Net demand per series and slot.

    ``after`` and ``before`` are strict date bounds applied to the raw readings,
    so they reach the Parquet scan as pushed filters.
    """
    zd = zone_demand
    if after is not None:
        zd = zd.where(F.col("date") > F.lit(after).cast("date"))
    if before is not None:
        zd = zd.where(F.col("date") < F.lit(before).cast("date"))
    totals = slot_totals(zd, terms)
    with_tcq = with_contract(totals, contract_period, public_holidays)
    return with_tcq.select("series_id", "date", "period", "total_demand", "tcq",
                           (F.col("total_demand") - F.col("tcq")).alias("net_demand"))


def net_series(zone_demand: DataFrame, contract_period: DataFrame, public_holidays: DataFrame,
               **kwargs) -> DataFrame:
    """The net-demand series used by the analysis and model jobs: NULL values left out.

    Columns: series_id, date, period, value. Readings are dealt out by series once, which serves
    the latest reading of each slot and all later work on whole series.
    """
    nd = net_demand(zone_demand.repartition("series_id"), contract_period, public_holidays, **kwargs)
    return nd.where(F.col("net_demand").isNotNull()).select(
        "series_id", "date", "period", F.col("net_demand").alias("value"))
