"""Day types and contract (vesting) quantities per slot.

Contract quantities are given per (year, quarter, period) in kWh, separately
for working days and for weekends and public holidays; the engine reports them
in MW (divided by 1000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.slots import calendar_parts


def holiday_dates(public_holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates (a date listed under two names counts once)."""
    return public_holidays.select(F.col("holiday_date").alias("_hdate")).where(
        F.col("_hdate").isNotNull()).distinct()


def with_day_type(df: DataFrame, public_holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, quarter, weekday, is_holiday and off_day for ``date_col``."""
    hol = holiday_dates(public_holidays)
    parts = calendar_parts(date_col)
    out = (df.join(F.broadcast(hol), F.col(date_col) == F.col("_hdate"), "left")
           .withColumn("is_holiday", F.col("_hdate").isNotNull()).drop("_hdate"))
    return out.withColumns({
        "year": parts["year"], "quarter": parts["quarter"], "weekday": parts["weekday"],
    }).withColumn("off_day", (F.col("weekday") >= 6) | F.col("is_holiday"))


def day_type(dates: DataFrame, public_holidays: DataFrame) -> DataFrame:
    """Classify each distinct date as working day or weekend/public holiday."""
    d = dates.select("date").where(F.col("date").isNotNull()).distinct()
    return with_day_type(d, public_holidays).select(
        "date", "year", "quarter", "weekday", "is_holiday", "off_day")


def contract_table(contract_period: DataFrame) -> DataFrame:
    """One contract row per (year, quarter, period); landed copies collapse."""
    return contract_period.groupBy("year", "quarter", "period").agg(
        F.max("tcq_weekday").alias("tcq_weekday"), F.max("tcq_weekend_ph").alias("tcq_weekend_ph"))


def with_contract(df: DataFrame, contract_period: DataFrame, public_holidays: DataFrame,
                  swap_day_type: bool = False) -> DataFrame:
    """Add ``off_day`` and ``tcq`` (MW) for each (date, period) row of ``df``.

    ``tcq`` is NULL when no contract row covers the slot's quarter. Holidays and contracts have a row
    for each date and for each period of a quarter at most, so every task gets all of them.
    ``swap_day_type`` reproduces a serving variant that used the weekday
    quantity on off days and the other way round.
    """
    typed = with_day_type(df, public_holidays)
    contracts = contract_table(contract_period)
    joined = typed.join(F.broadcast(contracts), ["year", "quarter", "period"], "left")
    off = ~F.col("off_day") if swap_day_type else F.col("off_day")
    tcq = F.when(off, F.col("tcq_weekend_ph")).otherwise(F.col("tcq_weekday")) / 1000.0
    return joined.withColumn("tcq", tcq).drop(
        "tcq_weekday", "tcq_weekend_ph", "year", "quarter", "weekday", "is_holiday")


def contract_by_period(slots: DataFrame, contract_period: DataFrame, public_holidays: DataFrame) -> DataFrame:
    """Contract quantity in MW for every distinct (date, period)."""
    s = slots.select("date", "period").distinct()
    return with_contract(s, contract_period, public_holidays).select("date", "period", "off_day", "tcq")


def contract_by_quarter(contract_period: DataFrame) -> DataFrame:
    """Per quarter, the quantities of its first period's row, in MW (the training variant)."""
    first = F.min_by(F.struct("tcq_weekday", "tcq_weekend_ph"), F.col("period"))
    return (contract_table(contract_period).groupBy("year", "quarter").agg(first.alias("r"))
            .select("year", "quarter", (F.col("r.tcq_weekday") / 1000.0).alias("tcq_weekday_mw"),
                    (F.col("r.tcq_weekend_ph") / 1000.0).alias("tcq_weekend_ph_mw")))
