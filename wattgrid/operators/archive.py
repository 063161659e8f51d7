"""Archived demand files: lines with calendar parts as text to half-hourly slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = ["january", "february", "march", "april", "may", "june",
          "july", "august", "september", "october", "november", "december"]
WHITE_SPACE = " \t\n\v\f\r"


def month_number(name: Column) -> Column:
    """1 to 12 for a full English month name in any letter case, else 0."""
    return F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(name)).cast("int")


def slot_start(date: Column, period: Column) -> Column:
    """Local time at which a slot begins."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(mins=(period - 1) * 30)


def archive_slots(lines: DataFrame) -> DataFrame:
    """Every line with its ``date``, ``period``, ``slot_start`` and ``demand``, NULL where it names no real slot or number."""
    def number(column: str, digits: str, kind: str) -> Column:
        # casts skip outer white space themselves
        return F.when(F.col(column).rlike(rf"^\s*{digits}\s*\z"), F.col(column).try_cast(kind))

    year, month = (F.btrim(c, F.lit(WHITE_SPACE)) for c in ("year", "month"))
    date = F.concat(F.when(year.rlike(r"^[0-9]{4}\z"), year), F.lit("-"), month_number(month), F.lit("-"), number("day", "[0-9]+", "int"))
    parsed = lines.select("line_id", "series_id", date.try_cast("date").alias("date"),
                          number("period", "0*([1-9]|[1-3][0-9]|4[0-8])", "int").alias("period"),
                          number("demand_sum", r"-?[0-9]+(\.[0-9]+)?", "double").alias("demand"))
    return parsed.withColumn("slot_start", slot_start(F.col("date"), F.col("period")))
