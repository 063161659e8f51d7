"""Half-hour slot arithmetic.

A slot is (date, period) with period 1..48 of a local day. ``slot_index``
numbers slots consecutively across days so that shifts, gaps and ordering are
plain integer arithmetic that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_DAY = 48


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_index(date="date", period="period") -> Column:
    """Consecutive slot number: days since 1970-01-01 times 48 plus period - 1."""
    return F.unix_date(_col(date)).cast("long") * PERIODS_PER_DAY + _col(period) - 1


def slot_date(index) -> Column:
    """Date of a slot number."""
    return F.date_from_unix_date(F.floor(_col(index) / PERIODS_PER_DAY).cast("int"))


def slot_period(index) -> Column:
    """Period (1..48) of a slot number."""
    return (F.pmod(_col(index), F.lit(PERIODS_PER_DAY)) + 1).cast("int")


def shift_slot(date, period, k) -> tuple[Column, Column]:
    """(date, period) moved by k slots, crossing midnight in either direction."""
    idx = slot_index(date, period) + _col(k) if not isinstance(k, int) else slot_index(date, period) + k
    return slot_date(idx), slot_period(idx)


def trading_period(local_ts) -> Column:
    """Period of a local wall-clock timestamp: hour*2 + minute div 30 + 1."""
    ts = _col(local_ts)
    return (F.hour(ts) * 2 + F.floor(F.minute(ts) / 30) + 1).cast("int")


def epoch_local_parts(epoch_seconds, offset_seconds) -> dict[str, Column]:
    """Date, HH:mm:ss text and period of epoch + offset read as a UTC clock.

    Computed with integer arithmetic so the result does not depend on the
    session time zone.
    """
    secs = _col(epoch_seconds).cast("long") + F.coalesce(_col(offset_seconds).cast("long"), F.lit(0))
    day = F.floor(secs / 86400)
    sod = secs - day * 86400
    hh, mm, ss = F.floor(sod / 3600), F.floor(F.pmod(sod, 3600) / 60), F.pmod(sod, 60)
    text = F.format_string("%02d:%02d:%02d", hh.cast("int"), mm.cast("int"), ss.cast("int"))
    return {
        "date": F.date_from_unix_date(day.cast("int")),
        "time": text,
        "period": (hh * 2 + F.floor(mm / 30) + 1).cast("int"),
    }


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))



def calendar_parts(date="date") -> dict[str, Column]:
    """Year, quarter and ISO weekday (1 = Monday .. 7 = Sunday)."""
    d = _col(date)
    return {"year": F.year(d), "quarter": F.quarter(d), "weekday": (F.weekday(d) + 1).cast("int")}
