"""Archived demand lines and slot weather, by hand and against plain Python."""

import datetime as dt
import re

import pytest

from wattgrid.operators.archive import MONTHS, archive_slots
from wattgrid.operators.slot_weather import MEASURES, slot_weather
from wattgrid.plans import demand
from wattgrid.sources.tables import SCHEMAS


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archive_equals_plain_python(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    expected = {}
    for r in sorted(spark.read.parquet(f"{base}/demand_archive.parquet").collect(), key=lambda r: r.line_id):
        year, month, day, period, value = ((r[c] or "").strip() for c in ("year", "month", "day", "period", "demand_sum"))
        try:
            date = dt.date(int(year), MONTHS.index(month.lower()) + 1, int(day))
        except ValueError:
            continue
        if re.fullmatch("[0-9]+", period) and 1 <= int(period) <= 48 and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            start = dt.datetime.combine(date, dt.time()) + dt.timedelta(minutes=30 * (int(period) - 1))
            expected[r.series_id, date, int(period)] = (start, float(value))
    found = demand.load_demand_archive(spark, base).collect()
    assert len(found) == len(expected) > 0
    assert {(r.series_id, r.date, r.period): (r.slot_start, r.demand) for r in found} == expected


def test_archive_lines_are_parsed_without_rewriting_their_texts(spark):
    # lines made up for this test
    lines = spark.createDataFrame([
        (1, "s", "\t2024 ", " FEBRUARY\n", "\x0b029", "007\r\n", " -1.50\f"),
        (1, None, "2024", "May", "1", "48", "3"),
        (None, "s", "2023", "February", "29", "49", "1e3"),
        (4, "s", "24", "Feb", "1.0", "0", ".5"),
        (5, "s", None, None, None, None, None),
        (6, "s", "", " ", "", "4 8", "NaN")], SCHEMAS["demand_archive"])
    slots = archive_slots(lines)
    none = (None, None, None, None)
    assert [tuple(r) for r in slots.select("line_id", "series_id", "date", "period", "slot_start", "demand").collect()] == [
        (1, "s", dt.date(2024, 2, 29), 7, dt.datetime(2024, 2, 29, 3), -1.5),
        (1, None, dt.date(2024, 5, 1), 48, dt.datetime(2024, 5, 1, 23, 30), 3.0),
        (None, "s", *none), (4, "s", *none), (5, "s", *none), (6, "s", *none)]
    usable = slots.where("date is not null and period is not null and demand is not null")
    assert "regexp_replace" not in usable._jdf.queryExecution().executedPlan().toString()


def test_observations_come_before_forecasts_of_the_last_three_hours(spark):
    schema = "site string, date date, time string, period int, temp double, humidity double, wind_speed double, clouds double"
    day = dt.date(2024, 5, 1)
    observed = spark.createDataFrame([("x", day, "10:05:00", 21, 30.0, None, 1.0, 0.0), ("x", day, "10:20:00", 21, 31.0, None, 1.0, 0.0)], schema)
    forecast = spark.createDataFrame([("x", day, "09:00:00", 19, 20.0, 50.0, 1.0, 0.0), ("y", day, "08:10:00", 17, 10.0, 60.0, 3.0, 0.0),
                                      ("y", day, "23:30:00", 48, 5.0, 60.0, 3.0, 0.0)], schema)
    found = {(r.date, r.period): tuple(r)[2:] for r in slot_weather(observed, forecast).collect()}
    assert MEASURES == ["temp", "humidity", "wind_speed", "clouds"]
    assert found[day, 21] == (2, 1, 20.5, 60.0, 2.0, 0.0)
    assert found[day, 18] == (1, 0, 10.0, 60.0, 3.0, 0.0)
    assert found[day, 24] == (1, 0, 20.0, 50.0, 1.0, 0.0)
    assert (day, 17) not in found and (day, 25) not in found
    assert (dt.date(2024, 5, 2), 5) in found and (dt.date(2024, 5, 2), 6) not in found
