"""Stored tables that several runs of a job keep up to date."""

import datetime as dt
import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattgrid.plans import market, weather
from wattgrid.sinks import tables

DAY = dt.date(2024, 5, 1)


def test_older_rows_never_replace_newer_ones(spark, tmp_path):
    path = str(tmp_path / "table")

    def store(*rows):
        updates = spark.createDataFrame(rows, "date date, name string, value int, version int")
        found = tables.upsert_table(updates, path, ["date", "name"], F.col("version"), "date")
        return {(r["date"].day, r["name"]): r["value"] for r in found.collect()}

    next_day = DAY + dt.timedelta(1)
    assert store((DAY, "a", 1, 5), (next_day, None, 2, 5)) == {(1, "a"): 1, (2, None): 2}
    assert store((DAY, "a", 9, 4), (DAY, "b", 3, 1)) == {(1, "a"): 1, (1, "b"): 3, (2, None): 2}
    assert store((next_day, None, 7, 6)) == {(1, "a"): 1, (1, "b"): 3, (2, None): 7}
    changes = spark.read.parquet(f"{path}_changes").orderBy("part").select("rows_added", "rows_updated").collect()
    assert [tuple(c) for c in changes] == [(2, 0), (1, 0), (0, 1)]
    last = tables.finished_parts(spark, path)[2].removeprefix("file:")
    assert [f for f in os.listdir(last) if f.startswith("date=")] == ["date=2024-05-02"]


def test_unfinished_parts_are_not_read_and_finished_ones_not_repeated(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(3)
    tables.replace_table(rows, path)
    os.makedirs(tables.new_part_path(path, 1))
    assert tables.read_current(spark, path, rows.schema).count() == 3
    tables.write_part(spark.range(5), path, 1)
    tables.write_part(spark.range(9), path, 1)
    assert tables.read_current(spark, path, rows.schema).count() == 5
    assert tables.replace_table(spark.range(0), path).count() == 0


@pytest.mark.parametrize("order", ["older first", "newer first"])
@pytest.mark.parametrize("job, table, key", [
    (market.ingest_dispatch, "market_raw", ["market_id", "date", "period"]),
    (market.ingest_lookahead, "market_raw", market.LOOKAHEAD_KEY),
    (weather.ingest_weather_forecasts, "weather_raw", ["site", "date", "time"]),
])
def test_two_landings_give_the_table_of_one(spark, small_dir, tmp_path, job, table, key, order):
    landed = pq.read_table(f"{small_dir}/{table}.parquet")
    when = landed["snapshot_date" if table == "facility_register" else "fetched_at"]
    early = pc.less(when, when[pc.sort_indices(when)[len(when) // 2].as_py()])
    parts = [landed.filter(early), landed.filter(pc.invert(early))]
    for n, part in enumerate(parts if order == "older first" else parts[::-1]):
        (tmp_path / str(n)).mkdir()
        pq.write_table(part, tmp_path / str(n) / f"{table}.parquet")
        found = job(spark, str(tmp_path / str(n)), str(tmp_path / "out"))
    expected = job(spark, small_dir).toPandas().sort_values(key).reset_index(drop=True)
    assert len(expected) > 0
    pd.testing.assert_frame_equal(found.toPandas().sort_values(key).reset_index(drop=True), expected, check_dtype=False)


def test_merged_parts_take_the_place_of_all_others(spark, tmp_path):
    path, schema = str(tmp_path / "table"), spark.range(0).schema
    for number in range(4):
        tables.write_part(spark.range(number, number + 2), path, number)
        tables.merge_parts(spark, path, schema, lambda rows: rows.distinct(), 3)
    assert list(tables.finished_parts(spark, path)) == [3] and tables.next_part(spark, path) == 4
    tables.write_part(spark.range(9), path, 3)  # a repeated batch
    assert sorted(r.id for r in tables.read_parts(spark, path, schema).collect()) == [0, 1, 2, 3, 4]


def test_parts_open_only_the_dates_asked_for(spark, tmp_path):
    path, next_day = str(tmp_path / "table"), DAY + dt.timedelta(1)
    rows = spark.createDataFrame([(1, DAY), (2, next_day), (3, None)], "n int, date date")
    tables.write_part(rows, path, 0, ["date"])
    tables.write_part(rows.where("n = 1"), path, 1, ["date"], [next_day])
    found = tables.read_values(spark, path, rows.schema, "date", [DAY])
    assert [r.n for r in found.collect()] == [1, 1] and all("date=2024-05-01" in f for f in found.inputFiles())
    assert sorted(r.n for r in tables.read_current(spark, path, rows.schema, "date").collect()) == [1, 3]
    assert tables.read_values(spark, path, rows.schema, "date", []).isEmpty()


def test_two_jobs_cannot_store_the_same_part_unnoticed(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(3)

    def write_late(folder):
        tables.write_part(rows, path, 0)
        rows.write.parquet(folder)

    with pytest.raises(RuntimeError, match="another job"):
        tables.add_part(spark, path, 0, write_late)
    assert tables.read_current(spark, path, rows.schema).count() == 3
