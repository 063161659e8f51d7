"""Small helpers on rows written by hand."""

import datetime as dt

from wattgrid.functions.slots import trading_period
from wattgrid.operators.statistics import inverse_scale
from wattgrid.sources.tables import SCHEMAS, read_csv


def test_trading_period_of_local_times(spark):
    times = [dt.datetime(2024, 5, 1, 0, 0), dt.datetime(2024, 5, 1, 0, 29), dt.datetime(2024, 5, 1, 0, 30), dt.datetime(2024, 5, 1, 23, 59)]
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz")
    assert [r[0] for r in rows.select(trading_period("at")).collect()] == [1, 1, 2, 48]


def test_inverse_scale_undoes_scaling(spark):
    rows = spark.createDataFrame([(1.5, 10.0, 4.0), (None, 1.0, 1.0)], "scaled double, centre double, scale double")
    assert [r[0] for r in rows.select(inverse_scale("scaled")).collect()] == [16.0, None]


def test_read_csv_keeps_the_declared_types(spark, tmp_path):
    (tmp_path / "archive.csv").write_text("line_id,series_id,year,month,day,period,demand_sum\n7,A,2023,May,01,3,\n")
    row = read_csv(spark, str(tmp_path), SCHEMAS["demand_archive"]).first()
    assert tuple(row) == (7, "A", "2023", "May", "01", "3", None)
