"""Jobs over whole series shuffle the readings once, with the columns they need."""

import re

import numpy as np
import pytest
from wattgrid.operators import series as ts
from wattgrid.plans import analysis, demand


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _series_shuffles(df):
    return len(re.findall(r"Exchange hashpartitioning\([^)]*series_id", _plan(df)))


@pytest.mark.parametrize("job", [analysis.serving_window, analysis.training_windows, analysis.split_by_ratio])
def test_windows_shuffle_readings_once(spark, small_dir, job):
    assert _series_shuffles(job(spark, small_dir)) == 1


def test_net_demand_shuffles_only_what_decides_the_total(spark, small_dir):
    scans = re.findall(r"FileScan parquet \[([^]]*)\]", _plan(demand.net_demand(spark, small_dir)))
    columns = next(s for s in scans if "transmission_loss" in s)
    assert "source" not in columns and "zone" not in columns


def test_unit_root_lags_are_compared_without_the_rows(monkeypatch):
    sizes, fit = [], ts._ols
    monkeypatch.setattr(ts, "_ols", lambda y, x: sizes.append(len(y)) or fit(y, x))
    found = ts.adf_test(np.cumsum(np.random.default_rng(3).normal(size=5000)))
    assert found["statistic"] is not None and len([n for n in sizes if n > 100]) == 1
