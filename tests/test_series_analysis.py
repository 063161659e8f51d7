"""Seasonal decomposition checked against a NumPy reading of the same definition."""

import numpy as np
import pytest

from wattgrid.operators.series import lag_correlations
from wattgrid.plans import analysis, demand


def _decompose(x, m):
    n, h = len(x), m // 2
    trend = np.full(n, np.nan)
    for i in range(h, n - h):
        trend[i] = (x[i - h + 1:i + h].sum() + 0.5 * (x[i - h] + x[i + h])) / m
    detrended = x - trend
    phase = np.arange(n) % m
    means = np.array([np.nanmean(detrended[phase == p]) for p in range(m)])
    seasonal = (means - means.mean())[phase]
    return trend, seasonal, x - trend - seasonal


@pytest.mark.parametrize("which", ["small", "odd"])
def test_seasonal_decompose(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    series = demand.net_series(spark, base).toPandas().sort_values(["series_id", "date", "period"])
    got = analysis.seasonal_decompose(spark, base).toPandas()
    expected_rows = 0
    for sid, g in series.groupby("series_id"):
        x = g["value"].to_numpy(dtype=float)
        for m in (48, 336):
            part = got[(got.series_id == sid) & (got.m == m)].sort_values(["date", "period"])
            if len(x) < 2 * m:
                assert part.empty
                continue
            expected_rows += len(x)
            trend, seasonal, resid = _decompose(x, m)
            assert len(part) == len(x)
            np.testing.assert_allclose(part["value"].to_numpy(dtype=float), x)
            for name, exp in (("trend", trend), ("seasonal", seasonal), ("resid", resid)):
                np.testing.assert_allclose(part[name].to_numpy(dtype=float), exp, rtol=1e-9, atol=1e-9,
                                           equal_nan=True, err_msg=f"{sid} {m} {name}")
    assert len(got) == expected_rows


@pytest.mark.parametrize("kind", ["seasonal", "flat start", "flat end", "spike", "constant", "short", "single"])
def test_lag_correlations_match_each_lag_on_its_own(kind):
    rng = np.random.default_rng(5)
    x = 4000 + 500 * np.sin(np.arange(900) / 7) + rng.normal(0, 20, 900)
    if kind == "flat start":
        x[:400] = 4000.1
    elif kind == "flat end":
        x[300:] = 4000.1
    elif kind == "spike":
        x[450] = 1e7
    elif kind == "constant":
        x[:] = 0.1
    elif kind in ("short", "single"):
        x = x[:3 if kind == "short" else 1]
    found = lag_correlations(x, 1599)
    assert len(found) == len(x) - 1
    for k, r in enumerate(found, 1):
        a, b = x[:-k], x[k:]
        if np.ptp(a) == 0 or np.ptp(b) == 0:
            assert np.isnan(r)
        else:
            a, b = a - a.mean(), b - b.mean()
            assert abs(r - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-9


def _adf(x):
    """(used_lag, t-ratio of the lagged level) with AIC lag choice on a common sample."""
    n = len(x)
    max_lag = int(np.ceil(12 * (n / 100) ** 0.25))
    dy = np.diff(x)

    def design(p, first):
        t = np.arange(first, n)  # regress dy[t-1] (x_t - x_{t-1}) for these t
        cols = [np.ones(len(t)), x[t - 1]] + [dy[t - 1 - j] for j in range(1, p + 1)]
        return np.column_stack(cols), dy[t - 1]

    def fit(X, y):
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        return beta, float(resid @ resid)

    best = None
    for p in range(max_lag + 1):
        X, y = design(p, max_lag + 1)
        _, ssr = fit(X, y)
        N, k = X.shape
        aic = N * (np.log(2 * np.pi) + np.log(ssr / N) + 1) + 2 * k
        if best is None or aic < best[1]:
            best = (p, aic)
    p = best[0]
    X, y = design(p, p + 1)
    beta, ssr = fit(X, y)
    s2 = ssr / (X.shape[0] - X.shape[1])
    se = np.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    return p, beta[1] / se


def _k2(x):
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * np.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + np.sqrt(2 * (beta2 - 1))
    delta, alpha = 1 / np.sqrt(0.5 * np.log(w2)), np.sqrt(2.0 / (w2 - 1))
    zs = delta * np.log(y / alpha + np.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    xk = (g2 - e) / np.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + np.sqrt(1 + 4.0 / sb1 ** 2))
    denom = 1 + xk * np.sqrt(2 / (a - 4.0))
    term2 = np.sign(denom) * np.abs((1 - 2.0 / a) / denom) ** (1 / 3.0)
    zk = (1 - 2 / (9.0 * a) - term2) / np.sqrt(2 / (9.0 * a))
    return zs, zk


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stationarity_statistic_and_lag(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    series = demand.net_series(spark, base).toPandas().sort_values(["series_id", "date", "period"])
    got = analysis.stationarity_test(spark, base).toPandas().set_index("series_id")
    for sid, g in series.groupby("series_id"):
        x = g["value"].to_numpy(dtype=float)
        lag, stat = _adf(x)
        assert got.loc[sid, "used_lag"] == lag, sid
        assert np.isclose(got.loc[sid, "statistic"], stat, rtol=1e-6), sid
        assert got.loc[sid, "stationary"] == (got.loc[sid, "p_value"] <= 0.05)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_normality_statistics(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    series = demand.net_series(spark, base).toPandas()
    got = analysis.normality_test(spark, base).toPandas().set_index("series_id")
    for sid, g in series.groupby("series_id"):
        x = g["value"].to_numpy(dtype=float)
        if len(x) < 20 or np.all(x == x[0]):
            assert np.isnan(got.loc[sid, "statistic"]) or got.loc[sid, "statistic"] is None
            continue
        zs, zk = _k2(x)
        np.testing.assert_allclose([got.loc[sid, "z_skew"], got.loc[sid, "z_kurt"]], [zs, zk], rtol=1e-7)
        k2 = zs ** 2 + zk ** 2
        assert np.isclose(got.loc[sid, "p_value"], np.exp(-k2 / 2), rtol=1e-7)
        assert got.loc[sid, "gaussian"] == (np.exp(-k2 / 2) > 0.05)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_kernel_density(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    series = demand.net_series(spark, base).toPandas()
    got = analysis.kernel_density(spark, base).toPandas()
    count = 0
    for sid, g in series.groupby("series_id"):
        x = g["value"].to_numpy(dtype=float)
        if len(x) < 2 or np.all(x == x[0]):
            continue
        q25, q50, q75 = np.percentile(x, [25, 50, 75])
        iqr = (q75 - q25) or 1.0
        for variant, v in (("raw", x), ("robust", (x - q50) / iqr)):
            h = v.std(ddof=1) * len(v) ** (-0.2)
            grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
            dens = np.exp(-((grid[:, None] - v[None, :]) / h) ** 2 / 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
            part = got[(got.series_id == sid) & (got.variant == variant)].sort_values("point")
            assert part["point"].tolist() == list(range(1, 201))
            np.testing.assert_allclose(part["x"].to_numpy(dtype=float), grid, rtol=1e-9, atol=1e-9)
            np.testing.assert_allclose(part["density"].to_numpy(dtype=float), dens, rtol=1e-7, atol=1e-15)
            count += 200
    assert len(got) == count


@pytest.mark.parametrize("which", ["small", "odd"])
def test_qq_points(spark, small_dir, odd_dir, which):
    from statistics import NormalDist

    base = small_dir if which == "small" else odd_dir
    series = demand.net_series(spark, base).toPandas()
    got = analysis.qq_points(spark, base).toPandas()
    assert len(got) == len(series)
    for sid, g in series.groupby("series_id"):
        x = np.sort(g["value"].to_numpy(dtype=float))
        n = len(x)
        part = got[got.series_id == sid].sort_values("rank")
        assert part["rank"].tolist() == list(range(1, n + 1))
        np.testing.assert_array_equal(part["sample"].to_numpy(dtype=float), x)
        theory = [NormalDist().inv_cdf(i / (n + 1)) for i in range(1, n + 1)]
        np.testing.assert_allclose(part["theoretical"].to_numpy(dtype=float), theory, rtol=1e-8, atol=1e-10)
