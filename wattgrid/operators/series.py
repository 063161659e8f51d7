"""Time-series diagnostics per series: autocorrelation, decomposition, unit-root test.

Lags count rows (gaps are not filled), as the lookback analysis uses them.
Work is partitioned by series; a series holds at most 48 rows per day after
the latest-reading step, so a per-series group is bounded by its time span.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.slots import slot_index

ACF_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("lag", T.IntegerType()),
    T.StructField("pairs", T.LongType()), T.StructField("acf", T.DoubleType())])


#: Sums below this share of a series' whole variation lose too many digits in differences and are added up directly.
_SMALL_SHARE = 1e-4


def lag_correlations(x: np.ndarray, max_lag: int) -> np.ndarray:
    """Correlation of ``x`` with itself at lags 1 to ``max_lag``, NaN where a side is constant or has one value.

    One Fourier transform gives the products at all lags, and running sums give the mean and
    variation of each side.
    """
    n = len(x)
    lags = np.arange(1, min(max_lag, n - 1) + 1)
    if not len(lags):
        return np.empty(0)
    changes = np.flatnonzero(np.diff(x))
    x = x - x.mean()
    size = 1 << (n + len(lags)).bit_length()
    spectrum = np.fft.rfft(x, size)
    products = np.fft.irfft(spectrum * spectrum.conj(), size)[lags]
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    pairs = n - lags
    first, last = sums[pairs], sums[n] - sums[lags]
    varied = [squares[pairs] - first * first / pairs, squares[n] - squares[lags] - last * last / pairs]
    constant = (pairs <= changes[0] + 1) | (lags > changes[-1]) if len(changes) else np.full(len(lags), True)
    small = constant | (np.minimum(*varied) < _SMALL_SHARE * squares[n])
    found = (products - first * last / pairs) / np.sqrt(np.where(small, 1, varied[0] * varied[1]))
    for k in lags[small & ~constant]:
        a, b = x[:n - k] - x[:n - k].mean(), x[k:] - x[k:].mean()
        found[k - 1] = a @ b / math.sqrt((a @ a) * (b @ b))
    return np.where(constant, np.nan, found)


def _acf_group(max_lag: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        acf = lag_correlations(pdf.sort_values("slot")["value"].to_numpy(dtype=float), max_lag)
        lags = np.arange(1, len(acf) + 1, dtype=np.int32)
        return pd.DataFrame({"series_id": pdf["series_id"].iat[0], "lag": lags,
                             "pairs": (len(pdf) - lags).astype("int64"), "acf": acf})
    return run


def autocorrelation(series: DataFrame, max_lag: int = 1599) -> DataFrame:
    """Pearson correlation of (x_i, x_{i+k}) for k = 1..max_lag (k < n), each side with its own mean.

    One grouped task per series computes all lags at once; no pair rows are materialised.
    """
    s = series.select("series_id", slot_index().alias("slot"), "value")
    out = s.groupBy("series_id").applyInPandas(_acf_group(max_lag), ACF_SCHEMA)
    return out.withColumn("acf", F.when(~F.isnan("acf"), F.col("acf")))


def best_lookback(acf: DataFrame, min_lag: int = 10) -> DataFrame:
    """Lag above ``min_lag`` with the greatest signed autocorrelation; ties to the smaller lag."""
    ok = acf.where((F.col("lag") > min_lag) & F.col("acf").isNotNull())
    pick = F.max_by(F.struct("lag", "acf"), F.struct(F.col("acf"), -F.col("lag")))
    return ok.groupBy("series_id").agg(pick.alias("b")).select(
        "series_id", F.col("b.lag").alias("best_lag"), F.col("b.acf").alias("best_acf"))


def seasonal_decompose(series: DataFrame, periods=(48, 336)) -> DataFrame:
    """Additive decomposition: centred 2-by-m moving-average trend, phase-mean seasonal, residual.

    Moving sums are differences of one running sum, so the work per row is the same for every
    period. Values are centred on their series' mean first, which keeps the running sum small.
    """
    whole = Window.partitionBy("series_id")
    ordered = whole.orderBy("slot")

    def trend(m: int) -> Column:
        """Null where fewer than half of ``m`` rows come before or after."""
        half = m // 2
        inside = F.lead("_sum", half).over(ordered) - F.lag("_sum", half + 1, 0.0).over(ordered)
        ends = F.lag("_centred", half).over(ordered) + F.lead("_centred", half).over(ordered)
        return F.col("_mean") + (inside - 0.5 * ends) / m

    s = (series.select("series_id", "date", "period", "value", slot_index().alias("slot"))
         .withColumns({"_mean": F.avg("value").over(whole), "_n": F.count("*").over(whole), "_i": F.row_number().over(ordered) - 1})
         .withColumn("_centred", F.col("value") - F.col("_mean"))
         .withColumn("_sum", F.sum("_centred").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumns({f"_trend_{m}": trend(m) for m in periods}))
    trends = F.array(*[F.struct(F.lit(m).alias("m"), F.col(f"_trend_{m}").alias("trend")) for m in periods])
    t = (s.select("series_id", "date", "period", "value", "_n", "_i", F.inline(trends)).where("_n >= 2 * m")
         .withColumn("_phase", F.pmod("_i", "m")))
    phase_means = t.groupBy("series_id", "m", "_phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    seasonal = phase_means.select("series_id", "m", "_phase", (
        F.col("_pm") - F.avg("_pm").over(Window.partitionBy("series_id", "m"))).alias("seasonal"))
    return t.join(seasonal, ["series_id", "m", "_phase"]).select(
        "series_id", "m", "date", "period", "value", "trend", "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("resid"))


# MacKinnon (1994) response-surface coefficients for the p-value of the
# constant-only Dickey-Fuller statistic with one variable: bounds beyond which
# p is 1 or 0, the switch point, and the small-p and large-p polynomials
# (lowest power first).
_ADF_TAU_MAX, _ADF_TAU_MIN, _ADF_TAU_STAR = 2.74, -18.83, -1.61
_ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
_ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values, constant only, one variable:
# beta_inf + beta_1/T + beta_2/T^2 + beta_3/T^3 at 1%, 5% and 10%.
_ADF_CRIT = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def _norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def adf_pvalue(stat: float) -> float:
    """MacKinnon (1994) approximate p-value, constant-only regression."""
    if stat > _ADF_TAU_MAX:
        return 1.0
    if stat < _ADF_TAU_MIN:
        return 0.0
    coefs = _ADF_SMALL_P if stat <= _ADF_TAU_STAR else _ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def adf_critical(nobs: int) -> dict[str, float]:
    return {k: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for k, b in _ADF_CRIT.items()}


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _adf_design(x: np.ndarray, lags: int):
    """Rows for lag p: dy_t on [y_{t-1}, dy_{t-1..t-p}, 1] over the last n-1-lags differences."""
    dx = np.diff(x)
    nobs = len(dx) - lags
    cols = [x[lags:lags + nobs]]  # lagged level y_{t-1}
    for j in range(1, lags + 1):
        cols.append(dx[lags - j:lags - j + nobs])
    cols.append(np.ones(nobs))
    return dx[lags:], np.column_stack(cols)


def adf_test(x: np.ndarray) -> dict:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC on a common sample."""
    n = len(x)
    max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    empty = {"n": n, "used_lag": None, "statistic": None, "p_value": None,
             "crit_1": None, "crit_5": None, "crit_10": None}
    if n < max_lag + 3 or np.ptp(x) == 0:
        return empty
    y_all, x_all = _adf_design(x, max_lag)
    nobs = len(y_all)
    # the triangle of one decomposition has the residuals of all regressions on some of the columns
    triangle = np.linalg.qr(np.column_stack([x_all, y_all]), mode="r")
    best = None
    for p in range(0, max_lag + 1):
        cols = list(range(0, p + 1)) + [x_all.shape[1] - 1]
        _, ssr = _ols(triangle[:, -1], triangle[:, cols])
        k = len(cols)
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return empty
    p = best[1]
    y, xm = _adf_design(x, p)
    beta, ssr = _ols(y, xm)
    dof = len(y) - xm.shape[1]
    if dof <= 0:
        return empty
    sigma2 = ssr / dof
    try:
        cov = sigma2 * np.linalg.inv(xm.T @ xm)
    except np.linalg.LinAlgError:
        return empty
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    stat = float(beta[0] / se)
    out = {"n": n, "used_lag": p, "statistic": stat, "p_value": adf_pvalue(stat)}
    out.update(adf_critical(len(y)))
    return out


ADF_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("used_lag", T.IntegerType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("crit_1", T.DoubleType()),
    T.StructField("crit_5", T.DoubleType()), T.StructField("crit_10", T.DoubleType())])


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("slot")
    r = adf_test(pdf["value"].to_numpy(dtype=float))
    r["series_id"] = pdf["series_id"].iat[0]
    return pd.DataFrame([r]).astype({"used_lag": "Int32", "n": "int64"})[[f.name for f in ADF_SCHEMA.fields]]


def stationarity_test(series: DataFrame, alpha: float = 0.05) -> DataFrame:
    """ADF statistic, MacKinnon p-value and critical values per series; stationary when p <= alpha."""
    s = series.select("series_id", slot_index().alias("slot"), "value")
    out = s.groupBy("series_id").applyInPandas(_adf_group, ADF_SCHEMA)
    return out.withColumn("stationary", F.col("p_value") <= alpha)
