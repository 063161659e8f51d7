"""Per-series distribution statistics of a value column.

Input frames have ``series_id, date, period, value``. Everything is a grouped
aggregate by series (partial aggregation before the shuffle) or a join of
per-series parameters back to the rows. Percentiles are exact, with linear
interpolation at position p*(n-1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.normal import norm_ppf
from wattgrid.functions.slots import slot_index


def describe_series(series: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per series."""
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = series.groupBy("series_id").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max"))
    return agg.select("series_id", "count", "mean",
                      F.when(F.col("count") > 1, F.col("std")).alias("std"), "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def histogram(series: DataFrame, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each series' minimum to maximum.

    The maximum falls in the last bin; a constant series puts everything in
    bin 1 with lower = upper. Every bin is listed, empty ones with count 0.
    """
    stats = series.groupBy("series_id").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw_bin = F.floor((F.col("value") - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = (series.join(stats, "series_id").withColumn("bin", b)
              .groupBy("series_id", "bin").agg(F.count("*").alias("count")))
    grid = stats.select("series_id", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    const = F.col("_hi") == F.col("_lo")
    lower = F.when(const, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    upper = F.when(const, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * width)
    return (grid.join(counts, ["series_id", "bin"], "left")
            .select("series_id", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_summary(series: DataFrame) -> DataFrame:
    """Quartiles, whisker ends within 1.5 IQR, and the outlier count per series."""
    q = series.groupBy("series_id").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select("series_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    j = series.join(q, "series_id")
    agg = j.groupBy("series_id", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("outliers"))
    return agg.select("series_id", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                      "lower_whisker", "upper_whisker", "outliers")


def period_profile(series: DataFrame) -> DataFrame:
    """Distribution of the value by period of day, per series."""
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = series.groupBy("series_id", "period").agg(
        F.count("value").alias("count"), F.min("value").alias("min"), q.alias("_q"),
        F.max("value").alias("max"), F.avg("value").alias("mean"))
    return agg.select("series_id", "period", "count", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max", "mean")


def _skew_z(b2, n):
    """D'Agostino's skewness test statistic from population skewness b2."""
    y = b2 * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))


def _kurt_z(b2, n):
    """Anscombe-Glynn kurtosis test statistic from population (non-excess) kurtosis b2."""
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(
        (6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1 / 3.0))
    return F.when(denom != 0, (term1 - term2) / F.sqrt(2 / (9.0 * a)))


def moments(series: DataFrame) -> DataFrame:
    """n, mean and central moments m2, m3, m4 (population) per series, two-pass for accuracy."""
    mean = series.groupBy("series_id").agg(F.avg("value").alias("_mu"))
    d = F.col("value") - F.col("_mu")
    return (series.join(mean, "series_id").groupBy("series_id").agg(
        F.count("value").alias("n"), F.first("_mu").alias("mean"), F.avg(d * d).alias("m2"),
        F.avg(d * d * d).alias("m3"), F.avg(d * d * d * d).alias("m4")))


def normality_test(series: DataFrame, alpha: float = 0.05, min_n: int = 20) -> DataFrame:
    """D'Agostino-Pearson omnibus test per series (population skewness and kurtosis)."""
    m = moments(series)
    n = F.col("n").cast("double")
    ok = (F.col("n") >= min_n) & (F.col("m2") > 0)
    skew = F.col("m3") / F.pow(F.col("m2"), 1.5)
    kurt = F.col("m4") / (F.col("m2") * F.col("m2"))
    out = m.select("series_id", "n", F.when(ok, _skew_z(skew, n)).alias("z_skew"),
                   F.when(ok, _kurt_z(kurt, n)).alias("z_kurt"))
    stat = F.col("z_skew") * F.col("z_skew") + F.col("z_kurt") * F.col("z_kurt")
    out = out.withColumn("statistic", stat).withColumn("p_value", F.exp(-F.col("statistic") / 2))
    return out.withColumn("gaussian", F.col("p_value") > alpha)


def qq_points(series: DataFrame) -> DataFrame:
    """Sorted values against standard normal quantiles at i/(n+1)."""
    w = Window.partitionBy("series_id").orderBy("value", "date", "period")
    s = (series.withColumn("rank", F.row_number().over(w).cast("long"))
         .withColumn("_n", F.count("*").over(Window.partitionBy("series_id"))))
    return s.select("series_id", "rank", norm_ppf(F.col("rank") / (F.col("_n") + 1)).alias("theoretical"),
                    F.col("value").alias("sample"))


def _fit_rows(series: DataFrame, fit_rows: str) -> DataFrame:
    if fit_rows == "all":
        return series
    if fit_rows != "train":
        raise ValueError("fit_rows is 'all' or 'train'")
    w = Window.partitionBy("series_id").orderBy(slot_index())
    s = (series.withColumn("_rn", F.row_number().over(w))
         .withColumn("_n", F.count("*").over(Window.partitionBy("series_id"))))
    return s.where(F.col("_rn") <= F.floor(F.col("_n") * 3 / F.lit(4)))


def standard_params(series: DataFrame, fit_rows: str = "all") -> DataFrame:
    """centre = mean, scale = population deviation (0 counts as 1) per series."""
    p = _fit_rows(series, fit_rows).groupBy("series_id").agg(
        F.avg("value").alias("centre"), F.stddev_pop("value").alias("_sd"))
    return p.select("series_id", "centre",
                    F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))


def robust_params(series: DataFrame, fit_rows: str = "all") -> DataFrame:
    """centre = median, scale = q75 - q25 (0 counts as 1) per series."""
    p = _fit_rows(series, fit_rows).groupBy("series_id").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return p.select("series_id", F.col("_q")[1].alias("centre"),
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def apply_scale(series: DataFrame, params: DataFrame) -> DataFrame:
    """scaled = (value - centre) / scale, keeping the parameters to invert it."""
    return series.join(params, "series_id").select(
        "series_id", "date", "period", "value",
        ((F.col("value") - F.col("centre")) / F.col("scale")).alias("scaled"), "centre", "scale")


def inverse_scale(scaled, centre="centre", scale="scale"):
    """value = scaled * scale + centre."""
    c = lambda x: F.col(x) if isinstance(x, str) else x
    return c(scaled) * c(scale) + c(centre)


KDE_GRID = 200


def _kde_partials(batches):
    """Per partition: partial kernel sums of each (series, variant) on its grid."""
    import numpy as np
    import pandas as pd

    for pdf in batches:
        if pdf.empty:
            continue
        out = []
        for (sid, variant), g in pdf.groupby(["series_id", "variant"], sort=False):
            h, lo, hi = g["_h"].iat[0], g["_lo"].iat[0], g["_hi"].iat[0]
            grid = np.linspace(lo, hi, KDE_GRID)
            v = g["x"].to_numpy()
            acc = np.zeros(KDE_GRID)
            for start in range(0, len(v), 4096):
                z = (grid[:, None] - v[None, start:start + 4096]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=1)
            out.append(pd.DataFrame({"series_id": sid, "variant": variant,
                                     "point": np.arange(1, KDE_GRID + 1, dtype="int32"),
                                     "x": grid, "partial": acc}))
        if out:
            yield pd.concat(out, ignore_index=True)


def kernel_density(series: DataFrame) -> DataFrame:
    """Gaussian kernel density of raw and robust-scaled values on a 200-point grid.

    Bandwidth h = s * n^(-1/5) with s the sample deviation. Per-series
    parameters are aggregated in Spark and joined to the rows; each task sums
    the kernels of its own rows with NumPy and only the 200 partial sums per
    series and task are shuffled and added up.
    """
    q = series.groupBy("series_id").agg(
        F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    q = q.withColumn("_iqr", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)).withColumn("_med", F.col("_q")[1])
    variants = F.explode(F.array(
        F.struct(F.lit("raw").alias("variant"), F.lit(0.0).alias("_c"), F.lit(1.0).alias("_sc")),
        F.struct(F.lit("robust").alias("variant"), F.col("_med").alias("_c"), F.col("_iqr").alias("_sc"))))
    params = q.select("series_id", "_n", "_s", "_min", "_max", variants.alias("_v")).select(
        "series_id", "_n", "_min", "_max", "_v.variant", "_v._c", "_v._sc",
        (F.col("_s") / F.col("_v._sc")).alias("_sv"))
    h = F.col("_sv") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    params = params.withColumn("_h", h)
    lo = (F.col("_min") - F.col("_c")) / F.col("_sc") - 3 * F.col("_h")
    hi = (F.col("_max") - F.col("_c")) / F.col("_sc") + 3 * F.col("_h")
    params = params.select("series_id", "variant", "_n", "_c", "_sc", "_h", lo.alias("_lo"), hi.alias("_hi"),
                           "_min", "_max")
    rows = series.join(params.drop("_min", "_max"), "series_id").select(
        "series_id", "variant", ((F.col("value") - F.col("_c")) / F.col("_sc")).alias("x"),
        "_h", "_lo", "_hi")
    schema = T.StructType([
        T.StructField("series_id", T.StringType()), T.StructField("variant", T.StringType()),
        T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("partial", T.DoubleType())])
    partial = rows.mapInPandas(_kde_partials, schema)
    sums = partial.groupBy("series_id", "variant", "point").agg(
        F.first("x").alias("x"), F.sum("partial").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    # grid positions are recomputed from the parameters so every task agrees on x
    x = F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / (KDE_GRID - 1)
    return sums.join(params, ["series_id", "variant"]).select(
        "series_id", "variant", "point", F.when(F.col("point") == KDE_GRID, F.col("_hi")).otherwise(x).alias("x"),
        (F.col("_sum") / norm).alias("density"))
