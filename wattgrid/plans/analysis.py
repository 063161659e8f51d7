"""Analysis jobs over the net-demand series (NULL values left out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import series as ts
from wattgrid.operators import statistics as st
from wattgrid.operators import windows as win
from wattgrid.operators.readings import total_demand
from wattgrid.plans.demand import net_series
from wattgrid.functions.slots import slot_index
from wattgrid.session import work_dir
from wattgrid.sources.tables import read_table


def describe_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of each net-demand series."""
    return st.describe_series(net_series(spark, base_dir))


def demand_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each net-demand series."""
    return st.histogram(net_series(spark, base_dir), bins)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of each net-demand series."""
    return st.box_summary(net_series(spark, base_dir))


def period_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of net demand by period of day."""
    return st.period_profile(net_series(spark, base_dir))


def normality_test(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """D'Agostino-Pearson normality test of each net-demand series."""
    return st.normality_test(net_series(spark, base_dir), alpha)


def qq_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal quantile-quantile points of each net-demand series."""
    return st.qq_points(net_series(spark, base_dir))


def kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of each net-demand series before and after robust scaling."""
    return st.kernel_density(net_series(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str, fit_rows: str = "all") -> DataFrame:
    """Standard-scaled net demand with its parameters."""
    s = net_series(spark, base_dir)
    return st.apply_scale(s, st.standard_params(s, fit_rows))


def robust_scale(spark: SparkSession, base_dir: str, fit_rows: str = "all") -> DataFrame:
    """Robust-scaled net demand with its parameters."""
    s = net_series(spark, base_dir)
    return st.apply_scale(s, st.robust_params(s, fit_rows))


def autocorrelation(spark: SparkSession, base_dir: str, max_lag: int = 1599) -> DataFrame:
    """Row-count autocorrelation of each net-demand series at lags 1..max_lag."""
    return ts.autocorrelation(net_series(spark, base_dir), max_lag)


def best_lookback(spark: SparkSession, base_dir: str, min_lag: int = 10) -> DataFrame:
    """Suggested lookback per series: the lag above min_lag with the highest autocorrelation."""
    return ts.best_lookback(ts.autocorrelation(net_series(spark, base_dir)), min_lag)


def seasonal_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and weekly additive decomposition of each net-demand series."""
    return ts.seasonal_decompose(net_series(spark, base_dir))


def stationarity_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each net-demand series."""
    return ts.stationarity_test(net_series(spark, base_dir))


def demand_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole analysis job: one diagnostic row per net-demand series.

    The series feeds five branches, so it is checkpointed once to the shared
    work folder instead of re-reducing the raw readings in each branch.
    """
    work_dir(spark)
    s = net_series(spark, base_dir).checkpoint()
    desc = st.describe_series(s).select("series_id", "count", "mean", "std", "q50")
    acf = ts.autocorrelation(s)
    best = ts.best_lookback(acf, 10)
    seasonal = acf.where(F.col("lag").isin(48, 336)).groupBy("series_id").agg(
        F.max(F.when(F.col("lag") == 48, F.col("acf"))).alias("acf_48"),
        F.max(F.when(F.col("lag") == 336, F.col("acf"))).alias("acf_336"))
    normal = st.normality_test(s).select("series_id", F.col("p_value").alias("normal_p"))
    adf = ts.stationarity_test(s).select("series_id", F.col("statistic").alias("adf_statistic"),
                                         F.col("p_value").alias("adf_p_value"), "used_lag")
    out = (desc.join(best, "series_id", "left").join(seasonal, "series_id", "left")
           .join(normal, "series_id", "left").join(adf, "series_id", "left"))
    return out.select("series_id", "count", "mean", "std", "q50", "best_lag", "best_acf", "acf_48",
                      "acf_336", "normal_p", "adf_statistic", "adf_p_value", "used_lag")


def latest_slots(spark: SparkSession, base_dir: str, n: int = 336, target_date=None,
                 target_period=None) -> DataFrame:
    """The n latest total-demand readings of each series before its target slot."""
    from wattgrid.operators.readings import total_demand
    from wattgrid.sources.tables import read_table
    t = total_demand(read_table(spark, base_dir, "zone_demand"))
    return win.latest_slots(t, "total_demand", n, target_date, target_period)


def serving_window(spark: SparkSession, base_dir: str, lookback: int = 336, target_date=None,
                   target_period=None) -> DataFrame:
    """The latest net-demand values before each series' next slot, as one sample."""
    return win.serving_window(net_series(spark, base_dir), lookback, target_date, target_period)


def training_windows(spark: SparkSession, base_dir: str, lookback: int = 168) -> DataFrame:
    """Supervised windows of each net-demand series."""
    w = win.training_windows(net_series(spark, base_dir), lookback)
    return w.select("series_id", "date", "period", "features", F.col("value").alias("label"), "contiguous")


def split_by_ratio(spark: SparkSession, base_dir: str, lookback: int = 168) -> DataFrame:
    """75/10/rest split of each net-demand series with windows cut inside each split."""
    return win.split_by_ratio(net_series(spark, base_dir), lookback)


def split_windows(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Windows over each whole net-demand series, split by position afterwards."""
    return win.split_windows(net_series(spark, base_dir), lookback)


def split_by_units(spark: SparkSession, base_dir: str, lookback: int = 168) -> DataFrame:
    """Retraining split of each total-demand series into blocks of lookback+1 rows.

    Series too short to split give no rows; ``short_series`` lists them.
    """
    return win.split_by_units(_total_series(spark, base_dir), lookback)[0]


def short_series(spark: SparkSession, base_dir: str, lookback: int = 168) -> DataFrame:
    """Series with too few rows for the retraining split, with the rows they have and need."""
    return win.split_by_units(_total_series(spark, base_dir), lookback)[1]


def _total_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_demand(read_table(spark, base_dir, "zone_demand")).select(
        "series_id", "date", "period", F.col("total_demand").alias("value"))
