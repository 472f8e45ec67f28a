"""Exploratory analysis jobs: per-symbol statistics and the tables behind charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import indicators as ind
from tickframe.operators import stats
from tickframe.operators.series import blocked
from tickframe.plans.market import load_bars
from tickframe.session import write_table


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with their daily simple return (computed in row blocks of each series)."""
    return blocked(load_bars(spark, data_dir), lambda df, keys: ind.add_returns(df, keys=keys), 1)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.series_summary(load_bars(spark, data_dir))


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.return_stats(load_returns(spark, data_dir))


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.return_moments(load_returns(spark, data_dir))


def extreme_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.extreme_returns(load_returns(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.return_histogram(load_returns(spark, data_dir), 50)


def volatility_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    vol = blocked(load_bars(spark, data_dir),
                  lambda df, keys: ind.add_annualized_volatility(df, (21,), keys=keys), 21)
    return stats.value_histogram(vol, "vol_21", 30)


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_histogram(load_bars(spark, data_dir), "close", 50)


def normal_fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.normal_fit_curve(load_returns(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.qq_points(load_returns(spark, data_dir))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.autocorrelation(load_returns(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(load_returns(spark, data_dir))


def price_volume_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_volume_regression(load_bars(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_trend(load_bars(spark, data_dir))


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_box_stats(load_bars(spark, data_dir))


def polynomial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.polynomial_trend(load_bars(spark, data_dir))


def price_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_kde(load_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(load_returns(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str, benchmark: str = "IDXM0") -> DataFrame:
    return stats.benchmark_beta(load_returns(spark, data_dir), benchmark)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_columns(load_bars(spark, data_dir))


EDA_COLUMNS = ["symbol", "n_bars", "first_date", "last_date", "span_days", "min_close",
               "max_close", "mean_close", "last_close", "n_returns", "mean_return", "std_return",
               "annual_return", "annual_volatility", "sharpe", "skewness", "kurtosis",
               "max_return", "max_date", "min_return", "min_date"]


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis job.

    Returns are computed once and persisted; every chart table (return
    histogram, normal fit, QQ points, autocorrelation, volatility, indicators,
    correlations) is written from them, and the one-row-per-symbol summary is
    returned.
    """
    rets = load_returns(spark, data_dir).persist()
    try:
        charts = {
            "return_histogram": stats.return_histogram(rets, 50),
            "normal_fit": stats.normal_fit_curve(rets),
            "qq_points": stats.qq_points(rets),
            "autocorrelation": stats.autocorrelation(rets),
            "volatility": ind.add_annualized_volatility(rets).select(
                "symbol", "date", "vol_5", "vol_10", "vol_21", "vol_63"),
            "indicators": ind.add_macd(ind.add_rsi(ind.add_bollinger(
                ind.add_moving_average(rets)))).select(
                "symbol", "date", "close", "ma_5", "ma_10", "ma_20", "ma_50", "ma_200",
                "bb_middle", "bb_upper", "bb_lower", "rsi", "macd", "signal", "histogram"),
            "correlations": stats.correlation_matrix(rets),
        }
        for name, table in charts.items():
            write_table(table, data_dir, f"eda/{name}")
        summary = stats.series_summary(rets)
        joined = (summary
                  .join(stats.return_stats(rets), "symbol", "left")
                  .join(stats.return_moments(rets).drop("n_returns"), "symbol", "left")
                  .join(stats.extreme_returns(rets), "symbol", "left"))
        return write_table(joined.select(*EDA_COLUMNS), data_dir, "eda/summary")
    finally:
        rets.unpersist()
