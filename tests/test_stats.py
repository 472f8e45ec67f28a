"""Per-series statistics against NumPy, pandas and the standard library."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import stats

RETS_SCHEMA = "symbol string, date date, returns double"
D0 = dt.date(2024, 1, 1)


def _rets(spark, values, symbol="AAA"):
    rows = [(symbol, D0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RETS_SCHEMA)


def _sample(n=300, seed=0):
    return list(np.random.default_rng(seed).standard_t(4, n) * 0.01)


def test_moments_match_pandas_bias_corrected(spark):
    values = _sample()
    (row,) = stats.return_moments(_rets(spark, [None] + values)).collect()
    s = pd.Series(values)
    assert row.n_returns == len(values)
    assert math.isclose(row.skewness, s.skew(), rel_tol=1e-9)
    assert math.isclose(row.kurtosis, s.kurt(), rel_tol=1e-9)


def test_moments_of_constant_and_short_samples(spark):
    (flat,) = stats.return_moments(_rets(spark, [0.01] * 10)).collect()
    assert flat.skewness == 0.0 and flat.kurtosis == 0.0
    (short,) = stats.return_moments(_rets(spark, [0.01, 0.02, 0.05])).collect()
    assert short.skewness is not None and short.kurtosis is None


def test_return_stats_and_sharpe(spark):
    values = _sample(seed=1)
    (row,) = stats.return_stats(_rets(spark, values)).collect()
    s = pd.Series(values)
    assert math.isclose(row.std_return, s.std(), rel_tol=1e-12)
    assert math.isclose(row.sharpe, s.mean() / s.std() * math.sqrt(252), rel_tol=1e-9)
    (flat,) = stats.return_stats(_rets(spark, [0.0] * 5)).collect()
    assert flat.sharpe is None


def test_extremes_report_the_earliest_date_on_ties(spark):
    (row,) = stats.extreme_returns(_rets(spark, [None, 0.05, -0.02, 0.05, -0.02])).collect()
    assert row.max_return == 0.05 and row.max_date == D0 + dt.timedelta(days=1)
    assert row.min_return == -0.02 and row.min_date == D0 + dt.timedelta(days=2)


def test_histogram_matches_numpy_and_keeps_the_maximum(spark):
    values = _sample(seed=2)
    rows = sorted(stats.return_histogram(_rets(spark, values), 50).collect(), key=lambda r: r.bin)
    counts, edges = np.histogram(values, bins=50)
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r.bin_low for r in rows], edges[:-1])
    width = edges[1] - edges[0]
    assert np.allclose([r.density for r in rows], counts / (len(values) * width))


def test_histogram_widens_equal_bounds(spark):
    rows = sorted(stats.return_histogram(_rets(spark, [0.01] * 4), 50).collect(), key=lambda r: r.bin)
    assert len(rows) == 50 and math.isclose(rows[0].bin_low, -0.49) and sum(r["count"] for r in rows) == 4
    (full,) = [r for r in rows if r["count"]]
    assert full.bin_low <= 0.01 < full.bin_high


def test_normal_quantiles_match_the_standard_library(spark):
    from pyspark.sql import functions as F

    from tickframe.functions.columns import normal_quantile

    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", normal_quantile(F.col("p")).alias("z"))
    for r in df.collect():
        assert math.isclose(r.z, statistics.NormalDist().inv_cdf(r.p), rel_tol=1e-12, abs_tol=1e-12)


def test_qq_points_positions_and_line(spark):
    values = _sample(40, seed=4)
    rows = sorted(stats.qq_points(_rets(spark, values)).collect(), key=lambda r: r.i)
    m = len(values)
    last = 0.5 ** (1 / m)
    ps = [1 - last] + [(i - 0.3175) / (m + 0.365) for i in range(2, m)] + [last]
    nd = statistics.NormalDist()
    assert np.allclose([r.theoretical for r in rows], [nd.inv_cdf(p) for p in ps])
    assert [r.sample for r in rows] == sorted(values)
    slope, intercept = np.polyfit([r.theoretical for r in rows], sorted(values), 1)
    assert math.isclose(rows[0].slope, slope, rel_tol=1e-9)
    assert math.isclose(rows[0].intercept, intercept, rel_tol=1e-7, abs_tol=1e-12)


@pytest.mark.parametrize("block_rows", [65536, 50])
def test_autocorrelation_of_overlapping_pairs(spark, block_rows):
    values = _sample(100, seed=5)
    rows = {r.lag: r for r in stats.autocorrelation(_rets(spark, [None] + values), block_rows=block_rows).collect()}
    assert set(rows) == set(range(20))
    for k in (0, 1, 7, 19):
        want = 1.0 if k == 0 else np.corrcoef(values[k:], values[:-k])[0, 1]
        assert math.isclose(rows[k].acf, want, rel_tol=1e-9)
    assert math.isclose(rows[0].band, 1.96 / 10)


def test_polynomial_trend_matches_polyfit(spark):
    from pyspark.sql import functions as F

    closes = 100 + np.cumsum(np.random.default_rng(6).normal(0, 1, 90))
    bars = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, date date, close double")
    got = {r.power: r.coef for r in stats.polynomial_trend(bars).collect()}
    t = np.linspace(-1, 1, len(closes))
    want = np.polyfit(t, closes, 5)[::-1]
    assert np.allclose([got[k] for k in range(6)], want, rtol=1e-7, atol=1e-7)
    short = bars.where(F.col("date") < D0 + dt.timedelta(days=5))
    assert stats.polynomial_trend(short).count() == 0


def test_kde_matches_brute_force(spark):
    closes = np.random.default_rng(7).normal(50, 3, 60)
    bars = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, date date, close double")
    rows = sorted(stats.price_kde(bars).collect(), key=lambda r: r.i)
    h = closes.std(ddof=1) * len(closes) ** (-0.2)
    xs = np.linspace(closes.min(), closes.max(), 100)
    dens = [np.exp(-0.5 * ((x - closes) / h) ** 2).sum() / (len(closes) * h * math.sqrt(2 * math.pi)) for x in xs]
    assert np.allclose([r.x for r in rows], xs) and np.allclose([r.density for r in rows], dens)


def test_approximate_quantiles_within_rank_error(spark):
    values = _sample(500, seed=8)
    rows = stats.approx_quantiles(_rets(spark, values)).collect()
    arr = np.sort(values)
    m = len(arr)
    for r in rows:
        lo, hi = np.searchsorted(arr, r.value, "left"), np.searchsorted(arr, r.value, "right")
        assert r.value in values
        assert lo - 1 - 0.01 * m <= r.q * m <= hi + 1 + 0.01 * m


def test_correlations_are_null_for_constant_columns(spark):
    bars = spark.createDataFrame(
        [("AAA", D0 + dt.timedelta(days=i), 1.0, 2.0 + i, 0.5, 1.0 + i % 3, 10.0, None if i == 0 else 0.01 * i)
         for i in range(10)],
        "symbol string, date date, open double, high double, low double, close double, volume double, returns double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(bars).collect()}
    assert len(got) == 36
    assert got[("open", "high")] is None and got[("volume", "volume")] is None
    assert got[("high", "high")] == 1.0 and got[("high", "returns")] == got[("returns", "high")]


def test_value_ranks_are_exact_across_many_tasks(spark):
    rng = np.random.default_rng(12)
    rows = [("AAA", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(rng.normal(0, 1, 3000))]
    rows += [("BBB", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(rng.integers(0, 5, 40))]
    df = spark.createDataFrame(rows, RETS_SCHEMA).repartition(9)
    got = stats.value_ranks(df, "returns").collect()
    for sym in ("AAA", "BBB"):
        mine = sorted((r.i, r.returns) for r in got if r.symbol == sym)
        vals = sorted(r[2] for r in rows if r[0] == sym)
        assert [i for i, _ in mine] == list(range(1, len(vals) + 1))
        assert [v for _, v in mine] == vals
        assert {r.m for r in got if r.symbol == sym} == {len(vals)}
