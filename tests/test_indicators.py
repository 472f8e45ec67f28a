"""Indicators against worked values, edge fixtures and pandas recursions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import indicators as ind

BARS_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume double"
D0 = dt.date(2024, 1, 1)


def _bars(spark, closes, symbol="AAA", volumes=None, start=D0, step=1, flat=False):
    rows = []
    for i, c in enumerate(closes):
        c = float(c)
        v = 100.0 if volumes is None else float(volumes[i])
        hi, lo = (c, c) if flat else (c + 1.0, c - 1.0)
        rows.append((symbol, start + dt.timedelta(days=i * step), c, hi, lo, float(c), v))
    return spark.createDataFrame(rows, BARS_SCHEMA)


def _col(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").select(name).collect()]


def test_worked_values_with_window_three(spark):
    df = _bars(spark, [10.0, 11.0, 12.0, 11.0, 13.0])
    df = ind.add_returns(df)
    df = ind.add_moving_average(df, (3,))
    df = ind.add_rsi(df, 3)
    df = ind.add_ema(df, {"e3": 3})
    r = _col(df, "returns")
    assert r[0] is None and math.isclose(r[1], 0.1) and math.isclose(r[3], -1 / 12)
    assert _col(df, "ma_3")[:2] == [None, None] and math.isclose(_col(df, "ma_3")[3], 34 / 3)
    rsi = _col(df, "rsi")
    assert rsi[:2] == [None, None] and rsi[2] == 100.0
    assert math.isclose(rsi[3], 200 / 3) and math.isclose(rsi[4], 75.0)
    assert np.allclose(_col(df, "e3"), [10, 10.5, 11.25, 11.125, 12.0625])


def test_rising_closes_rsi_and_volatility_warmup(spark):
    df = ind.add_rolling_volatility(ind.add_rsi(_bars(spark, [float(c) for c in range(10, 50)])), (20,))
    rsi = _col(df, "rsi")
    assert all(v is None for v in rsi[:13]) and all(v == 100.0 for v in rsi[13:])
    vol = _col(df, "volatility_20")
    assert all(v is None for v in vol[:20]) and vol[20] is not None


def test_equal_closes_give_nulls_not_errors(spark):
    df = _bars(spark, [5.0] * 40)
    df = ind.add_bollinger(ind.add_rsi(df))
    assert all(v is None for v in _col(df, "rsi"))
    assert all(v is None for v in _col(df, "bollinger_position"))


def test_zero_volumes_make_volume_ratio_null(spark):
    vols = [100.0] * 10 + [0.0] * 10 + [100.0] * 5
    ratio = _col(ind.add_volume_ratio(_bars(spark, [10.0] * 25, volumes=vols)), "volume_ratio")
    assert ratio[19] is None and ratio[9] == 1.0


def test_flat_bar_is_dropped_by_advanced_and_kept_by_relative(spark):
    closes = [10.0 + (i % 7) for i in range(60)]
    df = _bars(spark, closes)
    rows = df.collect()
    flat_day = rows[40].date
    from pyspark.sql import functions as F
    df = df.withColumn("high", F.when(F.col("date") == flat_day, F.col("close")).otherwise(F.col("high"))) \
        .withColumn("low", F.when(F.col("date") == flat_day, F.col("close")).otherwise(F.col("low")))
    adv = {r.date for r in ind.advanced_features(df).collect()}
    rel = {r.date: r for r in ind.relative_features(df).collect()}
    assert flat_day not in adv and flat_day in rel
    assert rel[flat_day].price_position_eps == 0.0


def test_series_stay_apart_and_frames_count_rows(spark):
    a = _bars(spark, [float(x) for x in range(1, 31)], "AAA", step=3)
    b = _bars(spark, [float(x) * 2 for x in range(1, 31)], "BBB", step=1)
    both = a.unionByName(b).repartition(7)
    out = ind.add_moving_average(both, (5,)).collect()
    by = {(r.symbol, r.date): r.ma_5 for r in out}
    assert by[("AAA", D0 + dt.timedelta(days=3 * 4))] == 3.0
    assert by[("BBB", D0 + dt.timedelta(days=4))] == 6.0


def test_later_bars_never_change_earlier_values(spark):
    closes = list(np.random.default_rng(3).uniform(50, 60, 80))
    full = ind.add_macd(ind.add_rolling_volatility(_bars(spark, closes)))
    part = ind.add_macd(ind.add_rolling_volatility(_bars(spark, closes[:50])))
    f = full.orderBy("date").collect()[:50]
    p = part.orderBy("date").collect()
    for x, y in zip(f, p):
        for c in ("volatility_5", "macd", "signal"):
            assert (x[c] is None and y[c] is None) or math.isclose(x[c], y[c], rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("span", [3, 12, 26])
def test_block_scan_ema_matches_the_recursion(spark, span):
    rng = np.random.default_rng(span)
    closes = list(100 + np.cumsum(rng.normal(0, 1, 400)))
    df = ind.add_ema(_bars(spark, closes), {"e": span})
    got = _col(df, "e")
    want = pd.Series(closes).ewm(span=span, adjust=False).mean().tolist()
    assert np.allclose(got, want, rtol=1e-11, atol=1e-11)


def test_macd_signal_starts_at_first_macd(spark):
    closes = list(100 + np.cumsum(np.random.default_rng(9).normal(0, 1, 120)))
    rows = ind.add_macd(_bars(spark, closes)).orderBy("date").collect()
    s = pd.Series(closes)
    macd = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    sig = macd.ewm(span=9, adjust=False).mean()
    assert np.allclose([r.macd for r in rows], macd, atol=1e-10)
    assert np.allclose([r.signal for r in rows], sig, atol=1e-10)
    assert np.allclose([r.histogram for r in rows], macd - sig, atol=1e-10)


@pytest.mark.parametrize("features,means", [(ind.advanced_features, 4), (ind.relative_features, 3)])
def test_feature_sets_take_each_moving_average_once(spark, features, means):
    """Three means of closes and one of volumes, or two and one; the strength index has two of its own."""
    plan = features(_bars(spark, range(10, 50)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("avg(") == means + 2 * (features is ind.advanced_features)
