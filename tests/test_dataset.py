"""Scalers, windows, splits and batches against the worked values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import dataset as ds

D0 = dt.date(2024, 1, 1)


def _rows(spark, closes, symbol="AAA"):
    return spark.createDataFrame([(symbol, D0 + dt.timedelta(days=i), float(c), float(c) * 2)
                                  for i, c in enumerate(closes)], "symbol string, date date, close double, other double")


def test_sliding_windows_worked_example(spark):
    w = ds.sliding_windows(_rows(spark, [10, 11, 12, 11, 13]), ["close"], "close", 2).orderBy("target_date").collect()
    assert [[v[0] for v in r.x] for r in w] == [[10, 11], [11, 12], [12, 11]]
    assert [r.y for r in w] == [12, 11, 13]


def test_horizon_windows_worked_example(spark):
    w = ds.sliding_windows(_rows(spark, [10, 11, 12, 11, 13]), ["close"], "close", 2, horizon=2) \
        .orderBy("target_date").collect()
    assert [[v[0] for v in r.x] for r in w] == [[10, 11], [11, 12]]
    assert [r.y for r in w] == [11, 13]
    assert w[0].target_date == D0 + dt.timedelta(days=3)


@pytest.mark.parametrize("n,length", [(1, 3), (3, 3), (4, 3)])
def test_short_series_window_counts(spark, n, length):
    assert ds.sliding_windows(_rows(spark, range(n)), ["close"], "close", length).count() == max(0, n - length)


def _split_counts(spark, n, rule):
    wins = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i)) for i in range(n)], "symbol string, target_date date")
    out = ds.chronological_split(wins, rule, 0.2, 0.1).orderBy("target_date").collect()
    labels = [r.split for r in out]
    assert labels == sorted(labels, key=["train", "val", "test"].index)
    return labels.count("train"), labels.count("val"), labels.count("test")


def test_split_sizes(spark):
    assert _split_counts(spark, 99, "floor") == (69, 9, 21)
    assert _split_counts(spark, 90, "floor") == (63, 9, 18)
    assert _split_counts(spark, 99, "ceil") == (69, 10, 20)


def test_batches_in_time_order_and_shuffled(spark):
    wins = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), "train" if i < 150 else "val")
                                  for i in range(170)], "symbol string, target_date date, split string")
    plain = ds.assign_batches(wins, 64).orderBy("target_date").collect()
    assert [r.batch_id for r in plain][:150] == [i // 64 for i in range(150)]
    assert [r.batch_id for r in plain][150:] == [0] * 20
    shuffled = ds.assign_batches(wins, 64, shuffle_train=True, seed=7).collect()
    sizes = {}
    for r in shuffled:
        if r.split == "train":
            sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert sorted(sizes.values()) == [22, 64, 64]
    again = ds.assign_batches(wins.repartition(5), 64, shuffle_train=True, seed=7).collect()
    assert {(r.target_date, r.batch_id) for r in again} == {(r.target_date, r.batch_id) for r in shuffled}


def test_minmax_and_robust_scalers_and_inverse(spark):
    rng = np.random.default_rng(0)
    vals = rng.normal(10, 2, 41)
    df = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), float(v), 5.0) for i, v in enumerate(vals)],
                               "symbol string, date date, x double, flat double")
    mm = {r.feature: r for r in ds.fit_minmax(df, ["x", "flat"]).collect()}
    assert math.isclose(mm["x"].center, vals.min()) and math.isclose(mm["x"].scale, vals.max() - vals.min())
    assert mm["flat"].scale == 1.0
    rb = {r.feature: r for r in ds.fit_robust(df, ["x"]).collect()}
    q1, q2, q3 = np.percentile(vals, [25, 50, 75])
    assert math.isclose(rb["x"].center, q2) and math.isclose(rb["x"].scale, q3 - q1)
    scaler = ds.fit_minmax(df, ["x"])
    scaled = ds.scale_long(df, scaler, ["x"])
    back = ds.inverse_scale(scaled, scaler).collect()
    for r in back:
        assert math.isclose(r.restored, r.value, rel_tol=1e-12)
        assert 0.0 <= r.scaled <= 1.0


def test_robust_scalers_sort_values_instead_of_counting_them(spark):
    values = {"AAA": [3.0, None, 1.0, 1.0, 7.5, 2.25], "BBB": [4.0], "CCC": [None], "DDD": [float("inf"), float("inf"), 1.0],
              "EEE": [0.1, 0.2, 0.3, float("nan")]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "symbol string, x double")
    quartiles = df.groupBy("symbol").agg(F.percentile("x", F.array(*map(F.lit, ds.QUARTILES))).alias("q")).collect()
    fitted = ds.fit_robust(df, ["x"])
    assert {r.symbol: str(r.center) for r in fitted.collect()} == {r.symbol: str(r.q[1] if r.q else None) for r in quartiles}
    assert "percentile" not in fitted._jdf.queryExecution().toString()


@pytest.mark.parametrize("rule,horizon,shuffle", [("floor", 1, False), ("ceil", 1, True), ("floor", 3, True)])
def test_one_pass_training_windows_equal_the_three_steps(spark, rule, horizon, shuffle):
    rng = np.random.default_rng(4)
    rows = []
    for sym, n in (("AAA", 120), ("BBB", 37), ("CCC", 6)):
        rows += [(sym, D0 + dt.timedelta(days=i), float(v), float(v) * 2) for i, v in enumerate(rng.normal(0, 1, n))]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, other double")
    one = ds.training_windows(df, ["close", "other"], "close", 5, horizon, rule, 0.2, 0.1, 8, shuffle, 3)
    steps = ds.assign_batches(ds.chronological_split(
        ds.sliding_windows(df, ["close", "other"], "close", 5, horizon), rule, 0.2, 0.1), 8, shuffle, 3)
    key = ["symbol", "target_date", "x", "y", "split", "batch_id"]
    a = sorted(tuple(map(lambda v: tuple(map(tuple, v)) if isinstance(v, list) else v, r)) for r in one.select(*key).collect())
    b = sorted(tuple(map(lambda v: tuple(map(tuple, v)) if isinstance(v, list) else v, r)) for r in steps.select(*key).collect())
    assert a == b and len(a) == (120 - 5 - horizon + 1) + (37 - 5 - horizon + 1) + max(0, 6 - 5 - horizon + 1)
