"""Fits inside tasks against direct calculations over all windows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import dataset as ds
from tickframe.operators import fitting

FEATURES, LENGTH = ["a", "b"], 4


def made_up_series(n=700, symbols=("AAA", "BBB"), seed=1) -> pd.DataFrame:
    """Random rows made up for these tests, on weekdays from 2020 on."""
    rng = np.random.default_rng(seed)
    days = pd.bdate_range("2020-01-01", periods=n + 1).date
    parts = []
    for k, symbol in enumerate(symbols):
        size = n - n // 5 * k
        a, b = rng.normal(size=size).cumsum() * 0.1 + 50, rng.uniform(size=size) * (k + 1)
        parts.append(pd.DataFrame({"symbol": symbol, "date": days[:size], "known": days[1:size + 1], "a": a, "b": b,
                                   "y": np.r_[0, a[:-1] - 50] * 0.3 + rng.normal(size=size) * 0.1}))
    return pd.concat(parts, ignore_index=True)


def windows(rows: pd.DataFrame, length=LENGTH) -> tuple[np.ndarray, np.ndarray]:
    values = rows[FEATURES].to_numpy()
    x = np.array([values[i - length:i].ravel() for i in range(length, len(rows))])
    return x, rows["y"].to_numpy()[length:]


def direct_ridge(x, y, alpha):
    design = np.c_[x, np.ones(len(x))]
    penalty = np.diag([alpha] * x.shape[1] + [0.0])
    weights = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    return lambda v: np.c_[v, np.ones(len(v))] @ weights


def frame(spark, rows):
    return spark.createDataFrame(rows.sample(frac=1, random_state=2)).repartition(3)


@pytest.mark.parametrize("n", [1, 2, 5, 300])
def test_window_sums_equal_those_of_copied_windows(n):
    rng = np.random.default_rng(n)
    x, y, origin = fitting.cut_windows(rng.normal(size=(n + 30, 7)) + 3, 30), rng.normal(size=n), rng.normal(size=7)
    v = x.reshape(n, -1) - np.tile(origin, 30)
    for copy in (x, x.copy()):
        for found, expected in zip(fitting.window_sums(copy, y, origin), (v.sum(axis=0), v.T @ y, v.T @ v), strict=True):
            assert np.allclose(found, expected, rtol=1e-10, atol=1e-9)


def test_ridge_fits_overlapping_windows_without_copying_them():
    import tracemalloc

    rows = np.random.default_rng(3).normal(size=(20_000, 3))
    x = fitting.cut_windows(rows, 60)
    tracemalloc.start()
    model = fitting.ridge(1.0)(x, x[:, -1, 0] * 2 + 1, x[:0], np.zeros(0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(model(x), x[:, -1, 0] * 2 + 1, atol=1e-2)
    assert peak < x.size * 8 / 4


def test_own_fit_function_gets_one_series_training_and_validation_windows(spark):
    rows = made_up_series()

    def last_value_plus_counts(x, y, val_x, val_y):
        sizes = len(x) * 1000 + len(val_x)
        assert x.shape[1:] == (LENGTH, 2) and len(y) == len(x) and len(val_y) == len(val_x)
        return lambda w: w[:, -1, 0] + sizes

    fits = {"own": last_value_plus_counts, "mean": fitting.mean_label, "ridge": fitting.ridge(0.5)}
    found = fitting.fit_series(frame(spark, rows), FEATURES, "y", LENGTH, 0.2, 0.1, fits, carry=["y"]).toPandas()
    for symbol, series in rows.groupby("symbol"):
        x, y = windows(series)
        n_train, n_val = int(len(y) * (1 - 0.2 - 0.1)), int(len(y) * 0.1)
        expected = {"own": x[:, -2] + n_train * 1000 + n_val, "mean": np.full(len(y), y[:n_train].mean()),
                    "ridge": direct_ridge(x[:n_train], y[:n_train], 0.5)(x)}
        for model, values in expected.items():
            got = found[(found.symbol == symbol) & (found.model == model)].sort_values("target_date")
            assert np.allclose(got.y_pred, values, rtol=1e-8)
            assert np.array_equal(got.y, y) and set(got.n_train) == {n_train}
            assert got.split.tolist() == ["train"] * n_train + ["val"] * n_val + ["test"] * (len(y) - n_train - n_val)


def test_walk_forward_equals_separate_fits(spark):
    rows = made_up_series()
    found = fitting.walk_forward(frame(spark, rows), FEATURES, "y", "known", LENGTH, 1.0).toPandas()
    expected = []
    for symbol, series in rows.groupby("symbol"):
        x, y = windows(series)
        dates, known = series["date"].to_numpy()[LENGTH:], series["known"].to_numpy()[LENGTH:]
        for year in (2020, 2021, 2022):
            train, test = known < dt.date(year, 1, 1), np.array([d.year == year for d in dates])
            if not train.any() or not test.any():
                continue
            inside = series[FEATURES].to_numpy()[:train.sum() + LENGTH - 1]
            scale = np.tile(inside.max(0) - inside.min(0), LENGTH)
            low, high = y[train].min(), y[train].max()
            predict = direct_ridge(x[train] / scale, (y[train] - low) / (high - low), 1.0)
            error = predict(x[test] / scale) * (high - low) + low - y[test]
            expected.append((symbol, year, train.sum(), test.sum(), (error ** 2).mean(), 1 - (error ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum(),
                             ((y[test] - y[train].mean()) ** 2).mean()))
    found = found.sort_values(["symbol", "year"])
    assert found[["symbol", "year", "n_train", "n_test"]].values.tolist() == [list(e[:4]) for e in expected]
    assert np.allclose(found[["mse", "r2", "mean_mse"]], [e[4:] for e in expected], rtol=1e-7)


def test_later_rows_never_change_an_earlier_year(spark):
    rows = made_up_series()
    later = rows.copy()
    changed = np.array([d >= dt.date(2022, 1, 1) for d in later["date"]])
    later.loc[changed, ["a", "b", "y"]] *= 7
    before, after = (fitting.walk_forward(frame(spark, r), FEATURES, "y", "known", LENGTH, 1.0).where("year < 2022")
                     .orderBy("symbol", "year").collect() for r in (rows, later))
    assert before and before == after


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_pooled_ridge_equals_one_fit_over_all_windows(spark, batch):
    rows = made_up_series(60 if batch == "3" else 700, ("AAA", "BBB", "CCC"))
    rows["used"] = np.random.default_rng(3).random(len(rows)) < 0.7
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        (model,) = fitting.pooled_ridge(frame(spark, rows), FEATURES, "y", LENGTH, 2.0, "used").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    parts = [(*windows(series), series["used"].to_numpy()[LENGTH:]) for _, series in rows.groupby("symbol") if len(series) > LENGTH]
    x, y = (np.concatenate([part[i][part[2]] for part in parts]) for i in (0, 1))
    assert model.n_train == len(y)
    assert np.allclose(fitting.LinearModel(model.coef, model.intercept)(x), direct_ridge(x, y, 2.0)(x), rtol=1e-7, atol=1e-9)


def test_training_scaler_sees_only_training_windows(spark):
    rows = made_up_series(100, ("AAA",))
    short = made_up_series(LENGTH + 1, ("CCC",))
    seen = ds.training_only(frame(spark, pd.concat([rows, short])), FEATURES, "y", LENGTH, 0.2, 0.1)
    fit = {(r.symbol, r.feature): (r.center, r.center + r.scale) for r in ds.fit_minmax(seen, [*FEATURES, "y"]).collect()}
    n_train = int(96 * (1 - 0.2 - 0.1))
    inside, labels = rows[:n_train + LENGTH - 1], rows["y"][LENGTH:n_train + LENGTH]
    expected = {("AAA", c): (inside[c].min(), inside[c].max()) for c in FEATURES} | {("AAA", "y"): (labels.min(), labels.max())}
    assert fit.keys() == expected.keys()
    assert all(np.allclose(fit[k], expected[k]) for k in fit)
