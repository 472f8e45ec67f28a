"""Ridge fitting and network scoring against brute-force NumPy."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np

from tickframe.operators import models as md
from tickframe.sources.tables import train_configs

D0 = dt.date(2015, 1, 1)
T0 = dt.datetime(2024, 1, 1)


def _windows(spark, n, length, feats, seed=0, symbol="AAA"):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (n, length, feats))
    y = x[:, -1, 0] * 0.5 + rng.normal(0, 0.01, n)
    rows = [(symbol, D0 + dt.timedelta(days=7 * i), x[i].tolist(), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, target_date date, x array<array<double>>, y double")
    return df, x, y


def test_ridge_fit_matches_closed_form(spark):
    df, x, y = _windows(spark, 300, 3, 4)
    (fit,) = md.fit_ridge(df, 1.0).collect()
    v = x.reshape(len(x), -1)
    vc, yc = v - v.mean(axis=0), y - y.mean()
    coef = np.linalg.solve(vc.T @ vc + np.eye(v.shape[1]), vc.T @ yc)
    assert fit.n_train == 300
    assert np.allclose(fit.coef, coef, rtol=1e-8, atol=1e-10)
    assert math.isclose(fit.intercept, y.mean() - v.mean(axis=0) @ coef, rel_tol=1e-8, abs_tol=1e-10)


def _lstm_weights(rng, feats, hidden, layers):
    tensors = []
    for k in range(layers):
        inp = feats if k == 0 else hidden
        for name, shape in ((f"lstm.weight_ih_l{k}", [4 * hidden, inp]), (f"lstm.weight_hh_l{k}", [4 * hidden, hidden]),
                            (f"lstm.bias_ih_l{k}", [4 * hidden]), (f"lstm.bias_hh_l{k}", [4 * hidden])):
            tensors.append({"name": name, "shape": shape,
                            "data": rng.normal(0, 0.3, int(np.prod(shape))).astype(np.float32).tolist()})
    tensors.append({"name": "fc.weight", "shape": [1, hidden], "data": rng.normal(0, 0.3, hidden).astype(np.float32).tolist()})
    tensors.append({"name": "fc.bias", "shape": [1], "data": [np.float32(0.05).item()]})
    return tensors


def _naive_lstm(seq, w):
    """Step-by-step LSTM for one window, straight from the gate equations."""
    def sig(z):
        return 1 / (1 + np.exp(-z))
    inp = seq
    k = 0
    while f"lstm.weight_ih_l{k}" in w:
        hidden = w[f"lstm.weight_hh_l{k}"].shape[1]
        h, c, outs = np.zeros(hidden), np.zeros(hidden), []
        for v in inp:
            z = w[f"lstm.weight_ih_l{k}"] @ v + w[f"lstm.bias_ih_l{k}"] + w[f"lstm.weight_hh_l{k}"] @ h + w[f"lstm.bias_hh_l{k}"]
            i, f, g, o = sig(z[:hidden]), sig(z[hidden:2 * hidden]), np.tanh(z[2 * hidden:3 * hidden]), sig(z[3 * hidden:])
            c = f * c + i * g
            h = o * np.tanh(c)
            outs.append(h)
        inp = outs
        k += 1
    return float(w["fc.weight"][0] @ inp[-1] + w["fc.bias"][0])


def _rows(spark, n, feats, seed=2, symbol="AAA"):
    """Made-up feature rows, one a week."""
    x = np.random.default_rng(seed).uniform(0, 1, (n, feats))
    days = [D0 + dt.timedelta(days=7 * i) for i in range(n)]
    names = [f"f{j}" for j in range(feats)]
    rows = [(symbol, day, *map(float, row)) for day, row in zip(days, x)]
    return spark.createDataFrame(rows, "symbol string, date date, " + ", ".join(f"{c} double" for c in names)), names, x, days


def test_lstm_forward_is_independent_of_batch_size():
    rng = np.random.default_rng(3)
    weights = md.weights_from_tensors(_lstm_weights(rng, 2, 4, 1))
    x = rng.uniform(0, 1, (9, 5, 2))
    whole = md.lstm_forward(x, weights)
    parts = np.concatenate([md.lstm_forward(x[:4], weights), md.lstm_forward(x[4:], weights)])
    assert np.allclose(whole, parts, rtol=0, atol=1e-14)


def test_conv1d_is_cross_correlation_with_same_padding():
    x = np.arange(10, dtype=float).reshape(1, 1, 10)
    w = np.array([[[1.0, 0.0, -1.0]]])
    out = md.conv1d(x, w, np.zeros(1))
    assert out.shape == (1, 1, 10)
    assert np.allclose(out[0, 0, 1:-1], -2.0) and out[0, 0, 0] == -1.0


def _seconds(job):
    """The shortest of three runs."""
    times = []
    for _ in range(3):
        start = time.perf_counter()
        job()
        times.append(time.perf_counter() - start)
    return min(times)


def test_a_wide_convolution_is_faster_than_adding_up_its_terms():
    rng = np.random.default_rng(6)
    x, w = rng.uniform(0, 1, (256, 64, 10)), rng.uniform(0, 1, (128, 64, 5))
    cols = np.lib.stride_tricks.sliding_window_view(np.pad(x, ((0, 0), (0, 0), (2, 2))), 5, axis=2)
    terms = np.einsum("bclk,ock->bol", cols, w)
    assert np.allclose(md.conv1d(x, w, np.zeros(128)), terms)
    assert _seconds(lambda: md.conv1d(x, w, np.zeros(128))) < _seconds(lambda: np.einsum("bclk,ock->bol", cols, w)) / 3


def test_the_last_backward_direction_takes_only_its_first_step(monkeypatch):
    rng, steps, layer = np.random.default_rng(7), [], md.lstm_layer
    shapes = {"batch_norm.weight": 4, "batch_norm.bias": 4, "batch_norm.running_mean": 4, "batch_norm.running_var": 4,
              "fc1.weight": (3, 4), "fc1.bias": 3, "fc2.weight": (1, 3), "fc2.bias": 1}
    for k, size in enumerate((3, 4)):
        for way in ("", "_reverse"):
            shapes |= {f"lstm.weight_ih_l{k}{way}": (8, size), f"lstm.weight_hh_l{k}{way}": (8, 2),
                       f"lstm.bias_ih_l{k}{way}": 8, f"lstm.bias_hh_l{k}{way}": 8}
    monkeypatch.setattr(md, "lstm_layer", lambda x, *a, **k: steps.append(x.shape[1]) or layer(x, *a, **k))
    md.bilstm_forward(rng.uniform(0, 1, (5, 6, 3)), {name: rng.uniform(0, 1, shape) for name, shape in shapes.items()})
    assert steps == [6, 6, 6, 1]
