"""Saved networks: completeness checks and scores against step-by-step calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tickframe.operators import models as md
from tickframe.plans import modeling
from tickframe.session import latest_path
from tickframe.sources import networks

T0 = dt.datetime(2024, 1, 1)


def weights(kind, feats, length, seed=0, hidden=3, filters=(2, 3, 4)):
    """Small random weights, made up for these tests, under the names that saves use."""
    rng = np.random.default_rng(seed)
    shapes = {}
    if kind == "bilstm":
        for k in range(3):
            for way in ("", "_reverse"):
                shapes |= {f"lstm.weight_ih_l{k}{way}": (4 * hidden, feats if k == 0 else 2 * hidden),
                           f"lstm.weight_hh_l{k}{way}": (4 * hidden, hidden), f"lstm.bias_ih_l{k}{way}": (4 * hidden,),
                           f"lstm.bias_hh_l{k}{way}": (4 * hidden,)}
        norms = {"batch_norm": 2 * hidden}
        shapes |= {"fc1.weight": (hidden, 2 * hidden), "fc1.bias": (hidden,), "fc2.weight": (1, hidden), "fc2.bias": (1,)}
    else:
        sizes = [feats, *filters]
        for b, width in enumerate((3, 5, 7)):
            shapes |= {f"conv_blocks.{b}.0.weight": (sizes[b + 1], sizes[b], width), f"conv_blocks.{b}.0.bias": (sizes[b + 1],)}
        norms = {f"conv_blocks.{b}.1": n for b, n in enumerate(filters)}
        flat = filters[-1] * (length // 8)
        for j, (out, size) in zip((0, 3, 6), ((5, flat), (4, 5), (1, 4))):
            shapes |= {f"fc_layers.{j}.weight": (out, size), f"fc_layers.{j}.bias": (out,)}
    shapes |= {f"{name}.{part}": (n,) for name, n in norms.items() for part in networks.NORM}
    out = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    # Saves hold single precision.
    return {name: (np.abs(v) + 0.5 if name.endswith("running_var") else v).astype(np.float32).astype(float) for name, v in out.items()}


def norm(v, w, name):
    return (v - w[f"{name}.running_mean"]) / np.sqrt(w[f"{name}.running_var"] + 1e-5) * w[f"{name}.weight"] + w[f"{name}.bias"]


def step_by_step_bilstm(seq, w):
    def sig(z):
        return 1 / (1 + np.exp(-z))

    for k in range(3):
        ways = []
        for way, steps in (("", seq), ("_reverse", seq[::-1])):
            n = w[f"lstm.weight_hh_l{k}{way}"].shape[1]
            h, c, out = np.zeros(n), np.zeros(n), []
            for v in steps:
                z = (w[f"lstm.weight_ih_l{k}{way}"] @ v + w[f"lstm.bias_ih_l{k}{way}"]
                     + w[f"lstm.weight_hh_l{k}{way}"] @ h + w[f"lstm.bias_hh_l{k}{way}"])
                i, f, g, o = z[:n], z[n:2 * n], z[2 * n:3 * n], z[3 * n:]
                c = sig(f) * c + sig(i) * np.tanh(g)
                h = sig(o) * np.tanh(c)
                out.append(h)
            ways.append(out if way == "" else out[::-1])
        seq = [np.r_[a, b] for a, b in zip(*ways)]
    v = np.maximum(w["fc1.weight"] @ norm(seq[-1], w, "batch_norm") + w["fc1.bias"], 0)
    return float(w["fc2.weight"][0] @ v + w["fc2.bias"][0])


def step_by_step_cnn(seq, w):
    h = [list(channel) for channel in np.array(seq).T]
    for b in range(3):
        kernel, bias = w[f"conv_blocks.{b}.0.weight"], w[f"conv_blocks.{b}.0.bias"]
        half, steps = kernel.shape[2] // 2, len(h[0])
        out = np.zeros((len(kernel), steps))
        for f in range(len(kernel)):
            for t in range(steps):
                out[f, t] = bias[f] + sum(kernel[f, c, j] * h[c][t + j - half] for c in range(len(h))
                                          for j in range(kernel.shape[2]) if 0 <= t + j - half < steps)
        out = np.maximum(norm(out.T, w, f"conv_blocks.{b}.1").T, 0)
        h = [[max(row[t], row[t + 1]) for t in range(0, steps - 1, 2)] for row in out]
    v = np.ravel(h)
    for j in (0, 3, 6):
        v = w[f"fc_layers.{j}.weight"] @ v + w[f"fc_layers.{j}.bias"]
        v = v if j == 6 else np.maximum(v, 0)
    return float(v[0])


def tensors(w):
    return [{"name": n, "shape": list(v.shape), "data": v.ravel().tolist()} for n, v in w.items()]


def test_unknown_tensor_names_are_an_error():
    with pytest.raises(ValueError):
        md.cnn_forward(np.zeros((1, 8, 2)), {"conv0.weight": np.zeros((1, 2, 3))})


def test_given_networks_forecast_prices(spark, small_dir):
    rows = modeling.network_price_forecast(spark, small_dir).toPandas()
    assert set(rows.model) == {"bilstm", "cnn"} and rows.notna().all().all()
    assert not rows.duplicated(["run_id", "target_date"]).any()
    report = spark.read.parquet(latest_path(spark, small_dir, "incomplete_networks")).collect()
    assert all(r.lacks for r in report)


def test_next_day_forecast_continues_the_scores(spark, small_dir):
    """Cutting the newest window by hand gives the same prediction."""
    from tickframe.plans import training

    found = {r.run_id: r for r in modeling.next_day_forecast(spark, small_dir).collect()}
    assert {r.model for r in found.values()} == {"lstm", "ridge"}
    scaled = training.scaled_rows(spark, small_dir, training.RETURNS_CONFIG)
    rows = scaled.rows.orderBy("date").toPandas()
    scaler = {r.symbol: r for r in scaled.label_scaler.collect()}
    checkpoints = spark.read.parquet(f"{small_dir}/checkpoints.parquet")
    for save in md.usable_checkpoints(checkpoints, "lstm").collect():
        x = rows[rows.symbol == save.symbol][scaled.inputs].to_numpy()[-30:]
        y = md.lstm_forward(x[None], md.weights_from_tensors(save.tensors))[0]
        predicted = y * scaler[save.symbol].scale + scaler[save.symbol].center
        row = found[save.run_id]
        assert math.isclose(row.predicted_return, predicted, rel_tol=1e-9)
        assert math.isclose(row.predicted_close, row.last_close * (1 + predicted), rel_tol=1e-9)
