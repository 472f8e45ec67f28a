"""Fitting and scoring as Spark jobs.

Ridge regression is fitted from sufficient statistics: each task adds up, per
series, the sums of the training windows it already holds (count, sum of
inputs, of the label, of input cross products and of input times label) -- a
map-side combine, so windows are never shuffled -- then the partial sums of a
series are added up and the penalised normal equations are solved.

Saved networks are applied in NumPy inside ``cogroup`` tasks keyed by run:
each receives its symbol's feature rows and one copy of the run's weights and
cuts the windows itself, so windows are neither shuffled nor joined with the
weights. The forward functions follow the published PyTorch layouts (gate
order input, forget, cell, output; two bias vectors per layer; ``_reverse``
weights for the backward direction; cross-correlation convolutions; batch
norm with epsilon 1e-5 on stored statistics). Dropout is off when scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.operators.fitting import cut_windows
from tickframe.sources.model_store import current_checkpoints, shapes_ok, tensor

BN_EPS = 1e-5


def flat_windows(windows: DataFrame) -> DataFrame:
    """Windows with the input flattened oldest row first (``v``)."""
    return windows.withColumn("v", F.flatten("x"))


def _partial_sums(keys: list[str]):
    """Map-side combiner: sufficient statistics per group within one partition."""
    def run(batches):
        acc: dict[tuple, list] = {}
        for pdf in batches:
            for key, grp in pdf.groupby(keys, sort=False, dropna=False):
                x = np.stack(grp["v"].to_numpy()).astype(float)
                y = grp["y"].to_numpy(dtype=float)
                part = [len(y), x.sum(axis=0), float(y.sum()), x.T @ x, x.T @ y]
                key = key if isinstance(key, tuple) else (key,)
                if key in acc:
                    acc[key] = [a + b for a, b in zip(acc[key], part)]
                else:
                    acc[key] = part
        if acc:
            rows = [dict(zip(keys, key), n=p[0], sx=p[1].tolist(), sy=p[2], sxx=p[3].ravel().tolist(),
                         sxy=p[4].tolist()) for key, p in acc.items()]
            yield pd.DataFrame(rows)
    return run


def _solve_ridge(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n = float(pdf["n"].sum())
        sx = np.sum(np.stack(pdf["sx"].to_numpy()), axis=0)
        sy = float(pdf["sy"].sum())
        sxy = np.sum(np.stack(pdf["sxy"].to_numpy()), axis=0)
        d = sx.shape[0]
        sxx = np.sum(np.stack(pdf["sxx"].to_numpy()), axis=0).reshape(d, d)
        alpha = float(pdf["alpha"].iloc[0])
        mx, my = sx / n, sy / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * mx * my
        coef = np.linalg.solve(cxx + alpha * np.eye(d), cxy)
        intercept = my - float(mx @ coef)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n_train=int(n), coef=coef.tolist(), intercept=float(intercept))
        return pd.DataFrame([row])
    return run


def fit_ridge(train: DataFrame, alpha: float | str, keys: Iterable[str] = ("symbol",)) -> DataFrame:
    """Ridge fit per group: minimise sum (y - coef.v - b)^2 + alpha * |coef|^2.

    ``train`` holds (keys, target_date, x, y); ``alpha`` is a number or a
    column holding the penalty per group. The intercept is not penalised.
    Returns keys, n_train, coef (array<double>) and intercept.
    """
    keys = list(keys)
    d = flat_windows(train)
    d = d.withColumn("alpha", F.lit(float(alpha)) if not isinstance(alpha, str) else F.col(alpha))
    key_schema = ", ".join(f"{k} {t}" for k, t in d.select(*keys).dtypes)
    partial_schema = (f"{key_schema}, alpha double, n bigint, sx array<double>, sy double, "
                      f"sxx array<double>, sxy array<double>")
    partials = d.select(*keys, "alpha", "v", "y").mapInPandas(_partial_sums([*keys, "alpha"]), partial_schema)
    return partials.groupBy(*keys).applyInPandas(
        _solve_ridge(keys), f"{key_schema}, n_train bigint, coef array<double>, intercept double")


def ridge_predict(v: F.Column, coef: F.Column, intercept: F.Column) -> F.Column:
    """coef . v + intercept as a built-in expression."""
    prods = F.zip_with(v, coef, lambda a, b: a * b.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, p: acc + p) + intercept.cast("double")


def score_ridge(windows: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Apply every current, well-shaped ridge save to all windows of its symbol."""
    ck = current_checkpoints(checkpoints.where(F.col("model") == "ridge")).where(shapes_ok())
    ck = ck.select("run_id", "symbol", tensor("coef")["data"].alias("coef"),
                   F.get(tensor("intercept")["data"], 0).alias("intercept"))
    w = flat_windows(windows).select("symbol", "target_date", "v")
    scored = w.join(ck, "symbol")
    return scored.select("run_id", "symbol", "target_date",
                         ridge_predict(F.col("v"), F.col("coef"), F.col("intercept")).alias("y_pred"))


# --- NumPy forward passes -------------------------------------------------


def lstm_layer(x: np.ndarray, w_ih, w_hh, b_ih, b_hh, reverse: bool = False) -> np.ndarray:
    """One LSTM layer over x[B, L, in]; returns the hidden state at every step."""
    batch, length, _ = x.shape
    hidden = w_hh.shape[1]
    # The logistic function of z is (1 + tanh(z / 2)) / 2, so one tanh serves all four gates.
    half = np.repeat([0.5, 0.5, 1.0, 0.5], hidden)
    w_x, w_h, bias = w_ih.T * half, w_hh.T * half, (b_ih + b_hh) * half
    h = np.zeros((batch, hidden))
    c = np.zeros((batch, hidden))
    out = np.empty((length, batch, hidden))
    steps = range(length - 1, -1, -1) if reverse else range(length)
    for t in steps:
        z = np.tanh(x[:, t] @ w_x + h @ w_h + bias)
        i, f, g, o = (z[:, k * hidden:(k + 1) * hidden] for k in range(4))
        c = 0.5 * ((1.0 + f) * c + (1.0 + i) * g)
        h = 0.5 * (1.0 + o) * np.tanh(c)
        out[t] = h
    return out.transpose(1, 0, 2)


def _layers(weights: dict[str, np.ndarray], prefix: str) -> int:
    n = 0
    while f"{prefix}.weight_ih_l{n}" in weights:
        n += 1
    return n


def lstm_forward(x: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Stacked LSTM, last time step, linear head: one value per window."""
    h = x
    for k in range(_layers(weights, "lstm")):
        h = lstm_layer(h, weights[f"lstm.weight_ih_l{k}"], weights[f"lstm.weight_hh_l{k}"],
                       weights[f"lstm.bias_ih_l{k}"], weights[f"lstm.bias_hh_l{k}"])
    return h[:, -1, :] @ weights["fc.weight"].T[:, 0] + weights["fc.bias"][0]


def _batch_norm(x: np.ndarray, weights: dict[str, np.ndarray], name: str) -> np.ndarray:
    shape = (1, -1) + (1,) * (x.ndim - 2)
    mean = weights[f"{name}.running_mean"].reshape(shape)
    var = weights[f"{name}.running_var"].reshape(shape)
    return ((x - mean) / np.sqrt(var + BN_EPS) * weights[f"{name}.weight"].reshape(shape)
            + weights[f"{name}.bias"].reshape(shape))


def bilstm_forward(x: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Bidirectional stacked LSTM -> both directions at the last position -> batch
    norm -> linear -> ReLU -> linear."""
    h, layers = x, _layers(weights, "lstm")
    for k in range(layers):
        fwd = lstm_layer(h, weights[f"lstm.weight_ih_l{k}"], weights[f"lstm.weight_hh_l{k}"],
                         weights[f"lstm.bias_ih_l{k}"], weights[f"lstm.bias_hh_l{k}"])
        if k == layers - 1:
            fwd, h = fwd[:, -1:], h[:, -1:]  # the backward direction starts at the last position
        bwd = lstm_layer(h, weights[f"lstm.weight_ih_l{k}_reverse"], weights[f"lstm.weight_hh_l{k}_reverse"],
                         weights[f"lstm.bias_ih_l{k}_reverse"], weights[f"lstm.bias_hh_l{k}_reverse"],
                         reverse=True)
        h = np.concatenate([fwd, bwd], axis=2)
    last = _batch_norm(h[:, -1, :], weights, "batch_norm")
    hidden = np.maximum(last @ weights["fc1.weight"].T + weights["fc1.bias"], 0.0)
    return (hidden @ weights["fc2.weight"].T + weights["fc2.bias"])[:, 0]


def conv1d(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cross-correlation over x[B, C_in, L] with padding k // 2 (same length for odd k)."""
    k = w.shape[2]
    pad = k // 2
    xp = np.pad(x, ((0, 0), (0, 0), (pad, pad)))
    cols = np.lib.stride_tricks.sliding_window_view(xp, k, axis=2)  # B, C_in, L, k
    return np.einsum("bclk,ock->bol", cols, w, optimize=True) + b[None, :, None]  # one matrix product


def cnn_forward(x: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Convolution blocks (conv, batch norm, ReLU, max-pool 2), flatten by channel,
    then dense layers with ReLU between; x is [B, L, F] and becomes [B, F, L]."""
    blocks = sum(f"conv_blocks.{k}.0.weight" in weights for k in range(len(weights)))
    dense = sorted(int(name.split(".")[1]) for name in weights if name.startswith("fc_layers.") and name.endswith(".weight"))
    if not blocks or not dense:
        raise ValueError("the saved network has no conv_blocks or no fc_layers")
    h = np.transpose(x, (0, 2, 1))
    for k in range(blocks):
        h = conv1d(h, weights[f"conv_blocks.{k}.0.weight"], weights[f"conv_blocks.{k}.0.bias"])
        h = np.maximum(_batch_norm(h, weights, f"conv_blocks.{k}.1"), 0.0)
        cut = (h.shape[2] // 2) * 2
        h = h[:, :, :cut].reshape(h.shape[0], h.shape[1], -1, 2).max(axis=3)
    h = h.reshape(h.shape[0], -1)
    for j in dense:
        h = h @ weights[f"fc_layers.{j}.weight"].T + weights[f"fc_layers.{j}.bias"]
        if j != dense[-1]:
            h = np.maximum(h, 0.0)
    return h[:, 0]


FORWARDS: dict[str, Callable[[np.ndarray, dict], np.ndarray]] = {
    "lstm": lstm_forward, "bilstm": bilstm_forward, "cnn": cnn_forward,
}


def weights_from_tensors(tensors) -> dict[str, np.ndarray]:
    out = {}
    for t in tensors:
        shape = [int(s) for s in t["shape"]]
        out[t["name"]] = np.asarray(t["data"], dtype=np.float64).reshape(shape)
    return out


SCORED_WINDOWS = 1024  # windows that a network is applied to at once


def _scorer(kind: str, inputs: list[str], length: int):
    forward = FORWARDS[kind]

    def run(rows: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        x = cut_windows(rows[inputs].to_numpy(np.float64), length)
        out = rows.iloc[length:][["run_id", "symbol", "date"]].rename(columns={"date": "target_date"})
        if not len(x) or saved.empty:
            return out[:0].assign(y_pred=np.zeros(0))
        weights = weights_from_tensors(saved["tensors"].iloc[0])
        parts = [forward(x[i:i + SCORED_WINDOWS], weights) for i in range(0, len(x), SCORED_WINDOWS)]
        return out.assign(y_pred=np.concatenate(parts).astype(float))
    return run


def score_network(rows: DataFrame, inputs: Iterable[str], length: int, saves: DataFrame, kind: str) -> DataFrame:
    """Apply each of ``saves``, one per run, to all windows of its symbol's feature rows.

    Rows (symbol, date, ``inputs``) travel to the run's task, which cuts them into
    windows of ``length`` rows; each prediction carries the date of the row after
    its window. Returns run_id, symbol, target_date and y_pred.
    """
    inputs = list(inputs)
    # Fresh column identities keep the two cogrouped sides apart: both derive
    # from the same saves.
    runs = saves.select(F.col("run_id").alias("w_run"), "symbol")
    pairs = rows.select("symbol", "date", *inputs).join(runs, "symbol").withColumnRenamed("w_run", "run_id")
    return (pairs.groupBy("run_id").cogroup(saves.select("run_id", "tensors").groupBy("run_id"))
            .applyInPandas(_scorer(kind, inputs, length), "run_id bigint, symbol string, target_date date, y_pred double"))


def usable_checkpoints(checkpoints: DataFrame, kind: str) -> DataFrame:
    """Current saves of model ``kind`` whose tensors are as long as their shapes say."""
    return current_checkpoints(checkpoints.where(F.col("model") == kind)).where(shapes_ok())


def batch_losses(scored: DataFrame, windows: DataFrame, split: str = "val") -> DataFrame:
    """MSE and Huber (delta 1) loss per run as a mean of per-batch means."""
    w = windows.where(F.col("split") == split).select("symbol", "target_date", "y", "batch_id")
    e = F.col("y_pred") - F.col("y")
    huber = F.when(F.abs(e) <= 1, e * e / 2).otherwise(F.abs(e) - 0.5)
    per_batch = scored.join(w, ["symbol", "target_date"]).groupBy("run_id", "batch_id").agg(
        F.avg(e * e).alias("_mse"), F.avg(huber).alias("_huber"))
    return per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("_mse").alias("mse_loss"), F.avg("_huber").alias("huber_loss"))


ship_by_value(__name__)
