"""Models fitted to the windows of whole series inside tasks.

Feature rows travel, windows do not: a task receives the rows of a series and
cuts overlapping views from them, so a row is moved once however long the
windows are. ``fit_series`` fits any functions that the caller passes;
``walk_forward`` refits a ridge model year by year from running sums; and
``pooled_ridge`` adds up sums over all series for one common model.

A fit function takes training windows ``x`` [windows, length, features] and
labels ``y``, then validation windows and labels, and returns a function that
predicts a label for each window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value

ship_by_value(__name__)

Predictor = Callable[[np.ndarray], np.ndarray]
Fit = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Predictor]

KEYS = ("symbol",)
MERGE_STAGES = (4096, 64, 1)  # groups that partial sums of all tasks are added up in, stage by stage


def cut_windows(rows: np.ndarray, length: int) -> np.ndarray:
    """Views of ``length`` neighbouring rows; window i ends just before row i + length."""
    if len(rows) <= length:
        return np.zeros((0, length, rows.shape[1]))
    return np.lib.stride_tricks.sliding_window_view(rows, length, axis=0)[:-1].transpose(0, 2, 1)


def window_sums(x: np.ndarray, y: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over windows of their flattened values, of these times the label, and of the products of any two.

    ``origin`` (one value per feature) is subtracted from the values first.
    """
    n, length, width = x.shape
    size = length * width
    # Neighbouring windows of one series are views of the same rows.
    if n < 2 or x.strides[0] != x.strides[1]:
        v = (x - origin).reshape(n, size)
        return v.sum(axis=0), v.T @ y, v.T @ v
    rows = np.r_[x[0], x[1:, -1]] - origin
    parts = [rows[k:k + n] for k in range(length)]
    # The next row of a window sums up the same products, but for those at both ends of the series.
    # So only products with the first row are added up over all windows.
    products = np.zeros((length, width, length, width))
    for k, part in enumerate(parts):
        products[0, :, k] = parts[0].T @ part
    for k in range(1, length):
        left, entered = rows[k - 1:length - 1], rows[k - 1 + n:length - 1 + n]
        products[k, :, k:] = products[k - 1, :, k - 1:-1] + entered[0][:, None, None] * entered - left[0][:, None, None] * left
    upper = np.triu(products.reshape(size, size))
    return (np.concatenate([part.sum(axis=0) for part in parts]), np.concatenate([part.T @ y for part in parts]),
            upper + np.triu(upper, 1).T)


def split_sizes(windows: int, test_frac: float, val_frac: float, rule: str = "floor") -> tuple[int, int]:
    """Sizes of the training and validation parts; the rest is for testing.

    ``floor`` rounds both down, ``ceil`` rounds the testing and validation parts up.
    """
    if rule == "floor":
        return math.floor(windows * (1 - test_frac - val_frac)), math.floor(windows * val_frac)
    tested = math.ceil(windows * test_frac)
    n_val = math.ceil((windows - tested) * (val_frac / (1 - test_frac)))
    return windows - tested - n_val, n_val


def mean_label(x: np.ndarray, y: np.ndarray, val_x: np.ndarray, val_y: np.ndarray) -> Predictor:
    """Always predict the mean training label."""
    mean = y.mean()
    return lambda windows: np.full(len(windows), mean)


def solve_ridge(n: float, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray,
                alpha: float) -> tuple[np.ndarray, float]:
    """Coefficients and unpenalised intercept from the sums of inputs, labels and their products."""
    mx, my = sx / n, sy / n
    coef = np.linalg.solve(sxx - n * np.outer(mx, mx) + alpha * np.eye(len(sx)), sxy - n * mx * my)
    return coef, my - float(mx @ coef)


class LinearModel:
    """Predicts from the flattened window, oldest row first."""

    def __init__(self, coef: Sequence[float], intercept: float) -> None:
        self.coef, self.intercept = np.asarray(coef, np.float64), intercept

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        return windows.reshape(len(windows), -1) @ self.coef + self.intercept

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        return {"coef": self.coef, "intercept": np.array([self.intercept])}


def ridge(alpha: float) -> Fit:
    """Ridge regression on the flattened window."""

    def fit(x: np.ndarray, y: np.ndarray, val_x: np.ndarray, val_y: np.ndarray) -> LinearModel:
        origin = x[:, 0].mean(axis=0)
        sx, sxy, sxx = window_sums(x, y, origin)
        coef, intercept = solve_ridge(len(y), sx, y.sum(), sxx, sxy, alpha)
        return LinearModel(coef, intercept - float(np.tile(origin, x.shape[1]) @ coef))

    return fit


def batch_loss(errors: np.ndarray, loss: str, batch_size: int | None) -> float | None:
    """Mean over batches of their mean loss (``mse``, or ``huber`` with delta 1); None without errors."""
    if not len(errors):
        return None
    size = np.abs(errors)
    each = np.where(size <= 1, errors ** 2 / 2, size - 0.5) if loss == "huber" else errors ** 2
    starts = np.arange(0, len(each), batch_size or len(each))
    return float((np.add.reduceat(each, starts) / np.diff(np.r_[starts, len(each)])).mean())


TRAINED = ("n_train bigint, epoch int, train_loss double, val_loss double, "
           "tensors array<struct<name string, shape array<int>, data array<double>>>")


def train_series(rows: DataFrame, features: Sequence[str], label: str, length: int, configs: Sequence[dict],
                 fit_of: Callable[[dict], Fit], keys: Iterable[str] = KEYS, order: str = "date") -> DataFrame:
    """Train a model of every series under every configuration and keep its weights.

    ``fit_of`` turns a configuration into its fit function. ``configs`` agree on
    windows and split and name their loss and batch size. A model may have
    ``tensors``, a dict of arrays to keep, and ``history``, a list of training and
    validation losses by epoch; without the latter it has one epoch, whose losses
    are worked out here. Returns a row for each series, configuration and epoch;
    the last one has the tensors. Series without a training window are left out.
    """
    keys, first = list(keys), configs[0]

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order)
        ahead = first["horizon"] - 1
        y = series[label].to_numpy(np.float64)[length + ahead:]
        x = cut_windows(series[list(features)].to_numpy(np.float64), length)[:len(y)]
        n_train, n_val = split_sizes(len(y), first["test_frac"], first["val_frac"], first["split_rule"])
        train, val, out = slice(0, n_train), slice(n_train, n_train + n_val), []
        for cfg in configs if n_train > 0 else ():
            model = fit_of(cfg)(x[train], y[train], x[val], y[val])
            history = getattr(model, "history", None) or [tuple(
                batch_loss(model(x[part]) - y[part], cfg["loss"], cfg["batch_size"]) if part.stop > part.start else None
                for part in (train, val))]
            tensors = [{"name": name, "shape": list(np.shape(data)), "data": np.ravel(data)}
                       for name, data in getattr(model, "tensors", {}).items()]
            for epoch, losses in enumerate(history, 1):
                out.append((*series[keys].iloc[0], cfg["name"], n_train, epoch, *losses, tensors if epoch == len(history) else None))
        return pd.DataFrame(out, columns=[*keys, "config", "n_train", "epoch", "train_loss", "val_loss", "tensors"])

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "config string", TRAINED])
    return rows.select(*dict.fromkeys([*keys, order, *features, label])).groupBy(*keys).applyInPandas(run, schema)


def fit_series(rows: DataFrame, features: Sequence[str], label: str, length: int, test_frac: float, val_frac: float,
               fits: dict[str, Fit], first: int | None = None, carry: Sequence[str] = (), rule: str = "floor",
               keys: Iterable[str] = KEYS, order: str = "date") -> DataFrame:
    """Fit every function of ``fits`` to the training windows of each series and predict all its windows.

    Windows are labelled with the row after them, from row ``first`` (``length``
    unless given) on, and split in time order. Returns the keys, ``model``,
    ``split``, ``target_date``, ``n_train``, ``y_pred`` and the ``carry`` columns of
    the label's row. Series without a training window are left out. A task holds
    one series at a time.
    """
    keys, carry = list(keys), list(carry)
    first = length if first is None else first

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order)
        x = cut_windows(series[list(features)].to_numpy(np.float64), length)[first - length:]
        labelled = series.iloc[first:]
        y = labelled[label].to_numpy(np.float64)
        n_train, n_val = split_sizes(len(y), test_frac, val_frac, rule)
        if n_train <= 0:
            return pd.DataFrame(columns=columns)
        split = np.repeat(["train", "val", "test"], [n_train, n_val, len(y) - n_train - n_val])
        val = slice(n_train, n_train + n_val)
        parts = []
        for model, fit in fits.items():
            predict = fit(x[:n_train], y[:n_train], x[val], y[val])
            part = labelled[[*keys, order, *carry]].rename(columns={order: "target_date"})
            parts.append(part.assign(model=model, split=split, n_train=n_train, y_pred=np.asarray(predict(x), np.float64)))
        return pd.concat(parts)[columns]

    types = dict(rows.dtypes)
    schema = {**{k: types[k] for k in keys}, "model": "string", "split": "string", "target_date": types[order],
              "n_train": "bigint", "y_pred": "double", **{c: types[c] for c in carry}}
    columns = list(schema)
    needed = dict.fromkeys([*keys, order, *features, label, *carry])
    return rows.select(*needed).groupBy(*keys).applyInPandas(run, ", ".join(f"`{c}` {t}" for c, t in schema.items()))


class RunningSums:
    """Sums over windows, kept relative to the first one so that small differences survive."""

    def __init__(self, size: int) -> None:
        self.n, self.sy = 0, 0.0
        self.sx, self.sxy, self.sxx = np.zeros(size), np.zeros(size), np.zeros((size, size))
        self.origin: np.ndarray | None = None

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        if not len(y):
            return
        if self.origin is None:
            self.origin = np.tile(x[0, 0], x.shape[1])
        sx, sxy, sxx = window_sums(x, y, self.origin[:x.shape[2]])
        self.n += len(y)
        self.sy += float(y.sum())
        self.sx += sx
        self.sxy += sxy
        self.sxx += sxx

    def ridge(self, alpha: float, scale: np.ndarray, label_scale: float) -> Predictor:
        """The ridge fit to inputs and labels divided by these scales, for windows and labels in their own units.

        Shifting inputs changes only the intercept, so scaled sums follow from plain ones.
        """
        coef, intercept = solve_ridge(self.n, self.sx / scale, self.sy / label_scale, self.sxx / np.outer(scale, scale),
                                      self.sxy / (scale * label_scale), alpha)
        coef = coef / scale
        return lambda x: ((x.reshape(len(x), -1) - self.origin) @ coef + intercept) * label_scale


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The range that min-max scaling divides by: 1 where it is 0."""
    return np.where(high > low, high - low, 1.0)


def squared_errors(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float]:
    """Mean squared error and R²; where all labels are equal, R² is 1 if they are met exactly, else 0."""
    error = float(((predicted - actual) ** 2).sum())
    total = float(((actual - actual.mean()) ** 2).sum()) if actual.min() < actual.max() else 0.0
    return error / len(actual), 1 - error / total if total else float(error == 0)


WALK_FORWARD_COLUMNS = "year int, n_train bigint, n_test bigint, mse double, r2 double, mean_mse double"


def walk_forward(rows: DataFrame, features: Sequence[str], label: str, known: str, length: int, alpha: float,
                 keys: Iterable[str] = KEYS, order: str = "date") -> DataFrame:
    """For every calendar year, the error of a ridge model fitted to what was known before it.

    ``known`` holds the date on which a row's label became known. Windows and their
    labels are scaled by the ranges of the training windows alone. A year's fit adds
    the windows that have become known since the last one to running sums and never
    reads earlier windows again. A task holds one series at a time.
    """
    keys = list(keys)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order)
        values, labels = series[list(features)].to_numpy(np.float64), series[label].to_numpy(np.float64)
        x, y = cut_windows(values, length), labels[length:]
        years = pd.to_datetime(series[order]).dt.year.to_numpy()[length:]
        known_at = pd.to_datetime(series[known]).to_numpy()[length:]
        sums, done, out = RunningSums(length * len(features)), 0, []
        for year in np.unique(years).tolist():
            n = int(np.searchsorted(known_at, np.datetime64(f"{year}-01-01")))
            sums.add(x[done:n], y[done:n])
            done = n
            if not n:
                continue
            seen, test = values[:n + length - 1], years == year
            scale = np.tile(spread(seen.min(axis=0), seen.max(axis=0)), length)
            predict = sums.ridge(alpha, scale, float(spread(y[:n].min(), y[:n].max())))
            out.append((year, n, int(test.sum()), *squared_errors(y[test], predict(x[test])),
                        float(((y[test] - y[:n].mean()) ** 2).mean())))
        found = pd.DataFrame(out, columns=[c.split()[0] for c in WALK_FORWARD_COLUMNS.split(", ")])
        for i, k in enumerate(keys):
            found.insert(i, k, series[k].iloc[0])
        return found

    types = dict(rows.dtypes)
    schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + [WALK_FORWARD_COLUMNS])
    return rows.select(*dict.fromkeys([*keys, order, known, *features, label])).groupBy(*keys).applyInPandas(run, schema)


SUMS = "n double, sy double, sx array<double>, sxy array<double>, sxx array<double>"


def pooled_ridge(rows: DataFrame, features: Sequence[str], label: str, length: int, alpha: float, used: str,
                 keys: Iterable[str] = KEYS, order: str = "date") -> DataFrame:
    """One ridge model over the windows of all series: ``n_train``, ``coef`` and ``intercept``.

    ``used`` marks the rows whose window and label count. A task streams its series
    past and keeps one set of sums; these are added up in stages, so that no task
    receives the sums of all others. No row comes back if no window counts.
    """
    keys = list(keys)
    size = length * len(features)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sy, sx, sxy, sxx = 0, 0.0, np.zeros(size), np.zeros(size), np.zeros((size, size))
        last, before = None, None
        for batch in batches:
            for key, part in batch.groupby(keys, sort=False, dropna=False):
                if key != last:
                    last, before = key, np.zeros((0, len(features)))
                values = np.r_[before, part[list(features)].to_numpy(np.float64)]
                # The first of these rows that has a whole window before it, as a row of this batch.
                skipped = max(0, length - len(before))
                mark = part[used].to_numpy(bool)[skipped:]
                y = part[label].to_numpy(np.float64)[skipped:]
                x = cut_windows(values, length)[-len(mark):]
                # Stretches of neighbouring windows that count.
                edges = np.flatnonzero(np.diff(np.r_[False, mark, False]))
                for start, end in zip(edges[::2], edges[1::2]):
                    more = window_sums(x[start:end], y[start:end], np.zeros(len(features)))
                    n, sy = n + int(end - start), sy + y[start:end].sum()
                    sx, sxy, sxx = sx + more[0], sxy + more[1], sxx + more[2]
                before = values[-length:]
        if n:
            yield pd.DataFrame({"n": [float(n)], "sy": [sy], "sx": [sx], "sxy": [sxy], "sxx": [sxx.ravel()]})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({c: [parts[c].sum()] for c in ("n", "sy", "sx", "sxy", "sxx")})

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                coef, intercept = solve_ridge(s.n, s.sx, s.sy, s.sxx.reshape(size, size), s.sxy, alpha)
                yield pd.DataFrame({"n_train": [int(s.n)], "coef": [coef], "intercept": [intercept]})

    sums = (rows.select(*dict.fromkeys([*keys, order, *features, label, used])).repartition(*keys)
            .sortWithinPartitions(*keys, order).mapInPandas(summed, SUMS))
    for groups in MERGE_STAGES:
        sums = sums.withColumn("part", F.spark_partition_id() % groups).groupBy("part").applyInPandas(added, SUMS)
    return sums.mapInPandas(solved, "n_train bigint, coef array<double>, intercept double")


def predict_series(rows: DataFrame, features: Sequence[str], length: int, predict: Predictor | None,
                   carry: Sequence[str] = (), keys: Iterable[str] = KEYS, order: str = "date") -> DataFrame:
    """Apply one model to every window of every series; without a model predictions are null.

    Returns the keys, ``target_date``, ``y_pred`` and the ``carry`` columns of the label's row.
    """
    keys, carry = list(keys), list(carry)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order)
        x = cut_windows(series[list(features)].to_numpy(np.float64), length)
        part = series.iloc[length:][[*keys, order, *carry]].rename(columns={order: "target_date"})
        return part.assign(y_pred=np.asarray(predict(x), np.float64) if predict and len(x) else None)[columns]

    types = dict(rows.dtypes)
    schema = {**{k: types[k] for k in keys}, "target_date": types[order], "y_pred": "double", **{c: types[c] for c in carry}}
    columns = list(schema)
    return (rows.select(*dict.fromkeys([*keys, order, *features, *carry])).groupBy(*keys)
            .applyInPandas(run, ", ".join(f"`{c}` {t}" for c, t in schema.items())))
