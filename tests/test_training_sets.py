"""Training sets of the robust and the convolutional forecast against direct calculations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tickframe.plans import market, training
from tickframe.sources.tables import config_row


@pytest.mark.parametrize("name, prepare, table, batch", [
    (training.ROBUST_CONFIG, training.prepare_robust, market.advanced_features, 64),
    (training.CONV_CONFIG, training.prepare_conv, market.load_bars, 32)])
def test_windows_labels_splits_and_batches(spark, small_dir, name, prepare, table, batch):
    cfg = config_row(spark, small_dir, name)
    windows, rows = prepare(spark, small_dir).toPandas(), table(spark, small_dir).toPandas()
    length = cfg["seq_len"]
    checked = 0
    for symbol, series in rows.groupby("symbol"):
        series = series.sort_values("date")
        values, close = series[list(cfg["features"])].to_numpy(float), series["close"].to_numpy()
        if cfg["scaler"] == "minmax":
            low, scale = values.min(0), np.ptp(values, axis=0)
        else:
            q25, low, q75 = np.percentile(values, [25, 50, 75], axis=0)
            scale = q75 - q25
        values = (values - low) / np.where(scale == 0, 1, scale)
        close = (close - close.min()) / (np.ptp(close) or 1)
        own = windows[windows.symbol == symbol].sort_values("target_date")
        n = max(0, len(series) - length)
        assert own.target_date.tolist() == series["date"].tolist()[length:]
        assert np.allclose(own.y, close[length:])
        for i in range(0, n, max(1, n // 7)):
            assert np.allclose(np.array([list(r) for r in own.x.iloc[i]]), values[i:i + length], rtol=1e-9, atol=1e-9)
            checked += 1
        if cfg["split_rule"] == "floor":
            n_train, n_val = math.floor(n * (1 - 0.2 - 0.1)), math.floor(n * 0.1)
        else:
            n_test = math.ceil(n * 0.2)
            n_val = math.ceil((n - n_test) * (0.1 / (1 - 0.2)))
            n_train = n - n_test - n_val
        assert own.split.tolist() == ["train"] * n_train + ["val"] * n_val + ["test"] * (n - n_train - n_val)
        for split, part in own.groupby("split"):
            sizes = part.groupby("batch_id").size()
            assert (sizes[:-1] == batch).all() and sizes.iloc[-1] <= batch
            if split != "train":
                assert part.batch_id.tolist() == [i // batch for i in range(len(part))]
    assert checked


def test_stored_windows_take_little_more_room_than_their_rows(spark, small_dir):
    windows = training.prepare_robust(spark, small_dir)
    stored = sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in windows.inputFiles())
    assert stored < 2 * 17 * 8 * windows.count()
