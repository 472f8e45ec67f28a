"""Forecast evaluation and training-log replay against the worked values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tickframe.operators import evaluate as ev
from tickframe.operators import models as md
from tickframe.streaming.training_monitor import replay_early_stopping

D0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 6, 1)


def test_error_metrics_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 3.0), (1, 3.0, 2.0), (1, 4.0, 7.0)],
                               "run_id bigint, y_true double, y_pred double")
    (r,) = ev.error_metrics(df, ["run_id"]).collect()
    assert (r.n, r.mse, r.mae) == (4, 2.75, 1.25)
    assert math.isclose(r.rmse, 1.658312, rel_tol=1e-6) and math.isclose(r.r2, -1.2)
    const = spark.createDataFrame([(1, 2.0, 2.0), (1, 2.0, 2.0), (2, 2.0, 2.0), (2, 2.0, 3.0)],
                                  "run_id bigint, y_true double, y_pred double")
    got = {r.run_id: r.r2 for r in ev.error_metrics(const, ["run_id"]).collect()}
    assert got == {1: 1.0, 2: 0.0}


def test_batch_mean_losses_worked_example(spark):
    wins = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), y, "val", i // 3)
                                  for i, y in enumerate([1.0, 2.0, 3.0, 4.0])],
                                 "symbol string, target_date date, y double, split string, batch_id bigint")
    scored = spark.createDataFrame([(9, "AAA", D0 + dt.timedelta(days=i), p) for i, p in enumerate([1.0, 3.0, 2.0, 7.0])],
                                   "run_id bigint, symbol string, target_date date, y_pred double")
    (r,) = md.batch_losses(scored, wins).collect()
    assert r.n_batches == 2
    assert math.isclose(r.mse_loss, 29 / 6) and math.isclose(r.huber_loss, 17 / 12)


def test_current_forecasts_rules(spark):
    rows = [(1, D0, 0.1, T0), (1, D0, 0.3, T0 + dt.timedelta(days=1)), (1, D0, 0.2, T0 + dt.timedelta(days=1)),
            (1, D0 + dt.timedelta(days=1), None, T0), (1, D0 + dt.timedelta(days=1), 0.5, T0),
            (1, D0 + dt.timedelta(days=2), 0.4, T0), (1, D0 + dt.timedelta(days=2), None, T0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "run_id bigint, target_date date, y_pred double, scored_at timestamp")
    got = {r.target_date: r.y_pred for r in ev.current_forecasts(df).collect()}
    assert got == {D0: 0.3, D0 + dt.timedelta(days=1): 0.5}


def test_reconstruct_prices_from_the_close_before(spark):
    al = spark.createDataFrame(
        [(1, "AAA", "forward_return", D0, 0.1, 120.0, 100.0), (1, "AAA", "forward_return", D0 + dt.timedelta(days=1), -0.5, 90.0, 120.0)],
        "run_id bigint, symbol string, target string, target_date date, y_pred double, close double, prev_close double")
    path = [r.predicted_price for r in ev.reconstruct_prices(al).orderBy("target_date").collect()]
    assert np.allclose(path, [110.0, 55.0])


def test_direction_counts_treat_zero_as_down(spark):
    al = spark.createDataFrame([(1, "forward_return", 0.0, 0.1), (1, "forward_return", 0.2, 0.1),
                                (1, "forward_return", -0.1, -0.2), (1, "forward_return", 0.1, 0.0)],
                               "run_id bigint, target string, y_true double, y_pred double")
    (c,) = ev.direction_confusion(al).collect()
    assert (c.down_down, c.down_up, c.up_down, c.up_up) == (1, 1, 1, 1)
    (a,) = ev.direction_accuracy(al).collect()
    assert a.n == 4 and a.accuracy == 0.5


def _history(spark, losses, patience, run_id=1):
    rows = [(run_id, i + 1, 1.0, None if v is None else float(v), patience) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, train_loss double, val_loss double, patience int")


def test_early_stopping_worked_example(spark):
    (r,) = ev.early_stopping(_history(spark, [5, 4, 4, 6, 1], 2)).collect()
    assert (r.n_epochs, r.stop_epoch, r.best_epoch, r.best_val_loss) == (5, 4, 2, 4.0)
    assert replay_early_stopping(np.array([1, 2, 3, 4, 5]), np.array([5, 4, 4, 6, 1.0]), 2) == (5, 4, 2, 4.0)


def test_early_stopping_with_gaps_and_no_improvement(spark):
    (r,) = ev.early_stopping(_history(spark, [None, None, None], 5)).collect()
    assert r.stop_epoch is None and r.best_epoch is None and r.n_epochs == 3
    (r,) = ev.early_stopping(_history(spark, [3.0, None, 2.0, 2.5], 1)).collect()
    assert (r.stop_epoch, r.best_epoch, r.best_val_loss) == (2, 1, 3.0)


def test_random_histories_agree_with_the_streaming_replay(spark):
    rng = np.random.default_rng(11)
    frames = []
    for run in range(20):
        n = int(rng.integers(1, 40))
        losses = rng.uniform(0, 1, n).round(2)
        losses[rng.uniform(0, 1, n) < 0.1] = np.nan
        frames.append((run, losses, int(rng.integers(1, 6))))
    rows = [(run, i + 1, 1.0, None if np.isnan(v) else float(v), p) for run, ls, p in frames for i, v in enumerate(ls)]
    df = spark.createDataFrame(rows, "run_id bigint, epoch int, train_loss double, val_loss double, patience int")
    got = {r.run_id: (r.n_epochs, r.stop_epoch, r.best_epoch, r.best_val_loss) for r in ev.early_stopping(df).collect()}
    for run, ls, p in frames:
        assert got[run] == replay_early_stopping(np.arange(1, len(ls) + 1), ls, p)


def test_clean_epoch_log_keeps_the_latest_and_nan_as_null(spark):
    rows = [(1, 1, 0.5, 0.4, 0.1, T0), (1, 1, 0.5, 0.4, 0.1, T0), (1, 1, 0.6, float("nan"), 0.1, T0 + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "run_id bigint, epoch int, train_loss double, val_loss double, lr double, logged_at timestamp")
    (r,) = ev.clean_epoch_log(df).collect()
    assert r.train_loss == 0.6 and r.val_loss is None


def test_baseline_metrics_previous_close_and_zero(spark):
    bars = spark.createDataFrame([("AAA", D0 + dt.timedelta(days=i), c) for i, c in enumerate([10.0, 11.0, 12.0, 11.0])],
                                 "symbol string, date date, close double")
    got = {r.kind: r for r in ev.baseline_metrics(bars).collect()}
    actual, prev = np.array([11.0, 12.0, 11.0]), np.array([10.0, 11.0, 12.0])
    assert got["previous_close"].n == 3 and math.isclose(got["previous_close"].mse, np.mean((prev - actual) ** 2))
    sst = ((actual - actual.mean()) ** 2).sum()
    assert math.isclose(got["previous_close"].r2, 1 - ((prev - actual) ** 2).sum() / sst)
    assert math.isclose(got["zero"].mae, actual.mean()) and got["zero"].r2 == 0.0


def test_backtest_matches_a_step_by_step_loop(spark):
    rng = np.random.default_rng(8)
    rows, expected = [], {}
    for run, target, n in ((1, "forward_return", 900), (2, "close", 400), (3, "close", 1), (4, "forward_return", 30)):
        close, wealth, peak, fall, earned, held, hold = 100.0, 1.0, 1.0, 0.0, [], 0, 1.0
        for i in range(n):
            r = 0.0 if run == 4 else float(rng.normal(0, 0.03))
            before, close = close, close * (1 + r)
            r = close / before - 1
            signal = float(rng.normal(0, 0.02))
            up = signal > 0
            rows.append((run, "AAA", "c", target, dt.date(2020, 1, 1) + dt.timedelta(days=i), signal if target == "forward_return"
                         else before * (1 + signal), close, before))
            earned.append(r if up else 0.0)
            held, hold = held + up, hold * (1 + r)
            wealth *= 1 + earned[-1]
            peak = max(peak, wealth)
            fall = max(fall, 1 - wealth / peak)
        varied = n > 1 and min(earned) < max(earned)
        expected[run] = (n, held, wealth - 1, hold - 1, np.mean(earned) / np.std(earned, ddof=1) * 252 ** 0.5 if varied else None, fall)
    rows.append((1, "AAA", "c", "forward_return", dt.date(2019, 1, 1), 1.0, 5.0, None))  # no return known
    df = spark.createDataFrame(rows, "run_id long, symbol string, config string, target string, target_date date, y_pred double, "
                                     "close double, prev_close double")
    found = {r.run_id: tuple(r)[3:] for r in ev.backtest(df.repartition(3)).collect()}
    assert found.keys() == expected.keys()
    for run, values in expected.items():
        assert all(a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(found[run], values)), run


def test_configs_meet_on_common_days(spark):
    """Made-up forecasts: b is right on every day, a only on one; an older run of a is ignored."""
    day = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    rows = [(1, "S", "a", "forward_return", day[0], 0.1, 110.0, 100.0), (1, "S", "a", "forward_return", day[1], -0.1, 121.0, 110.0),
            (2, "S", "b", "close", day[1], 121.0, 121.0, 110.0), (2, "S", "b", "close", day[0], 110.0, 110.0, 100.0),
            (2, "S", "b", "close", day[2], 1.0, 121.0, 121.0), (3, "S", "a", "forward_return", day[0], 9.0, 110.0, 100.0)]
    df = spark.createDataFrame(rows, "run_id long, symbol string, config string, target string, target_date date, y_pred double, "
                                     "close double, prev_close double")
    started = spark.createDataFrame([(1, 5), (2, 1), (3, 4)], "run_id long, started_at int")
    (r,) = ev.architecture_summary(ev.compare_configs(df, started)).collect()
    assert (r.config_a, r.config_b, r.n_symbols, r.n_days, r.direction_a, r.direction_b, r.wins_a, r.wins_b) == ("a", "b", 1, 2, 0.5, 1.0, 0, 1)
    assert math.isclose(r.mse_a, 0.02, rel_tol=1e-9) and abs(r.mse_b) < 1e-20 and math.isclose(r.mse_no_change, 0.01, rel_tol=1e-9)
