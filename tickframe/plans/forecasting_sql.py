"""DuckDB statements stating what the forecast evaluation and training-log jobs return."""

from __future__ import annotations

from tickframe.sources.quotes import CLEAN_QUOTES_SQL

_ALIGNED = f"""WITH bars AS ({CLEAN_QUOTES_SQL}),
act AS (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
               close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS returns
        FROM bars),
latest AS (SELECT *, max(scored_at) OVER (PARTITION BY run_id, target_date) AS last_scored FROM forecasts),
cur AS (SELECT run_id, target_date, max(y_pred) AS y_pred FROM latest WHERE scored_at = last_scored
        GROUP BY run_id, target_date),
runs AS (SELECT r.run_id, r.symbol, c.name AS config, c.target, c.patience
         FROM training_runs r LEFT JOIN train_configs c USING (config_id)),
al0 AS (SELECT cur.run_id, runs.symbol, runs.config, runs.target, cur.target_date,
          CASE WHEN runs.target = 'forward_return' THEN act.returns
               WHEN runs.target = 'close' THEN act.close END AS y_true,
          cur.y_pred, act.close, act.prev_close
        FROM cur JOIN runs USING (run_id) JOIN act ON act.symbol = runs.symbol AND act.date = cur.target_date
        WHERE cur.y_pred IS NOT NULL),
al AS (SELECT * FROM al0 WHERE y_true IS NOT NULL)"""

ALIGN_ACTUALS_SQL = f"""{_ALIGNED}
SELECT run_id, symbol, config, target, target_date, y_true, y_pred FROM al"""


def _metrics(source: str, keys: str, y_true: str, y_pred: str) -> str:
    return f"""SELECT {keys}, count(*) AS n, avg(({y_pred} - {y_true}) ^ 2) AS mse,
  sqrt(avg(({y_pred} - {y_true}) ^ 2)) AS rmse, avg(abs({y_pred} - {y_true})) AS mae,
  CASE WHEN var_pop({y_true}) * count(*) = 0 THEN CASE WHEN sum(({y_pred} - {y_true}) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(({y_pred} - {y_true}) ^ 2) / (var_pop({y_true}) * count(*)) END AS r2
FROM {source} GROUP BY {keys}"""


REGRESSION_METRICS_SQL = f"""{_ALIGNED}
{_metrics('al', 'run_id, symbol, config', 'y_true', 'y_pred')}"""

_PRICES = """prices AS (
  SELECT run_id, symbol, config, target_date,
    first(prev_close) OVER (PARTITION BY run_id ORDER BY target_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    * product(1 + y_pred) OVER (PARTITION BY run_id ORDER BY target_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS predicted_price,
    close AS actual_price
  FROM al WHERE target = 'forward_return')"""

RECONSTRUCT_PRICES_SQL = f"""{_ALIGNED},
{_PRICES}
SELECT run_id, symbol, target_date, predicted_price, actual_price FROM prices"""

PREDICTION_DIAGNOSTICS_SQL = f"""{_ALIGNED}
SELECT run_id, avg(y_pred) AS pred_mean, stddev_pop(y_pred) AS pred_std, min(y_pred) AS pred_min,
  max(y_pred) AS pred_max, avg(y_true) AS actual_mean, stddev_pop(y_true) AS actual_std,
  stddev_pop(y_pred) < 0.5 * stddev_pop(y_true) AS low_variance
FROM al WHERE target = 'forward_return' GROUP BY run_id"""

LINEARITY_CHECK_SQL = f"""{_ALIGNED},
{_PRICES},
d AS (SELECT run_id, predicted_price - lag(predicted_price) OVER (PARTITION BY run_id ORDER BY target_date) AS d
      FROM prices)
SELECT run_id, count(d) AS n_diffs, stddev_pop(d) AS d_std, avg(abs(d)) AS d_mean_abs,
  stddev_pop(d) < 0.1 * avg(abs(d)) AS near_linear
FROM d GROUP BY run_id"""

DIRECTION_CONFUSION_SQL = f"""{_ALIGNED}
SELECT run_id,
  count(*) FILTER (WHERE NOT y_true > 0 AND NOT y_pred > 0) AS down_down,
  count(*) FILTER (WHERE NOT y_true > 0 AND y_pred > 0) AS down_up,
  count(*) FILTER (WHERE y_true > 0 AND NOT y_pred > 0) AS up_down,
  count(*) FILTER (WHERE y_true > 0 AND y_pred > 0) AS up_up
FROM al WHERE target = 'forward_return' GROUP BY run_id"""

DIRECTION_ACCURACY_SQL = f"""{_ALIGNED}
SELECT run_id, count(*) AS n, avg(CASE WHEN (y_true > 0) = (y_pred > 0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM al WHERE target = 'forward_return' GROUP BY run_id"""

BASELINE_METRICS_SQL = f"""WITH bars AS ({CLEAN_QUOTES_SQL}),
r AS (SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bars),
rows AS (SELECT *, 0.0 AS zero FROM r WHERE prev IS NOT NULL),
p AS ({_metrics('rows', 'symbol', 'close', 'prev')}),
z AS ({_metrics('rows', 'symbol', 'close', 'zero')})
SELECT symbol, 'previous_close' AS kind, n, mse, rmse, mae, r2 FROM p
UNION ALL SELECT symbol, 'zero' AS kind, n, mse, rmse, mae, 0.0 AS r2 FROM z"""

MODEL_SCORECARD_SQL = f"""{_ALIGNED},
{_PRICES},
direct AS ({_metrics('al', 'run_id, symbol, config, target', 'y_true', 'y_pred')}),
path AS ({_metrics('prices', 'run_id', 'actual_price', 'predicted_price')}),
acc AS (SELECT run_id, avg(CASE WHEN (y_true > 0) = (y_pred > 0) THEN 1.0 ELSE 0.0 END) AS a
        FROM al WHERE target = 'forward_return' GROUP BY run_id),
card AS (
  SELECT d.run_id, d.symbol, d.config,
    CASE WHEN d.target = 'forward_return' THEN p.mse ELSE d.mse END AS price_mse,
    CASE WHEN d.target = 'forward_return' THEN p.rmse ELSE d.rmse END AS price_rmse,
    CASE WHEN d.target = 'forward_return' THEN p.mae ELSE d.mae END AS price_mae,
    CASE WHEN d.target = 'forward_return' THEN p.r2 ELSE d.r2 END AS price_r2,
    CASE WHEN d.target = 'forward_return' THEN d.r2 END AS return_r2,
    CASE WHEN d.target = 'forward_return' THEN acc.a END AS direction_accuracy
  FROM direct d LEFT JOIN path p USING (run_id) LEFT JOIN acc USING (run_id))
SELECT *, direction_accuracy > 0.5 AS beats_random, direction_accuracy > 0.55 AS beats_055,
  price_r2 > 0 AS price_r2_positive, return_r2 > 0.01 AS return_r2_good
FROM card"""

COMPARE_METRICS_SQL = f"""{_ALIGNED},
m AS ({_metrics('al', 'run_id, symbol, config', 'y_true', 'y_pred')})
SELECT run_id, metric, symbol, config, value FROM m
UNPIVOT INCLUDE NULLS (value FOR metric IN (mse, rmse, mae, r2))"""

_HISTORY = """h0 AS (
  SELECT run_id, epoch, arg_max(train_loss, logged_at) AS train_loss,
    arg_max(CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END, logged_at) AS val_loss
  FROM epoch_log GROUP BY run_id, epoch),
h AS (SELECT h0.*, r.symbol, c.name AS config, c.patience
      FROM h0 LEFT JOIN training_runs r USING (run_id) LEFT JOIN train_configs c USING (config_id))"""

COMPARE_HISTORIES_SQL = f"""WITH {_HISTORY}
SELECT run_id, epoch, symbol, config, train_loss, val_loss FROM h"""

BEST_EPOCH_SQL = f"""WITH {_HISTORY},
i AS (SELECT *, val_loss IS NOT NULL AND (
        min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
        OR val_loss < min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS imp
      FROM h),
j AS (SELECT *, coalesce(max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM i),
s AS (SELECT run_id, max(epoch) AS n_epochs, min(CASE WHEN epoch - last_imp >= patience THEN epoch END) AS stop_epoch
      FROM j GROUP BY run_id)
SELECT s.run_id, CAST(s.n_epochs AS INTEGER) AS n_epochs, CAST(s.stop_epoch AS INTEGER) AS stop_epoch,
  CAST(max(j.epoch) FILTER (WHERE j.imp AND (s.stop_epoch IS NULL OR j.epoch <= s.stop_epoch)) AS INTEGER) AS best_epoch,
  arg_max(j.val_loss, j.epoch) FILTER (WHERE j.imp AND (s.stop_epoch IS NULL OR j.epoch <= s.stop_epoch)) AS best_val_loss
FROM s JOIN j USING (run_id) GROUP BY s.run_id, s.n_epochs, s.stop_epoch"""
