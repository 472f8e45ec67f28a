"""DuckDB statements stating what the training-set jobs return.

The feature lists are those of the ``lstm_returns`` and ``bilstm_close``
settings of ``train_configs``, in tensor order.
"""

from __future__ import annotations

from tickframe.plans.market_sql import _ADVANCED, _RELATIVE
from tickframe.sources.quotes import CLEAN_QUOTES_SQL

# Features of the return forecast (price_position is the epsilon variant) and its label.
RETURN_FEATURES = ["returns", "volume_ratio", "daily_range", "price_position", "ma_ratio_5",
                   "ma_ratio_20", "momentum_5", "momentum_10", "volatility_5", "volatility_20"]
RETURN_SOURCES = {"price_position": "price_position_eps"}
# Features of the robust forecast.
ROBUST_FEATURES = ["open", "high", "low", "close", "volume", "returns", "ma_5", "ma_10", "ma_20",
                   "ma_ratio_5", "ma_ratio_10", "ma_ratio_20", "volatility_20", "rsi",
                   "bollinger_position", "volume_ratio", "price_position"]

_REL_ROWS = f"""WITH bars AS ({CLEAN_QUOTES_SQL}),
{_RELATIVE},
rows AS (SELECT * FROM rel WHERE COLUMNS(*) IS NOT NULL)"""

_ADV_ROWS = f"""WITH bars AS ({CLEAN_QUOTES_SQL}),
{_ADVANCED},
rows AS (SELECT * FROM adv WHERE COLUMNS(*) IS NOT NULL)"""


def _long(names: list[str], sources: dict[str, str]) -> str:
    parts = [f"SELECT symbol, date, '{n}' AS feature, CAST({sources.get(n, n)} AS DOUBLE) AS value FROM rows"
             for n in names]
    return "\nUNION ALL ".join(parts)


MINMAX_SCALE_SQL = f"""{_REL_ROWS},
long AS ({_long(RETURN_FEATURES + ['forward_return'], RETURN_SOURCES)}),
sc AS (SELECT symbol, feature, min(value) AS center,
              CASE WHEN max(value) - min(value) = 0 THEN 1.0 ELSE max(value) - min(value) END AS scale
       FROM long GROUP BY symbol, feature)
SELECT symbol, date, feature, value, (value - center) / scale AS scaled FROM long JOIN sc USING (symbol, feature)"""

INVERSE_SCALE_SQL = f"""{_REL_ROWS},
long AS ({_long(RETURN_FEATURES + ['forward_return'], RETURN_SOURCES)})
SELECT symbol, date, feature, value AS restored FROM long"""

ROBUST_SCALE_SQL = f"""{_ADV_ROWS},
long AS ({_long(ROBUST_FEATURES, {})}),
sc AS (SELECT symbol, feature, quantile_cont(value, 0.5) AS center,
              CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
                   ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS scale
       FROM long GROUP BY symbol, feature)
SELECT symbol, date, feature, value, (value - center) / scale AS scaled FROM long JOIN sc USING (symbol, feature)"""


def _window_list(cols: list[str], length: int) -> str:
    row = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cols) + "]"
    return (f"list({row}) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)")


SLIDING_WINDOWS_SQL = f"""{_REL_ROWS},
w AS (SELECT symbol, date AS target_date,
        {_window_list([RETURN_SOURCES.get(f, f) for f in RETURN_FEATURES], 30)} AS x,
        forward_return AS y FROM rows)
SELECT symbol, target_date, x, y FROM w WHERE len(x) = 30"""

HORIZON_WINDOWS_SQL = f"""{_ADV_ROWS},
w AS (SELECT symbol, date AS target_date, {_window_list(ROBUST_FEATURES, 30)} AS x, close AS y FROM rows)
SELECT symbol, target_date, x, y FROM w WHERE len(x) = 30"""

_WINDOWS_N = f"""{SLIDING_WINDOWS_SQL.replace('SELECT symbol, target_date, x, y FROM w WHERE len(x) = 30',
                                           'SELECT symbol, target_date FROM w WHERE len(x) = 30')}"""


def _split_sql(rule: str) -> str:
    if rule == "floor":
        n_train = f"floor(n * {1 - 0.2 - 0.1!r})"
        n_val = "floor(n * 0.1)"
    else:
        n_test = "ceil(n * 0.2)"
        n_val = f"ceil((n - {n_test}) * {0.1 / (1 - 0.2)!r})"
        n_train = f"(n - {n_test} - {n_val})"
    return f"""WITH wins AS ({_WINDOWS_N}),
p AS (SELECT symbol, target_date, row_number() OVER (PARTITION BY symbol ORDER BY target_date) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM wins)
SELECT symbol, target_date,
  CASE WHEN pos < {n_train} THEN 'train' WHEN pos < {n_train} + {n_val} THEN 'val' ELSE 'test' END AS split
FROM p"""


SPLIT_FLOOR_SQL = _split_sql("floor")
SPLIT_CEIL_SQL = _split_sql("ceil")

ASSIGN_BATCHES_SQL = f"""WITH s AS ({SPLIT_FLOOR_SQL})
SELECT symbol, target_date, split,
  CAST(floor((row_number() OVER (PARTITION BY symbol, split ORDER BY target_date) - 1) / 64) AS BIGINT) AS batch_id
FROM s"""


def _scaled_return_rows() -> str:
    cols = [RETURN_SOURCES.get(f, f) for f in RETURN_FEATURES] + ["forward_return"]
    aggs = ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in cols)
    scaled = ", ".join(f"(r.{c} - mn_{c}) / CASE WHEN mx_{c} - mn_{c} = 0 THEN 1.0 ELSE mx_{c} - mn_{c} END AS s_{c}"
                       for c in cols)
    return f"""{_REL_ROWS},
sc AS (SELECT symbol, {aggs} FROM rows GROUP BY symbol),
scaled AS (SELECT r.symbol, r.date, {scaled} FROM rows r JOIN sc USING (symbol)),
win AS (SELECT * FROM (
  SELECT symbol, date AS target_date,
    {_window_list([f"s_{RETURN_SOURCES.get(f, f)}" for f in RETURN_FEATURES], 30)} AS x,
    s_forward_return AS y FROM scaled) WHERE len(x) = 30)"""


# Scaled return windows with their rounded-down split and batches of 64 in time order.
PREPARE_BASIC_SQL = f"""{_scaled_return_rows()},
p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY target_date) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM win),
s AS (SELECT *, CASE WHEN pos < floor(n * {1 - 0.2 - 0.1!r}) THEN 'train'
                     WHEN pos < floor(n * {1 - 0.2 - 0.1!r}) + floor(n * 0.1) THEN 'val' ELSE 'test' END AS split
      FROM p)
SELECT symbol, target_date, x, y, split,
  CAST(floor((row_number() OVER (PARTITION BY symbol, split ORDER BY target_date) - 1) / 64) AS BIGINT) AS batch_id
FROM s"""

# Every current, well-shaped ridge save applied to all scaled return windows of its symbol.
SCORE_RIDGE_SQL = f"""{_scaled_return_rows()},
cur AS (SELECT * FROM checkpoints WHERE model = 'ridge'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1),
ok AS (SELECT run_id, symbol,
         CAST([t.data for t in tensors if t.name = 'coef'][1] AS DOUBLE[]) AS coef,
         CAST([t.data for t in tensors if t.name = 'intercept'][1][1] AS DOUBLE) AS intercept
       FROM cur
       WHERE coalesce(list_bool_and([len(t.data) = list_reduce(list_prepend(1, t.shape), lambda a, b: a * b)
                                     for t in tensors]), true))
SELECT ok.run_id, win.symbol, win.target_date,
  list_sum(list_transform(range(1, len(flatten(win.x)) + 1), lambda k: flatten(win.x)[k] * ok.coef[k]))
    + ok.intercept AS y_pred
FROM win JOIN ok USING (symbol)"""
