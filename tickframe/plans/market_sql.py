"""DuckDB statements stating what the bar and indicator jobs return.

They run over views named after the input tables and serve as an independent
check of the Spark jobs in ``tickframe.plans.market``. Frames count rows; a
trailing k-row aggregate is NULL until k values exist.
"""

from __future__ import annotations

from tickframe.sources.quotes import CLEAN_QUOTES_SQL, PARSED_LINES_SQL


def _with_bars(body: str) -> str:
    return f"WITH bars AS ({CLEAN_QUOTES_SQL}),\n{body}"


_W = "OVER (PARTITION BY symbol ORDER BY date)"


def _roll(agg: str, x: str, k: int) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) {frame} = {k} THEN {agg}({x}) {frame} END"


# Bars with the previous close and the simple return, shared by the statements below.
_BASE = f"""base AS (
  SELECT *, lag(close) {_W} AS prev_close,
         close / nullif(lag(close) {_W}, 0) - 1 AS returns
  FROM bars)"""

CLEAN_QUOTES_ORACLE_SQL = CLEAN_QUOTES_SQL

SIMPLE_RETURNS_SQL = _with_bars(f"{_BASE}\nSELECT symbol, date, returns FROM base")

LOG_RETURNS_SQL = _with_bars(f"""{_BASE}
SELECT symbol, date,
  CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / nullif(prev_close, 0)) END AS log_return
FROM base""")

MOMENTUM_SQL = _with_bars(f"""m AS (SELECT *, lag(close, 5) {_W} AS c5, lag(close, 10) {_W} AS c10 FROM bars)
SELECT symbol, date, close / nullif(c5, 0) - 1 AS momentum_5, close / nullif(c10, 0) - 1 AS momentum_10
FROM m""")

PRICE_DIFF_SQL = _with_bars(f"{_BASE}\nSELECT symbol, date, close - prev_close AS close_diff FROM base")

FORWARD_RETURN_SQL = _with_bars(f"""f AS (SELECT *, lead(close) {_W} AS next_close FROM bars)
SELECT symbol, date, next_close / nullif(close, 0) - 1 AS forward_return FROM f""")

MOVING_AVERAGE_SQL = _with_bars("m AS (SELECT * FROM bars)\nSELECT symbol, date, " + ", ".join(
    f"{_roll('avg', 'close', k)} AS ma_{k}" for k in (5, 10, 20, 50, 200)) + " FROM m")

MA_RATIO_SQL = _with_bars("m AS (SELECT * FROM bars)\nSELECT symbol, date, " + ", ".join(
    f"close / nullif({_roll('avg', 'close', k)}, 0) AS ma_ratio_{k}" for k in (5, 10, 20)) + " FROM m")

VOLUME_RATIO_SQL = _with_bars(f"""v AS (SELECT *, {_roll('avg', 'volume', 10)} AS volume_ma_10 FROM bars)
SELECT symbol, date, volume_ma_10, volume / nullif(volume_ma_10, 0) AS volume_ratio FROM v""")

ROLLING_VOLATILITY_SQL = _with_bars(f"""{_BASE}
SELECT symbol, date, {_roll('stddev_samp', 'returns', 5)} AS volatility_5,
       {_roll('stddev_samp', 'returns', 20)} AS volatility_20 FROM base""")

ANNUALIZED_VOLATILITY_SQL = _with_bars(f"""{_BASE}
SELECT symbol, date, """ + ", ".join(
    f"sqrt(252) * {_roll('stddev_samp', 'returns', k)} AS vol_{k}" for k in (5, 10, 21, 63))
    + " FROM base")

_BANDS = f"""bands AS (
  SELECT *, {_roll('avg', 'close', 20)} AS bb_middle, {_roll('stddev_samp', 'close', 20)} AS bb_sd,
    min(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
      = max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS flat
  FROM bars)"""

BOLLINGER_BANDS_SQL = _with_bars(f"""{_BANDS}
SELECT symbol, date, bb_middle, bb_middle + 2 * bb_sd AS bb_upper, bb_middle - 2 * bb_sd AS bb_lower
FROM bands""")

BOLLINGER_POSITION_SQL = _with_bars(f"""{_BANDS}
SELECT symbol, date,
  CASE WHEN NOT flat THEN (close - (bb_middle - 2 * bb_sd)) / nullif(4 * bb_sd, 0) END AS bollinger_position
FROM bands""")

RSI_SQL = _with_bars(f"""d AS (SELECT *, coalesce(close - lag(close) {_W}, 0) AS d FROM bars),
g AS (SELECT *, greatest(d, 0) AS up, greatest(-d, 0) AS down FROM d),
r AS (SELECT *, {_roll('avg', 'up', 14)} AS gain, {_roll('avg', 'down', 14)} AS loss FROM g)
SELECT symbol, date, 100 * gain / nullif(gain + loss, 0) AS rsi FROM r""")


def _ema_sql(x: str, span: int) -> str:
    a = 2.0 / (span + 1.0)
    return (f"list_reduce(list({x}) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"lambda acc, v: (1 - {a!r}) * acc + {a!r} * v)")


EMA_SQL = _with_bars(f"""e AS (SELECT * FROM bars)
SELECT symbol, date, {_ema_sql('close', 12)} AS ema_12, {_ema_sql('close', 26)} AS ema_26 FROM e""")

MACD_SQL = _with_bars(f"""e AS (SELECT *, {_ema_sql('close', 12)} - {_ema_sql('close', 26)} AS macd FROM bars),
s AS (SELECT *, {_ema_sql('macd', 9)} AS signal FROM e)
SELECT symbol, date, macd, signal, macd - signal AS histogram FROM s""")

DAILY_RANGE_SQL = _with_bars("""r AS (SELECT *, (high - low) / nullif(close, 0) AS daily_range FROM bars)
SELECT symbol, date, daily_range, 100 * daily_range AS spread_pct FROM r""")

PRICE_POSITION_SQL = _with_bars("""p AS (SELECT * FROM bars)
SELECT symbol, date, (close - low) / nullif(high - low, 0) AS price_position,
       (close - low) / nullif(high - low + 1e-8, 0) AS price_position_eps FROM p""")

ORDER_SERIES_SQL = _with_bars(f"""o AS (SELECT * FROM bars)
SELECT symbol, date, CAST(row_number() {_W} - 1 AS BIGINT) AS idx FROM o""")

LATEST_BARS_SQL = _with_bars("""r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rank FROM bars)
SELECT symbol, CAST(rank AS INTEGER) AS rank, date, close, volume FROM r WHERE rank <= 5""")

# Full indicator table of the robust forecast before incomplete rows are dropped.
_ADVANCED = f"""{_BASE},
{_BANDS.replace('FROM bars', 'FROM base')},
feat AS (
  SELECT symbol, date, open, high, low, close, volume, returns,
    CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / nullif(prev_close, 0)) END AS log_return,
    {_roll('avg', 'close', 5)} AS ma_5, {_roll('avg', 'close', 10)} AS ma_10, bb_middle AS ma_20,
    close / nullif({_roll('avg', 'close', 5)}, 0) AS ma_ratio_5,
    close / nullif({_roll('avg', 'close', 10)}, 0) AS ma_ratio_10,
    close / nullif(bb_middle, 0) AS ma_ratio_20,
    {_roll('stddev_samp', 'returns', 20)} AS volatility_20,
    bb_middle, bb_middle + 2 * bb_sd AS bb_upper, bb_middle - 2 * bb_sd AS bb_lower,
    CASE WHEN NOT flat THEN (close - (bb_middle - 2 * bb_sd)) / nullif(4 * bb_sd, 0) END AS bollinger_position,
    {_roll('avg', 'volume', 10)} AS volume_ma_10,
    volume / nullif({_roll('avg', 'volume', 10)}, 0) AS volume_ratio,
    (close - low) / nullif(high - low, 0) AS price_position,
    coalesce(close - prev_close, 0) AS d
  FROM bands),
rsi_parts AS (
  SELECT *, {_roll('avg', 'greatest(d, 0)', 14)} AS gain, {_roll('avg', 'greatest(-d, 0)', 14)} AS loss
  FROM feat),
adv AS (
  SELECT symbol, date, open, high, low, close, volume, returns, log_return, ma_5, ma_10, ma_20,
    ma_ratio_5, ma_ratio_10, ma_ratio_20, volatility_20, 100 * gain / nullif(gain + loss, 0) AS rsi,
    bb_middle, bb_upper, bb_lower, bollinger_position, volume_ma_10, volume_ratio, price_position
  FROM rsi_parts)"""

ADVANCED_FEATURES_SQL = _with_bars(f"""{_ADVANCED}
SELECT * FROM adv WHERE COLUMNS(*) IS NOT NULL""")

_RELATIVE = f"""{_BASE},
rel AS (
  SELECT symbol, date, open, high, low, close, volume, returns,
    CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / nullif(prev_close, 0)) END AS log_return,
    volume / nullif({_roll('avg', 'volume', 10)}, 0) AS volume_ratio,
    (high - low) / nullif(close, 0) AS daily_range,
    (close - low) / nullif(high - low + 1e-8, 0) AS price_position_eps,
    {_roll('avg', 'close', 5)} AS ma_5, {_roll('avg', 'close', 20)} AS ma_20,
    close / nullif({_roll('avg', 'close', 5)}, 0) AS ma_ratio_5,
    close / nullif({_roll('avg', 'close', 20)}, 0) AS ma_ratio_20,
    close / nullif(lag(close, 5) {_W}, 0) - 1 AS momentum_5,
    close / nullif(lag(close, 10) {_W}, 0) - 1 AS momentum_10,
    {_roll('stddev_samp', 'returns', 5)} AS volatility_5,
    {_roll('stddev_samp', 'returns', 20)} AS volatility_20,
    lead(close) {_W} / nullif(close, 0) - 1 AS forward_return
  FROM base)"""

RELATIVE_FEATURES_SQL = _with_bars(f"""{_RELATIVE}
SELECT * FROM rel WHERE COLUMNS(*) IS NOT NULL""")

# Each instrument's bars against its listing period: bars outside it, and
# weekdays that are not fixed-date holidays (1 Jan, 4 Jul, 25 Dec) without a bar.
QUOTE_COVERAGE_SQL = _with_bars("""inst AS (SELECT upper(trim(symbol)) AS symbol, listed_on, delisted_on FROM instruments),
per AS (SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol),
span AS (SELECT i.symbol, i.listed_on, i.delisted_on, p.n_bars, p.first_date, p.last_date,
           greatest(coalesce(i.listed_on, p.first_date), p.first_date) AS d_from,
           least(coalesce(i.delisted_on - 1, p.last_date), p.last_date) AS d_to
         FROM inst i LEFT JOIN per p USING (symbol)),
days AS (SELECT symbol, CAST(unnest(generate_series(d_from, d_to, INTERVAL 1 DAY)) AS DATE) AS date
         FROM span WHERE d_from <= d_to),
expected AS (SELECT * FROM days WHERE dayofweek(date) BETWEEN 1 AND 5
             AND NOT ((month(date) = 1 AND day(date) = 1) OR (month(date) = 7 AND day(date) = 4)
                      OR (month(date) = 12 AND day(date) = 25))),
missing AS (SELECT e.symbol, count(*) AS m FROM expected e
            WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = e.symbol AND b.date = e.date)
            GROUP BY e.symbol),
outside AS (SELECT b.symbol, count(*) FILTER (WHERE (i.listed_on IS NOT NULL AND b.date < i.listed_on)
                                             OR (i.delisted_on IS NOT NULL AND b.date >= i.delisted_on)) AS o
            FROM bars b JOIN inst i USING (symbol) GROUP BY b.symbol)
SELECT s.symbol, CAST(coalesce(s.n_bars, 0) AS BIGINT) AS n_bars, s.first_date, s.last_date, s.listed_on,
  s.delisted_on, CAST(coalesce(o.o, 0) AS BIGINT) AS bars_outside_listing,
  CAST(coalesce(m.m, 0) AS BIGINT) AS missing_days
FROM span s LEFT JOIN outside o USING (symbol) LEFT JOIN missing m USING (symbol)""")

# Per symbol and vendor: each vendor's latest line per date against the current bar.
VENDOR_RESTATEMENTS_SQL = PARSED_LINES_SQL + f""",
good AS (SELECT c.*, f.vendor FROM classified c JOIN quote_files f USING (file_id) WHERE c.reason IS NULL),
views AS (SELECT symbol, vendor, date, arg_max(v, (received_at, file_id, line_no)) AS mine
          FROM good GROUP BY symbol, vendor, date),
cur AS ({CLEAN_QUOTES_SQL}),
j AS (SELECT views.*, cur.open, cur.high, cur.low, cur.close, cur.volume,
        (mine[1] <> cur.open OR mine[2] <> cur.high OR mine[3] <> cur.low OR mine[4] <> cur.close
         OR mine[5] <> cur.volume) AS differs
      FROM views JOIN cur USING (symbol, date))
SELECT symbol, vendor, count(*) AS n_dates, count(*) FILTER (WHERE differs) AS n_restated,
  max(CASE WHEN differs THEN abs(mine[4] / nullif(close, 0) - 1) END) AS max_rel_change
FROM j GROUP BY symbol, vendor"""
