"""DuckDB statements stating what the analysis jobs return.

They run over views named after the input tables and check the Spark jobs in
``tickframe.plans.analysis`` with an independent engine.
"""

from __future__ import annotations

from tickframe.sources.quotes import CLEAN_QUOTES_SQL

_RETS = f"""WITH bars AS ({CLEAN_QUOTES_SQL}),
rets AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS returns
  FROM bars)"""

_SUMMARY = """SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
  CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS span_days,
  min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
  arg_max(close, date) AS last_close
FROM rets GROUP BY symbol"""

SERIES_SUMMARY_SQL = f"{_RETS}\n{_SUMMARY}"

_STATS = """SELECT symbol, count(returns) AS n_returns, avg(returns) AS mean_return,
  stddev_samp(returns) AS std_return, 252 * avg(returns) AS annual_return,
  sqrt(252) * stddev_samp(returns) AS annual_volatility,
  CASE WHEN stddev_samp(returns) > 0 THEN avg(returns) / stddev_samp(returns) * sqrt(252) END AS sharpe
FROM rets GROUP BY symbol"""

RETURN_STATS_SQL = f"{_RETS}\n{_STATS}"

_MOMENTS = """SELECT symbol, count(returns) AS n_returns,
  CASE WHEN count(returns) < 3 THEN NULL WHEN min(returns) = max(returns) THEN 0.0
       ELSE skewness(returns) END AS skewness,
  CASE WHEN count(returns) < 4 THEN NULL WHEN min(returns) = max(returns) THEN 0.0
       ELSE kurtosis(returns) END AS kurtosis
FROM rets GROUP BY symbol"""

RETURN_MOMENTS_SQL = f"{_RETS}\n{_MOMENTS}"

_EXTREMES = """SELECT symbol, max(returns) AS max_return, arg_min(date, (-returns, date)) AS max_date,
  min(returns) AS min_return, arg_min(date, (returns, date)) AS min_date
FROM rets WHERE returns IS NOT NULL GROUP BY symbol"""

EXTREME_RETURNS_SQL = f"{_RETS}\n{_EXTREMES}"


def _histogram(source: str, value: str, bins: int, density: bool) -> str:
    dens = ", c.count / (b.n * b.w) AS density" if density else ""
    return f"""v AS (SELECT symbol, {value} AS v FROM {source} WHERE {value} IS NOT NULL),
b0 AS (SELECT symbol, min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM v GROUP BY symbol),
b AS (SELECT symbol, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
             (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END
              - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {bins} AS w FROM b0),
g AS (SELECT v.symbol, v.v, b.lo, b.w, CAST(floor((v.v - b.lo) / b.w) AS INTEGER) AS b0
      FROM v JOIN b USING (symbol)),
k AS (SELECT symbol, least(greatest(CASE WHEN v < lo + b0 * w THEN b0 - 1
                                         WHEN v >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), {bins - 1}) AS bin
      FROM g),
c0 AS (SELECT symbol, bin, count(*) AS cnt FROM k GROUP BY symbol, bin),
grid AS (SELECT b.*, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM b),
c AS (SELECT grid.*, CAST(coalesce(c0.cnt, 0) AS BIGINT) AS count FROM grid LEFT JOIN c0 USING (symbol, bin))
SELECT c.symbol, c.bin, c.lo + c.bin * c.w AS bin_low, c.lo + (c.bin + 1) * c.w AS bin_high, c.count{dens}
FROM c JOIN b USING (symbol)"""


RETURN_HISTOGRAM_SQL = f"{_RETS},\n" + _histogram("rets", "returns", 50, True)

CLOSE_HISTOGRAM_SQL = f"{_RETS},\n" + _histogram("rets", "close", 50, False)

_VOL21 = """vol AS (
  SELECT symbol, date,
    CASE WHEN count(returns) OVER w21 = 21 THEN sqrt(252) * stddev_samp(returns) OVER w21 END AS vol_21
  FROM rets WINDOW w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))"""

VOLATILITY_HISTOGRAM_SQL = f"{_RETS},\n{_VOL21},\n" + _histogram("vol", "vol_21", 30, False)

NORMAL_FIT_CURVE_SQL = f"""{_RETS},
s AS (SELECT symbol, count(returns) AS m, avg(returns) AS mu, stddev_samp(returns) AS s,
             min(returns) AS lo, max(returns) AS hi FROM rets GROUP BY symbol HAVING count(returns) >= 2),
g AS (SELECT *, CAST(unnest(range(0, 100)) AS INTEGER) AS i FROM s),
x AS (SELECT *, lo + i * (hi - lo) / 99 AS x FROM g)
SELECT symbol, i, x,
  CASE WHEN s > 0 THEN exp(-(x - mu) * (x - mu) / (2 * s * s)) / (s * sqrt(2 * pi())) END AS pdf
FROM x"""

AUTOCORRELATION_SQL = f"""{_RETS},
v AS (SELECT symbol, returns AS r, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t
      FROM rets WHERE returns IS NOT NULL),
m AS (SELECT symbol, count(*) AS m FROM v GROUP BY symbol),
lags AS (SELECT m.symbol, m.m, CAST(unnest(range(0, least(40, m.m // 5))) AS INTEGER) AS lag FROM m),
pairs AS (SELECT l.symbol, l.lag, l.m, a.r AS x, b.r AS y
          FROM lags l JOIN v a ON a.symbol = l.symbol JOIN v b ON b.symbol = l.symbol AND b.t = a.t - l.lag)
SELECT symbol, lag,
  CASE WHEN regr_sxx(x, y) > 0 AND regr_syy(x, y) > 0
       THEN regr_sxy(x, y) / sqrt(regr_sxx(x, y) * regr_syy(x, y)) END AS acf,
  1.96 / sqrt(any_value(m)) AS band
FROM pairs GROUP BY symbol, lag"""

_CORR_COLUMNS = ["open", "high", "low", "close", "volume", "returns"]

CORRELATION_MATRIX_SQL = f"""{_RETS},
long AS (SELECT symbol, date, name, value FROM rets
         UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(_CORR_COLUMNS)}))),
pairs AS (SELECT a.symbol, a.name AS col_a, b.name AS col_b, a.value AS x, b.value AS y
          FROM long a JOIN long b ON a.symbol = b.symbol AND a.date = b.date)
SELECT symbol, col_a, col_b,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM pairs GROUP BY symbol, col_a, col_b"""

PRICE_VOLUME_REGRESSION_SQL = f"""{_RETS}
SELECT symbol, count(*) AS n,
  CASE WHEN regr_sxx(close, coalesce(volume, 0)) > 0 THEN regr_slope(close, coalesce(volume, 0)) END AS slope,
  CASE WHEN regr_sxx(close, coalesce(volume, 0)) > 0 THEN regr_intercept(close, coalesce(volume, 0)) END AS intercept
FROM rets GROUP BY symbol"""

PRICE_TREND_SQL = f"""{_RETS},
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS DOUBLE) AS idx FROM rets)
SELECT symbol, count(*) AS n,
  CASE WHEN regr_sxx(close, idx) > 0 THEN regr_slope(close, idx) END AS slope,
  CASE WHEN regr_sxx(close, idx) > 0 THEN regr_intercept(close, idx) END AS intercept
FROM p GROUP BY symbol"""

MONTHLY_BOX_STATS_SQL = f"""{_RETS},
m AS (SELECT symbol, CAST(month(date) AS INTEGER) AS month, close FROM rets),
q AS (SELECT symbol, month, count(*) AS n, quantile_cont(close, 0.25) AS q1,
             quantile_cont(close, 0.5) AS median, quantile_cont(close, 0.75) AS q3
      FROM m GROUP BY symbol, month)
SELECT q.symbol, q.month, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(CASE WHEN m.close >= q.q1 - 1.5 * (q.q3 - q.q1) THEN m.close END) AS whisker_low,
  max(CASE WHEN m.close <= q.q3 + 1.5 * (q.q3 - q.q1) THEN m.close END) AS whisker_high,
  CAST(count(*) FILTER (WHERE m.close < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR m.close > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM q JOIN m USING (symbol, month)
GROUP BY q.symbol, q.month, q.n, q.q1, q.median, q.q3"""

PRICE_KDE_SQL = f"""{_RETS},
s AS (SELECT symbol, count(*) AS n, stddev_samp(close) * pow(count(*), -0.2) AS h,
             min(close) AS lo, max(close) AS hi FROM rets GROUP BY symbol HAVING count(*) >= 2),
g AS (SELECT *, CAST(unnest(range(0, 100)) AS INTEGER) AS i FROM s),
x AS (SELECT *, lo + i * (hi - lo) / 99 AS x FROM g)
SELECT x.symbol, x.i, x.x,
  CASE WHEN any_value(x.h) > 0 THEN sum(exp(-0.5 * ((x.x - r.close) / x.h) * ((x.x - r.close) / x.h)))
       / (any_value(x.n) * any_value(x.h) * sqrt(2 * pi())) END AS density
FROM x JOIN rets r USING (symbol) GROUP BY x.symbol, x.i, x.x"""

BENCHMARK_BETA_SQL = f"""{_RETS},
b AS (SELECT date, returns AS rb FROM rets WHERE symbol = 'IDXM0' AND returns IS NOT NULL),
o AS (SELECT DISTINCT symbol FROM rets WHERE symbol <> 'IDXM0'),
c AS (SELECT r.symbol, r.returns AS ra, b.rb FROM rets r JOIN b USING (date)
      WHERE r.symbol <> 'IDXM0' AND r.returns IS NOT NULL),
s AS (SELECT symbol, count(*) AS n, regr_sxy(ra, rb) AS sxy, regr_sxx(ra, rb) AS sxx, regr_syy(ra, rb) AS syy
      FROM c GROUP BY symbol)
SELECT o.symbol, CAST(coalesce(s.n, 0) AS BIGINT) AS n_common,
  CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr,
  CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sxx END AS beta
FROM o LEFT JOIN s USING (symbol)"""

DESCRIBE_COLUMNS_SQL = f"""{_RETS},
long AS (SELECT symbol, name AS "column", value FROM rets
         UNPIVOT INCLUDE NULLS (value FOR name IN (open, high, low, close, volume)))
SELECT symbol, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY symbol, "column\""""

EDA_REPORT_SQL = f"""{_RETS},
summary AS ({_SUMMARY}),
st AS ({_STATS}),
mo AS ({_MOMENTS}),
ex AS ({_EXTREMES})
SELECT summary.*, st.n_returns, st.mean_return, st.std_return, st.annual_return, st.annual_volatility,
  st.sharpe, mo.skewness, mo.kurtosis, ex.max_return, ex.max_date, ex.min_return, ex.min_date
FROM summary LEFT JOIN st USING (symbol) LEFT JOIN mo USING (symbol) LEFT JOIN ex USING (symbol)"""


def _poly_sql(coefs: list[float], x: str) -> str:
    expr = repr(coefs[-1])
    for c in reversed(coefs[:-1]):
        expr = f"({expr}) * ({x}) + {c!r}"
    return expr


def _normal_quantile_sql(p: str) -> str:
    """Inverse standard normal CDF (AS 241) as a DuckDB expression of ``p``."""
    from tickframe.functions import columns as c

    q = f"(({p}) - 0.5)"
    r_central = f"(0.180625 - {q} * {q})"
    central = f"{q} * ({_poly_sql(c._AS241_A, r_central)}) / ({_poly_sql(c._AS241_B, r_central)})"
    r = f"sqrt(-ln(least({p}, 1 - ({p}))))"
    near, far = f"({r} - 1.6)", f"({r} - 5.0)"
    tail = (f"CASE WHEN {r} <= 5.0 THEN ({_poly_sql(c._AS241_C, near)}) / ({_poly_sql(c._AS241_D, near)}) "
            f"ELSE ({_poly_sql(c._AS241_E, far)}) / ({_poly_sql(c._AS241_F, far)}) END")
    return f"CASE WHEN abs({q}) <= 0.425 THEN {central} ELSE sign({q}) * ({tail}) END"


QQ_POINTS_SQL = f"""{_RETS},
v AS (SELECT symbol, returns AS sample,
        CAST(row_number() OVER (PARTITION BY symbol ORDER BY returns) AS INTEGER) AS i,
        count(*) OVER (PARTITION BY symbol) AS m
      FROM rets WHERE returns IS NOT NULL),
p AS (SELECT *, CASE WHEN i = m THEN pow(0.5, 1.0 / m) WHEN i = 1 THEN 1 - pow(0.5, 1.0 / m)
                     ELSE (i - 0.3175) / (m + 0.365) END AS pp FROM v),
t AS (SELECT symbol, i, sample, {_normal_quantile_sql('pp')} AS theoretical FROM p),
line AS (SELECT symbol,
           CASE WHEN regr_sxx(sample, theoretical) > 0 THEN regr_slope(sample, theoretical) END AS slope,
           CASE WHEN regr_sxx(sample, theoretical) > 0 THEN regr_intercept(sample, theoretical) END AS intercept
         FROM t GROUP BY symbol)
SELECT t.symbol, t.i, t.theoretical, t.sample, line.slope, line.intercept FROM t JOIN line USING (symbol)"""
