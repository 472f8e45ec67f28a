"""Per-series technical indicators over daily bars.

Every operator takes a DataFrame with series keys (default ``symbol``), an
order column (default ``date``) and bar columns, and returns it with new
columns. Lags and frames count rows, never calendar days. All indicators of
one call share ``Window.partitionBy(keys).orderBy(order)``, so Spark plans a
single hash exchange on the keys and a single sort for any number of them.

The jobs run these operators in row blocks of each series
(``tickframe.operators.series.blocked``) with ``keys`` extended by the block,
so a long series is spread over tasks. The only recursive indicator, the
EMA, cannot be cut that way and is computed as a block scan over months
(see ``add_ema``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import div, rolling, series_window

KEYS = ("symbol",)
TRADING_DAYS = 252


def _w(keys: Sequence[str], order: str):
    return series_window(tuple(keys), order)


def returns_expr(w, close: str = "close") -> Column:
    """close / previous close - 1; NULL on the first row and after a zero close."""
    return div(F.col(close), F.lag(close).over(w)) - 1


def add_returns(df: DataFrame, keys=KEYS, order: str = "date", close: str = "close",
                name: str = "returns") -> DataFrame:
    return df.withColumn(name, returns_expr(_w(keys, order), close))


def add_log_returns(df: DataFrame, keys=KEYS, order: str = "date", close: str = "close",
                    name: str = "log_return") -> DataFrame:
    ratio = div(F.col(close), F.lag(close).over(_w(keys, order)))
    return df.withColumn(name, F.when(ratio > 0, F.ln(ratio)))


def add_momentum(df: DataFrame, periods=(5, 10), keys=KEYS, order: str = "date",
                 close: str = "close") -> DataFrame:
    w = _w(keys, order)
    return df.withColumns({f"momentum_{k}": div(F.col(close), F.lag(close, k).over(w)) - 1
                           for k in periods})


def add_price_diff(df: DataFrame, keys=KEYS, order: str = "date", x: str = "close",
                   name: str = "close_diff") -> DataFrame:
    return df.withColumn(name, F.col(x) - F.lag(x).over(_w(keys, order)))


def add_forward_return(df: DataFrame, keys=KEYS, order: str = "date", close: str = "close",
                       name: str = "forward_return") -> DataFrame:
    """The next row's simple return, the label of the return forecasts."""
    return df.withColumn(name, div(F.lead(close).over(_w(keys, order)), F.col(close)) - 1)


def add_moving_average(df: DataFrame, windows=(5, 10, 20, 50, 200), keys=KEYS,
                       order: str = "date", x: str = "close", prefix: str = "ma") -> DataFrame:
    w = _w(keys, order)
    return df.withColumns({f"{prefix}_{k}": rolling(F.avg, x, k, w) for k in windows})


def add_ma_ratio(df: DataFrame, windows=(5, 10, 20), keys=KEYS, order: str = "date",
                 close: str = "close", means: str | None = None) -> DataFrame:
    """``means`` is the prefix of columns that already hold the moving averages of ``close``."""
    w = _w(keys, order)
    return df.withColumns({f"ma_ratio_{k}": div(F.col(close), F.col(f"{means}_{k}") if means else rolling(F.avg, close, k, w))
                           for k in windows})


def add_volume_ratio(df: DataFrame, window: int = 10, keys=KEYS, order: str = "date",
                     volume: str = "volume") -> DataFrame:
    w = _w(keys, order)
    ma = rolling(F.avg, volume, window, w)
    return (df.withColumn(f"volume_ma_{window}", ma)
            .withColumn("volume_ratio", div(F.col(volume), F.col(f"volume_ma_{window}"))))


def add_rolling_volatility(df: DataFrame, windows=(5, 20), keys=KEYS, order: str = "date",
                           returns: str = "returns", prefix: str = "volatility",
                           scale: float = 1.0) -> DataFrame:
    """Sample deviation of the last k returns (current included), times ``scale``."""
    w = _w(keys, order)
    if returns not in df.columns:
        df = add_returns(df, keys, order, name=returns)
    cols = {}
    for k in windows:
        sd = rolling(F.stddev_samp, returns, k, w)
        cols[f"{prefix}_{k}"] = sd * scale if scale != 1.0 else sd
    return df.withColumns(cols)


def add_annualized_volatility(df: DataFrame, windows=(5, 10, 21, 63), keys=KEYS,
                              order: str = "date", periods_per_year: int = TRADING_DAYS) -> DataFrame:
    return add_rolling_volatility(df, windows, keys, order, prefix="vol",
                                  scale=math.sqrt(periods_per_year))


def add_bollinger(df: DataFrame, window: int = 20, width: float = 2.0, keys=KEYS,
                  order: str = "date", close: str = "close", middle: str | None = None) -> DataFrame:
    """Bands at the moving average plus and minus ``width`` sample deviations, and
    the close's position inside them (unclamped; NULL on a flat window).

    ``middle`` names a column that already holds this moving average.
    """
    w = _w(keys, order)
    frame = w.rowsBetween(-(window - 1), 0)
    mid = F.col(middle) if middle else rolling(F.avg, close, window, w)
    sd = rolling(F.stddev_samp, close, window, w)
    flat = F.min(close).over(frame) == F.max(close).over(frame)
    df = df.withColumns({
        "bb_middle": mid,
        "bb_upper": mid + width * sd,
        "bb_lower": mid - width * sd,
        "_bb_flat": flat,
    })
    pos = F.when(~F.col("_bb_flat"),
                 div(F.col(close) - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")))
    return df.withColumn("bollinger_position", pos).drop("_bb_flat")


def add_rsi(df: DataFrame, window: int = 14, keys=KEYS, order: str = "date",
            close: str = "close") -> DataFrame:
    """RSI with simple means of gains and losses; the first change counts as 0.

    Written as 100 * gain / (gain + loss) so that no losses gives exactly 100
    and a window without any change is NULL.
    """
    w = _w(keys, order)
    d = F.coalesce(F.col(close) - F.lag(close).over(w), F.lit(0.0))
    df = df.withColumn("_rsi_d", d)
    gain = rolling(F.avg, F.greatest(F.col("_rsi_d"), F.lit(0.0)), window, w)
    loss = rolling(F.avg, F.greatest(-F.col("_rsi_d"), F.lit(0.0)), window, w)
    df = df.withColumns({"_rsi_g": gain, "_rsi_l": loss})
    rsi = 100.0 * div(F.col("_rsi_g"), F.col("_rsi_g") + F.col("_rsi_l"))
    return df.withColumn("rsi", rsi).drop("_rsi_d", "_rsi_g", "_rsi_l")


def add_daily_range(df: DataFrame) -> DataFrame:
    rng = div(F.col("high") - F.col("low"), F.col("close"))
    return df.withColumns({"daily_range": rng, "spread_pct": rng * 100.0})


def add_price_position(df: DataFrame, eps: float = 1e-8) -> DataFrame:
    """Close between low and high: exact (NULL on a flat bar) and with ``eps`` added
    to the range (0 on a flat bar)."""
    num = F.col("close") - F.col("low")
    rng = F.col("high") - F.col("low")
    return df.withColumns({"price_position": div(num, rng),
                           "price_position_eps": div(num, rng + eps)})


def month_block(order: str = "date") -> Column:
    return F.trunc(F.col(order), "month")


def _ema_step(a: float):
    return lambda acc, v: acc * (1.0 - a) + v * a


def _carry_step(a: float):
    return lambda c, s: c * F.pow(F.lit(1.0 - a), s["n"]) + s["e"]


def add_ema(df: DataFrame, spans: dict[str, int], x: str = "close", keys=KEYS,
            order: str = "date", block: Column | None = None) -> DataFrame:
    """Exponential moving averages ``e[0] = x[0]``, ``e = (1-a) e_prev + a x``.

    The recursion is split into time blocks (calendar months by default):

    1. inside each (series, block) a local EMA started from 0 is folded over
       the running list of values, all with built-in higher-order functions;
    2. per series, the block ends are folded in order into the carry entering
       each block, starting from ``x[0]`` (so ``e[0] = x[0]``);
    3. each row adds ``carry * (1 - a) ** j``, j counting from 1 in its block.

    No partition ever holds more than one block of one series, and the
    exact recursion is kept: no history is truncated.
    """
    keys = list(keys)
    blk = block if block is not None else month_block(order)
    df = df.withColumn("_ema_blk", blk)
    wb = Window.partitionBy(*keys, "_ema_blk").orderBy(order)
    running = F.collect_list(F.col(x)).over(wb.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumns({"_ema_j": F.row_number().over(wb), "_ema_vals": running})
    local = {}
    for name, span in spans.items():
        a = 2.0 / (span + 1.0)
        local[f"_ema_local_{name}"] = F.aggregate(F.col("_ema_vals"), F.lit(0.0), _ema_step(a))
    df = df.withColumns(local).drop("_ema_vals")

    ends = df.groupBy(*keys, "_ema_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(x), F.col(order)).alias("_first_x"),
        *[F.max_by(F.col(f"_ema_local_{n}"), F.col(order)).alias(f"_end_{n}") for n in spans])
    ws = Window.partitionBy(*keys).orderBy("_ema_blk")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    x0 = F.first("_first_x").over(ws.rowsBetween(Window.unboundedPreceding, 0))
    carries = {}
    for name, span in spans.items():
        a = 2.0 / (span + 1.0)
        prior = F.collect_list(F.struct(F.col("_n").alias("n"), F.col(f"_end_{name}").alias("e"))).over(before)
        carries[f"_carry_{name}"] = F.aggregate(prior, x0, _carry_step(a))
    carries_df = ends.select(*keys, "_ema_blk", *[v.alias(k) for k, v in carries.items()])
    out = df.join(carries_df, [*keys, "_ema_blk"])
    final = {}
    for name, span in spans.items():
        a = 2.0 / (span + 1.0)
        final[name] = F.col(f"_ema_local_{name}") + \
            F.col(f"_carry_{name}") * F.pow(F.lit(1.0 - a), F.col("_ema_j"))
    drop = ["_ema_blk", "_ema_j", *local.keys(), *carries.keys()]
    return out.withColumns(final).drop(*drop)


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, keys=KEYS,
             order: str = "date", close: str = "close") -> DataFrame:
    """MACD line (fast EMA - slow EMA), its signal EMA and the histogram."""
    df = add_ema(df, {"_macd_fast": fast, "_macd_slow": slow}, close, keys, order)
    df = df.withColumn("macd", F.col("_macd_fast") - F.col("_macd_slow")).drop("_macd_fast", "_macd_slow")
    df = add_ema(df, {"signal": signal}, "macd", keys, order)
    return df.withColumn("histogram", F.col("macd") - F.col("signal"))


BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Indicator columns of the robust forecast's feature set, in output order.
ADVANCED_COLUMNS = ["returns", "log_return", "ma_5", "ma_10", "ma_20", "ma_ratio_5",
                    "ma_ratio_10", "ma_ratio_20", "volatility_20", "rsi", "bb_middle",
                    "bb_upper", "bb_lower", "bollinger_position", "volume_ma_10",
                    "volume_ratio", "price_position"]

# Scale-free columns of the return forecast's feature set, in output order.
RELATIVE_COLUMNS = ["returns", "log_return", "volume_ratio", "daily_range",
                    "price_position_eps", "ma_5", "ma_20", "ma_ratio_5", "ma_ratio_20",
                    "momentum_5", "momentum_10", "volatility_5", "volatility_20",
                    "forward_return"]


def _complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.na.drop("any", subset=columns)


def advanced_features(bars: DataFrame, keys=KEYS, order: str = "date") -> DataFrame:
    """Bars with the 17 indicators of the robust forecast, complete rows only.

    Indicators are computed over the whole series first; then any row with a
    NULL is dropped (the first 20 rows and every flat bar at least).
    """
    df = add_returns(bars, keys, order)
    df = add_log_returns(df, keys, order)
    df = add_moving_average(df, (5, 10, 20), keys, order)
    df = add_ma_ratio(df, (5, 10, 20), keys, order, means="ma")
    df = add_rolling_volatility(df, (20,), keys, order)
    df = add_rsi(df, 14, keys, order)
    df = add_bollinger(df, 20, 2.0, keys, order, middle="ma_20")
    df = add_volume_ratio(df, 10, keys, order)
    df = add_price_position(df)
    cols = [*keys, order, *BAR_VALUE_COLUMNS, *ADVANCED_COLUMNS]
    return _complete_rows(df.select(*cols), cols)


def relative_features(bars: DataFrame, keys=KEYS, order: str = "date") -> DataFrame:
    """Bars with the 14 scale-free columns of the return forecast, complete rows only."""
    df = add_returns(bars, keys, order)
    df = add_log_returns(df, keys, order)
    df = add_volume_ratio(df, 10, keys, order)
    df = add_daily_range(df)
    df = add_price_position(df)
    df = add_moving_average(df, (5, 20), keys, order)
    df = add_ma_ratio(df, (5, 20), keys, order, means="ma")
    df = add_momentum(df, (5, 10), keys, order)
    df = add_rolling_volatility(df, (5, 20), keys, order)
    df = add_forward_return(df, keys, order)
    cols = [*keys, order, *BAR_VALUE_COLUMNS, *RELATIVE_COLUMNS]
    return _complete_rows(df.select(*cols), cols)
