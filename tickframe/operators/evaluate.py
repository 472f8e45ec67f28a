"""Forecast evaluation: current forecasts, alignment with actual values, error
metrics, price reconstruction, direction statistics and training-log replay.

Forecasts and actual values are aligned by an equi-join on (symbol, date),
never by row position. Every metric is one grouped aggregate per run, so the
work is split across runs and combined map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import varies, div


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (run_id, target_date): the latest scored, then the largest
    value; exact repeats count once; forecasts without a value are dropped."""
    best = F.max(F.struct("scored_at", "y_pred")).alias("_b")
    cur = forecasts.groupBy("run_id", "target_date").agg(best)
    return (cur.select("run_id", "target_date", F.col("_b.y_pred").alias("y_pred"))
            .where(F.col("y_pred").isNotNull()))


def run_catalog(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Runs with their configuration's name, target and patience.

    The configuration table is fixed and small, so it is broadcast.
    """
    cfg = configs.select("config_id", F.col("name").alias("config"), "target", "patience")
    return runs.select("run_id", "config_id", "symbol").join(F.broadcast(cfg), "config_id", "left")


def bars_with_returns(bars: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    return bars.select("symbol", "date", "close", prev.alias("prev_close"),
                       (div(F.col("close"), prev) - 1).alias("returns"))


def align_actuals(forecasts: DataFrame, runs: DataFrame, configs: DataFrame, bars: DataFrame) -> DataFrame:
    """Pair every current forecast with the actual value of its run's symbol on its date.

    The actual value is the bar's simple return for return forecasts and its
    close for price forecasts; forecasts without such a value are dropped.
    """
    cur = current_forecasts(forecasts).join(run_catalog(runs, configs), "run_id")
    actual = bars_with_returns(bars).withColumnRenamed("date", "target_date")
    joined = cur.join(actual, ["symbol", "target_date"])
    y_true = F.when(F.col("target") == "forward_return", F.col("returns")).when(
        F.col("target") == "close", F.col("close"))
    return (joined.withColumn("y_true", y_true).where(F.col("y_true").isNotNull())
            .select("run_id", "symbol", "config", "target", "target_date", "y_true", "y_pred",
                    "close", "prev_close"))


def error_metrics(df: DataFrame, group: list[str], y_true: str = "y_true", y_pred: str = "y_pred",
                  prefix: str = "", more: dict[str, Column] | None = None) -> DataFrame:
    """n, MSE, RMSE, MAE and R² = 1 - SSE/SST per group, and the aggregates in ``more``.

    With SST = 0, R² is 1 when SSE = 0 and 0 otherwise.
    """
    more = more or {}
    e = F.col(y_pred) - F.col(y_true)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.when(varies(F.col(y_true)), F.var_pop(y_true) * F.count(F.lit(1))).otherwise(0.0).alias("_sst"),
        *[c.alias(name) for name, c in more.items()])
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    out = agg.select(*group, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), *more)
    if prefix:
        out = out.select(*group, *[F.col(c).alias(f"{prefix}{c}") for c in ("n", "mse", "rmse", "mae", "r2")])
    return out


def reconstruct_prices(aligned: DataFrame) -> DataFrame:
    """Compound each return run's predictions from the close before its first forecast.

    The path is never re-anchored to actual prices; the running product is a
    cumulative window aggregate per run.
    """
    ret = aligned.where(F.col("target") == "forward_return")
    w = Window.partitionBy("run_id").orderBy("target_date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    p0 = F.first("prev_close").over(running)
    path = p0 * F.product(1 + F.col("y_pred")).over(running)
    return ret.select("run_id", "symbol", "target_date", path.alias("predicted_price"),
                      F.col("close").alias("actual_price"))


def prediction_diagnostics(aligned: DataFrame) -> DataFrame:
    ret = aligned.where(F.col("target") == "forward_return")
    agg = ret.groupBy("run_id").agg(
        F.avg("y_pred").alias("pred_mean"), F.stddev_pop("y_pred").alias("pred_std"),
        F.min("y_pred").alias("pred_min"), F.max("y_pred").alias("pred_max"),
        F.avg("y_true").alias("actual_mean"), F.stddev_pop("y_true").alias("actual_std"))
    return agg.withColumn("low_variance", F.col("pred_std") < 0.5 * F.col("actual_std"))


def linearity_check(prices: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("target_date")
    d = prices.withColumn("_d", F.col("predicted_price") - F.lag("predicted_price").over(w))
    agg = d.groupBy("run_id").agg(F.count("_d").alias("n_diffs"), F.stddev_pop("_d").alias("d_std"),
                                  F.avg(F.abs("_d")).alias("d_mean_abs"))
    return agg.withColumn("near_linear", F.col("d_std") < 0.1 * F.col("d_mean_abs"))


def _up(c: str) -> Column:
    return F.col(c) > 0


def direction_confusion(aligned: DataFrame) -> DataFrame:
    ret = aligned.where(F.col("target") == "forward_return")
    cells = {"down_down": ~_up("y_true") & ~_up("y_pred"), "down_up": ~_up("y_true") & _up("y_pred"),
             "up_down": _up("y_true") & ~_up("y_pred"), "up_up": _up("y_true") & _up("y_pred")}
    return ret.groupBy("run_id").agg(*[F.count_if(v).cast("bigint").alias(k) for k, v in cells.items()])


def same_direction() -> Column:
    """Aggregate: share of rows whose predicted and actual values are both above 0 or both not."""
    return F.avg((_up("y_true") == _up("y_pred")).cast("double"))


def direction_accuracy(aligned: DataFrame) -> DataFrame:
    ret = aligned.where(F.col("target") == "forward_return")
    return ret.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), same_direction().alias("accuracy"))


def predicted_return() -> Column:
    """The simple return that an aligned forecast predicts for its date."""
    return F.when(F.col("target") == "close", div(F.col("y_pred"), F.col("prev_close")) - 1).otherwise(F.col("y_pred"))


def backtest(aligned: DataFrame) -> DataFrame:
    """What holding each run's symbol on days with a rising forecast would have earned.

    A run's days are folded year by year into the product of what they earned, its
    highest and lowest values, and the largest fall from a peak. Years then merge in
    the same way, so no step needs more than a year of days or one entry per year.
    """
    actual = div(F.col("close"), F.col("prev_close")) - 1
    rises = F.when(F.col("target") == "close", F.col("y_pred") > F.col("prev_close")).otherwise(F.col("y_pred") > 0)
    days = aligned.select("run_id", "symbol", "config", "target_date", actual.alias("r"), rises.alias("held")).where(
        F.col("r").isNotNull()).withColumn("earned", F.when(F.col("held"), F.col("r")).otherwise(0.0))

    def path(product: Column, peak: Column, low: Column, fall: Column) -> Column:
        return F.struct(product.alias("product"), peak.alias("peak"), low.alias("low"), fall.alias("fall"))

    def joined(a: Column, b: Column) -> Column:
        return path(a["product"] * b["product"], F.greatest(a["peak"], a["product"] * b["peak"]),
                    F.least(a["low"], a["product"] * b["low"]),
                    F.greatest(a["fall"], b["fall"], 1 - a["product"] * b["low"] / a["peak"]))

    def day(earned: Column) -> Column:
        grown = 1 + earned
        return path(grown, F.greatest(grown, F.lit(1.0)), F.least(grown, F.lit(1.0)), F.greatest(-earned, F.lit(0.0)))

    start = path(*[F.lit(x) for x in (1.0, 1.0, 1.0, 0.0)])
    years = days.groupBy("run_id", "symbol", "config", F.year("target_date").alias("year")).agg(
        F.count("*").alias("n"), F.count_if("held").alias("held"), F.product(1 + F.col("r")).alias("hold"),
        F.sum("earned").alias("sum"), F.sum(F.col("earned") ** 2).alias("squares"),
        F.min("earned").alias("least"), F.max("earned").alias("most"),
        F.aggregate(F.sort_array(F.collect_list(F.struct("target_date", "earned"))), start,
                    lambda a, d: joined(a, day(d["earned"]))).alias("path"))
    runs = years.groupBy("run_id", "symbol", "config").agg(
        F.sum("n").alias("n_days"), F.sum("held").alias("n_held"), (F.product("hold") - 1).alias("hold_return"),
        F.sum("sum").alias("sum"), F.sum("squares").alias("squares"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.aggregate(F.sort_array(F.collect_list(F.struct("year", "path"))), start, lambda a, y: joined(a, y["path"])).alias("path"))
    mean = F.col("sum") / F.col("n_days")
    deviation = F.sqrt((F.col("squares") - F.col("n_days") * mean * mean) / (F.col("n_days") - 1))
    sharpe = F.when((F.col("n_days") > 1) & (F.col("least") < F.col("most")), mean / deviation * math.sqrt(252))
    return runs.select("run_id", "symbol", "config", "n_days", "n_held", (F.col("path.product") - 1).alias("strategy_return"),
                       "hold_return", sharpe.alias("sharpe"), F.col("path.fall").alias("max_drawdown"))


def compare_configs(aligned: DataFrame, started: DataFrame) -> DataFrame:
    """Errors of every two configurations on the symbols and days that both forecast, per symbol.

    Forecasts of prices count by the return they imply. Of several runs of one
    configuration and symbol the latest started counts; ``started`` holds run_id and
    started_at.
    """
    rows = aligned.withColumns({"p": predicted_return(), "r": div(F.col("close"), F.col("prev_close")) - 1}).where(
        F.col("config").isNotNull() & F.col("p").isNotNull() & F.col("r").isNotNull())
    latest = rows.select("run_id", "symbol", "config").distinct().join(started, "run_id").groupBy("symbol", "config").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    rows = rows.join(latest, ["run_id", "symbol", "config"], "left_semi")
    one = rows.select("symbol", "target_date", "r", F.col("config").alias("config_a"), F.col("p").alias("p_a"))
    other = rows.select("symbol", "target_date", F.col("config").alias("config_b"), F.col("p").alias("p_b"))
    pairs = one.join(other, ["symbol", "target_date"]).where("config_a < config_b")

    def hit(p: str) -> Column:
        return F.count_if((F.col(p) > 0) == (F.col("r") > 0))

    return pairs.groupBy("config_a", "config_b", "symbol").agg(
        F.count("*").alias("n_days"), *[F.sum((F.col(f"p_{s}") - F.col("r")) ** 2).alias(f"sse_{s}") for s in "ab"],
        F.sum(F.col("r") ** 2).alias("sse_no_change"), *[hit(f"p_{s}").alias(f"hits_{s}") for s in "ab"])


def architecture_summary(per_symbol: DataFrame) -> DataFrame:
    """``compare_configs`` over all symbols, and on how many each configuration has the lower error."""
    def wins(own: str, other: str) -> Column:
        return F.count_if(F.col(own) < F.col(other) * (1 - 1e-9))

    days = F.sum("n_days")
    return per_symbol.groupBy("config_a", "config_b").agg(
        F.count("*").alias("n_symbols"), days.alias("n_days"),
        *[(F.sum(f"sse_{s}") / days).alias(f"mse_{s}") for s in ("a", "b", "no_change")],
        *[(F.sum(f"hits_{s}") / days).alias(f"direction_{s}") for s in "ab"],
        wins("sse_a", "sse_b").alias("wins_a"), wins("sse_b", "sse_a").alias("wins_b"))


def baseline_metrics(bars: DataFrame) -> DataFrame:
    """Naive price forecasts per symbol: the previous close, and a forecast of 0.

    The zero forecast's R² is reported as 0 by convention: a price of 0 is a
    yardstick, not a model to be scored.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    rows = bars.select("symbol", "close", F.lag("close").over(w).alias("prev"))
    rows = rows.where(F.col("prev").isNotNull())
    prev = error_metrics(rows.withColumn("_p", F.col("prev")), ["symbol"], "close", "_p")
    zero = error_metrics(rows.withColumn("_p", F.lit(0.0)), ["symbol"], "close", "_p")
    cols = ["symbol", "kind", "n", "mse", "rmse", "mae", "r2"]
    return (prev.withColumn("kind", F.lit("previous_close")).select(*cols)
            .unionByName(zero.withColumn("kind", F.lit("zero")).withColumn("r2", F.lit(0.0)).select(*cols)))


def clean_epoch_log(epoch_log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged; NaN validation loss as NULL."""
    best = F.max(F.struct("logged_at", "train_loss", "val_loss", "lr")).alias("_b")
    cur = epoch_log.groupBy("run_id", "epoch").agg(best)
    vl = F.col("_b.val_loss")
    return cur.select("run_id", "epoch", F.col("_b.train_loss").alias("train_loss"),
                      F.when(F.isnan(vl), None).otherwise(vl).alias("val_loss"),
                      F.col("_b.logged_at").alias("logged_at"))


def early_stopping(history: DataFrame, patience: Column | str = "patience") -> DataFrame:
    """Replay early stopping over per-run loss histories.

    An epoch improves when its validation loss is non-null and strictly below
    every earlier non-null one. The run stops at the first epoch e with
    e - (latest improving epoch <= e, or 0) >= patience; its best epoch is the
    latest improving epoch up to the stop (or the last epoch).
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prior_min = F.min("val_loss").over(before)
    improves = F.col("val_loss").isNotNull() & (prior_min.isNull() | (F.col("val_loss") < prior_min))
    h = history.withColumn("_imp", improves)
    h = h.withColumn("_last_imp", F.coalesce(F.max(F.when(F.col("_imp"), F.col("epoch"))).over(upto), F.lit(0)))
    pat = F.col(patience) if isinstance(patience, str) else patience
    h = h.withColumn("_stop", (F.col("epoch") - F.col("_last_imp")) >= pat)
    stop = F.min(F.when(F.col("_stop"), F.col("epoch")))
    agg = h.groupBy("run_id").agg(
        F.max("epoch").alias("n_epochs"), stop.alias("stop_epoch"),
        F.collect_list(F.when(F.col("_imp"), F.struct("epoch", "val_loss"))).alias("_imps"))
    within = F.filter("_imps", lambda s: F.col("stop_epoch").isNull() | (s["epoch"] <= F.col("stop_epoch")))
    best = F.array_max(within)
    return agg.select("run_id", F.col("n_epochs").cast("int").alias("n_epochs"),
                      F.col("stop_epoch").cast("int").alias("stop_epoch"),
                      best["epoch"].cast("int").alias("best_epoch"), best["val_loss"].alias("best_val_loss"))
