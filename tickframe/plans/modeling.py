"""Model store, fitting, scoring and whole forecasting jobs.

No neural-network trainer runs here: networks are trained elsewhere and
arrive as saved tensors in ``checkpoints`` and ``network_saves``; this package
applies them at scale. The fitting job trains whatever its caller passes; its
default model is ridge regression on the flattened window.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import evaluate as ev
from tickframe.operators import fitting
from tickframe.operators import models as md
from tickframe.plans import forecasting, training
from tickframe.plans.market import load_bars
from tickframe.session import materialize, output_path, write_table
from tickframe.sources import model_store as ms
from tickframe.sources import networks
from tickframe.sources.tables import config_row, read_table, train_configs

RIDGE_CONFIG = "ridge_returns"
REPORT_COLUMNS = ["run_id", "checkpoint_id", "symbol", "model", "epoch", "n_tensors", "n_values",
                  "shapes_ok", "metadata_ok", "config", "seq_len"]


def load_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current saved model of every run, checked and with decoded metadata.

    The current saves are written to the model table (partitioned by model
    kind) and the report is computed from what is read back.
    """
    current = ms.current_checkpoints(read_table(spark, data_dir, "checkpoints"))
    path = output_path(spark, data_dir, "models/current")
    ms.write_models(current, path)
    return ms.checkpoint_report(ms.read_models(spark, path)).select(*REPORT_COLUMNS)


def _fitted_models(trained: DataFrame, config: dict | None = None, model: str = "ridge") -> DataFrame:
    """Trained models as model-store rows with tensors in single precision."""
    meta = {"seq_len": config["seq_len"], "features": list(config["features"]), "target": config["target"]} if config else {}
    return trained.where("tensors is not null").select(
        "symbol", F.lit(model).alias("model"), "config", F.col("tensors").cast(ms.TENSORS_TYPE).alias("tensors"),
        F.to_json(F.struct("config", *[F.lit(v).alias(k) if not isinstance(v, list) else F.array(*map(F.lit, v)).alias(k)
                                       for k, v in meta.items()])).alias("metadata"))


def _train(scaled: training.ScaledRows, configs: list[dict], fit_of: Callable[[dict], fitting.Fit]) -> DataFrame:
    return materialize(fitting.train_series(scaled.rows, scaled.inputs, scaled.label, scaled.config["seq_len"], configs, fit_of))


def ridge_of(cfg: dict) -> fitting.Fit:
    """The default model of a configuration: ridge regression with its weight decay as penalty."""
    return fitting.ridge(float(cfg["weight_decay"] or 0.0))


def ridge_fit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge baseline per symbol on the training windows of the return forecast.

    The penalty is the ridge setting's weight decay; each symbol's fit is
    stored in the model table.
    """
    ridge_cfg = config_row(spark, data_dir, RIDGE_CONFIG)
    fits = _train(training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG), [ridge_cfg], ridge_of)
    ms.write_models(_fitted_models(fits, ridge_cfg), output_path(spark, data_dir, "models/fitted"))
    return fits.select("symbol", "n_train", ms.tensor("coef")["data"].alias("coef"),
                       F.get(ms.tensor("intercept")["data"], 0).alias("intercept"))


def score_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ridge save applied to all return windows of its symbol (scaled units)."""
    scaled = training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG)
    return md.score_ridge(training.training_set(scaled), read_table(spark, data_dir, "checkpoints"))


def _score(scaled: training.ScaledRows, saves: DataFrame, kind: str) -> DataFrame:
    return md.score_network(scaled.rows, scaled.inputs, scaled.config["seq_len"], saves, kind)


def score_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current LSTM save applied to all return windows of its symbol (scaled units)."""
    return _score(training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG),
                  md.usable_checkpoints(read_table(spark, data_dir, "checkpoints"), "lstm"), "lstm")


NETWORK_CONFIGS = {"bilstm": training.ROBUST_CONFIG, "cnn": training.CONV_CONFIG}


def saved_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest complete save of each run; incomplete saves are written to a table with what they lack."""
    checked = networks.check_networks(read_table(spark, data_dir, "network_saves"))
    write_table(checked.where(F.size("lacks") > 0).select("save_id", "run_id", "symbol", "model", "saved_at", "lacks"),
                data_dir, "incomplete_networks")
    return networks.usable_networks(checked)


def _score_saved(spark: SparkSession, data_dir: str, kind: str, saves: DataFrame) -> tuple[DataFrame, training.ScaledRows]:
    scaled = training.scaled_rows(spark, data_dir, NETWORK_CONFIGS[kind])
    return _score(scaled, saves.where(F.col("model") == kind), kind), scaled


def score_bilstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete bidirectional LSTM save applied to the robust windows of its symbol."""
    return _score_saved(spark, data_dir, "bilstm", saved_networks(spark, data_dir))[0]


def score_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete convolutional save applied to the 20-row windows of its symbol."""
    return _score_saved(spark, data_dir, "cnn", saved_networks(spark, data_dir))[0]


def network_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close prices predicted by every complete saved network, next to the actual closes.

    Bidirectional LSTMs see the windows of the robust forecast, convolutional
    networks those of the price forecast.
    """
    saves = saved_networks(spark, data_dir)
    closes = load_bars(spark, data_dir).select("symbol", F.col("date").alias("target_date"), F.col("close").alias("actual_close"))
    parts = []
    for kind in NETWORK_CONFIGS:
        scored, scaled = _score_saved(spark, data_dir, kind, saves)
        parts.append(scored.join(scaled.label_scaler, "symbol").select(
            "run_id", "target_date", "symbol", F.lit(kind).alias("model"),
            (F.col("y_pred") * F.col("scale") + F.col("center")).alias("predicted_close")))
    return reduce(DataFrame.unionByName, parts).join(closes, ["symbol", "target_date"]).select(
        "run_id", "target_date", "symbol", "model", "predicted_close", "actual_close")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next close of every run's symbol, predicted by its saved return model from the latest data.

    Also written as the table of current forecasts.
    """
    scaled = training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG)
    length = scaled.config["seq_len"]
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date")))
    latest = materialize(scaled.rows.withColumn("back", newest).where(F.col("back") <= length).drop("back"))
    # The window ends with the newest row, so a row without values stands for the day it predicts.
    after = latest.groupBy("symbol").agg(F.date_add(F.max("date"), 1).alias("date"))
    rows = latest.select("symbol", "date", *scaled.inputs).unionByName(after, allowMissingColumns=True)
    checkpoints = read_table(spark, data_dir, "checkpoints")
    lstm = _score(scaled._replace(rows=rows), md.usable_checkpoints(checkpoints, "lstm"), "lstm").withColumn("model", F.lit("lstm"))
    window = latest.groupBy("symbol").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("date", F.array(*scaled.inputs).alias("row")))), lambda r: r["row"]).alias("x"),
        F.max("date").alias("target_date")).where(F.size("x") == length)
    ridge = md.score_ridge(window, checkpoints).withColumn("model", F.lit("ridge"))
    bars = load_bars(spark, data_dir).groupBy("symbol").agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))
    predicted = F.col("y_pred") * F.col("scale") + F.col("center")
    forecast = (lstm.unionByName(ridge).join(scaled.label_scaler, "symbol").join(bars, "symbol")
                .withColumn("predicted_return", predicted)
                .select("run_id", "symbol", "model", "last_date", "last_close", "predicted_return",
                        (F.col("last_close") * (1 + F.col("predicted_return"))).alias("predicted_close")))
    return write_table(forecast, data_dir, "next_day_forecasts")


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss of each scored LSTM run: mean of batch means, MSE and Huber."""
    scaled = training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG)
    scored = _score(scaled, md.usable_checkpoints(read_table(spark, data_dir, "checkpoints"), "lstm"), "lstm")
    return md.batch_losses(scored, training.training_set(scaled)).select("run_id", "n_batches", "mse_loss", "huber_loss")


WINDOW_SETTINGS = ("features", "target", "seq_len", "horizon", "split_rule", "test_frac", "val_frac", "scaler")


def fit_per_series(spark: SparkSession, data_dir: str, fit_of: Callable[[dict], fitting.Fit] = ridge_of,
                   model: str = "ridge") -> DataFrame:
    """Fit every symbol under every configuration in parallel.

    ``fit_of`` gives the fit function of a configuration (see
    ``operators.fitting``) and ``model`` names its kind; the default is ridge regression. Each configuration has
    its own features, scaling, windows and split. Training and validation loss are
    recorded per epoch and the weights are stored in the model table. Returns the
    loss history.
    """
    # The configuration table is fixed and small: it is read once, and rows are
    # scaled once for all configurations that agree on them.
    alike: dict[str, list[dict]] = {}
    for row in train_configs(spark, data_dir).orderBy("name").collect():
        cfg = row.asDict(recursive=True)
        alike.setdefault(json.dumps([cfg[k] for k in WINDOW_SETTINGS]), []).append(cfg)
    trained = reduce(DataFrame.unionByName, [
        _train(training.scaled_rows(spark, data_dir, configs[0]), configs, fit_of) for configs in alike.values()])
    ms.write_models(_fitted_models(trained, model=model), output_path(spark, data_dir, "models/fit_per_series"))
    return trained.select("symbol", "config", F.lit(model).alias("model"), "epoch", "train_loss", "val_loss")


def _evaluate(spark: SparkSession, data_dir: str, name: str, scaled: training.ScaledRows, saved: DataFrame,
              penalty: float) -> DataFrame:
    """Scorecard of saved networks and of the default fit on the test windows, also written as a table.

    Return forecasts predict the return from the window's target date to the next
    bar, so the actual price is the next bar's close and the path starts from the
    close on the first target date.
    """
    cfg, target = scaled.config, scaled.config["target"]
    fitted = fitting.fit_series(scaled.rows, scaled.inputs, scaled.label, cfg["seq_len"], cfg["test_frac"], cfg["val_frac"],
                                {"ridge": fitting.ridge(penalty)}, rule=cfg["split_rule"])
    fitted = fitted.select(F.xxhash64(F.lit(name), "symbol").alias("run_id"), "symbol", "target_date", "y_pred",
                           F.lit("ridge").alias("config"))
    scored = saved.withColumn("config", F.lit(cfg["name"])).unionByName(fitted)
    test = training.training_set(scaled).where(F.col("split") == "test").select("symbol", "target_date", "y")
    closes = ev.bars_with_returns(load_bars(spark, data_dir)).select("symbol", F.col("date").alias("target_date"), "close")
    y_true, y_pred = (F.col(c) * F.col("scale") + F.col("center") for c in ("y", "y_pred"))
    returns = target == "forward_return"
    aligned = scored.join(test, ["symbol", "target_date"]).join(scaled.label_scaler, "symbol").join(
        closes, ["symbol", "target_date"]).select(
            "run_id", "symbol", "config", F.lit(target).alias("target"), "target_date", y_true.alias("y_true"), y_pred.alias("y_pred"),
            (F.col("close") * (1 + y_true) if returns else F.col("close")).alias("close"),
            (F.col("close") if returns else F.lit(None).cast("double")).alias("prev_close"))
    return write_table(forecasting.scorecard(aligned), data_dir, f"forecast_jobs/{name}")


def lstm_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole return-forecast job: relative features, scaled windows, fit per symbol
    (the default ridge fit, plus every saved LSTM of the symbol), score, unscale,
    compound to prices, evaluate on the test windows and save the models.

    Returns one scorecard row per fitted or saved model.
    """
    scaled = training.scaled_rows(spark, data_dir, training.RETURNS_CONFIG)
    saves = md.usable_checkpoints(read_table(spark, data_dir, "checkpoints"), "lstm")
    ms.write_models(saves, output_path(spark, data_dir, "models/lstm_return_forecast"))
    penalty = float(config_row(spark, data_dir, RIDGE_CONFIG)["weight_decay"])
    return _evaluate(spark, data_dir, "lstm_return_forecast", scaled, _score(scaled, saves, "lstm"), penalty)


def _price_forecast(spark: SparkSession, data_dir: str, kind: str, name: str) -> DataFrame:
    saved, scaled = _score_saved(spark, data_dir, kind, saved_networks(spark, data_dir))
    return _evaluate(spark, data_dir, name, scaled, saved, float(scaled.config["weight_decay"]))


def cnn_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole price-forecast job: clean bars, 20-row windows of open, high, low and
    volume, fit per symbol (default ridge, plus saved convolutional models),
    score, unscale the close and evaluate on the test windows."""
    return _price_forecast(spark, data_dir, "cnn", "cnn_price_forecast")


def robust_lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole robust-forecast job: 17 indicators, robust-scaled windows, fit per
    symbol (default ridge, plus saved bidirectional LSTMs), score, unscale the
    close and evaluate on the test windows."""
    return _price_forecast(spark, data_dir, "bilstm", "robust_lstm_forecast")
