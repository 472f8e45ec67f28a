"""Forecast evaluation and training-log jobs over ``forecasts``, ``epoch_log``,
``training_runs`` and ``train_configs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import evaluate as ev
from tickframe.plans.market import load_bars
from tickframe.session import materialize, write_table
from tickframe.sources.tables import read_table, train_configs, training_runs

ALIGNED_COLUMNS = ["run_id", "symbol", "config", "target", "target_date", "y_true", "y_pred"]


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts with actual values and the closes around their dates."""
    return ev.align_actuals(read_table(spark, data_dir, "forecasts"), training_runs(spark, data_dir),
                            train_configs(spark, data_dir), load_bars(spark, data_dir))


def align_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current forecast next to the actual value on its target date."""
    return aligned(spark, data_dir).select(*ALIGNED_COLUMNS)


def _metrics(al: DataFrame) -> DataFrame:
    return ev.error_metrics(al, ["run_id", "symbol", "config"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of each run's forecasts against actual values."""
    return _metrics(aligned(spark, data_dir)).select(
        "run_id", "symbol", "config", "n", "mse", "rmse", "mae", "r2")


def reconstruct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price paths compounded from each return run's predictions, next to actual closes."""
    return ev.reconstruct_prices(aligned(spark, data_dir))


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_diagnostics(aligned(spark, data_dir))


def linearity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.linearity_check(ev.reconstruct_prices(aligned(spark, data_dir)))


def direction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.direction_confusion(aligned(spark, data_dir))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.direction_accuracy(aligned(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.baseline_metrics(load_bars(spark, data_dir))


SCORECARD_COLUMNS = ["run_id", "symbol", "config", "price_mse", "price_rmse", "price_mae", "price_r2",
                     "return_r2", "direction_accuracy", "beats_random", "beats_055",
                     "price_r2_positive", "return_r2_good"]


def scorecard(al: DataFrame) -> DataFrame:
    """One record per run: price metrics, return R², direction accuracy and pass flags.

    Return forecasts are judged on their compounded price path; price
    forecasts directly on their values.
    """
    keys = ["run_id", "symbol", "config"]
    al = materialize(al)
    runs = al.select(*keys, "target").distinct()
    direct = ev.error_metrics(al, keys)
    prices = ev.reconstruct_prices(al).join(al.select("run_id", "config").distinct(), "run_id")
    path = ev.error_metrics(prices, keys, "actual_price", "predicted_price", prefix="path_")
    acc = ev.direction_accuracy(al).select("run_id", F.col("accuracy").alias("direction_accuracy"))
    out = runs.join(direct, keys, "left").join(path, keys, "left").join(acc, "run_id", "left")
    is_ret = F.col("target") == "forward_return"

    def pick(name: str):
        return F.when(is_ret, F.col(f"path_{name}")).otherwise(F.col(name)).alias(f"price_{name}")

    out = out.select(*keys, pick("mse"), pick("rmse"), pick("mae"), pick("r2"),
                     F.when(is_ret, F.col("r2")).alias("return_r2"),
                     F.when(is_ret, F.col("direction_accuracy")).alias("direction_accuracy"))
    return out.withColumns({
        "beats_random": F.col("direction_accuracy") > 0.5,
        "beats_055": F.col("direction_accuracy") > 0.55,
        "price_r2_positive": F.col("price_r2") > 0,
        "return_r2_good": F.col("return_r2") > 0.01,
    }).select(*SCORECARD_COLUMNS)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of every run, also written as the scorecard table."""
    return write_table(scorecard(aligned(spark, data_dir)), data_dir, "scorecard")


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run's forecasts would have earned by holding its symbol only on days they expect to rise."""
    return ev.backtest(aligned(spark, data_dir))


def compare_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which configuration forecasts better on the symbols and days that two of them share.

    The same comparison per symbol is written as a table.
    """
    started = read_table(spark, data_dir, "training_runs").select("run_id", "started_at")
    per_symbol = write_table(ev.compare_configs(aligned(spark, data_dir), started), data_dir, "architectures_by_symbol")
    return ev.architecture_summary(per_symbol)


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the run metrics: one row per run and metric, NULL values kept."""
    m = _metrics(aligned(spark, data_dir))
    long = m.unpivot(["run_id", "symbol", "config"], ["mse", "rmse", "mae", "r2"], "metric", "value")
    return long.select("run_id", "metric", "symbol", "config", "value")


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    log = ev.clean_epoch_log(read_table(spark, data_dir, "epoch_log"))
    cat = ev.run_catalog(training_runs(spark, data_dir), train_configs(spark, data_dir))
    return log.join(cat.select("run_id", "symbol", "config", "patience"), "run_id", "left")


def compare_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loss history of every run by epoch, with the run's symbol and configuration."""
    return clean_history(spark, data_dir).select(
        "run_id", "epoch", "symbol", "config", "train_loss", "val_loss")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stopping replay: stop epoch and best epoch of each run under its patience."""
    return ev.early_stopping(clean_history(spark, data_dir))
