"""Training-set jobs: scaling, windows, splits and batches driven by ``train_configs``.

Three settings are used, named in the configuration table:

* ``lstm_returns``: the 10 scale-free features of the return forecast,
  min-max scaled, 30-row windows, rounded-down split, batches of 64;
* ``bilstm_close``: the 17 indicators of the robust forecast, robust scaled,
  close as min-max scaled label, shuffled training batches;
* ``cnn_close``: open, high, low and volume predicting the close over 20-row
  windows, rounded-up split, shuffled training batches of 32.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import dataset as ds
from tickframe.operators import indicators as ind
from tickframe.plans.market import load_bars
from tickframe.session import store, write_table
from tickframe.sources.tables import config_row

RETURNS_CONFIG = "lstm_returns"
ROBUST_CONFIG = "bilstm_close"
CONV_CONFIG = "cnn_close"
SHUFFLE_SEED = 42

# In the return forecast's feature table the bar position is the variant with
# a small epsilon added to the range, so that flat bars keep a value.
RELATIVE_SOURCE = {"price_position": "price_position_eps"}


def feature_map(config: dict) -> dict[str, str]:
    """Config feature name -> column of the feature table, in tensor order."""
    return {f: RELATIVE_SOURCE.get(f, f) if config["target"] == "forward_return" else f
            for f in config["features"]}


def whole_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of named series, for features that are cut into windows.

    Windows take the rows of a whole series, so their features are computed where these
    rows meet instead of in blocks that would have to be moved again.
    """
    return load_bars(spark, data_dir).where("symbol is not null")


def relative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return forecast's feature rows, computed once for the fit and the scaling."""
    return store(ind.relative_features(whole_series(spark, data_dir)), "relative-rows")


def advanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust forecast's feature rows, computed once for the fits and the scaling."""
    return store(ind.advanced_features(whole_series(spark, data_dir)), "advanced-rows")


BAR_FEATURES = {"open", "high", "low", "close", "volume"}


def source_rows(spark: SparkSession, data_dir: str, cfg: dict) -> tuple[str, DataFrame]:
    """Name and rows of the feature table that holds a configuration's features and target."""
    if cfg["target"] == "forward_return":
        return "relative", relative_rows(spark, data_dir)
    if {*cfg["features"], cfg["target"]} <= BAR_FEATURES:
        return "bars", load_bars(spark, data_dir)
    return "advanced", advanced_rows(spark, data_dir)


class ScaledRows(NamedTuple):
    """Feature rows whose inputs and label are scaled, to be cut into windows."""

    rows: DataFrame
    inputs: list[str]
    label: str
    label_scaler: DataFrame  # symbol, center, scale
    config: dict


SCALER_TABLES = {RETURNS_CONFIG: "minmax_returns", CONV_CONFIG: "minmax_conv"}


def scaled_rows(spark: SparkSession, data_dir: str, cfg: dict | str, rows: DataFrame | None = None) -> ScaledRows:
    """Scale a configuration's features and target per symbol, fitted on all its rows.

    The scaler tables are written first and then read for scaling, so that the
    stored scaler is the one that was used.
    """
    cfg = config_row(spark, data_dir, cfg) if isinstance(cfg, str) else cfg
    features, target = feature_map(cfg), cfg["target"]
    rows = source_rows(spark, data_dir, cfg)[1] if rows is None else rows
    if cfg["scaler"] == "minmax":
        names = {**features, target: target}
        scaler = write_table(ds.fit_minmax(rows, names), data_dir, f"scalers/{SCALER_TABLES.get(cfg['name'], cfg['name'])}")
        scaled, label = ds.scale_wide(rows, scaler, names, suffix="__scaled"), f"{target}__scaled"
    else:
        inputs = write_table(ds.fit_robust(rows, features), data_dir, "scalers/robust_features")
        scaler = write_table(ds.fit_minmax(rows, [target]), data_dir, "scalers/minmax_close")
        # The target may be a feature too, scaled in another way.
        scaled, label = ds.scale_wide(rows, inputs, features, suffix="__scaled"), f"{target}__label"
        scaled = ds.scale_wide(scaled, scaler, [target], suffix="__label")
    own = scaler.where(F.col("feature") == target).select("symbol", "center", "scale")
    return ScaledRows(scaled, [f"{name}__scaled" for name in features], label, own, cfg)


def _returns_scaling(spark: SparkSession, data_dir: str):
    cfg = config_row(spark, data_dir, RETURNS_CONFIG)
    fmap = feature_map(cfg)
    fmap[cfg["target"]] = cfg["target"]
    rows = relative_rows(spark, data_dir)
    return fmap, rows, write_table(ds.fit_minmax(rows, fmap), data_dir, "scalers/minmax_returns")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling of the return forecast's features and label, per symbol.

    Fitted on all of a symbol's rows, as the forecast does; the scaler table
    (symbol, feature, center, scale) is written next to the result.
    """
    fmap, rows, scaler = _returns_scaling(spark, data_dir)
    return ds.scale_long(rows, scaler, fmap).select("symbol", "date", "feature", "value", "scaled")


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled return-forecast values mapped back to their units with the stored scaler."""
    fmap, rows, scaler = _returns_scaling(spark, data_dir)
    scaled = ds.scale_long(rows, scaler, fmap).select("symbol", "date", "feature", "scaled")
    return ds.inverse_scale(scaled, scaler).select("symbol", "date", "feature", "restored")


def _robust(spark: SparkSession, data_dir: str, approx_accuracy: int | None) -> DataFrame:
    cfg = config_row(spark, data_dir, ROBUST_CONFIG)
    fmap = feature_map(cfg)
    rows = advanced_rows(spark, data_dir)
    name = "robust_features_approx" if approx_accuracy else "robust_features"
    scaler = write_table(ds.fit_robust(rows, fmap, approx_accuracy=approx_accuracy), data_dir, f"scalers/{name}")
    return ds.scale_long(rows, scaler, fmap)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling (median, interquartile range) of the 17 robust-forecast features."""
    return _robust(spark, data_dir, None).select("symbol", "date", "feature", "value", "scaled")


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with approximate quartiles (rank error at most n / 1000).

    For series too long to hold every value of a group in memory; the centre
    and scale used are reported on each row.
    """
    return _robust(spark, data_dir, 1000).select(
        "symbol", "date", "feature", "value", "center", "scale", "scaled")


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled 30-row windows of the return forecast's features, labelled with the
    forward return of the row after the window."""
    cfg = config_row(spark, data_dir, RETURNS_CONFIG)
    fmap = feature_map(cfg)
    return ds.sliding_windows(ind.relative_features(whole_series(spark, data_dir)), list(fmap.values()),
                              cfg["target"], cfg["seq_len"])


def horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled 30-row windows of the 17 robust features, labelled with the close
    ``horizon`` rows ahead."""
    cfg = config_row(spark, data_dir, ROBUST_CONFIG)
    fmap = feature_map(cfg)
    return ds.sliding_windows(ind.advanced_features(whole_series(spark, data_dir)), list(fmap.values()), "close",
                              cfg["seq_len"], cfg["horizon"])


def _split(spark: SparkSession, data_dir: str, config_name: str, rule: str) -> DataFrame:
    cfg = config_row(spark, data_dir, config_name)
    length = config_row(spark, data_dir, RETURNS_CONFIG)["seq_len"]
    windows = ds.window_dates(ind.relative_features(whole_series(spark, data_dir)), length)
    return ds.chronological_split(windows, rule, cfg["test_frac"], cfg["val_frac"])


def split_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological split of the return windows with rounded-down train and validation sizes."""
    return _split(spark, data_dir, RETURNS_CONFIG, "floor").select("symbol", "target_date", "split")


def split_ceil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological split with rounded-up test and validation sizes (convolutional setting)."""
    return _split(spark, data_dir, CONV_CONFIG, "ceil").select("symbol", "target_date", "split")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of the return windows per symbol and split, in time order."""
    cfg = config_row(spark, data_dir, RETURNS_CONFIG)
    split = _split(spark, data_dir, RETURNS_CONFIG, cfg["split_rule"])
    return ds.assign_batches(split, cfg["batch_size"], bool(cfg["shuffle"]), SHUFFLE_SEED).select(
        "symbol", "target_date", "split", "batch_id")


# Neighbouring windows share all rows but one. Stored as plain values they shrink to little more
# than the rows themselves; dictionary codes would hide the repetition from the compression.
WINDOW_FILES = {"compression": "zstd", "parquet.enable.dictionary": "false"}
WINDOW_COLUMNS = ["symbol", "target_date", "x", "y", "split", "batch_id"]


def training_set(scaled: ScaledRows) -> DataFrame:
    """Windows, split and batches of a configuration's scaled rows."""
    cfg = scaled.config
    return ds.training_windows(scaled.rows, scaled.inputs, scaled.label, cfg["seq_len"], cfg["horizon"], cfg["split_rule"],
                               cfg["test_frac"], cfg["val_frac"], cfg["batch_size"], bool(cfg["shuffle"]),
                               SHUFFLE_SEED).select(*WINDOW_COLUMNS)


def prepare_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of the return forecast: min-max scaled 30-row windows of the
    10 relative features, chronological split and batches of 64.

    Writes the windows table and the scaler table.
    """
    return write_table(training_set(scaled_rows(spark, data_dir, RETURNS_CONFIG)), data_dir, "windows/returns", **WINDOW_FILES)


def prepare_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of the robust forecast: robust-scaled 17 features, min-max
    scaled close as label, 30-row windows, split and shuffled training batches.

    Writes the windows table and both scaler tables.
    """
    return write_table(training_set(scaled_rows(spark, data_dir, ROBUST_CONFIG)), data_dir, "windows/robust", **WINDOW_FILES)


def prepare_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of the convolutional forecast: 20-row windows of scaled open,
    high, low and volume predicting the scaled close, rounded-up split, shuffled
    training batches of 32.

    Writes the windows table and the scaler table.
    """
    return write_table(training_set(scaled_rows(spark, data_dir, CONV_CONFIG)), data_dir, "windows/conv", **WINDOW_FILES)
