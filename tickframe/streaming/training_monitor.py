"""Streaming monitor of training logs.

Epoch log rows arrive as a stream. A custom stateful operator keyed by run
(``applyInPandasWithState``) keeps, per run, the current row of every epoch:
a re-logged epoch (later ``logged_at``) replaces the earlier one and exact
repeats change nothing. After each update the run's early-stopping replay
(stop epoch under the run's patience, best epoch, best validation loss) is
recomputed from that state and appended, with the micro-batch id, to a
status table whose readers keep each run's latest row.

The state of one run is bounded by its number of epochs. Progress and state
live in the stream's checkpoint, so a restart neither loses nor double
counts rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.functions.shipping import ship_by_value
from tickframe.session import path_exists

LOG_SCHEMA = ("run_id bigint, epoch int, train_loss double, val_loss double, lr double, "
              "logged_at timestamp")
STATUS_COLUMNS = ["run_id", "n_epochs", "stop_epoch", "best_epoch", "best_val_loss", "last_logged_at"]
STATUS_SCHEMA = ("run_id bigint, n_epochs int, stop_epoch int, best_epoch int, best_val_loss double, "
                 "last_logged_at timestamp")
STATE_SCHEMA = ("epochs array<int>, logged_at array<timestamp>, train_loss array<double>, "
                "val_loss array<double>, lr array<double>")


def replay_early_stopping(epochs: np.ndarray, val_loss: np.ndarray, patience) -> tuple:
    """(n_epochs, stop_epoch, best_epoch, best_val_loss) for one run's clean log."""
    order = np.argsort(epochs)
    epochs, val_loss = epochs[order], val_loss[order]
    best_so_far = None
    last_improving = 0
    improving = []
    stop = None
    for e, v in zip(epochs, val_loss):
        if v is not None and not np.isnan(v) and (best_so_far is None or v < best_so_far):
            best_so_far = v
            last_improving = int(e)
            improving.append((int(e), float(v)))
        if stop is None and patience is not None and not pd.isna(patience) and int(e) - last_improving >= patience:
            stop = int(e)
    within = [p for p in improving if stop is None or p[0] <= stop]
    best = within[-1] if within else (None, None)
    return int(epochs.max()), stop, best[0], best[1]


def _newer(a: tuple, b: tuple) -> bool:
    """Is row ``a`` preferred to ``b``: later logged_at, then larger values, with
    NULL below and NaN above every number (Spark's ordering of doubles)."""
    def rank(x):
        if x is None:
            return (0, 0.0)
        if isinstance(x, float) and np.isnan(x):
            return (2, 0.0)
        return (1, x)
    return tuple(rank(x) for x in a) > tuple(rank(x) for x in b)


def update_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new log rows of one run into its state and emit the run's status."""
    (run_id,) = key
    rows: dict[int, tuple] = {}
    if state.exists:
        epochs, logged, train, val, lr = state.get
        for e, t, tl, vl, r in zip(epochs, logged, train, val, lr):
            rows[int(e)] = (pd.Timestamp(t), tl, vl, r)
    patience = None
    for pdf in batches:
        if patience is None and "patience" in pdf and len(pdf):
            patience = pdf["patience"].iloc[0]
        for rec in pdf.itertuples(index=False):
            cand = (pd.Timestamp(rec.logged_at), rec.train_loss, rec.val_loss, rec.lr)
            e = int(rec.epoch)
            if e not in rows or _newer(cand, rows[e]):
                rows[e] = cand
    ordered = sorted(rows)
    state.update((ordered, [rows[e][0].to_pydatetime() for e in ordered],
                  [_float(rows[e][1]) for e in ordered], [_float(rows[e][2]) for e in ordered],
                  [_float(rows[e][3]) for e in ordered]))
    vals = np.array([np.nan if rows[e][2] is None else rows[e][2] for e in ordered], dtype=float)
    n_epochs, stop, best, best_loss = replay_early_stopping(np.array(ordered), vals, patience)
    last = max(rows[e][0] for e in ordered)
    yield pd.DataFrame({"run_id": [run_id], "n_epochs": [n_epochs], "stop_epoch": [stop],
                        "best_epoch": [best], "best_val_loss": [best_loss], "last_logged_at": [last]})


def _float(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else float(x)


def append_status(batch: DataFrame, batch_id: int, status_path: str) -> None:
    """Append the statuses a micro-batch updated, tagged with the batch id."""
    batch.select(*STATUS_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
        .write.mode("append").parquet(status_path)


def start_training_monitor(spark: SparkSession, landing_path: str, runs: DataFrame, configs: DataFrame,
                           status_path: str, checkpoint_path: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the monitor over epoch-log files landing in ``landing_path``."""
    patience = runs.select("run_id", "config_id").join(
        F.broadcast(configs.select("config_id", "patience")), "config_id", "left").drop("config_id")
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_path).join(patience, "run_id", "left"))
    status = stream.groupBy("run_id").applyInPandasWithState(
        update_run, STATUS_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def each(batch: DataFrame, batch_id: int) -> None:
        append_status(batch, batch_id, status_path)

    writer = status.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path) \
        .outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    """Per run, the status appended by the latest micro-batch that updated it."""
    if not path_exists(spark, status_path):
        return spark.createDataFrame([], STATUS_SCHEMA)
    rows = spark.read.schema(f"{STATUS_SCHEMA}, batch_id bigint").parquet(status_path)
    cols = [c for c in STATUS_COLUMNS if c != "run_id"]
    latest = rows.groupBy("run_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    return latest.select("run_id", "s.*").select(*STATUS_COLUMNS)


ship_by_value(__name__)
