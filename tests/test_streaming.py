"""Streaming jobs over small made-up landed files, including a restart."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tickframe.streaming import quote_ingest, training_monitor

T0 = dt.datetime(2024, 3, 1)
HEADER = "Date,Open,High,Low,Close,Volume"


def _land(spark, rows, path):
    spark.createDataFrame(rows, quote_ingest.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_quote_stream_upserts_and_survives_a_restart(spark, tmp_path):
    root = str(tmp_path)
    landing, bars, bad, chk = (f"{root}/{n}" for n in ("landing", "bars", "bad", "chk"))
    # Made-up deliveries: a first file, then a late restatement of an old date
    # plus a new date and a bad line, then an older duplicate delivery.
    _land(spark, [(1, "AAA", HEADER, T0, 2, "2024-01-02,1,1,1,1,1"),
                  (1, "AAA", HEADER, T0, 3, "2024-01-03,2,2,2,2,2")], landing)
    quote_ingest.start_quote_ingest(spark, landing, bars, bad, chk).awaitTermination()
    first = {r.date: r.close for r in quote_ingest.read_ingested_bars(spark, bars).collect()}
    assert first == {dt.date(2024, 1, 2): 1.0, dt.date(2024, 1, 3): 2.0}

    _land(spark, [(2, "AAA", HEADER, T0 + dt.timedelta(days=30), 2, "2024-01-02,9,9,9,9,9"),
                  (2, "AAA", HEADER, T0 + dt.timedelta(days=30), 3, "2024-01-04,3,3,3,3,3"),
                  (2, "AAA", HEADER, T0 + dt.timedelta(days=30), 4, "2024-01-05,N/A,3,3,3,3")], landing)
    _land(spark, [(3, "AAA", HEADER, T0 - dt.timedelta(days=30), 2, "2024-01-03,7,7,7,7,7")], landing)
    quote_ingest.start_quote_ingest(spark, landing, bars, bad, chk).awaitTermination()
    final = {r.date: (r.close, r.file_id) for r in quote_ingest.read_ingested_bars(spark, bars).collect()}
    assert final == {dt.date(2024, 1, 2): (9.0, 2), dt.date(2024, 1, 3): (2.0, 1), dt.date(2024, 1, 4): (3.0, 2)}
    errors = quote_ingest.read_bad_lines(spark, bad).collect()
    assert [(r.file_id, r.line_no, r.reason) for r in errors] == [(2, 4, "missing_value")]


def test_training_monitor_matches_the_replay(spark, tmp_path):
    root = str(tmp_path)
    runs = spark.createDataFrame([(1, 10), (2, 10)], "run_id bigint, config_id bigint")
    configs = spark.createDataFrame([(10, 2)], "config_id bigint, patience int")
    log = [(1, 1, 1.0, 5.0, 0.1, T0), (1, 2, 1.0, 4.0, 0.1, T0 + dt.timedelta(minutes=1)),
           (2, 1, 1.0, float("nan"), 0.1, T0)]
    later = [(1, 3, 1.0, 4.0, 0.1, T0 + dt.timedelta(minutes=2)), (1, 3, 1.0, 4.0, 0.1, T0 + dt.timedelta(minutes=2)),
             (1, 4, 1.0, 6.0, 0.1, T0 + dt.timedelta(minutes=3)), (1, 5, 1.0, 1.0, 0.1, T0 + dt.timedelta(minutes=4)),
             (2, 1, 1.0, 3.0, 0.1, T0 + dt.timedelta(minutes=9))]
    landing = f"{root}/landing"
    args = (runs, configs, f"{root}/status", f"{root}/chk")
    spark.createDataFrame(log, training_monitor.LOG_SCHEMA).write.parquet(landing)
    training_monitor.start_training_monitor(spark, landing, *args).awaitTermination()
    spark.createDataFrame(later, training_monitor.LOG_SCHEMA).write.mode("append").parquet(landing)
    training_monitor.start_training_monitor(spark, landing, *args).awaitTermination()
    got = {r.run_id: r for r in training_monitor.read_status(spark, f"{root}/status").collect()}
    assert (got[1].n_epochs, got[1].stop_epoch, got[1].best_epoch, got[1].best_val_loss) == (5, 4, 2, 4.0)
    assert (got[2].n_epochs, got[2].best_epoch, got[2].best_val_loss) == (1, 1, 3.0)
    assert got[2].last_logged_at == T0 + dt.timedelta(minutes=9)
    # A first epoch without a loss already exhausts a patience of 1.
    assert training_monitor.replay_early_stopping(np.array([1, 2]), np.array([np.nan, 1.0]), 1) == (2, 1, None, None)


def test_compacted_stream_table_reads_the_same(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, [(1, "AAA", HEADER, T0, 2, "2024-01-02,1,1,1,1,1"),
                  (2, "AAA", HEADER, T0 + dt.timedelta(days=1), 2, "2024-01-02,2,2,2,2,2")], f"{root}/landing")
    quote_ingest.start_quote_ingest(spark, f"{root}/landing", f"{root}/bars", f"{root}/bad",
                                    f"{root}/chk").awaitTermination()
    quote_ingest.compact_ingested_bars(spark, f"{root}/bars", f"{root}/compact")
    a = sorted(map(tuple, quote_ingest.read_ingested_bars(spark, f"{root}/bars").collect()))
    b = sorted(map(tuple, quote_ingest.read_ingested_bars(spark, f"{root}/compact").collect()))
    assert a == b and a[0][5] == 2.0


def test_a_batch_of_many_symbols_makes_few_files(spark, tmp_path):
    bars, bad = str(tmp_path / "bars"), str(tmp_path / "bad")
    # Made-up deliveries, one file and bar for each of 60 symbols.
    batch = spark.createDataFrame([(i, f"S{i}", HEADER, T0, 2, f"2024-01-02,1,1,1,{i},1") for i in range(60)],
                                  quote_ingest.LANDED_SCHEMA)
    quote_ingest.append_batch(batch, 0, bars, bad)
    assert len(list((tmp_path / "bars").rglob("*.parquet"))) <= 4
    assert {r.symbol: r.close for r in quote_ingest.read_ingested_bars(spark, bars).collect()} == {
        f"S{i}": float(i) for i in range(60)}
