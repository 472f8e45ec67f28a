"""Listing coverage against a brute-force calendar count."""

from __future__ import annotations

import datetime as dt

from tickframe.operators.quality import listing_coverage
from tickframe.plans import market
from tickframe.sources import quotes


def test_listing_coverage_counts_missing_days_and_bars_outside(spark):
    days = [dt.date(2024, 12, 20) + dt.timedelta(days=i) for i in range(20)]
    weekdays = [d for d in days if d.weekday() < 5 and (d.month, d.day) not in ((1, 1), (7, 4), (12, 25))]
    kept = [d for i, d in enumerate(weekdays) if i not in (3, 5)]
    bars = spark.createDataFrame([("AAA", d) for d in kept] + [("BBB", dt.date(2024, 1, 2))],
                                 "symbol string, date date")
    # Made-up listing data: AAA delisted the day after its second to last bar.
    inst = spark.createDataFrame([("aaa ", None, kept[-1]), ("BBB", dt.date(2024, 1, 3), None),
                                  ("CCC", None, None)],
                                 "symbol string, listed_on date, delisted_on date")
    got = {r.symbol: r for r in listing_coverage(bars, inst).collect()}
    assert got["AAA"].bars_outside_listing == 1 and got["AAA"].missing_days == 2
    assert got["BBB"].bars_outside_listing == 1 and got["BBB"].missing_days == 0
    assert got["CCC"].n_bars == 0 and got["CCC"].missing_days == 0


def test_head_tail_ranks_per_series(spark):
    from tickframe.operators.series import head_tail, with_index

    df = spark.createDataFrame([(s, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for s in ("A", "B") for i in range(7)]
                               + [("C", dt.date(2024, 1, 1))], "symbol string, date date")
    last = {(r.symbol, r["rank"]): r.date for r in head_tail(df, 3, last=True).collect()}
    assert len(last) == 7 and last[("A", 1)] == dt.date(2024, 1, 7) and last[("C", 1)] == dt.date(2024, 1, 1)
    first = {(r.symbol, r["rank"]) for r in head_tail(df, 2).collect()}
    assert first == {("A", 1), ("A", 2), ("B", 1), ("B", 2), ("C", 1)}
    idx = {(r.symbol, r.date): r.idx for r in with_index(df).collect()}
    assert idx[("B", dt.date(2024, 1, 4))] == 3


def test_blocked_windows_equal_whole_series(spark):
    import numpy as np

    from tickframe.operators import indicators as ind
    from tickframe.operators.series import blocked

    rng = np.random.default_rng(5)
    rows = []
    for sym, n in (("AAA", 1500), ("BBB", 90), ("CCC", 1)):
        closes = 100 + np.cumsum(rng.normal(0, 1, n))
        rows += [(sym, dt.date(2018, 1, 1) + dt.timedelta(days=i), float(c), float(c) + 1, float(c) - 1, float(c),
                  float(rng.integers(0, 3) * 100)) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, volume double")
    whole = {(r.symbol, r.date): r for r in ind.relative_features(bars).collect()}
    parts = blocked(bars, lambda df, keys: ind.relative_features(df, keys), before=21, after=1, block_rows=64)
    got = {(r.symbol, r.date): r for r in parts.collect()}
    assert set(got) == set(whole)
    for k, r in whole.items():
        for c in ind.RELATIVE_COLUMNS:
            assert got[k][c] == r[c], (k, c)


def test_vendor_restatements_against_a_direct_count(spark):
    from tickframe.operators.quality import vendor_restatements
    from tickframe.sources import quotes

    header = "Date,Open,High,Low,Close,Volume"
    t0 = dt.datetime(2024, 3, 1)
    # Made-up deliveries: vendor A first, vendor B restates one date and repeats another.
    files = spark.createDataFrame([(1, "AAA", header, t0), (2, "AAA", header, t0 + dt.timedelta(days=1))],
                                  "file_id bigint, symbol string, header string, received_at timestamp")
    lines = spark.createDataFrame([(1, 2, "2024-01-02,1,1,1,10,1"), (1, 3, "2024-01-03,1,1,1,20,1"),
                                   (1, 4, "2024-01-04,1,1,1,30,1"), (2, 2, "2024-01-03,1,1,1,22,1"),
                                   (2, 3, "2024-01-04,1,1,1,30,1")], "file_id bigint, line_no int, line string")
    vendors = spark.createDataFrame([(1, "vendor_a"), (2, "vendor_b")], "file_id bigint, vendor string")
    parsed = quotes.parse_lines(lines, files)
    got = {r.vendor: r for r in vendor_restatements(parsed, vendors, quotes.current_bars(parsed)).collect()}
    assert (got["vendor_a"].n_dates, got["vendor_a"].n_restated) == (3, 1)
    assert abs(got["vendor_a"].max_rel_change - (20 / 22 - 1) * -1) < 1e-12
    assert (got["vendor_b"].n_dates, got["vendor_b"].n_restated, got["vendor_b"].max_rel_change) == (2, 0, None)


def test_stale_runs_equal_cleaning_at_both_times(spark, small_dir):
    """For each run, clean only the files it could see and compare bar by bar."""
    found = {r.run_id: r for r in market.stale_models(spark, small_dir).collect()}
    files = spark.read.parquet(f"{small_dir}/quote_files.parquet").select("file_id", "symbol", "header", "received_at")
    lines = spark.read.parquet(f"{small_dir}/quote_lines.parquet")
    good = quotes.parse_lines(lines, files).where("reason is null").toPandas()
    good = good.sort_values(["received_at", "file_id", "line_no"])
    runs = spark.read.parquet(f"{small_dir}/training_runs.parquet").where("status = 'finished'").toPandas()
    assert found.keys() == set(runs.run_id)
    values = ["open", "high", "low", "close", "volume"]
    for run in runs.itertuples():
        own = good[(good.symbol == run.symbol) & (good.date >= run.data_from) & (good.date <= run.data_to)]
        now = own.groupby("date")[values].last()
        then = own[own.received_at <= run.started_at].groupby("date")[values].last()
        both = now.loc[then.index]
        changed = (both != then).any(axis=1).sum()
        largest = (both.close / then.close - 1).abs().max() if len(then) else None
        row = found[run.run_id]
        assert (row.n_seen, row.n_added, row.n_changed) == (len(then), len(now) - len(then), changed)
        assert row.max_close_change is None if largest is None else abs(row.max_close_change - largest) < 2e-9
