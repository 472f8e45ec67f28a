"""Jobs over daily bars: cleaning, ordering and per-bar indicators.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; the ones that maintain tables also write them below the shared
checkpoint folder (see ``tickframe.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import indicators as ind
from tickframe.operators.series import blocked, head_tail, with_index
from tickframe.session import list_dirs, output_path, path_exists, table_root, write_table
from tickframe.sources import csv_files, quotes, tables


BARS_TABLE_SCHEMA = ("date date, open double, high double, low double, close double, volume double, "
                     "file_id bigint, symbol string")


def _fingerprint_path(bars_path: str) -> str:
    # Folders starting with an underscore are not part of the Parquet table.
    return f"{bars_path}/_source"


def _parser_digest() -> str:
    """Digest of the code that turns quote lines into bars: a table written by
    other parsing rules never counts as current."""
    import hashlib
    import inspect

    from tickframe.functions import columns

    text = inspect.getsource(quotes) + inspect.getsource(columns)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _source_marker(spark: SparkSession, data_dir: str) -> str:
    return f"{tables.input_fingerprint(spark, data_dir, tables.QUOTE_TABLES)}:{_parser_digest()}"


def current_bars_table(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete bars table written from exactly the quote files now in
    ``data_dir`` (same paths, sizes and modification times) by the same parsing
    code, if any."""
    fingerprint = None
    for run in reversed(list_dirs(spark, table_root(spark, data_dir, "bars"))):
        marker = _fingerprint_path(run)
        if not path_exists(spark, marker):
            continue
        if fingerprint is None:
            fingerprint = _source_marker(spark, data_dir)
        if spark.read.text(marker).first()[0] == fingerprint:
            return run
    return None


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily bars derived from the delivered quote files.

    When a bars table was written from exactly the quote files now in
    ``data_dir``, that table is read; otherwise the bars are derived from the
    raw lines and written first. Jobs use the bars in several steps, so all
    quote lines are parsed once and not once per step and job.
    """
    path = current_bars_table(spark, data_dir)
    if path is None:
        source = _source_marker(spark, data_dir)
        path = output_path(spark, data_dir, "bars")
        quotes.clean_bars(tables.quote_lines(spark, data_dir), tables.quote_files(spark, data_dir)).write.parquet(path)
        _mark_complete(spark, path, source)
    return read_bars(spark, path)


def _mark_complete(spark: SparkSession, path: str, source: str) -> None:
    """Record what a bars table was written from; it counts as current only from then on."""
    spark.createDataFrame([(source,)], "value string").coalesce(1).write.text(_fingerprint_path(path))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.parse_lines(tables.quote_lines(spark, data_dir),
                              tables.quote_files(spark, data_dir))


def write_bars(bars: DataFrame, path: str) -> None:
    """Write bars partitioned by symbol, each partition sorted by date."""
    (bars.repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.partitionBy("symbol").parquet(path))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BARS_TABLE_SCHEMA).parquet(path).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "file_id")


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job: every delivered quote file to one current bar per (symbol, date).

    Parses all header layouts and writes the bars table (partitioned by symbol)
    and the quarantine table of lines that yield no bar. A rerun or restart
    writes the same tables to new folders, so results read from earlier ones
    stay valid. The input is only read, and a marker of the input files is
    written last so that readers use the table only once it is complete.
    """
    source = _source_marker(spark, data_dir)
    bars_path = output_path(spark, data_dir, "bars")
    # Both tables read the parsed lines; their text is not needed for either.
    parsed = _parsed(spark, data_dir).drop("line").persist()
    try:
        write_bars(quotes.current_bars(parsed), bars_path)
        write_table(quotes.line_errors(parsed), data_dir, "quote_quarantine")
    finally:
        parsed.unpersist()
    _mark_complete(spark, bars_path, source)
    return read_bars(spark, bars_path)


def quote_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report: every line that yields no bar, with the first reason.

    Also written as the quarantine table for follow-up with the vendors.
    """
    return write_table(quotes.line_errors(_parsed(spark, data_dir)), data_dir, "quote_line_errors")


def read_two_header_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair job for two-header exports: read by position, keep every data line.

    The repaired rows go to a new table; the input tables are never written.
    """
    return write_table(quotes.two_header_rows(_parsed(spark, data_dir)), data_dir, "two_header_rows")


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a folder of CSV files, each in its own layout and on its own, and write CSV again.

    The delivered files are first written as the CSV files they were; from then on only
    these are read. Nothing is merged: repeated lines and dates stay.
    """
    delivered = output_path(spark, data_dir, "csv/delivered")
    csv_files.write_quote_csv(tables.quote_files(spark, data_dir), tables.quote_lines(spark, data_dir), delivered)
    files, lines = csv_files.read_quote_csv(spark, delivered, foldered=True)
    bars = quotes.parse_lines(lines, files).where("reason is null").select(
        "file_id", "symbol", "date", *quotes.BAR_COLUMNS)
    cleaned = output_path(spark, data_dir, "csv/cleaned")
    bars.write.option("header", "true").csv(cleaned)
    return spark.read.schema(bars.schema).option("header", "true").csv(cleaned)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every bar within its symbol, in date order."""
    return with_index(load_bars(spark, data_dir)).select("symbol", "date", "idx")


def latest_bars(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The latest ``k`` bars of every symbol, rank 1 being the newest."""
    return head_tail(load_bars(spark, data_dir), k, last=True).select("symbol", "rank", "date", "close", "volume")


def _per_bar(spark: SparkSession, data_dir: str, fn, columns: list[str], before: int,
             after: int = 0) -> DataFrame:
    """Apply a row-window indicator in row blocks of each series.

    ``before``/``after`` are how many rows the indicator looks back and ahead;
    those rows are copied into each block as context, so a series of any
    length is spread over several tasks with unchanged results.
    """
    bars = load_bars(spark, data_dir)
    return blocked(bars, lambda df, keys: fn(df, keys=keys), before, after).select("symbol", "date", *columns)


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_returns, ["returns"], 1)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_log_returns, ["log_return"], 1)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_momentum, ["momentum_5", "momentum_10"], 10)


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_price_diff, ["close_diff"], 1)


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_forward_return, ["forward_return"], 0, 1)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_moving_average,
                    ["ma_5", "ma_10", "ma_20", "ma_50", "ma_200"], 199)


def ma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_ma_ratio, ["ma_ratio_5", "ma_ratio_10", "ma_ratio_20"], 19)


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_volume_ratio, ["volume_ma_10", "volume_ratio"], 9)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_rolling_volatility, ["volatility_5", "volatility_20"], 20)


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_annualized_volatility,
                    ["vol_5", "vol_10", "vol_21", "vol_63"], 63)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_bollinger, ["bb_middle", "bb_upper", "bb_lower"], 19)


def bollinger_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_bollinger, ["bollinger_position"], 19)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_bar(spark, data_dir, ind.add_rsi, ["rsi"], 14)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMAs run as their own block scan over months (see ``indicators.add_ema``)."""
    return ind.add_ema(load_bars(spark, data_dir), {"ema_12": 12, "ema_26": 26}).select(
        "symbol", "date", "ema_12", "ema_26")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_macd(load_bars(spark, data_dir)).select("symbol", "date", "macd", "signal", "histogram")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_daily_range(load_bars(spark, data_dir)).select("symbol", "date", "daily_range", "spread_pct")


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_price_position(load_bars(spark, data_dir)).select(
        "symbol", "date", "price_position", "price_position_eps")


# Rows the feature sets look back (20-row volatility of returns) and ahead (next return).
FEATURE_LOOKBACK = 20
FEATURE_LOOKAHEAD = 1


def advanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-indicator feature table of the robust forecast (complete rows)."""
    return blocked(load_bars(spark, data_dir), lambda df, keys: ind.advanced_features(df, keys),
                   FEATURE_LOOKBACK)


def relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scale-free feature table and label of the return forecast (complete rows)."""
    return blocked(load_bars(spark, data_dir), lambda df, keys: ind.relative_features(df, keys),
                   FEATURE_LOOKBACK, FEATURE_LOOKAHEAD)


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: each instrument's bars against its listing period,
    with bars outside it and expected trading days without a bar."""
    from tickframe.operators.quality import listing_coverage

    return listing_coverage(load_bars(spark, data_dir), tables.read_table(spark, data_dir, "instruments"))


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: per symbol and vendor, delivered dates whose values the
    current bars state differently, and the largest relative change of the close."""
    from tickframe.operators.quality import vendor_restatements as restatements

    vendors = tables.read_table(spark, data_dir, "quote_files").select("file_id", "vendor")
    return restatements(_parsed(spark, data_dir), vendors, load_bars(spark, data_dir))


def stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs against the bars that vendors have since corrected or completed.

    Runs with an added or changed bar are written as the list of models to fit again.
    """
    from tickframe.operators.quality import stale_runs

    runs = tables.read_table(spark, data_dir, "training_runs").where("status = 'finished'")
    report = write_table(stale_runs(runs.select("run_id", "symbol", "started_at", "data_from", "data_to"),
                                    _parsed(spark, data_dir).where("reason is null")), data_dir, "run_staleness")
    write_table(report.where("n_added + n_changed > 0"), data_dir, "models_to_refit")
    return report
