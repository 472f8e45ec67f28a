"""Jobs over the small input tables against the DuckDB statements kept beside them."""

from __future__ import annotations

import os

import pytest

from frames import assert_frames_match, duckdb_frame
from tickframe.plans import (analysis, analysis_sql, forecasting, forecasting_sql, market, market_sql, modeling,
                             modeling_sql, training, training_sql)
from tickframe.sources import quotes

CASES = [
    (market.clean_quotes, quotes.CLEAN_QUOTES_SQL, ["symbol", "date"]),
    (market.quote_line_errors, quotes.QUOTE_LINE_ERRORS_SQL, ["file_id", "line_no"]),
    (market.read_two_header_quotes, quotes.READ_TWO_HEADER_QUOTES_SQL, ["file_id", "line_no"]),
    (market.order_series, market_sql.ORDER_SERIES_SQL, ["symbol", "date"]),
    (market.quote_coverage, market_sql.QUOTE_COVERAGE_SQL, ["symbol"]),
    (market.vendor_restatements, market_sql.VENDOR_RESTATEMENTS_SQL, ["symbol", "vendor"]),
    (market.latest_bars, market_sql.LATEST_BARS_SQL, ["symbol", "rank"]),
    (market.simple_returns, market_sql.SIMPLE_RETURNS_SQL, ["symbol", "date"]),
    (market.log_returns, market_sql.LOG_RETURNS_SQL, ["symbol", "date"]),
    (market.momentum, market_sql.MOMENTUM_SQL, ["symbol", "date"]),
    (market.moving_average, market_sql.MOVING_AVERAGE_SQL, ["symbol", "date"]),
    (market.volume_ratio, market_sql.VOLUME_RATIO_SQL, ["symbol", "date"]),
    (market.annualized_volatility, market_sql.ANNUALIZED_VOLATILITY_SQL, ["symbol", "date"]),
    (market.bollinger_position, market_sql.BOLLINGER_POSITION_SQL, ["symbol", "date"]),
    (market.rsi, market_sql.RSI_SQL, ["symbol", "date"]),
    (market.macd, market_sql.MACD_SQL, ["symbol", "date"]),
    (market.price_position, market_sql.PRICE_POSITION_SQL, ["symbol", "date"]),
    (market.advanced_features, market_sql.ADVANCED_FEATURES_SQL, ["symbol", "date"]),
    (market.relative_features, market_sql.RELATIVE_FEATURES_SQL, ["symbol", "date"]),
    (analysis.eda_report, analysis_sql.EDA_REPORT_SQL, ["symbol"]),
    (analysis.return_histogram, analysis_sql.RETURN_HISTOGRAM_SQL, ["symbol", "bin"]),
    (analysis.qq_points, analysis_sql.QQ_POINTS_SQL, ["symbol", "i"]),
    (analysis.volatility_histogram, analysis_sql.VOLATILITY_HISTOGRAM_SQL, ["symbol", "bin"]),
    (analysis.autocorrelation, analysis_sql.AUTOCORRELATION_SQL, ["symbol", "lag"]),
    (analysis.correlation_matrix, analysis_sql.CORRELATION_MATRIX_SQL, ["symbol", "col_a", "col_b"]),
    (analysis.monthly_box_stats, analysis_sql.MONTHLY_BOX_STATS_SQL, ["symbol", "month"]),
    (analysis.price_kde, analysis_sql.PRICE_KDE_SQL, ["symbol", "i"]),
    (analysis.benchmark_beta, analysis_sql.BENCHMARK_BETA_SQL, ["symbol"]),
    (analysis.describe_columns, analysis_sql.DESCRIBE_COLUMNS_SQL, ["symbol", "column"]),
    (training.minmax_scale, training_sql.MINMAX_SCALE_SQL, ["symbol", "date", "feature"]),
    (training.robust_scale, training_sql.ROBUST_SCALE_SQL, ["symbol", "date", "feature"]),
    (training.sliding_windows, training_sql.SLIDING_WINDOWS_SQL, ["symbol", "target_date"]),
    (training.split_ceil, training_sql.SPLIT_CEIL_SQL, ["symbol", "target_date"]),
    (training.assign_batches, training_sql.ASSIGN_BATCHES_SQL, ["symbol", "target_date"]),
    (forecasting.align_actuals, forecasting_sql.ALIGN_ACTUALS_SQL, ["run_id", "target_date"]),
    (forecasting.model_scorecard, forecasting_sql.MODEL_SCORECARD_SQL, ["run_id"]),
    (forecasting.linearity_check, forecasting_sql.LINEARITY_CHECK_SQL, ["run_id"]),
    (forecasting.baseline_metrics, forecasting_sql.BASELINE_METRICS_SQL, ["symbol", "kind"]),
    (forecasting.compare_metrics, forecasting_sql.COMPARE_METRICS_SQL, ["run_id", "metric"]),
    (forecasting.best_epoch, forecasting_sql.BEST_EPOCH_SQL, ["run_id"]),
    (modeling.load_checkpoints, modeling_sql.LOAD_CHECKPOINTS_SQL, ["run_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, small_dir, job, sql, keys):
    got = job(spark, small_dir).toPandas()
    assert_frames_match(got, duckdb_frame(small_dir, sql), keys, rel=1e-8, abs_tol=1e-9)


ODD_CASES = [c for c in CASES if c[0].__name__ in
             ("clean_quotes", "quote_line_errors", "relative_features", "align_actuals", "best_epoch")]


@pytest.mark.parametrize("job,sql,keys", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_duckdb_on_odd_rows(spark, data_root, job, sql, keys):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the test data")
    got = job(spark, odd).toPandas()
    assert_frames_match(got, duckdb_frame(odd, sql), keys, rel=1e-8, abs_tol=1e-9)
