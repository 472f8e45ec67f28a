"""Constant columns over many partitions, and lines with many fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickframe.operators import evaluate, stats
from tickframe.sources import quotes


@pytest.fixture
def flat(spark):
    """Made-up constant closes and volumes, spread over eight partitions that stay apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(f"S{s}", i, 101.7 + s / 7, 1000.1 * (s + 1)) for s in range(20) for i in range(60)]
    yield spark.createDataFrame(rows, "symbol string, i int, close double, volume double").repartition(8).withColumn(
        "date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("i")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_constant_values_have_no_slope_density_or_correlation(flat):
    assert all(r.slope is None and r.intercept is None for r in stats.price_volume_regression(flat).collect())
    assert all(r.density is None for r in stats.price_kde(flat, points=3).collect())


def test_r2_of_constant_actual_values(flat):
    rows = flat.select("symbol", F.col("close").alias("y_true"), (F.col("close") + F.when(F.col("symbol") == "S1", 0.0).otherwise(0.5)).alias("y_pred"))
    got = {r.symbol: r.r2 for r in evaluate.error_metrics(rows, ["symbol"]).collect()}
    assert got.pop("S1") == 1.0 and set(got.values()) == {0.0}


def test_wide_files_and_blank_lines(spark):
    header = "a,b,c,d,e,f,g,h,Date,Open,High,Low,Close,Volume"
    files = spark.createDataFrame([(1, "AA", header)], "file_id long, symbol string, header string").withColumn(
        "received_at", F.lit("2020-01-09").cast("timestamp"))
    lines = spark.createDataFrame([(1, 2, ',,,,"x,y",,,,2020-01-02, 1.0 ,"2",0.5,1.5,10'), (1, 3, "\t "), (1, 4, "x")],
                                  "file_id long, line_no int, line string")
    parsed = quotes.parse_lines(lines, files)
    assert [tuple(r)[2:7] for r in quotes.current_bars(parsed).collect()] == [(1.0, 2.0, 0.5, 1.5, 10.0)]
    assert {r.line_no: r.reason for r in quotes.line_errors(parsed).collect()} == {3: "blank", 4: "bad_date"}
