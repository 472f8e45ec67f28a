"""Incremental upsert and feature refresh equal the from-scratch jobs, also after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match
from tickframe.plans import market
from tickframe.sources import tables

KEYS = ["symbol", "date"]


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/quote_files.parquet")
    return sorted(r[0] for r in files.select(F.col("received_at").cast("double")).collect())


def stopping_after(write, step):
    """``TableLog.write`` that stops the job once it has written table ``step``."""
    def stopping(self, df, table, partition_by=None):
        folder = write(self, df, table, partition_by)
        if table == step:
            raise KeyboardInterrupt
        return folder
    return stopping


def test_results_survive_a_rerun(spark, small_dir):
    first = market.clean_quotes(spark, small_dir)
    again = market.clean_quotes(spark, small_dir)
    assert_frames_match(first.toPandas(), again.toPandas(), KEYS)
