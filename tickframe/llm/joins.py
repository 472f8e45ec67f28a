"""Joins with tables whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import store

BROADCAST_ROWS = 1_000_000  # rows of a few numbers each, so tens of megabytes at most


def sized(df: DataFrame, label: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, written once, and marked for broadcast if it has at most ``most`` rows.

    For narrow tables that pick rows out of a wide one: while they are small, the
    wide table need not be shuffled; beyond that Spark joins by shuffling both.
    """
    stored = store(df, label)
    return F.broadcast(stored) if stored.count() <= most else stored
