"""Positions and per-series head/tail selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("symbol",)


def with_index(df: DataFrame, keys=KEYS, order: str = "date", name: str = "idx") -> DataFrame:
    """0-based position of each row within its series in ``order`` (a date).

    Rows are numbered within (series, year) and offset by the sizes of the
    series' earlier years, a small table; no step holds a whole series.
    """
    keys = list(keys)
    d = df.withColumn("__yr", F.year(order))
    d = d.withColumn("__p", F.row_number().over(Window.partitionBy(*keys, "__yr").orderBy(order)) - 1)
    sizes = d.groupBy(*keys, "__yr").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__yr").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (d.join(sizes, [*keys, "__yr"])
            .withColumn(name, (F.col("__start") + F.col("__p")).cast("bigint"))
            .drop("__yr", "__p", "__start"))


def head_tail(df: DataFrame, k: int, keys=KEYS, order: str = "date", last: bool = False,
              rank: str = "rank") -> DataFrame:
    """The first (or last) ``k`` rows of every series, ranked from 1.

    A rank filter over a window is planned as a group limit before the
    shuffle, so each input partition sends at most ``k`` rows per series.
    """
    o = F.col(order).desc() if last else F.col(order).asc()
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(o)))
    return ranked.where(F.col(rank) <= k)


BLOCK_ROWS = 65536


def blocked(df: DataFrame, fn, before: int, after: int = 0, keys=KEYS, order: str = "date",
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply a per-series window computation to blocks of ``block_rows`` rows.

    ``fn(frame, keys)`` must only look ``before`` rows back and ``after`` rows
    ahead (lags, leads, trailing frames). Each series is cut into blocks of
    consecutive rows; every block also receives copies of the ``before`` rows
    preceding it and the ``after`` rows following it, ``fn`` runs with the
    block as an extra partition key, and only the block's own rows are kept.
    The result equals ``fn`` over whole series, but no task ever holds more
    than one block of one series, however long the series.

    Row positions come from per-(series, year) row numbers plus the sizes of
    the earlier years (a small table), so no step needs a whole series in one
    task.
    """
    if block_rows < before + after + 1:
        raise ValueError("a block must be longer than the context it needs")
    keys = list(keys)
    d = with_index(df, keys, order, "__g")
    home = F.floor(F.col("__g") / block_rows)
    offset = F.col("__g") - home * block_rows
    targets = F.array(
        F.struct(home.alias("__blk"), F.lit(True).alias("__own")),
        F.when(offset >= block_rows - before, F.struct((home + 1).alias("__blk"), F.lit(False).alias("__own"))),
        F.when((offset < after) & (home > 0), F.struct((home - 1).alias("__blk"), F.lit(False).alias("__own"))))
    copies = d.select("*", F.inline(F.filter(targets, lambda t: t.isNotNull()))).drop("__g")
    out = fn(copies, [*keys, "__blk"])
    return out.where("__own").drop("__blk", "__own")
