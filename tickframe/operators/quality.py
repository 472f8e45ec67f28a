"""Data-quality checks: bars against listing periods, vendors against the current bars, models against corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import div

# Fixed-date market holidays (month, day) of the expected trading calendar:
# New Year's Day, Independence Day and Christmas Day.
DEFAULT_HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def listing_coverage(bars: DataFrame, instruments: DataFrame, holidays=DEFAULT_HOLIDAYS) -> DataFrame:
    """Per instrument: bars against its listing period.

    ``bars_outside_listing`` counts bars dated before ``listed_on`` or on or
    after ``delisted_on`` (the day after the last trading day).
    ``missing_days`` counts expected trading days (weekdays that are not
    fixed-date holidays) without a bar between the later of the listing date
    and the first bar and the earlier of the last trading day and the last
    bar. The calendar is generated per instrument with ``sequence``, so the
    work grows with instruments times days, never with pairs of rows.
    """
    inst = instruments.select(F.upper(F.trim("symbol")).alias("symbol"), "listed_on", "delisted_on")
    per = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"), F.min("date").alias("first_date"),
                                     F.max("date").alias("last_date"))
    outside = bars.join(inst, "symbol").groupBy("symbol").agg(F.count_if(
        (F.col("listed_on").isNotNull() & (F.col("date") < F.col("listed_on")))
        | (F.col("delisted_on").isNotNull() & (F.col("date") >= F.col("delisted_on")))).alias("bars_outside_listing"))
    span = inst.join(per, "symbol", "left").select(
        "symbol", "listed_on", "delisted_on", "n_bars", "first_date", "last_date",
        F.greatest(F.coalesce("listed_on", "first_date"), F.col("first_date")).alias("_from"),
        F.least(F.coalesce(F.date_sub("delisted_on", 1), F.col("last_date")), F.col("last_date")).alias("_to"))
    days = span.where(F.col("_from") <= F.col("_to")).select(
        "symbol", F.explode(F.sequence("_from", "_to")).alias("date"))
    is_holiday = F.lit(False)
    for month, day in holidays:
        is_holiday = is_holiday | ((F.month("date") == month) & (F.dayofmonth("date") == day))
    expected = days.where((F.dayofweek("date").between(2, 6)) & ~is_holiday)
    missing = expected.join(bars.select("symbol", "date"), ["symbol", "date"], "left_anti") \
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    out = span.join(outside, "symbol", "left").join(missing, "symbol", "left")
    return out.select(
        "symbol", F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"), "first_date", "last_date",
        "listed_on", "delisted_on",
        F.coalesce("bars_outside_listing", F.lit(0)).cast("bigint").alias("bars_outside_listing"),
        F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days"))


def vendor_restatements(parsed: DataFrame, vendors: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol and vendor: dates the vendor delivered and how many of them the
    current bars state differently, with the largest relative change of the close.

    ``parsed`` are parsed quote lines, ``vendors`` maps file_id to vendor and
    ``bars`` are the current bars. A vendor's view of a date is its own latest
    line for it (same order as the cleaning job). Everything is keyed by
    (symbol, vendor, date) and aggregated map-side; no pairs of lines are formed.
    """
    good = parsed.where(F.col("reason").isNull()).join(vendors, "file_id")
    vals = F.struct("open", "high", "low", "close", "volume")
    rank = F.struct("received_at", "file_id", "line_no")
    views = good.groupBy("symbol", "vendor", "date").agg(F.max_by(vals, rank).alias("mine"))
    cur = bars.select("symbol", "date", F.struct("open", "high", "low", "close", "volume").alias("now"))
    joined = views.join(cur, ["symbol", "date"])
    differs = ((F.col("mine.open") != F.col("now.open")) | (F.col("mine.high") != F.col("now.high"))
               | (F.col("mine.low") != F.col("now.low")) | (F.col("mine.close") != F.col("now.close"))
               | (F.col("mine.volume") != F.col("now.volume")))
    change = F.abs(F.try_divide(F.col("mine.close"), F.col("now.close")) - 1)
    return joined.groupBy("symbol", "vendor").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(differs).cast("bigint").alias("n_restated"),
        F.max(F.when(differs, change)).alias("max_rel_change"))


def stale_runs(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per run, how the bars it was fitted to differ from those known now.

    ``runs`` holds run_id, symbol, started_at, data_from and data_to; ``candidates``
    all parsed bars with the time their file arrived. The current bar of a date is
    the latest received one, so each holds from its arrival to the next one's.
    """
    values = ["open", "high", "low", "close", "volume"]
    best = F.max_by(F.struct(*values), F.struct("file_id", "line_no")).alias("bar")
    arrivals = candidates.groupBy("symbol", "date", "received_at").agg(best)
    by_time = Window.partitionBy("symbol", "date").orderBy("received_at")
    history = arrivals.select(
        "symbol", "date", "received_at", "bar", F.lead("received_at").over(by_time).alias("until"),
        F.last("bar").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"))
    within = F.col("date").between(F.col("data_from"), F.col("data_to"))
    seen = (F.col("received_at") <= F.col("started_at")) & (F.col("until").isNull() | (F.col("until") > F.col("started_at")))
    dates = runs.join(history, "symbol").where(within).groupBy("run_id", "date").agg(
        F.max(F.when(seen, F.col("bar"))).alias("then"), F.first("now").alias("now"))
    both = F.col("then").isNotNull()
    change = F.abs(div(F.col("now.close"), F.col("then.close")) - 1)
    counted = dates.groupBy("run_id").agg(
        F.count_if(both).alias("n_seen"), F.count_if(~both).alias("n_added"),
        F.count_if(both & (F.col("then") != F.col("now"))).alias("n_changed"), F.max(F.when(both, change)).alias("change"))
    none = F.lit(0).cast("bigint")
    return runs.select("run_id", "symbol").join(counted, "run_id", "left").select(
        "run_id", "symbol", *[F.coalesce(c, none).alias(c) for c in ("n_seen", "n_added", "n_changed")],
        F.when(F.col("change") < 1e-9, 0.0).otherwise(F.col("change")).alias("max_close_change"))
