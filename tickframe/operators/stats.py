"""Per-series statistics: summaries, moments, histograms, fits and correlations.

Each operator groups by the series keys. Aggregates are combined partially on
the map side before the shuffle, so the shuffled volume is per series and per
input partition, never per row. Grids (histogram bins, density points) are
generated per series with ``sequence`` and joined to the per-series results,
so empty bins are kept without any driver-side loop.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.functions.columns import varies, div, normal_quantile, pair_corr
from tickframe.operators.series import BLOCK_ROWS, blocked, with_index
from tickframe.session import materialize

KEYS = ("symbol",)
TRADING_DAYS = 252


def series_summary(bars: DataFrame, keys=KEYS) -> DataFrame:
    """Bar count, first and last date, span in days and close statistics."""
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.datediff(F.max("date"), F.min("date")).alias("span_days"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"),
        F.max_by("close", "date").alias("last_close"))


def return_stats(rets: DataFrame, keys=KEYS, r: str = "returns",
                 periods_per_year: int = TRADING_DAYS) -> DataFrame:
    """Mean and sample deviation of returns, yearly equivalents and Sharpe ratio."""
    root = math.sqrt(periods_per_year)
    out = rets.groupBy(*keys).agg(
        F.count(r).alias("n_returns"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("std_return"),
        varies(F.col(r)).alias("_varies"))
    return out.withColumns({
        "annual_return": F.col("mean_return") * float(periods_per_year),
        "annual_volatility": F.col("std_return") * root,
        "sharpe": F.when(F.col("_varies"), div("mean_return", "std_return") * root),
    }).drop("_varies")


def return_moments(rets: DataFrame, keys=KEYS, r: str = "returns") -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (0 for constant returns).

    Spark's ``skewness`` and ``kurtosis`` are the population forms g1 and g2;
    the sample corrections need at least 3 and 4 values.
    """
    agg = rets.groupBy(*keys).agg(
        F.count(r).alias("n_returns"),
        F.skewness(r).alias("_g1"), F.kurtosis(r).alias("_g2"),
        (F.min(r) == F.max(r)).alias("_flat"))
    m = F.col("n_returns").cast("double")
    skew = F.when(m < 3, None).when(F.col("_flat"), 0.0).otherwise(
        F.col("_g1") * F.sqrt(m * (m - 1)) / (m - 2))
    kurt = F.when(m < 4, None).when(F.col("_flat"), 0.0).otherwise(
        ((m + 1) * F.col("_g2") + 6) * (m - 1) / ((m - 2) * (m - 3)))
    return agg.select(*keys, "n_returns", skew.alias("skewness"), kurt.alias("kurtosis"))


def extreme_returns(rets: DataFrame, keys=KEYS, r: str = "returns") -> DataFrame:
    """Largest and smallest return with their dates; the earliest date wins a tie."""
    valid = rets.where(F.col(r).isNotNull())
    agg = valid.groupBy(*keys).agg(
        F.min(F.struct((-F.col(r)).alias("v"), F.col("date").alias("d"))).alias("_hi"),
        F.min(F.struct(F.col(r).alias("v"), F.col("date").alias("d"))).alias("_lo"))
    return agg.select(*keys, (-F.col("_hi.v")).alias("max_return"), F.col("_hi.d").alias("max_date"),
                      F.col("_lo.v").alias("min_return"), F.col("_lo.d").alias("min_date"))


def equal_width_bins(values: DataFrame, value: str, bins: int, keys=KEYS) -> DataFrame:
    """Histogram of ``value`` per series in ``bins`` equal bins from min to max.

    Bin b holds [lo + b*w, lo + (b+1)*w); the last bin also holds the maximum.
    Equal bounds are widened to lo - 0.5 and hi + 0.5. Every bin is returned,
    empty ones with count 0, together with ``n`` (values per series) and ``w``.
    """
    v = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    bounds = v.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"),
                                  F.count(F.lit(1)).alias("n"))
    bounds = bounds.select(
        *keys, "n",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    bounds = bounds.withColumn("w", (F.col("_hi") - F.col("_lo")) / float(bins))

    def edge(b: Column) -> Column:
        return F.col("_lo") + b * F.col("w")

    guess = F.floor((F.col("_v") - F.col("_lo")) / F.col("w")).cast("int")
    # The division can land one bin off at an edge; settle by the edges themselves.
    fixed = (F.when(F.col("_v") < edge(F.col("_b0")), F.col("_b0") - 1)
             .when(F.col("_v") >= edge(F.col("_b0") + 1), F.col("_b0") + 1)
             .otherwise(F.col("_b0")))
    counts = (v.join(bounds.select(*keys, "_lo", "w"), list(keys))
              .withColumn("_b0", guess)
              .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*keys, "n", "w", "_lo",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      edge(F.col("bin")).alias("bin_low"), edge(F.col("bin") + 1).alias("bin_high"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "n", "w")


def return_histogram(rets: DataFrame, bins: int = 50, keys=KEYS, r: str = "returns") -> DataFrame:
    h = equal_width_bins(rets, r, bins, keys)
    return h.select(*keys, "bin", "bin_low", "bin_high", "count",
                    (F.col("count") / (F.col("n") * F.col("w"))).alias("density"))


def value_histogram(df: DataFrame, value: str, bins: int, keys=KEYS) -> DataFrame:
    return equal_width_bins(df, value, bins, keys).select(*keys, "bin", "bin_low", "bin_high", "count")


def normal_fit_curve(rets: DataFrame, points: int = 100, keys=KEYS, r: str = "returns") -> DataFrame:
    """Normal density with the returns' mean and sample deviation on an even grid."""
    s = rets.groupBy(*keys).agg(F.count(r).alias("m"), F.avg(r).alias("mu"),
                                F.stddev_samp(r).alias("s"), F.min(r).alias("lo"), F.max(r).alias("hi"))
    s = s.where(F.col("m") >= 2)
    g = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / float(points - 1)
    g = g.withColumn("x", x)
    pdf = F.when(F.col("lo") < F.col("hi"), F.exp(-F.pow(F.col("x") - F.col("mu"), 2) / (2 * F.col("s") * F.col("s")))
                 / (F.col("s") * math.sqrt(2 * math.pi)))
    return g.select(*keys, F.col("i").cast("int").alias("i"), "x", pdf.alias("pdf"))


def value_ranks(df: DataFrame, value: str, keys=KEYS) -> DataFrame:
    """Rank ``i`` (1-based, ascending ``value``) within each series, and its size ``m``.

    A range-partitioned sort spreads even one huge series over many tasks;
    each task numbers its rows in order, and a small table of per-task counts
    gives every task's offset within its series.
    """
    keys = list(keys)
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Checkpointed once numbered: the counts and the rows must see the same
    # partition bounds and ids, which a recomputation need not reproduce.
    srt = materialize(df.repartitionByRange(int(parts), *keys, value).sortWithinPartitions(*keys, value)
                      .withColumns({"__pid": F.spark_partition_id(), "__id": F.monotonically_increasing_id()}))
    counts = srt.groupBy(*keys, "__pid").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    counts = counts.withColumns({"__off": F.coalesce(F.sum("__n").over(before), F.lit(0)),
                                 "m": F.sum("__n").over(whole)})
    out = srt.join(counts.select(*keys, "__pid", "__first", "__off", "m"), [*keys, "__pid"])
    return out.withColumn("i", (F.col("__id") - F.col("__first") + F.col("__off") + 1).cast("int")) \
        .drop("__pid", "__id", "__first", "__off")


def qq_points(rets: DataFrame, keys=KEYS, r: str = "returns") -> DataFrame:
    """Normal QQ points (Filliben plotting positions) and their least-squares line."""
    valid = rets.where(F.col(r).isNotNull()).select(*keys, F.col(r).alias("sample"))
    ranked = value_ranks(valid, "sample", keys)
    m = F.col("m").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / m)
    p = (F.when(F.col("i") == F.col("m"), last)
         .when(F.col("i") == 1, 1.0 - last)
         .otherwise((F.col("i") - 0.3175) / (m + 0.365)))
    pts = ranked.withColumn("theoretical", normal_quantile(p))
    line = pts.groupBy(*keys).agg(
        F.when(F.regr_sxx("sample", "theoretical") > 0, F.regr_slope("sample", "theoretical")).alias("slope"),
        F.when(F.regr_sxx("sample", "theoretical") > 0,
               F.regr_intercept("sample", "theoretical")).alias("intercept"))
    return pts.join(line, list(keys)).select(
        *keys, F.col("i").cast("int").alias("i"), "theoretical", "sample", "slope", "intercept")


def autocorrelation(rets: DataFrame, max_lags: int = 40, keys=KEYS, r: str = "returns",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pearson correlation of (r_t, r_{t-k}) over the non-null returns, per lag k.

    Lags run from 0 to min(max_lags, m // 5) - 1; band = 1.96 / sqrt(m). Each
    return is paired with at most ``max_lags`` earlier ones, so the work is
    linear in the series length; the lags are taken in row blocks of each
    series with the preceding returns copied in as context.
    """
    valid = rets.where(F.col(r).isNotNull()).select(*keys, "date", F.col(r).alias("_r"))

    def add_lags(df: DataFrame, ks) -> DataFrame:
        w = Window.partitionBy(*ks).orderBy("date")
        return df.withColumn("_lags", F.array(*[F.lag("_r", k).over(w) for k in range(max_lags)]))

    lagged = blocked(valid, add_lags, max_lags - 1, keys=keys, block_rows=block_rows)
    pairs = lagged.select(*keys, "_r", F.posexplode("_lags").alias("lag", "_past"))
    sums = pairs.groupBy(*keys, "lag").agg(pair_corr("_r", "_past").alias("acf"))
    m = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    out = sums.join(m, list(keys)).where(F.col("lag") < F.least(F.lit(max_lags), F.floor(F.col("m") / 5)))
    return out.select(*keys, F.col("lag").cast("int").alias("lag"), "acf",
                      (1.96 / F.sqrt(F.col("m").cast("double"))).alias("band"))


CORRELATION_COLUMNS = ["open", "high", "low", "close", "volume", "returns"]


def correlation_matrix(rets: DataFrame, columns=CORRELATION_COLUMNS, keys=KEYS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over pairwise-complete rows."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    agg = rets.groupBy(*keys).agg(*[pair_corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
    return agg.select(*keys, F.inline(F.array(*entries)))


def line_fit(df: DataFrame, y: str, x: Column, keys=KEYS) -> DataFrame:
    """Least-squares line y = slope * x + intercept; NULL when x does not vary."""
    d = df.select(*keys, F.col(y).alias("_y"), x.alias("_x"))
    changes = varies(F.when(F.col("_y").isNotNull(), F.col("_x")))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(changes, F.regr_slope("_y", "_x")).alias("slope"),
        F.when(changes, F.regr_intercept("_y", "_x")).alias("intercept"))


def price_volume_regression(bars: DataFrame, keys=KEYS) -> DataFrame:
    return line_fit(bars, "close", F.coalesce(F.col("volume"), F.lit(0.0)), keys)


def with_position(df: DataFrame, keys=KEYS, order: str = "date") -> DataFrame:
    """Rows with their 0-based position ``idx`` and their series' row count ``n_rows``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return with_index(df, keys, order).join(counts, list(keys))


def price_trend(bars: DataFrame, keys=KEYS) -> DataFrame:
    pos = with_position(bars, keys)
    return line_fit(pos, "close", F.col("idx").cast("double"), keys)


def monthly_box_stats(bars: DataFrame, keys=KEYS) -> DataFrame:
    """Box-plot statistics of the close per series and calendar month."""
    grp = [*keys, "month"]
    d = bars.select(*keys, F.month("date").alias("month"), "close")
    wq = Window.partitionBy(*grp)
    q = F.percentile(F.col("close"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(wq)
    d = d.withColumn("_q", q)
    d = d.withColumns({"_lo": F.col("_q")[0] - 1.5 * (F.col("_q")[2] - F.col("_q")[0]),
                       "_hi": F.col("_q")[2] + 1.5 * (F.col("_q")[2] - F.col("_q")[0])})
    inside = (F.col("close") >= F.col("_lo")) & (F.col("close") <= F.col("_hi"))
    out = d.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_q").alias("_q"),
        F.min(F.when(F.col("close") >= F.col("_lo"), F.col("close"))).alias("whisker_low"),
        F.max(F.when(F.col("close") <= F.col("_hi"), F.col("close"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"))
    return out.select(*keys, F.col("month").cast("int").alias("month"), "n",
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                      (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"), "whisker_low", "whisker_high",
                      F.col("n_outliers").cast("bigint").alias("n_outliers"))


def _solve_polynomial(degree: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.itertuples(index=False):
            t = np.asarray(rec.tsum, dtype=float)
            b = np.asarray(rec.ysum, dtype=float)
            a = np.array([[t[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
            coef = np.linalg.solve(a, b)
            rows += [(rec.symbol, k, float(coef[k])) for k in range(degree + 1)]
        return pd.DataFrame(rows, columns=["symbol", "power", "coef"])
    return solve


def polynomial_trend(bars: DataFrame, degree: int = 5) -> DataFrame:
    """Least-squares polynomial of close on time scaled to [-1, 1], per symbol.

    The power sums of the normal equations are one aggregate per symbol; only
    those (2 * degree + 2 numbers per symbol) reach Python, where a
    (degree + 1)-square system is solved.
    """
    pos = with_position(bars).where(F.col("n_rows") >= degree + 1)
    t = -1.0 + 2.0 * F.col("idx") / (F.col("n_rows") - 1)
    pos = pos.select("symbol", "close", t.alias("t"))
    sums = pos.groupBy("symbol").agg(
        F.array(*[F.sum(F.pow(F.col("t"), k)) for k in range(2 * degree + 1)]).alias("tsum"),
        F.array(*[F.sum(F.col("close") * F.pow(F.col("t"), k)) for k in range(degree + 1)]).alias("ysum"))
    return sums.groupBy("symbol").applyInPandas(
        _solve_polynomial(degree), "symbol string, power int, coef double")


def price_kde(bars: DataFrame, points: int = 100, keys=KEYS) -> DataFrame:
    """Gaussian kernel density of closes on an even grid, Scott's bandwidth.

    Each close meets every grid point of its series (``points`` rows per bar);
    the sums are combined map-side per (series, point) before the shuffle.
    """
    s = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("close").alias("s"),
                                F.min("close").alias("lo"), F.max("close").alias("hi"))
    width = F.col("s") * F.pow(F.col("n").cast("double"), -0.2)
    s = s.where(F.col("n") >= 2).withColumn("h", F.when(F.col("lo") < F.col("hi"), width).otherwise(0.0))
    grid = s.select(*keys, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
                    "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / float(points - 1))
    pairs = bars.select(*keys, "close").join(grid.select(*keys, "i", "x", "h"), list(keys))
    z = (F.col("x") - F.col("close")) / F.col("h")
    kern = pairs.where(F.col("h") > 0).groupBy(*keys, "i").agg(
        F.sum(F.exp(-0.5 * z * z)).alias("_k"))
    out = grid.join(kern, [*keys, "i"], "left")
    dens = F.when(F.col("h") > 0, F.col("_k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    return out.select(*keys, F.col("i").cast("int").alias("i"), "x", dens.alias("density"))


def approx_quantiles(rets: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000, keys=KEYS, r: str = "returns") -> DataFrame:
    """Approximate quantiles; each value is an observed one within rank error 1/accuracy."""
    valid = rets.where(F.col(r).isNotNull())
    agg = valid.groupBy(*keys).agg(
        F.percentile_approx(r, [float(p) for p in probs], accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(*keys, F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))))


def benchmark_beta(rets: DataFrame, benchmark: str = "IDXM0", keys=KEYS, r: str = "returns") -> DataFrame:
    """Correlation and beta of each series' returns against a benchmark series.

    The benchmark holds at most one return per date, so it is bounded by the
    calendar and is broadcast to the join on date.
    """
    bench = (rets.where((F.col("symbol") == benchmark) & F.col(r).isNotNull())
             .select("date", F.col(r).alias("_b")))
    others = rets.where(F.col("symbol") != benchmark)
    symbols = others.select(*keys).distinct()
    common = (others.where(F.col(r).isNotNull()).select(*keys, "date", F.col(r).alias("_r"))
              .join(F.broadcast(bench), "date"))
    stats = common.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_common"),
        pair_corr("_r", "_b").alias("corr"),
        F.regr_sxy("_r", "_b").alias("_sxy"), F.regr_sxx("_r", "_b").alias("_sxx"),
        F.regr_syy("_r", "_b").alias("_syy"))
    beta = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.col("_sxx"))
    out = symbols.join(stats, list(keys), "left")
    return out.select(*keys, F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("n_common"),
                      "corr", beta.alias("beta"))


DESCRIBE_COLUMNS = ["open", "high", "low", "close", "volume"]


def describe_columns(bars: DataFrame, columns=DESCRIBE_COLUMNS, keys=KEYS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    long = bars.unpivot(list(keys), list(columns), "column", "value")
    agg = long.groupBy(*keys, "column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("value").alias("max"))
    return agg.select(*keys, "column", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


ship_by_value(__name__)
