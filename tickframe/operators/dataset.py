"""Training-set preparation: per-series scalers, sliding windows, splits and batches.

A fitted scaler is a small table (keys, feature, center, scale) with one row
per series and feature; it is joined back to the rows it scales, so scaling
needs one aggregation and one join, both keyed by series. Windows are built
with a trailing row frame over the series' rows, so each window is assembled
where its rows already are: no data moves after the exchange on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("symbol",)


def _feature_map(features: Sequence[str] | dict[str, str]) -> dict[str, str]:
    """Feature name -> source column (a list means the names are the columns)."""
    if isinstance(features, dict):
        return dict(features)
    return {f: f for f in features}


def fit_minmax(df: DataFrame, features, keys=KEYS) -> DataFrame:
    """Per series and feature: center = min, scale = max - min (1 where that is 0)."""
    fmap = _feature_map(features)
    agg = df.groupBy(*keys).agg(*[e for name, c in fmap.items() for e in
                                  (F.min(c).alias(f"{name}__lo"), F.max(c).alias(f"{name}__hi"))])
    entries = [F.struct(F.lit(name).alias("feature"), F.col(f"`{name}__lo`").alias("center"),
                        (F.col(f"`{name}__hi`") - F.col(f"`{name}__lo`")).alias("scale"))
               for name in fmap]
    out = agg.select(*keys, F.inline(F.array(*entries)))
    return out.withColumn("scale", F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")))


def training_only(rows: DataFrame, features, target: str, length: int, test_frac: float, val_frac: float,
                  keys=KEYS, order: str = "date") -> DataFrame:
    """Rows with only the values that training windows hold, for scalers that later data must not reach.

    Windows, labelled with the row after them, are split in time order with rounded-down
    sizes. Features keep the rows inside training windows and the target keeps training
    labels; other values become NULL. Series without a training window are left out.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    d = rows.withColumns({"__i": F.row_number().over(w) - 1,
                          "__train": F.floor((n - length) * F.lit(1 - test_frac - val_frac))}).where("__train > 0")
    inside = F.col("__i") < F.col("__train") + length - 1
    labels = F.col("__i").between(length, F.col("__train") + length - 1)
    sources = {c for name, c in _feature_map(features).items() if name != target}
    return d.select(*keys, order, *[F.when(inside, F.col(c)).alias(c) for c in sorted(sources)],
                    F.when(labels, F.col(target)).alias(target))


QUARTILES = (0.25, 0.5, 0.75)


def _sorted_quantile(values: Column, p: float) -> Column:
    """The value at p * (n - 1) of a sorted array, interpolated between its neighbours."""
    at = (F.size(values) - 1) * F.lit(p)
    low, high = (F.get(values, place.cast("int")) for place in (F.floor(at), F.ceil(at)))
    return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)


def fit_robust(df: DataFrame, features, keys=KEYS, approx_accuracy: int | None = None) -> DataFrame:
    """Per series and feature: center = median, scale = q75 - q25 (1 where that is 0).

    Quartiles are exact (linear interpolation at p * (n - 1)) unless
    ``approx_accuracy`` is given, in which case ``percentile_approx`` bounds
    the rank error by n / approx_accuracy and needs no full value list.
    """
    fmap = _feature_map(features)

    def q(c: str) -> Column:
        if approx_accuracy:
            return F.percentile_approx(F.col(c), list(QUARTILES), approx_accuracy)
        return F.sort_array(F.collect_list(F.col(c).cast("double")))

    agg = df.groupBy(*keys).agg(*[q(c).alias(f"{name}__q") for name, c in fmap.items()])
    if not approx_accuracy:
        # Sorting plain values takes a fraction of the time of counting each distinct one.
        agg = agg.select(*keys, *[F.array(*[_sorted_quantile(F.col(f"`{name}__q`"), p) for p in QUARTILES]).alias(f"{name}__q")
                                  for name in fmap])
    entries = [F.struct(F.lit(name).alias("feature"), F.col(f"`{name}__q`")[1].alias("center"),
                        (F.col(f"`{name}__q`")[2] - F.col(f"`{name}__q`")[0]).alias("scale"))
               for name in fmap]
    out = agg.select(*keys, F.inline(F.array(*entries)))
    return out.withColumn("scale", F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")))


def scale_long(df: DataFrame, scaler: DataFrame, features, keys=KEYS, order: str = "date") -> DataFrame:
    """One row per (keys, order, feature): value and (value - center) / scale."""
    fmap = _feature_map(features)
    long = df.select(*keys, order, F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("value"))
        for name, c in fmap.items()])))
    joined = long.join(scaler, [*keys, "feature"])
    return joined.select(*keys, order, "feature", "value", "center", "scale",
                         ((F.col("value") - F.col("center")) / F.col("scale")).alias("scaled"))


def scale_wide(df: DataFrame, scaler: DataFrame, features, keys=KEYS, suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each feature column by its scaled value."""
    fmap = _feature_map(features)
    wide = (scaler.where(F.col("feature").isin(list(fmap)))
            .groupBy(*keys).pivot("feature", list(fmap))
            .agg(F.first(F.struct("center", "scale"))))
    wide = wide.select(*keys, *[F.col(f"`{n}`").alias(f"__s_{n}") for n in fmap])
    out = df.join(wide, list(keys))
    cols = {f"{n}{suffix}": (F.col(c) - F.col(f"__s_{n}.center")) / F.col(f"__s_{n}.scale")
            for n, c in fmap.items()}
    return out.withColumns(cols).drop(*[f"__s_{n}" for n in fmap])


def inverse_scale(scaled: DataFrame, scaler: DataFrame, keys=KEYS, value: str = "scaled",
                  name: str = "restored") -> DataFrame:
    """Undo a scaler: scaled * scale + center, joined on (keys, feature)."""
    s = scaler.select(*keys, "feature", F.col("center").alias("__c"), F.col("scale").alias("__k"))
    return (scaled.join(s, [*keys, "feature"])
            .withColumn(name, F.col(value) * F.col("__k") + F.col("__c")).drop("__c", "__k"))


def sliding_windows(df: DataFrame, features: Sequence[str], target: str, length: int,
                    horizon: int = 1, keys=KEYS, order: str = "date") -> DataFrame:
    """Windows of ``length`` consecutive rows, oldest first, labelled ``horizon`` rows on.

    For row i from ``length`` on: x = rows i - length ... i - 1 (each an array
    of ``features``), y = ``target`` of row i + horizon - 1 and target_date its
    date. A series of n rows gives max(0, n - length - horizon + 1) windows.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[F.col(c).cast("double") for c in features])
    ahead = horizon - 1
    out = df.select(
        *keys,
        (F.lead(order, ahead).over(w) if ahead else F.col(order)).alias("target_date"),
        F.collect_list(row).over(frame).alias("x"),
        (F.lead(target, ahead).over(w) if ahead else F.col(target)).cast("double").alias("y"),
        (F.lead(F.lit(1), ahead).over(w) if ahead else F.lit(1)).alias("__has_label"))
    return out.where((F.size("x") == length) & F.col("__has_label").isNotNull()).drop("__has_label")


def window_dates(rows: DataFrame, length: int, keys=KEYS, order: str = "date") -> DataFrame:
    """Keys and target date of every window of ``length`` rows, without building the windows."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (rows.select(*keys, order).withColumn("__i", position).where(F.col("__i") > length)
            .select(*keys, F.col(order).alias("target_date")))


def chronological_split(windows: DataFrame, rule: str, test_frac: float, val_frac: float,
                        keys=KEYS, order: str = "target_date") -> DataFrame:
    """Label each series' windows 'train', 'val' or 'test' in time order.

    ``floor``: train = floor(N * (1 - test - val)), val = floor(N * val), test
    the rest. ``ceil``: test = ceil(N * test), val = ceil((N - test) * val /
    (1 - test)), train the rest. The fractions are combined in Python double
    arithmetic and passed to Spark as doubles.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = windows.withColumns({"__pos": F.row_number().over(w) - 1, "__n": F.count(F.lit(1)).over(whole)})
    n = F.col("__n")
    if rule == "floor":
        train_frac = 1 - test_frac - val_frac
        n_train = F.floor(n * F.lit(train_frac))
        n_val = F.floor(n * F.lit(val_frac))
    elif rule == "ceil":
        n_test = F.ceil(n * F.lit(test_frac))
        n_val = F.ceil((n - n_test) * F.lit(val_frac / (1 - test_frac)))
        n_train = n - n_test - n_val
    else:
        raise ValueError(f"unknown split rule {rule!r}")
    split = (F.when(F.col("__pos") < n_train, "train")
             .when(F.col("__pos") < n_train + n_val, "val").otherwise("test"))
    return d.withColumn("split", split).drop("__pos", "__n")


def assign_batches(windows: DataFrame, batch_size: int, shuffle_train: bool = False, seed: int = 0,
                   keys=KEYS, order: str = "target_date") -> DataFrame:
    """Number the windows of each (series, split) in batches of ``batch_size``.

    Windows are taken in time order; with ``shuffle_train`` the training
    windows are first put in a seeded pseudo-random order (a hash of the seed,
    series and date), so the batching is reproducible on any partitioning.
    """
    shuffled = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(order))
    key = F.when((F.col("split") == "train") & F.lit(shuffle_train), shuffled).otherwise(F.lit(0))
    w = Window.partitionBy(*keys, "split").orderBy(key, order)
    pos = F.row_number().over(w) - 1
    return windows.withColumn("batch_id", F.floor(pos / F.lit(batch_size)).cast("bigint"))


def training_windows(rows: DataFrame, features: Sequence[str], target: str, length: int, horizon: int,
                     rule: str, test_frac: float, val_frac: float, batch_size: int, shuffle_train: bool = False,
                     seed: int = 0, keys=KEYS, order: str = "date") -> DataFrame:
    """Windows, chronological split and batches in one pass over each series.

    Equal to ``sliding_windows`` followed by ``chronological_split`` and
    ``assign_batches``, but the split and batch of every window are decided
    on the light feature rows first (window j ends at row j + length - 1)
    and the window arrays, which multiply the data by ``length``, are built
    last. All windows share the series partitioning, so the arrays are never
    shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = rows.withColumns({"__i": F.row_number().over(w) - 1, "__n": F.count(F.lit(1)).over(whole)})
    n_win = F.col("__n") - (length + horizon - 1)
    j = F.col("__i") - length
    if rule == "floor":
        n_train = F.floor(n_win * F.lit(1 - test_frac - val_frac))
        n_val = F.floor(n_win * F.lit(val_frac))
    elif rule == "ceil":
        n_test = F.ceil(n_win * F.lit(test_frac))
        n_val = F.ceil((n_win - n_test) * F.lit(val_frac / (1 - test_frac)))
        n_train = n_win - n_test - n_val
    else:
        raise ValueError(f"unknown split rule {rule!r}")
    d = d.withColumns({
        "__j": j, "__ntrain": n_train, "__nval": n_val,
        "__valid": (j >= 0) & (j < n_win)})
    split = (F.when(F.col("__j") < F.col("__ntrain"), "train")
             .when(F.col("__j") < F.col("__ntrain") + F.col("__nval"), "val").otherwise("test"))
    start = (F.when(F.col("split") == "train", F.lit(0))
             .when(F.col("split") == "val", F.col("__ntrain"))
             .otherwise(F.col("__ntrain") + F.col("__nval")))
    d = d.withColumn("split", F.when(F.col("__valid"), split))
    ahead = horizon - 1
    label_date = F.lead(order, ahead).over(w) if ahead else F.col(order)
    label = F.lead(target, ahead).over(w) if ahead else F.col(target)
    d = d.withColumns({"target_date": label_date, "y": label.cast("double")})
    if shuffle_train:
        key = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("target_date"))
        wr = Window.partitionBy(*keys, "split").orderBy(key, "target_date")
        rank = F.row_number().over(wr) - 1
        pos = F.when(F.col("split") == "train", rank).otherwise(F.col("__j") - start)
    else:
        pos = F.col("__j") - start
    d = d.withColumn("batch_id", F.when(F.col("__valid"), F.floor(pos / F.lit(batch_size)).cast("bigint")))
    row = F.array(*[F.col(c).cast("double") for c in features])
    d = d.withColumn("x", F.collect_list(row).over(w.rowsBetween(-length, -1)))
    return d.where("__valid").select(*keys, "target_date", "x", "y", "split", "batch_id")
