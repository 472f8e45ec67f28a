"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word
shingles, in ascending order. It is all that later steps need: sketches of the
parts of a collection merge into the sketch of the whole, and two sketches
estimate the resemblance and containment of their texts and the number of
distinct shingles. Everything is a column expression.

Rows: a null text counts as empty; a text without words has an empty sketch; a
text of fewer than five words has one shingle, all its words. Two empty
sketches resemble each other fully, an empty and a filled one not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sources.tables import read_table

SKETCH_SIZE = 256
SHINGLE_WORDS = 5
# Neighbours in a global order are found within ranges of about this many rows,
# or more where that would make over a million ranges.
RANGE_ROWS, MOST_RANGES = 512, 1_000_000


def with_sketch(df: DataFrame, text: str, sketch: str, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``sketch array<bigint>``, the bottom-``k`` sketch of the words of ``text``."""
    white = " \t\n\x0B\f\r"
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(white))
    hashed = df.withColumn("__words", F.transform(F.split(trimmed, f"[{white}]+"), lambda w: F.xxhash64(w)))
    count, empty = F.size("__words"), F.xxhash64(F.lit(""))
    runs = F.transform(F.sequence(F.lit(0), count - size),
                       lambda i: F.xxhash64(*[F.get("__words", i + n) for n in range(size)]))
    shingles = (F.when(count >= size, runs).when(F.get("__words", F.lit(0)) != empty, F.array(F.xxhash64("__words")))
                .otherwise(F.array().cast("array<bigint>")))
    return (hashed.withColumn(sketch, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)).drop("__words"))


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the union's sketch that both hold."""
    union = merge_sketches(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(sketch, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(F.lit(k - 1.0) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too (1 for an empty ``a``)."""
    both = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def sketch_string(sketch: Column) -> Column:
    """A sketch as text: its hashes in ascending order."""
    return F.array_join(sketch.cast("array<string>"), " ")


def key_bounds(df: DataFrame, key: str) -> tuple[Column, int]:
    """Sorted keys that cut ``df`` into ranges of about ``RANGE_ROWS`` rows, and a bound on their number's bits.

    The bounds are the keys chosen by a hash, so they lie as densely as the keys do.
    """
    one_in = max(RANGE_ROWS, df.count() // MOST_RANGES)
    chosen = df.where(F.pmod(F.xxhash64(key), F.lit(one_in)) == 0)
    return chosen.agg(F.array_sort(F.collect_set(key))).scalar(), (2 * MOST_RANGES).bit_length()


def with_next_row(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add, for each row, values of the next row in descending ``key`` order.

    ``columns`` maps source columns to new names. The last row's next row is the
    first one. Rows of equal keys are ordered by the source columns; null keys
    stand last. The keys, which may be any numbers, are cut into ranges of
    similar size; each range is ordered by itself and gets a copy of the first
    row of the range that follows, so the rows are moved once and no task sees
    more than a range at a time. Columns named like a new one are replaced.
    """
    bounds, bits = key_bounds(df, key)
    # The number of bounds up to the key, by binary search; null keys have a range below all others.
    steps = F.array(*[F.lit(2 ** n) for n in reversed(range(bits))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("__bounds", at + step - 1) <= F.col(key), at + step).otherwise(at))
    group = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(place)
    # One row per range, about MOST_RANGES at most: the range above takes in this one's first row.
    around = Window.orderBy(F.col("__group"))
    firsts = df.select(key, bounds.alias("__bounds")).select(group.alias("__group"), F.col(key).alias("__first")).groupBy("__group").agg(F.max("__first").alias("__first"))
    guests = firsts.select("__first", F.coalesce(F.lead("__group").over(around),
                                                 F.first("__group").over(around)).alias("__guest_of"))
    rows = df.withColumn("__bounds", bounds).withColumn("__group", group).drop("__bounds").join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("__first")), "left")
    own = F.struct(F.col("__group").alias("g"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("__guest_of").alias("g"), F.lit(1).alias("guest"))
    rows = rows.withColumn("__place", F.explode(F.when(F.col("__guest_of").isNull(), F.array(own))
                                                .otherwise(F.array(own, guest))))
    within = Window.partitionBy("__place.g").orderBy(
        F.col("__place.guest"), F.col(key).desc_nulls_last(), *[F.col(c).desc() for c in columns])
    rows = rows.withColumns({new: F.lead(old).over(within) for old, new in columns.items()})
    return rows.where(F.col("__place.guest") == 0).drop("__group", "__first", "__guest_of", "__place")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    In the edited copy, the beginning of the next document (in descending id
    order) replaces the second half.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_row(with_sketch(docs, "text", "sketch"), "doc_id", {"text": "next_text", "sketch": "next_sketch"})
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch_string(F.col("sketch")).alias("fingerprint"),
        sketch_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
