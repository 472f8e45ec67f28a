"""Benchmark decontamination by question templates.

A leaked question is often reworded only in its numbers, names and units. Texts
are therefore compared as templates, in which typed placeholders replace these
words. Windows of template words of the benchmark are looked up in the
documents. Where enough of an item's windows occur in a document, the
placeholders' values are compared: a re-parameterised copy replaces each value
by one other value throughout, a chance match does not.

Everything is built-in expressions. The benchmark's windows are broadcast only
after their number is checked; a larger benchmark is joined by shuffling.

Rows: null and empty texts match nothing. Repeated documents or items give the
same result as one. An item of fewer words than a window is a leak where all its
words stand unchanged; leave out items of a word or two if they are common. An
empty benchmark leaves all documents clean. Only the id and text columns are
read, so others may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.joins import sized
from tickframe.session import store
from tickframe.sources.tables import read_table

WINDOW_WORDS = 8
MIN_SHARE = 0.3          # of an item's windows that a document must hold
MIN_CONSISTENCY = 0.7    # distinct placeholder values over distinct (value, value) pairs
EXACT_WORDS = 13         # unchanged words in a row that are a leak by themselves
BROADCAST_WINDOWS = 500_000

NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = ("percent kg g mg lb lbs oz km m cm mm mi miles mile ft feet inch inches yards meters metres kilometers "
         "kilometres grams kilograms pounds liters litres ml l gallons hours hour minutes minutes seconds days weeks "
         "months years dollars cents euros mph kmh").split()


def marked_words(text: Column) -> Column:
    """Lower-case words without punctuation; a mark precedes numbers, names and units."""
    plain = F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT, "")
    numbers = F.regexp_replace(plain, r"(?<!\S)(?=[^\s\p{L}\p{N}]*+\p{N})", NUMBER)
    units = F.regexp_replace(numbers, r"(?<=\p{N}\s)(?=(?:" + "|".join(UNITS) + r")\b)", UNIT)
    # A capitalised word inside a sentence is taken for a name.
    names = F.regexp_replace(units, r"(?<=[^.!?:\s]\s)(?=\p{Lu}\p{Ll})", NAME)
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(
        names, r"[^\p{L}\p{N}\s\x01-\x03]++", "")), r"\s++", " "))


def with_windows(df: DataFrame, text: str, size: int) -> DataFrame:
    """One row per window of ``size`` template words: its hash and position.

    Other columns of ``df`` are kept, ``text`` is not.
    """
    template = F.regexp_replace(marked_words(F.col(text)), r"([\x01-\x03])[^ ]*+", "$1")
    rest = [c for c in df.columns if c != text]
    words = df.select(*rest, F.transform(F.split(template, " "), lambda w: F.xxhash64(w)).alias("__words"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("__words") - size),
                         lambda i: F.xxhash64(*[F.get("__words", i + n) for n in range(size)]))
    # The outer form keeps Spark from testing the arrays' sizes below, which would
    # compute all hashes twice; a text without windows gives a row with null ones.
    return (words.select(*rest, F.when(F.size("__words") >= size, hashes).alias("__hashes"))
            .select(*rest, F.posexplode_outer("__hashes").alias("position", "window")))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items that hold a word, with their marked words; texts of one id are told apart by ``version``."""
    words = F.split(marked_words(F.col("text")), " ")
    return (benchmark.select("item_id", "text", F.xxhash64("text").alias("version"), words.alias("item_words"))
            .where(F.col("item_words") != F.array(F.lit(""))).distinct())


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Windows of items of ``size`` words or more, with each item's number of windows.

    Windows of placeholders for the most part would match anything and are left
    out, unless a window is the whole item.
    """
    marks = F.transform("item_words", lambda w: (w < "\x04").cast("int"))
    slots = items.select("item_id", "version", "text", marks.alias("marks"))
    literal = F.size(F.filter(F.slice("marks", F.col("position") + 1, size), lambda m: m == 0))
    windows = with_windows(slots, "text", size).where((literal * 2 >= size) | (F.size("marks") == size)).drop("marks")
    totals = windows.groupBy("item_id", "version").agg(F.count_distinct("position").alias("item_windows"))
    return windows.withColumnRenamed("position", "item_position").join(totals, ["item_id", "version"])


def shared_windows(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Windows of ``size`` words that documents (``__key``, ``__text``) share with items."""
    known = store(benchmark_windows(items, size), "benchmark-windows")
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    return with_windows(docs, "__text", size).join(known, "window")


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               size: int = WINDOW_WORDS, min_share: float = MIN_SHARE,
               min_consistency: float = MIN_CONSISTENCY, exact_words: int = EXACT_WORDS) -> DataFrame:
    """Document and item pairs where the document holds the item or a re-parameterised copy.

    A run of ``exact_words`` unchanged words is a leak whatever its share of the
    item. Returns ``key``, ``item_id``, ``share`` (of the item's windows found),
    ``consistency`` (1 when each placeholder value has one counterpart) and
    ``exact`` (all placeholder values agree).
    """
    docs = documents.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    items = store(benchmark_items(benchmark), "benchmark-items")
    count = F.size("item_words")
    # Items shorter than a window are looked up as a whole: one pass for each length that occurs.
    short = [row.n for row in items.where(count < size).select(count.alias("n")).distinct().orderBy("n").collect()]
    found = reduce(DataFrame.unionByName, [shared_windows(docs, items.where(count >= size), size)] + [
        shared_windows(docs, items.where(count == n), n) for n in short])
    shifts = found.groupBy("__key", "item_id", "version", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set("item_position").alias("windows"), F.first("item_windows").alias("item_windows"))
    # A window counts once, however often the document repeats it.
    long_run = F.size("windows") > exact_words - size
    held = shifts.groupBy("__key", "item_id", "version").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("windows")))) / F.first("item_windows")).alias("share"),
        F.max_by("shift", F.size("windows")).alias("shift"),
        F.collect_list(F.when(long_run, F.col("shift"))).alias("run_shifts"))
    hits = store(held.where((F.col("share") >= min_share) | (F.size("run_shifts") > 0)), "benchmark-hits")

    # Align the words of both texts and compare what stands at the placeholders.
    texts = docs.join(sized(hits.select("__key").distinct(), "leak-ids"), "__key").select(
        "__key", F.split(marked_words(F.col("__text")), " ").alias("words"))
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    pairs = F.filter(F.transform(
        F.col("item_words"), lambda w, i: F.struct(w.alias("item"), F.when(
            i >= skipped, F.get("words", F.greatest(i + F.col("shift"), F.lit(0)))).alias("document"))),
        lambda p: (p["item"] < "\x04") & (F.substring(p["item"], 1, 1) == F.substring(p["document"], 1, 1)))
    starts = F.sequence(F.lit(0), F.greatest(count - exact_words, F.lit(0)))
    copied = F.exists("run_shifts", lambda s: F.exists(starts, lambda i: (i + s >= 0) & (
        F.slice("item_words", i + 1, exact_words) == F.slice("words", F.greatest(i + s, F.lit(0)) + 1, exact_words))))
    slots = (hits.join(items.select("item_id", "version", "item_words"), ["item_id", "version"]).join(texts, "__key")
             .select("__key", "item_id", "share", F.array_distinct(pairs).alias("pairs"),
                     (count < size).alias("short"), ((count >= exact_words) & copied).alias("copied")))
    values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    result = slots.select(
        F.col("__key").alias(key), "item_id", "share", "short", "copied",
        F.when(F.size("pairs") == 0, F.lit(1.0)).otherwise(values / F.size("pairs")).alias("consistency"),
        F.forall("pairs", lambda p: p["item"] == p["document"]).alias("exact"))
    alike = (F.col("share") >= min_share) & (F.col("consistency") >= min_consistency) & (~F.col("short") | F.col("exact"))
    return result.where(alike | F.col("copied")).groupBy(key, "item_id").agg(
        F.max("share").alias("share"), F.max("consistency").alias("consistency"), F.max("exact").alias("exact"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item; all their columns and rows are kept."""
    leaks = find_leaks(documents, benchmark, key).select(key).distinct()
    return documents.join(sized(leaks, "leak-ids"), key, "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
