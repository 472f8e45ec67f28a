"""Fill-in-the-middle examples: move a stretch from within a text to its end.

A text is cut in two places into prefix, middle and suffix, which are put in
another order behind marks, so that a model that reads left to right learns to
fill gaps. Cuts fall between units (characters, words or lines). The places
where units start form a ``BoundarySet``; selecting from it gives the byte
offsets of both cuts.

All draws come from a hash of the row's key, so a rerun gives the same
examples. Rows: a null or empty text stays a plain empty text. Repeated rows of
one key are cut alike; a null key draws like an empty one. A column named like
an added one is replaced. Texts of any length are cut as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import WHITE_BYTES, extended, extended_schema, text_slices
from tickframe.llm.boundary_set import BoundarySet
from tickframe.sources.tables import read_table

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10          # texts left as they are
SUFFIX_FIRST_PERCENT = 20   # of the others: suffix before prefix
ADDED = ("units", "form", "prefix_units", "middle_units", "infilled")


def unit_starts(chars: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Whether each byte starts a unit; every text's first byte does."""
    if unit == "character":
        return (chars & 0xC0) != 0x80
    starts = np.zeros(len(chars), bool)
    if unit == "word":
        white = np.isin(chars, WHITE_BYTES)
        starts[1:] = white[:-1] & ~white[1:]
    elif unit == "line":
        starts[1:] = chars[:-1] == 10
    else:
        raise ValueError(f"unknown unit {unit!r}")
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return starts


def cut_slice(chars: np.ndarray, offsets: np.ndarray, unit: str, first: np.ndarray,
              second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of each text, units before both cuts, and both cuts' byte offsets.

    The draws ``first`` and ``second`` are taken modulo one more than the text's
    number of units.
    """
    # One more member at the end closes the last text.
    starts = np.r_[unit_starts(chars, offsets, unit), True]
    before = np.r_[0, np.cumsum(starts, dtype=np.int64)][offsets]
    units = np.diff(before)
    first, second = first % (units + 1), second % (units + 1)
    low, high = np.minimum(first, second), np.maximum(first, second)
    places = BoundarySet(starts).select(np.r_[before[:-1] + low, before[:-1] + high])
    cuts = places.reshape(2, -1) - offsets[:-1]
    return units, low, high, cuts[0], cuts[1]


def draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a hash of ``seed`` and the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infill(df: DataFrame, key: str, text: str = "text", unit: str = "character", seed: int = 1) -> DataFrame:
    """Add the infilling example of each text as ``infilled``, and how it was made.

    ``units`` is the text's number of units; ``form`` is ``plain``, ``psm`` (prefix,
    suffix, middle) or ``spm`` (suffix, prefix, middle); ``prefix_units`` and
    ``middle_units`` are null for plain texts. A text that holds a mark stays plain,
    so that every example can be turned back.
    """
    first, second, third, fourth = draws(key, seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (third % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(fourth % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    drawn = df.drop(*(c for c in ADDED if c not in (key, text))).withColumns(
        {"__form": form, "__first": first, "__second": second})
    made = ("__units", "__low", "__high", "__cut", "__end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(c).to_numpy() for c in ("__first", "__second"))
            for a, b, chars, offsets in text_slices(batch.column(text)):
                columns = cut_slice(chars, offsets, unit, one[a:b], two[a:b])
                yield extended(batch.slice(a, b - a), {c: pa.array(v, pa.int64()) for c, v in zip(made, columns)})

    cut = drawn.mapInArrow(run, extended_schema(drawn, **dict.fromkeys(made, "long")))
    raw, moved = whole.cast("binary"), F.col("__form") != "plain"
    begin, end = F.col("__cut").cast("int"), F.col("__end").cast("int")
    parts = {PREFIX: F.substring(raw, F.lit(1), begin), MIDDLE: F.substring(raw, begin + 1, end - begin),
             SUFFIX: F.substring(raw, end + 1, F.length(raw))}

    def ordered(*marks: str) -> Column:
        return F.concat(*[piece for mark in marks for piece in (F.lit(mark.encode()), parts[mark])]).cast("string")

    example = (F.when(F.col("__form") == "psm", ordered(PREFIX, SUFFIX, MIDDLE))
               .when(F.col("__form") == "spm", ordered(SUFFIX, PREFIX, MIDDLE)).otherwise(whole))
    return cut.withColumns({
        "units": F.col("__units"), "form": F.col("__form"), "prefix_units": F.when(moved, F.col("__low")),
        "middle_units": F.when(moved, F.col("__high") - F.col("__low")), "infilled": example,
    }).drop("__form", "__first", "__second", *made)


def restored(form: Column, infilled: Column) -> Column:
    """The text that an infilling example was made from."""
    def between(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(infilled, mark, -1), following, 1)

    last = F.substring_index(infilled, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), last, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), last, between(SUFFIX, PREFIX))).otherwise(infilled))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's infilling example and of the text restored from it."""
    made = infill(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")

    def digest(column: Column) -> Column:
        return F.sha2(column.cast("binary"), 256)

    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), digest(F.col("infilled")).alias("output_sha256"),
        digest(restored(F.col("form"), F.col("infilled"))).alias("restored_sha256"))
