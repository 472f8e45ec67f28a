"""Language identification by words, backing off to character n-grams.

A known word counts with its log frequency in each language. An unseen word is
judged by its longest character n-grams that are known: of four characters, else
three, two or one. Frequencies enter as differences from their mean over the
languages, so that words and n-grams speak on one scale.

The tables are learned from at most ``SAMPLE_ROWS`` labelled texts of each
language, chosen by a hash of their id, so that rare languages are learned too.
They keep the ``KNOWN_WORDS`` and ``KNOWN_GRAMS`` most frequent entries.
Prediction covers every text as a whole.

Rows: null texts and texts without a letter get ``und`` and score 0. A text of
which nothing is known gets the language with the most labelled texts. Texts
with a null language teach nothing; without any labelled text, all get ``und``.
Repeated rows stay. Columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, extended, extended_schema, text_slices, word_spans
from tickframe.llm.joins import sized
from tickframe.llm.quality import in_fold
from tickframe.sources.tables import read_table

ship_by_value(__name__)

SAMPLE_ROWS = 1_250
KNOWN_WORDS, KNOWN_GRAMS = 200_000, 100_000
LONGEST_GRAM = 4
UNKNOWN = "und"
NOTHING_KNOWN = np.empty(0, np.uint64), np.empty(0)


def distinct_words(chars: np.ndarray, offsets: np.ndarray, hasher: ByteHasher):
    """Distinct words of a slice (hash, start, end), each word's number, and its text."""
    starts, ends, first = word_spans(chars, offsets)
    hashes, where, numbers = np.unique(hasher.load(chars).spans(starts, ends), return_index=True, return_inverse=True)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return hashes, starts[where], ends[where], numbers, owner


def word_grams(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int, hasher: ByteHasher):
    """Hashes of all ``n``-grams of characters of the given words, and each one's word."""
    heads = np.r_[np.flatnonzero((chars & 0xC0) != 0x80), len(chars)]
    first = np.searchsorted(heads, starts)
    grams = np.maximum(np.searchsorted(heads, ends) - first - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), grams)
    at = np.repeat(first - (np.cumsum(grams) - grams), grams) + np.arange(grams.sum())
    return hasher.spans(heads[at], heads[at + n]), word


class LanguageModel:
    """Per level (0: words, n: n-grams) sorted hashes and their evidence for each language.

    Of languages with equal evidence, the first in ``languages`` is predicted.
    """

    def __init__(self, languages: list[str], levels: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages, self.levels = languages, levels

    def find(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, evidence = self.levels.get(level, NOTHING_KNOWN)
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), len(self.languages)))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, evidence[at]

    def evidence(self, chars: np.ndarray, offsets: np.ndarray, hasher: ByteHasher) -> np.ndarray:
        """Summed evidence for each text and language."""
        hashes, starts, ends, numbers, owner = distinct_words(chars, offsets, hasher)
        known, found = self.find(0, hashes)
        found = np.where(known[:, None], found, 0.0)
        for n in range(LONGEST_GRAM, 0, -1):
            if n not in self.levels:
                continue
            left = np.flatnonzero(~known)
            grams, word = word_grams(chars, starts[left], ends[left], n, hasher)
            hit, values = self.find(n, grams)
            count = np.bincount(word[hit], minlength=len(left))
            for k in range(len(self.languages)):
                found[left, k] += np.bincount(word[hit], values[hit, k], len(left)) / np.maximum(count, 1)
            known[left] = count > 0
        return np.column_stack([np.bincount(owner, found[numbers, k], len(offsets) - 1)
                                for k in range(len(self.languages))])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count words and n-grams of ``labelled`` (``text``, ``lang``) by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column(0)):
                names, lang = np.unique(np.array(batch.column(1).slice(first, last - first).to_pylist(), object)
                                        .astype(str), return_inverse=True)
                _, starts, ends, numbers, owner = distinct_words(chars, offsets, hasher)
                hashes = hasher.spans(starts, ends)
                for k, name in enumerate(names):
                    count = np.bincount(numbers[lang[owner] == k], minlength=len(hashes))
                    used = np.flatnonzero(count)
                    for level in range(LONGEST_GRAM + 1):
                        keys, times = hashes[used], count[used]
                        if level:
                            keys, word = word_grams(chars, starts[used], ends[used], level, hasher)
                            keys, inverse = np.unique(keys, return_inverse=True)
                            times = np.bincount(inverse, times[word], len(keys)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([str(name)] * len(keys), pa.string()), pa.array([level] * len(keys), pa.int32()),
                             pa.array(keys.view(np.int64)), pa.array(times, pa.int64())],
                            names=["lang", "level", "entry", "times"])

    counts = labelled.select("text", "lang").mapInArrow(run, "lang string, level int, entry long, times long")
    by_lang = counts.groupBy("level", "entry", "lang").agg(F.sum("times").alias("times"))
    entries = by_lang.groupBy("level", "entry").agg(
        F.sum("times").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang"))
    kept = [entries.where(kind).orderBy(F.desc("total"), "level", "entry").limit(most)
            for kind, most in ((F.col("level") == 0, KNOWN_WORDS), (F.col("level") > 0, KNOWN_GRAMS))]
    table = kept[0].union(kept[1]).toPandas()
    texts = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in texts.collect()]
    levels = {}
    for level, rows in table.groupby("level"):
        times = np.array([[row.get(name, 0) for name in languages] for row in rows.by_lang], float)
        logs = np.log((times + 0.5) / (times.sum(0) + 0.5 * len(times)))
        order = np.argsort(rows.entry.to_numpy(np.int64).view(np.uint64))
        levels[int(level)] = (rows.entry.to_numpy(np.int64).view(np.uint64)[order],
                              (logs - logs.mean(1, keepdims=True))[order])
    return LanguageModel(languages, levels)


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the likelihood) for ``docs.text``."""
    model = learn_languages(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column("text")):
                part = batch.slice(first, last - first)
                best, score = np.full(last - first, len(names) - 1), np.zeros(last - first)
                if model.languages:
                    total = model.evidence(chars, offsets, hasher)
                    total = np.exp(total - total.max(1, keepdims=True))
                    letters = np.array(part.column("__letters").fill_null(False).to_pylist(), bool)
                    best = np.where(letters, total.argmax(1), len(names) - 1)
                    score = np.where(letters, total.max(1) / total.sum(1), 0.0)
                yield extended(part, {"lang_pred": pa.array(names[best], pa.string()),
                                      "score": pa.array(score, pa.float64())})

    marked = docs.withColumn("__letters", F.col("text").rlike(r"\p{L}"))
    return marked.mapInArrow(run, extended_schema(marked, lang_pred="string", score="double")).drop("__letters")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    open_ = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "lang")
    # A hash picks about twice the rows needed, so no task ranks a whole language.
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = (open_.join(F.broadcast(open_.groupBy("lang").count()), "lang")
              .where(share * F.col("count") <= 2 * SAMPLE_ROWS)
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_ROWS)
              .select("doc_id", "lang").distinct())
    labelled = docs.join(sized(sample, "language-sample"), ["doc_id", "lang"])
    return identify_language(docs.select("doc_id", "text"), labelled).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
