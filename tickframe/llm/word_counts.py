"""Word counts of a corpus, combined within tasks before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, text_slices, word_spans

ship_by_value(__name__)

MERGE_ENTRIES = 1_000_000  # counts that a task gathers before it hands them on


def count_words(texts: DataFrame, least: int = 1) -> DataFrame:
    """``word`` (hash) and ``times`` over all of ``texts.text``; A-Z count as a-z.

    With ``least``, a task leaves out words that it has met fewer times than this
    among the words it gathers at once, so counts of rare words are too low.
    """
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, inverse = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        times = np.bincount(inverse, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
        kept = times >= least
        return pa.RecordBatch.from_arrays([pa.array(words[kept].view(np.int64)), pa.array(times[kept])],
                                          names=["word", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts = ByteHasher(fold_case=True), []
        for batch in batches:
            for _, _, chars, offsets in text_slices(batch.column(0)):
                starts, ends, _ = word_spans(chars, offsets)
                parts.append(np.unique(hasher.load(chars).spans(starts, ends), return_counts=True))
                if sum(len(w) for w, _ in parts) > MERGE_ENTRIES:
                    yield merged(parts)
                    parts = []
        if parts:
            yield merged(parts)

    return texts.select("text").mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
