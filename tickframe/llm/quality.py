"""Text quality: a generalised additive model with pairwise interactions.

Each feature of a text (shares of capitals, symbols, repeated words and the
like) has a lookup table from value bins to scores, and so have the few feature
pairs that explain most of what single features leave open. Boosting learns the
tables: it visits the features in turn, many times over, and each visit adds a
small step of a shallow tree fitted to the current errors. A text's score is the
sum of its bins' entries, which NumPy computes for whole slices.

The fit uses at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of their
id; scoring covers every text.

Rows: null and empty texts get the score of their (zero) features. Rows with a
null label or id teach nothing; with labels of one class or none, every score is
the share of that class, or 0.5. Repeated rows stay. Columns named like an
output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, extended, extended_schema, text_slices, word_spans
from tickframe.sources.tables import read_table

ship_by_value(__name__)

SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.3
BINS, COARSE_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, STEP = 150, 60, 0.15

FEATURES = ("length", "capitals", "digits", "stops", "symbols", "beyond_ascii", "white", "lines", "word_length",
            "distinct_words", "repeated_words", "words_with_symbols")


def text_features(chars: np.ndarray, offsets: np.ndarray, hasher: ByteHasher) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask)][offsets])

    kinds = np.full(256, 4, np.uint8)  # symbols
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 0, 1, 2, 5
    kinds[[ord(c) for c in ".,;:'\"-?"]], kinds[[32, 9, 10, 11, 12, 13]] = 3, 6
    kind = kinds[chars]
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, first = word_spans(chars, offsets)
    words = np.maximum(np.diff(first), 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = hasher.load(chars).spans(starts, ends)
    per_text = lambda mask: np.bincount(owner[mask], minlength=len(offsets) - 1) / words
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    symbol_at_end = kind[ends - 1] == 4 if len(ends) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(np.diff(offsets)), *(count(kind == k) / size for k in range(1, 7)), count(chars == 10) / words,
        np.bincount(owner, ends - starts, len(offsets) - 1) / words,
        per_text(order[new]), per_text(again), per_text(symbol_at_end)])


class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives the probability of label 1."""

    def __init__(self, base: float, edges: list[np.ndarray], coarse: list[np.ndarray]) -> None:
        self.base, self.edges, self.coarse = base, edges, coarse
        self.tables = [np.zeros(len(e) + 1) for e in edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], features[:, a], "right"),
                           np.searchsorted(self.coarse[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins."""
    g, w = np.cumsum(grad), np.cumsum(weight) + 1.0
    gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0) if len(g) > 1 else np.zeros(0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def tree_step(grad: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree of ``depth`` levels over ordered bins."""
    gain, cut = best_cut(grad, weight) if depth else (0.0, 0)
    if not cut or gain <= grad.sum() ** 2 / (weight.sum() + 1.0):
        return np.full(len(grad), grad.sum() / (weight.sum() + 1.0))
    return np.r_[tree_step(grad[:cut], weight[:cut], depth - 1), tree_step(grad[cut:], weight[cut:], depth - 1)]


def quadrant_step(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a two-way table into four blocks."""
    def blocks(table: np.ndarray) -> list[np.ndarray]:
        c = table.cumsum(0).cumsum(1)
        left, top, all_ = c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        inner = c[:-1, :-1]
        return [inner, left - inner, top - inner, all_ - left - top + inner]

    if min(grad.shape) < 2:
        return 0.0, np.zeros_like(grad)
    values = [g / (w + 1.0) for g, w in zip(blocks(grad), blocks(weight))]
    gain = sum(v * g for v, g in zip(values, blocks(grad)))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(grad)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = (v[i, j] for v in values)
    return float(gain[i, j]), out


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    share = float(labels.mean()) if len(labels) else 0.5
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in features.T]
    coarse = [e[np.unique(np.linspace(0, len(e) - 1, COARSE_BINS - 1).astype(int))] if len(e) else e for e in edges]
    odds = np.clip(share, 1e-6, 1 - 1e-6)
    model = AdditiveModel(float(np.log(odds / (1 - odds))), edges, coarse)
    if share in (0.0, 1.0) or not len(labels):
        return model
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T)]
    total = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            grad, weight = errors()
            step = STEP * tree_step(np.bincount(b, grad, len(table)), np.bincount(b, weight, len(table)))
            table += step
            total += step[b]

    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, features.T)]

    def pair_step(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        cell = rough[a] * shape[1] + rough[b]
        grad, weight = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in errors())
        return *quadrant_step(grad, weight), cell

    ranked = sorted(combinations(range(len(bins)), 2), key=lambda ab: -pair_step(*ab)[0])
    model.pairs = {ab: np.zeros((len(coarse[ab[0]]) + 1, len(coarse[ab[1]]) + 1)) for ab in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for ab, table in model.pairs.items():
            _, step, cell = pair_step(*ab)
            table += STEP * step
            total += STEP * step.ravel()[cell]
    return model


def labelled_features(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # the bound that allows the broadcast
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column(0)):
                found = text_features(chars, offsets, hasher)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.list_(pa.float64())),
                     batch.column(1).slice(first, last - first).cast(pa.int32())], names=["features", "quality"])

    table = chosen.mapInArrow(run, "features array<double>, quality int").toPandas()
    if not len(table):
        return np.zeros((0, len(FEATURES))), np.zeros(0)
    order = np.lexsort((*np.stack(table.features).T, table.quality))  # the same fit whatever order tasks end in
    return np.stack(table.features)[order], table.quality.to_numpy(float)[order]


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``score``, the probability that ``docs.text`` is of good quality (label 1).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) of the documents to learn from.
    """
    model = fit_additive(*labelled_features(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column("text")):
                scores = model.score(text_features(chars, offsets, hasher))
                yield extended(batch.slice(first, last - first), {"score": pa.array(scores, pa.float64())})

    return docs.mapInArrow(run, extended_schema(docs, score="double"))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls into ``fold``; rows without an id never do."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0))
    return score_quality(docs, labels).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
