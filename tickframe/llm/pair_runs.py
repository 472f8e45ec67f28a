"""Runs of sorted pair-document records, and the merge that counts pairs over all runs.

A *pair* links an id of one side with an id of another. A task collects the pairs
of its documents up to a bounded number, sorts them by side id, other id and
document, and packs them as one run. Each run also has an index, its distinct
pairs and how often it holds them, cut into radix parts by side id. All indexes
of a part meet in one task, which merges them with a heap. They arrive side id
by side id, so once a side id has passed, its pairs' counts and the largest of
these are known and go back to the runs.

Runs travel through Spark's shuffle and stored tables, never through files of a
task's own, so a lost executor costs only its unfinished tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value

ship_by_value(__name__)

RADIX = 64                 # parts that the index is merged in
DOCUMENT_BITS = 24         # documents of one run
BLOCK = 4096               # index entries turned into Python numbers at once
HELD_ENTRIES = 2_000_000   # answers held back before they are sent

INDEX_TYPE = "array<struct<part: int, pairs: binary, counts: binary>>"
ANSWER_TYPE = "run long, part int, step int, counts array<long>, best array<boolean>"


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, stored byte plane by byte plane."""
    size = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    return bytes([size]) + zstandard.compress(np.ascontiguousarray(planes.T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<i8").ravel()


class PairCodes:
    """Numbers for pairs that sort by radix part, side id and other id."""

    def __init__(self, sides: int, others: int) -> None:
        self.others = others
        self.rows = -(-sides // RADIX)   # side ids of one part
        if (self.rows * RADIX * others).bit_length() > 64 - DOCUMENT_BITS:
            raise ValueError("the two vocabularies are too large to number their pairs")

    def encode(self, side: np.ndarray, other: np.ndarray) -> np.ndarray:
        # Neighbouring ids are often alike in frequency, so they go to different parts.
        return ((side % RADIX * self.rows + side // RADIX) * self.others + other).astype(np.uint64)

    def part_edges(self, pairs: np.ndarray) -> np.ndarray:
        return np.searchsorted(pairs, np.arange(RADIX + 1) * self.rows * self.others)


def pack_run(codes: PairCodes, pairs: np.ndarray, documents: np.ndarray) -> tuple[bytes, bytes, bytes, list[dict]]:
    """A run's records (records of each pair, documents, counts) and its index by part."""
    keys = np.sort(pairs << np.uint64(DOCUMENT_BITS) | documents.astype(np.uint64))
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[heads, len(keys)])
    records = keys[heads]
    pair = (records >> np.uint64(DOCUMENT_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else heads
    totals = np.add.reduceat(counts, first) if len(first) else counts
    index, edges = [], codes.part_edges(pair[first])
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            steps = np.diff(pair[first[a:b]], prepend=0)
            index.append({"part": part, "pairs": packed(steps), "counts": packed(totals[a:b])})
    inside = (records & np.uint64((1 << DOCUMENT_BITS) - 1)).astype(np.int64)
    return packed(np.diff(np.r_[first, len(pair)])), packed(inside), packed(counts), index


def entries(number: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for a in range(0, len(pairs), BLOCK):
        yield from zip(pairs[a:a + BLOCK].tolist(), repeat(number), counts[a:a + BLOCK].tolist())


def merge_part(runs: list[int], streams: list[Iterator], others: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(run, counts, best)`` for the next pairs of each run, in the run's own order.

    ``counts`` are those over all runs; ``best`` tells whether no other pair of
    the same side id has a higher one.
    """
    totals: list[int] = []                    # of the pairs since the last answers
    sides: list[int] = []
    asked: list[list[int]] = [[] for _ in runs]
    held, last = 0, -1

    def answers() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        count = np.array(totals, np.int64)
        first = np.flatnonzero(np.diff(np.array(sides), prepend=-1))
        highest = np.repeat(np.maximum.reduceat(count, first), np.diff(np.r_[first, len(count)]))
        for run, places in zip(runs, asked):
            if places:
                yield run, count[places], (count == highest)[places]

    for pair, number, count in heapq.merge(*streams):
        if pair != last:
            side = pair // others
            if held >= HELD_ENTRIES and side != sides[-1]:
                yield from answers()
                totals, sides, asked, held = [], [], [[] for _ in runs], 0
            totals.append(0)
            sides.append(side)
            last = pair
        totals[-1] += count
        asked[number].append(len(totals) - 1)
        held += 1
    if totals:
        yield from answers()


def count_pairs(runs: DataFrame, codes: PairCodes) -> DataFrame:
    """For each ``run`` of a table with its ``index``: the counts of its pairs over all runs.

    Returns ``run`` and ``answers``, whose arrays, in order of part and step, follow
    the run's own order of pairs.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, streams, part = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                streams.append(entries(len(numbers), np.cumsum(unpacked(row["pairs"])), unpacked(row["counts"])))
                numbers.append(row["run"])
        for step, (run, counts, best) in enumerate(merge_part(numbers, streams, codes.others)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([run]), pa.array([part], pa.int32()), pa.array([step], pa.int32()),
                 pa.array([counts]), pa.array([best])], names=["run", "part", "step", "counts", "best"])

    index = runs.select("run", F.inline("index")).repartitionById(RADIX, F.col("part"))
    return index.mapInArrow(merge, ANSWER_TYPE).groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("part", "step", "counts", "best"))).alias("answers"))


def add_to_documents(documents: int, spread: bytes, inside: bytes, counts: bytes, totals: np.ndarray,
                     best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document of a run: its links that are best, and the sum of its links' counts."""
    of_pair = np.repeat(np.arange(len(totals)), unpacked(spread))
    document, times = unpacked(inside), unpacked(counts)
    n_best, sums = np.zeros(documents, np.int64), np.zeros(documents, np.int64)
    np.add.at(n_best, document, times * best[of_pair])
    np.add.at(sums, document, times * totals[of_pair])
    return n_best, sums
