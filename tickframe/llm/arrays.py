"""NumPy views of Arrow text columns: byte slices, word spans and hashes.

The operators that run in Python workers read a text column's UTF-8 buffer as
one byte array and find words and hashes for all texts of a slice at once, so
that no Python loop runs per word. Slices hold whole texts and a bounded
number of bytes, which bounds a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickframe.functions.shipping import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 20
# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_BYTES = (32, 9, 10, 11, 12, 13)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of whole texts of about ``limit`` bytes.

    Text ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``; a null text is
    empty. A text longer than ``limit`` is a slice of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind, n + 1, column.offset * kind.itemsize).astype(np.int64)
    chars = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, chars[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word."""
    white = np.zeros(256, bool)
    white[list(WHITE_BYTES)] = True
    solid = ~white[chars]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = solid[heads], solid[tails]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class ByteHasher:
    """64-bit hashes of any spans of a byte array, from one running sum.

    The hash of a span is a polynomial of its bytes' codes, so equal spans have
    equal hashes wherever they stand. ``fold_case`` treats A-Z as a-z.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, fold_case: bool = False) -> None:
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.up = self.down = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def load(self, chars: np.ndarray) -> ByteHasher:
        n = len(chars)
        if n >= len(self.up):
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, self.BASE, np.uint64)])
            back = np.uint64(pow(self.BASE, -1, 1 << 64))
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, back, np.uint64)])
        self.sums = np.zeros(n + 1, np.uint64)
        terms = self.codes[chars]
        terms *= self.up[:n]
        np.cumsum(terms, out=self.sums[1:])
        return self

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def shingle_hashes(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the text's first run.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(word_offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.r_[0, np.cumsum(runs)]
    at = np.repeat(word_offsets[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        more = mixed(out[inside] * np.uint64(ByteHasher.BASE) + words[at[inside] + k])
        out[inside] = more
    return out, first


def gather(table: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``ids`` of a table of variable-length rows, joined, with their ends.

    Copies about ``SLICE_BYTES`` entries at a time, as their positions take many
    times the room of the entries.
    """
    lengths = offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, table.dtype)
    first = 0
    while first < len(ids):
        begin = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        own = slice(first, last)
        end = int(ends[last - 1])
        out[begin:end] = table[np.repeat(offsets[ids[own]] - (ends[own] - lengths[own]), lengths[own]) + np.arange(begin, end)]
        first = last
    return out, ends


def extended(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``columns`` at its end; columns of the same name are replaced."""
    kept = [name for name in batch.schema.names if name not in columns]
    return pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + list(columns.values()),
                                      names=kept + list(columns))


def extended_schema(df: DataFrame, **columns: str) -> T.StructType:
    """The schema of ``df`` after ``extended`` adds columns of these Spark types."""
    kept = [f for f in df.schema.fields if f.name not in columns]
    return T.StructType(kept + [T.StructField(name, T._parse_datatype_string(kind))
                                for name, kind in columns.items()])
