"""Removal of byte strings that an earlier document holds already.

Every byte covered by a ``LENGTH``-byte string that also starts in a document of
smaller id is removed. Suffix arrays find these strings, but not over the whole
corpus at once:

1. Each ``LENGTH``-byte window names as its anchor the short string in it with
   the smallest hash, so equal windows name equal anchors. Neighbouring windows
   share anchors; only about one byte in twenty starts one.
2. An anchor is taken together with the bytes after it, or for windows that end too
   soon, before it. These marks are compared across the corpus. Windows whose mark
   occurs in one document only cannot repeat and are done with.
3. The other windows go, joined to short pieces of text, to groups by mark, so that
   a common phrase in ever new surroundings does not gather in one group. In each
   group a suffix array brings equal windows together; the smallest document id
   among them decides which are removed.

Strings that recur within one task are settled there and do not travel, which
keeps common lines from gathering in one group.

Rows: a null text is empty. Texts shorter than ``LENGTH`` stay whole. Repeated
rows get the same result each, as documents of equal id do not count as earlier
than one another. A null id counts as the largest. Columns named like an output
column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, extended, extended_schema, gather, text_slices
from tickframe.llm.suffix_order import common_prefixes, suffix_order
from tickframe.session import store
from tickframe.sources.tables import read_table

ship_by_value(__name__)

LENGTH = 50
ANCHOR = 14
BESIDE = (LENGTH - ANCHOR) // 2  # a window holds at least so many bytes before or after its anchor
SLICE_BYTES = 256 << 10    # small enough for a processor's cache
GROUP_BYTES = 64 << 20     # text whose anchors meet in one group
HASHED_PIECES = 10_000
SORTED_BYTES = 1 << 20     # pieces in one suffix array, unless one anchor has more
HELD_MARKS, HELD_BYTES = 1_500_000, 24 << 20  # what a task gathers before it hands it on


def anchored_windows(chars: np.ndarray, offsets: np.ndarray, hasher: ByteHasher):
    """Runs of windows with one anchor: text number, first and last start, and the anchor's start."""
    size, reach = len(chars), LENGTH - ANCHOR + 1
    hasher.load(chars)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(size - ANCHOR + 1)
    hashes = hasher.spans(at, at + ANCHOR)
    bits = np.uint64(size.bit_length())
    least, span = (hashes >> bits << bits) | at.astype(np.uint64), 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
    # Windows that reach into the next text are none.
    crossing = np.zeros(len(least) + 1, np.int64)
    ends = offsets[1:-1]
    np.add.at(crossing, np.clip(ends - LENGTH + 1, 0, len(least)), 1)
    np.add.at(crossing, np.clip(ends, 0, len(least)), -1)
    starts = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    least = least[starts]
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]]) if len(least) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(least)] - 1 if len(first) else first
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return np.searchsorted(offsets, starts[first], "right") - 1, starts[first], starts[last], anchor


def split_beside(begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, hasher: ByteHasher):
    """Each run cut into windows with ``BESIDE`` bytes after their anchor and those with as many before it.

    Returns the runs' numbers, first and last starts, and the hash of the anchor
    with these bytes. Equal windows have equal hashes.
    """
    middle = anchor - BESIDE
    after, before = np.flatnonzero(end >= middle), np.flatnonzero(begin < middle)
    run = np.r_[after, before]
    marks = np.r_[anchor[after], middle[before]]
    return (run, np.r_[np.maximum(begin, middle)[after], begin[before]],
            np.r_[end[after], np.minimum(end, middle - 1)[before]], hasher.spans(marks, marks + ANCHOR + BESIDE))


def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values, kind))


def by_group(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per group with its values as lists."""
    order = np.argsort(group, kind="stable")
    names, counts = np.unique(group, return_counts=True)
    ends = np.cumsum(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array(names), *(lists(v[order], ends) for v in columns.values())], names=["group", *columns])


def flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks] or [np.zeros(0, np.int64)])


def by_document(found: DataFrame, *names: str) -> DataFrame:
    """Rows of ``keys`` and further lists, dealt by key, as one row per document key."""
    def collect(table: pa.Table) -> pa.Table:
        batch = by_group(flat(table, "keys"), {n: flat(table, n) for n in names})
        return pa.Table.from_batches([batch.rename_columns(["key", *names])])

    return found.groupBy("group").applyInArrow(collect, "key long, " + ", ".join(f"{n} array<long>" for n in names))


def repeated_marks(docs: DataFrame, groups: int) -> DataFrame:
    """Per document key, the hashes of its marks that another document has as well."""
    def settle(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        marks, keys = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((keys, marks))
        marks, keys = marks[order], keys[order]
        new = np.r_[True, marks[1:] != marks[:-1]]
        distinct = new | np.r_[True, keys[1:] != keys[:-1]]
        marks, keys, new = marks[distinct], keys[distinct], new[distinct]
        # One document speaks for each mark; the others are known to repeat.
        many = np.r_[~new[1:], False] & new
        order = np.argsort(keys)  # equal keys side by side take less room in the shuffle
        marks, keys, new, many = marks[order], keys[order], new[order], many[order]
        group = np.where(new, marks % np.uint64(groups), np.uint64(groups) + marks % np.uint64(groups)).astype(np.int64)
        return by_group(group, {"marks": marks.view(np.int64), "keys": keys, "many": many.astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts = ByteHasher(), []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, chars, offsets in text_slices(batch.column(1), SLICE_BYTES):
                text, begin, end, places = anchored_windows(chars, offsets, hasher)
                run, _, _, marks = split_beside(begin, end, places, hasher)
                if len(marks):
                    parts.append((marks, keys[first + text[run]]))
                if sum(len(a) for a, _ in parts) > HELD_MARKS:
                    yield settle(parts)
                    parts = []
        if parts:
            yield settle(parts)

    def meet(table: pa.Table) -> pa.Table:
        marks, keys, many = flat(table, "marks"), flat(table, "keys"), flat(table, "many")
        if table.column("group")[0].as_py() < groups:
            _, inverse, counts = np.unique(marks, return_inverse=True, return_counts=True)
            repeated = (counts + np.bincount(inverse, many, len(counts)) > 1)[inverse]
            marks, keys = marks[repeated], keys[repeated]
        return pa.Table.from_batches([by_group(keys % groups, {"keys": keys, "marks": marks})])

    sent = docs.select("__key", "text").mapInArrow(run, "group long, marks array<long>, keys array<long>, many array<long>")
    found = sent.groupBy("group").applyInArrow(meet, "group long, keys array<long>, marks array<long>")
    return by_document(found, "marks").withColumnRenamed("marks", "__marks")


def piece_hashes(pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of joined pieces, a slice at a time to bound the hasher's arrays."""
    hasher, ends, out = ByteHasher(), np.r_[0, np.cumsum(sizes)], []
    for at in range(0, len(sizes), HASHED_PIECES):
        own = ends[at:at + HASHED_PIECES + 1]
        hasher.load(pieces[own[0]:own[-1]])
        out.append(hasher.spans(own[:-1] - own[0], own[1:] - own[0]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def earlier_windows(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
    """Runs of bytes in each piece covered by windows that a piece of smaller id has too.

    Returns the runs' pieces, begins and ends, relative to the piece.
    """
    # Pieces joined by 1, with a 0 at the end; UTF-8 leaves room to shift all bytes by two.
    places = np.cumsum(sizes + 1) - sizes - 1
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = np.ones(int((sizes + 1).sum()) + 1, np.uint8)
    text[np.repeat(places, sizes) + within] = chars[np.repeat(starts, sizes) + within] + np.uint8(2)
    text[-1] = 0
    windows = sizes - LENGTH + 1
    piece = np.full(len(text), -1)
    at = np.repeat(places - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    piece[at] = np.repeat(np.arange(len(sizes)), windows)
    order = suffix_order(text, LENGTH)
    block = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH) - 1
    whole = piece[order] >= 0
    order, block = order[whole], block[whole]
    own = ids[piece[order]]
    least = np.full(int(block[-1]) + 1 if len(block) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, block, own)
    gone = np.sort(order[own > least[block]])
    cut = np.r_[True, np.diff(gone) > 1] if len(gone) else np.zeros(0, bool)
    opening, closing = gone[cut], gone[np.r_[cut[1:], True]] if len(gone) else gone
    return piece[opening], opening - places[piece[opening]], closing - places[piece[opening]] + LENGTH


def windows_by_anchor(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray, anchors: np.ndarray):
    """``earlier_windows`` of pieces in the order of ``anchors``, some whole anchors at a time.

    Equal windows have equal anchors, so pieces of different anchors need not
    meet in one suffix array, which takes about a hundred times their room.
    """
    ends, found, first = np.cumsum(sizes), [(np.zeros(0, np.int64),) * 3], 0
    bounds = np.r_[np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]), len(anchors)]
    while first < len(anchors):
        fitting = np.searchsorted(ends, ends[first] - sizes[first] + SORTED_BYTES, "right")
        last = bounds[max(np.searchsorted(bounds, fitting, "right") - 1, np.searchsorted(bounds, first, "right"))]
        piece, opening, closing = earlier_windows(chars, starts[first:last], sizes[first:last], ids[first:last])
        found.append((first + piece, opening, closing))
        first = last
    return tuple(np.concatenate(part) for part in zip(*found))


def repeated_runs(docs: DataFrame, groups: int) -> DataFrame:
    """Per document key, ``begins`` and ``ends`` of byte runs to remove; ``docs`` has ``__marks``."""
    def settle(parts: list[tuple]) -> pa.RecordBatch:
        pieces, sizes, marks, anchors, ids, keys, begins = (np.concatenate(p) for p in zip(*parts))
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((ids, marks))
        new = np.r_[True, marks[order][1:] != marks[order][:-1]]
        least = np.empty(len(ids), np.int64)
        least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        known = ids > least  # an earlier document in this task has the same piece
        group = (anchors % np.uint64(groups)).astype(np.int64) + np.where(known, groups, 0)
        order = np.argsort(group, kind="stable")
        shown = order[~known[order]]
        text, _ = gather(pieces, np.r_[starts, len(pieces)], shown)
        batch = by_group(group, {"sizes": sizes, "ids": ids, "keys": keys, "begins": begins,
                                 "tags": (anchors >> np.uint64(32)).astype(np.int64)})
        lengths = np.bincount(group, np.where(known, 0, sizes))[batch.column(0).to_numpy()].astype(np.int64)
        cuts = np.r_[0, np.cumsum(lengths)].tolist()
        packed = [zstandard.compress(text[a:b].tobytes(), 1) for a, b in zip(cuts, cuts[1:])]
        return batch.append_column("pieces", pa.array(packed, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts = ByteHasher(), []
        for batch in batches:
            keys, ids = batch.column("__key").to_numpy(), batch.column("__id").to_numpy()
            marked = batch.column("__marks")
            for first, last, chars, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                text, begin, end, places = anchored_windows(chars, offsets, hasher)
                which, begin, end, anchors = split_beside(begin, end, places, hasher)
                text = text[which]
                own = marked.slice(first, last - first)
                owner = np.repeat(np.arange(last - first), own.value_lengths().to_numpy())
                wanted = own.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * np.uint64(ByteHasher.BASE)
                found = np.isin(anchors + text.astype(np.uint64) * np.uint64(ByteHasher.BASE), wanted)
                text, begin, end, anchors = text[found], begin[found], end[found], anchors[found]
                sizes = end - begin + LENGTH
                at = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                parts.append((chars[at], sizes, hasher.spans(begin, end + LENGTH), anchors, ids[first + text], keys[first + text], begin - offsets[text]))
                if sum(len(p[0]) for p in parts) > HELD_BYTES:
                    yield settle(parts)
                    parts = []
        if any(len(p[1]) for p in parts):
            yield settle(parts)

    def meet(table: pa.Table) -> pa.Table:
        sizes, ids, keys, begins, tags = (flat(table, n) for n in ("sizes", "ids", "keys", "begins", "tags"))
        first, last = begins, begins + sizes
        if table.column("group")[0].as_py() < groups:
            pieces = np.frombuffer(b"".join(map(zstandard.decompress, table.column("pieces").to_pylist())), np.uint8)
            starts = np.cumsum(sizes) - sizes
            _, shown, which = np.unique(piece_hashes(pieces, sizes), return_index=True, return_inverse=True)
            least = np.full(len(shown), np.iinfo(np.int64).max)
            np.minimum.at(least, which, ids)
            # An anchor that always stands in the same piece has no other windows to compare.
            _, tag, variants = np.unique(tags[shown], return_inverse=True, return_counts=True)
            open_ = np.flatnonzero(variants[tag] > 1)
            open_ = open_[np.argsort(tag[open_], kind="stable")]
            piece, opening, closing = windows_by_anchor(
                pieces, starts[shown[open_]], sizes[shown[open_]], least[open_], tag[open_])
            # What holds for a piece holds wherever its smallest document has it.
            runs = np.bincount(open_[piece], minlength=len(shown))
            order = np.argsort(open_[piece], kind="stable")
            own = np.flatnonzero(ids == least[which])
            times = runs[which[own]]
            at = np.repeat((np.cumsum(runs) - runs)[which[own]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            whole, own = np.flatnonzero(ids > least[which]), np.repeat(own, times)
            first = np.r_[first[whole], begins[own] + opening[order][at]]
            last = np.r_[last[whole], begins[own] + closing[order][at]]
            keys = np.r_[keys[whole], keys[own]]
        return pa.Table.from_batches([by_group(keys % groups, {"keys": keys, "begins": first, "ends": last})])

    sent = docs.select("__key", "__id", "text", "__marks").mapInArrow(
        run, "group long, sizes array<long>, ids array<long>, keys array<long>, begins array<long>, tags array<long>, "
             "pieces binary")
    found = sent.groupBy("group").applyInArrow(meet, "group long, keys array<long>, begins array<long>, ends array<long>")
    return by_document(found, "begins", "ends").withColumnsRenamed({"begins": "__begins", "ends": "__ends"})


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace ``text`` by the bytes that stay.

    Adds ``kept`` (these bytes), ``n_bytes`` (before), ``n_removed`` and
    ``n_spans``. In ``text``, remains of a character that was cut are left out.
    """
    keyed = docs.withColumns({"__key": F.xxhash64(F.col(key), F.col("text")),
                              "__id": F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1))})
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES)
    marks = store(repeated_marks(keyed, groups), "repeated-marks")
    runs = store(repeated_runs(keyed.join(marks, F.col("__key") == F.col("key")), groups), "repeated-runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column("text")):
                part, n = batch.slice(first, last - first), last - first
                covered = np.zeros(len(chars) + 1, np.int64)
                for name, step in (("__begins", 1), ("__ends", -1)):
                    column = part.column(name)
                    owner = np.repeat(np.arange(n), column.value_lengths().fill_null(0).to_numpy())
                    np.add.at(covered, column.flatten().to_numpy() + offsets[owner], step)
                gone = np.cumsum(covered[:-1]) > 0
                total = np.r_[0, np.cumsum(gone)]
                opens = gone & ~np.r_[False, gone[:-1]]
                heads = offsets[:-1][offsets[:-1] < offsets[1:]]
                opens[heads] = gone[heads]
                spans = np.r_[0, np.cumsum(opens)]
                left, kept_at = chars[~gone].tobytes(), offsets - total[offsets]
                kept = [left[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist())]
                yield extended(part, {
                    "text": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                    "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "n_removed": pa.array(np.diff(total[offsets]), pa.int64()),
                    "n_spans": pa.array(np.diff(spans[offsets]), pa.int64())})

    joined = keyed.join(runs, F.col("__key") == F.col("key"), "left").drop(runs["key"])
    kinds = {"text": "string", "kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    return joined.mapInArrow(run, extended_schema(joined, **kinds)).drop("__key", "__id", "__begins", "__ends")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of earlier documents are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
