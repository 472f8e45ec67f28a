"""Near copies by exact Jaccard similarity of word n-gram sets.

Two sets that are similar enough must share a token among the first few of both,
under any order of all tokens. So candidates share such a prefix token. The order
puts n-grams of rare words first, so that lines or passages that many documents
hold come last and bring hardly any candidates. Each set also has a sketch of a few
numbers, which tells how much two sets differ at least; it rules out nearly all
candidates that are not similar before any full set is moved.

Equal sets are one node from the start. Where a prefix token belongs to many
nodes, comparing all pairs would grow with the square of a family of copies.
These nodes are compared with one of them, the hub. Two nodes that both link to the hub need no comparison. Any
other link joins nodes whose differences from the hub overlap, in at least about
half of the smaller difference, so a second prefix filter on these short
differences, rarest first, finds it. No link between components is lost.

Rows: a null text, or one without words, has no n-grams and is linked with
nothing; a text of fewer words than an n-gram has its whole sequence as one.
Repeated rows stay and are linked. Rows of equal id count as one document when
the component's smallest id is taken; a null id never is. Sets and n-grams are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, mixed, shingle_hashes, text_slices, word_spans
from tickframe.llm.components import connected_components
from tickframe.llm.joins import sized
from tickframe.llm.word_counts import count_words
from tickframe.session import store
from tickframe.sources.tables import read_table

ship_by_value(__name__)

TABLE_WORDS = 100_000  # words whose frequency enters the token order; others count as rare
NEAR_HUB = 0.5         # similarity from which a node is described by its difference from a hub
SKETCH = 16            # numbers of 64 bits in a sketch
PAIRS_AT_ONCE = 20_000 # pairs compared at once, or twice the number of sets if that is more
BROADCAST_TOKENS = 4_000_000  # n-grams of all hubs that every task may hold, 32 MB
SMALL_GROUP = 30       # nodes that share a token and are all compared with each other


class TokenOrder:
    """A global order of n-grams, by how common their words are and by a hash."""

    def __init__(self, words: np.ndarray, times: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.level = words[order], np.log2(times[order] + 1.0)

    def commonness(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.level[at], 0.0)


def first_tokens(owner: np.ndarray, rank: np.ndarray, tokens: np.ndarray, salt: int, keep: np.ndarray) -> np.ndarray:
    """Positions of each set's ``keep`` first tokens by ``rank`` and a salted hash."""
    bits = max(1, int(len(keep)).bit_length())
    tail = mixed(tokens ^ np.uint64(salt)) >> np.uint64(bits + 6)
    key = (owner.astype(np.uint64) << np.uint64(64 - bits)) | (rank << np.uint64(58 - bits)) | tail
    order = np.argsort(key)
    sizes = np.bincount(owner, minlength=len(keep))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[place < np.repeat(keep, sizes)]


def sketches(owner: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per set, ``lengths`` numbers whose bits tell if an odd number of its distinct tokens falls on them.

    Each token in only one of two sets changes one bit, so the sets differ in at
    least as many tokens as their sketches do in bits. Lengths are powers of two:
    a longer sketch becomes a shorter one by joining the numbers that far apart.
    """
    bit = mixed(tokens ^ np.uint64(5)) >> np.uint64(32)
    out = np.zeros(int(lengths.sum()), np.uint64)
    at = (np.cumsum(lengths) - lengths)[owner] + ((bit >> np.uint64(6)).astype(np.int64) & (lengths[owner] - 1))
    np.bitwise_xor.at(out, at, np.uint64(1) << (bit & np.uint64(63)))
    return out


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values.view(np.int64)))


def ngram_sets(docs: DataFrame, ranking: TokenOrder, size: int, percent: int, whole: bool) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of each text, and some of its tokens.

    ``prefix`` holds its first tokens and ``sketch`` a sketch of fixed length. With
    ``whole``, ``tokens`` holds all of them and the sketch grows with their number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column(1)):
                starts, ends, word_at = word_spans(chars, offsets)
                words = hasher.load(chars).spans(starts, ends)
                tokens, at = shingle_hashes(words, word_at, size)
                n = last - first
                owner = np.repeat(np.arange(n), np.diff(at))
                # Mean commonness of an n-gram's words, in 64 steps.
                level = np.r_[0.0, np.cumsum(ranking.commonness(words))]
                begin = np.repeat(word_at[:-1] - at[:-1], np.diff(at)) + np.arange(len(tokens))
                length = np.minimum(np.repeat(np.diff(word_at), np.diff(at)), size)
                rank = np.clip((level[begin + length] - level[begin]) / np.maximum(length, 1) * 2 + 1e-9, 0, 63).astype(np.uint64)
                # Distinct n-grams of each text, in order.
                order = first_tokens(owner, rank, tokens, 1, np.diff(at))
                tokens, rank = tokens[order], rank[order]
                new = np.ones(len(tokens), bool)
                new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
                tokens, rank, owner = tokens[new], rank[new], owner[new]
                sizes = np.bincount(owner, minlength=n)
                sums = np.r_[np.uint64(0), np.cumsum(mixed(tokens ^ np.uint64(3)))][np.r_[0, np.cumsum(sizes)]]
                set_id = mixed((sums[1:] - sums[:-1]) ^ sizes.astype(np.uint64))
                keep = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                columns = [batch.column(0).slice(first, n), pa.array(sizes, pa.int64()), pa.array(set_id.view(np.int64))]
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                if whole:
                    lengths = 2 ** np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
                    columns += [lists(tokens, sizes), lists(sketches(owner, tokens, lengths), lengths)]
                else:
                    columns += [lists(tokens[place < np.repeat(keep, sizes)], keep),
                                lists(sketches(owner, tokens, np.full(n, SKETCH)), np.full(n, SKETCH))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_shingles", "set_id", "tokens" if whole else "prefix", "sketch"]
    kinds = ["long"] * 3 + ["array<long>"] * (len(names) - 3)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def beside(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with these columns of both sides' sets; only sets that occur in a pair are moved."""
    pairs = sized(pairs, "pairs")
    a, b = (sets.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("n_shingles", *columns)]) for s in "ab")
    a = a.join(sized(pairs.select("a").distinct(), "pair-ids"), "a", "left_semi")
    return b.join(pairs, "b").join(a, "a")


def may_be_similar(differ: Column, percent: int) -> Column:
    """Whether sets a and b can be similar enough if their sketches ``differ`` in so many bits."""
    return fits("a_n_shingles", "b_n_shingles", percent) & (
        differ * (100 + percent) <= (F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - percent))


def short_sketches_differ() -> Column:
    """Bits in which two sketches of fixed length differ."""
    return sum(F.bit_count(F.get("a_sketch", F.lit(i)).bitwiseXOR(F.get("b_sketch", F.lit(i)))) for i in range(SKETCH))


def sketches_differ() -> Column:
    """Bits in which two sketches of any lengths differ, once both are as long as the shorter one."""
    length = F.least(F.size("a_sketch"), F.size("b_sketch"))

    def joined(sketch: str, i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(sketch) - 1, length), F.lit(0).cast("long"),
                           lambda bits, at: bits.bitwiseXOR(F.get(sketch, at)))

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0),
                       lambda n, i: n + F.bit_count(joined("a_sketch", i).bitwiseXOR(joined("b_sketch", i))))


def compared(pairs: DataFrame, sets: DataFrame, columns: tuple[str, ...], similar: Column, label: str) -> DataFrame:
    """The pairs whose sets' ``columns`` are ``similar``.

    Every pair takes a copy of both sides, so only so many are worked on at once as
    there are sets, and their shuffle files are freed before the next ones.
    """
    parts = -(-pairs.count() // max(PAIRS_AT_ONCE, 2 * sets.count())) or 1
    own = F.pmod(F.xxhash64("b"), F.lit(parts))
    return reduce(DataFrame.union, [
        store(beside(pairs.where(own == i), sets, *columns).where(similar).select("a", "b"), label) for i in range(parts)])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough: sketches rule out most others, full sets decide."""
    likely = compared(store(pairs, "pairs"), sets, ("sketch",), may_be_similar(sketches_differ(), percent), "likely-pairs")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    enough = 100 * shared >= percent * (F.col("a_n_shingles") + F.col("b_n_shingles") - shared)
    return compared(likely, sets, ("tokens",), enough, "links")


def connected_sets(pairs: DataFrame, known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the graph of ``known`` links and those ``pairs`` that are similar enough.

    Each node is first compared with one partner. Copies are mostly connected by then,
    and a pair within a component would change nothing, so only the others follow.
    """
    first = store(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first-pairs")
    links = store(verified(first, sets, percent).union(known), "links")
    roots = store(connected_components(links), "roots")
    ends = pairs.join(first, ["a", "b"], "left_anti")
    for side in "ab":
        own = roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
        ends = ends.join(own, side, "left").withColumn(f"{side}_root", F.coalesce(f"{side}_root", side))
    apart = ends.where("a_root <> b_root").select("a", "b")
    return connected_components(links.union(verified(apart, sets, percent)))


def fits(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def same_token_pairs(rows: DataFrame, similar: Column, *keys: str) -> DataFrame:
    """Distinct ``similar`` pairs ``a < b`` of nodes that share a token (and ``keys``)."""
    on, rest = ["token", *keys], [c for c in rows.columns if c not in ("token", "set_id", *keys)]
    a, b = (rows.select(*on, F.col("set_id").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in rest]) for s in "ab")
    return a.join(b, on).where((F.col("a") < F.col("b")) & similar).select("a", "b").distinct()


def hub_differences(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Each node of a large group with the group's hub, and how the two sets differ.

    ``shared`` and ``joint`` are the sizes of intersection and union. ``difference``
    is null where a node has little in common with the hub.
    """
    # Any member will do; one that shares many first tokens with others is near more of them.
    typical = large.groupBy("set_id").agg(F.sum("nodes").alias("weight"))
    hubs = large.select("token", "set_id").join(typical, "set_id").groupBy("token").agg(
        F.max(F.struct("weight", "set_id"))["set_id"].alias("hub"))
    spokes = sized(large.select("token", "set_id").join(hubs, "token").select("set_id", "hub").distinct().where("set_id <> hub"), "spokes")
    own = sets.select("set_id", "n_shingles", F.col("tokens").alias("shingles"))
    # Few sets are hubs, so only these are sent around to meet their groups.
    centres = store(own.join(sized(spokes.select(F.col("hub").alias("set_id")).distinct(), "hubs"), "set_id", "left_semi"), "hub-sets")
    if (centres.agg(F.sum("n_shingles")).first()[0] or 0) <= BROADCAST_TOKENS:
        centres = F.broadcast(centres)
    both = own.join(spokes, "set_id").join(centres.toDF("hub", "hub_size", "hub_shingles"), "hub")
    both = both.withColumn("shared", F.size(F.array_intersect("shingles", "hub_shingles")))
    both = both.withColumn("joint", F.col("n_shingles") + F.col("hub_size") - F.col("shared"))
    difference = F.concat(F.array_except("shingles", "hub_shingles"), F.array_except("hub_shingles", "shingles"))
    return both.select("hub", "set_id", "n_shingles", "hub_size", "shared", "joint",
                       F.when(F.col("shared") >= NEAR_HUB * F.col("joint"), difference).alias("difference"))


def difference_pairs(spokes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes near a hub that may be linked though not both link to the hub.

    Let sets a and b differ from the hub in d(a) and d(b) n-grams. They differ from
    each other in d(a) + d(b) less twice the overlap of these differences, and may
    differ in at most c (|a| + |b|), with c = (100 - percent) / (100 + percent). As
    a does not link to the hub, d(a) > c (|a| + |hub|). So the overlap is more than
    (d(b) + c (|hub| - |b|)) / 2, and one of the first n-grams of b's difference,
    all but that many, stands in a's difference too.
    """
    c = (100 - percent) / (100 + percent)
    rows = spokes.where("difference IS NOT NULL").select(
        "hub", "set_id", "n_shingles", "hub_size", F.size("difference").alias("differs"),
        (100 * F.col("shared") >= percent * F.col("joint")).alias("linked"), F.explode("difference").alias("token"))
    counts = rows.groupBy("hub", "token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    place = F.row_number().over(Window.partitionBy("hub", "set_id").orderBy(F.coalesce("nodes", F.lit(1)), "token"))
    overlap = F.floor((F.col("differs") + c * (F.col("hub_size") - F.col("n_shingles"))) / 2 - 1e-9) + 1
    ranked = rows.join(counts, ["hub", "token"], "left").withColumn("place", place).where(F.col("nodes").isNotNull())
    ranked = ranked.select("hub", "token", "set_id", "n_shingles", "differs", "place", "linked",
                           (F.col("place") <= F.col("differs") - overlap + 1).alias("first"))
    a = ranked.where("NOT linked").toDF("hub", "token", "a", "a_size", "a_differs", "a_place", "a_linked", "a_first")
    b = ranked.where("first").toDF("hub", "token", "b", "b_size", "b_differs", "b_place", "b_linked", "b_first")
    # After their first common n-gram, both differences must have enough left for the overlap.
    left = 1 + F.least(F.col("a_differs") - F.col("a_place"), F.col("b_differs") - F.col("b_place"))
    needed = (F.col("a_differs") + F.col("b_differs") - c * (F.col("a_size") + F.col("b_size"))) / 2 - 1e-9
    near = (F.col("a") != F.col("b")) & (left >= needed) & fits("a_size", "b_size", percent)
    return a.join(b, ["hub", "token"]).where(near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose ``size``-word n-gram sets have a similarity of ``percent`` or more.

    Returns, per row of ``docs`` (``doc_id``, ``text``), ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id that links lead to.
    """
    top = count_words(docs, least=4).orderBy(F.desc("times"), "word").limit(TABLE_WORDS).toPandas()
    ranking = TokenOrder(top.word.to_numpy(np.int64).view(np.uint64), top.times.to_numpy(np.int64))
    rows = store(ngram_sets(docs, ranking, size, percent, whole=False), "ngram-prefixes")
    filled = rows.where("n_shingles > 0")

    # Tokens that several nodes have among their first.
    one = sized(filled.groupBy("set_id").agg(F.min("doc_id").alias("first")), "first-ids")
    nodes = filled.join(one, "set_id").where(F.col("doc_id").eqNullSafe(F.col("first")))
    tokens = nodes.select("set_id", "n_shingles", F.explode("prefix").alias("token"))
    groups = tokens.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    shared = store(tokens.join(sized(groups, "token-groups"), "token"), "shared-tokens")
    small = shared.where(F.col("nodes") <= SMALL_GROUP).select("token", "set_id", "n_shingles")
    candidates = same_token_pairs(small, fits("a_n_shingles", "b_n_shingles", percent))
    pairs = store(beside(candidates, nodes, "sketch").where(may_be_similar(short_sketches_differ(), percent)).select("a", "b"), "candidates")
    large = shared.where(F.col("nodes") > SMALL_GROUP)

    # Full sets of all nodes that have a candidate or belong to a large group.
    wanted = pairs.select("a").union(pairs.select("b")).union(large.select("set_id")).distinct().toDF("set_id")
    chosen = filled.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    sets = store(ngram_sets(docs.join(sized(chosen, "candidate-ids"), "doc_id", "left_semi"), ranking, size, percent, whole=True), "ngram-sets")
    if sets.count() > sets.select("set_id").distinct().count():  # only where rows of one id repeat
        sets = store(sets.dropDuplicates(["set_id"]), "ngram-sets")

    spokes = store(hub_differences(large, sets), "hub-differences")
    linked = spokes.where(100 * F.col("shared") >= percent * F.col("joint")).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    far = large.join(spokes.where(F.col("shared") < (NEAR_HUB + 1 - percent / 100) * F.col("joint")).select("set_id", "hub"), "set_id")
    far = far.select("hub", "token", "set_id", "n_shingles").distinct().join(nodes.select("set_id", "sketch"), "set_id")
    near = beside(difference_pairs(spokes, percent), nodes, "sketch").where(may_be_similar(short_sketches_differ(), percent)).select("a", "b")
    rest = near.union(same_token_pairs(far, may_be_similar(short_sketches_differ(), percent), "hub")).distinct()
    rest = store(rest.join(pairs, ["a", "b"], "left_anti"), "candidates")
    roots = connected_sets(pairs.union(rest), linked, sets, percent)

    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(lowest, "root").select("set_id", "component_id")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(
        named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % equal three-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), size=3, percent=90)
