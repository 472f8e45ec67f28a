"""Language-model scores of texts from a hidden Markov model over words.

Hidden states follow each other by learned odds and each state prefers words of
its own, so states come to stand for languages and styles. The forward recursion
gives the exact probability of a whole text.

1. Word counts of the training texts are added up over all partitions.
2. Texts are written once as word numbers. Each task holds a table of the most
   frequent words, about ``TABLE_WORDS``; all other words form one class in it.
3. Baum-Welch: a start model is fitted on a bounded sample of texts. Then every pass
   over all training texts counts, per partition, how often each state emits each
   word and follows each state, and the summed counts give the next model, until
   the likelihood settles.
4. A last pass counts the states of all words outside the table. However many these
   are, their counts stay in a Spark table, which is joined to the words of the texts.
5. The scaled forward recursion scores every text.

Unseen words share one entry of the class outside the table. Scores are log10
probabilities, the end of text included.

Rows: null and empty texts consist of the end alone. Repeated rows stay. Texts of
any length are scored as a whole. Columns named like an added one are replaced.
Without training texts all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import ByteHasher, extended, extended_schema, text_slices, word_spans
from tickframe.llm.quality import in_fold
from tickframe.llm.word_counts import count_words
from tickframe.session import store
from tickframe.sources.tables import read_table

ship_by_value(__name__)

TABLE_WORDS = 300_000     # words that tasks hold; the others are joined
STATES = 10
# The start model's sample: about so many words, from texts of bounded length, chosen by hash.
START_WORDS, START_LENGTH, START_PASSES = 600_000, 5_000, 15
SETTLED = 0.01            # a pass that raises the log likelihood by a smaller share is the last
SEGMENT_WORDS = 128       # training reads texts in pieces of this length
SLICE_SEGMENTS = 4_000    # pieces that are worked on at once
PRIOR = 3.0               # occurrences that tell nothing about a word's state
STATE_NAMES = [f"s{k}" for k in range(STATES)]


class WordTable:
    """The most frequent words: number (by rank) and count."""

    def __init__(self, words: np.ndarray, times: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.times, self.ranks = words[order], times[order], order

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and ranks; both 0 and -1 for words outside the table."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        return np.where(hit, self.times[at], 0), np.where(hit, self.ranks[at], -1)


def number_words(docs: DataFrame, table: WordTable) -> DataFrame:
    """Replace ``text`` by ``symbols``: ranks, then one number for words outside the table and one for the end.

    These are kept as bytes, four for each, which Spark moves as a whole.

    Adds ``rare``, the hashes of words outside the table in their order, and for the
    words of the table their number and the sum of log10(count + 1).
    """
    outside = len(table.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=True)
        for batch in batches:
            for first, last, chars, offsets in text_slices(batch.column("text")):
                starts, ends, at = word_spans(chars, offsets)
                hashes = hasher.load(chars).spans(starts, ends)
                times, ranks = table.find(hashes)
                owner, n = np.repeat(np.arange(last - first), np.diff(at)), last - first
                far = ranks < 0
                symbols = np.insert(np.where(far, outside, ranks), at[1:], outside + 1)
                rare_at = np.r_[0, np.cumsum(np.bincount(owner[far], minlength=n))]
                part = batch.slice(first, n)
                yield extended(part, {
                    "text": pa.nulls(n, pa.string()),
                    "symbols": packed_rows(symbols.astype(np.int32), at + np.arange(n + 1)),
                    "rare": pa.ListArray.from_arrays(pa.array(rare_at, pa.int32()), pa.array(hashes[far].view(np.int64))),
                    "n_table": pa.array(np.bincount(owner[~far], minlength=n), pa.int64()),
                    "table_logs": pa.array(np.bincount(owner, np.log10(times + 1.0), n), pa.float64())})

    kinds = {"text": "string", "symbols": "binary", "rare": "array<long>", "n_table": "long", "table_logs": "double"}
    return docs.mapInArrow(run, extended_schema(docs, **kinds)).drop("text")


class Model:
    """State odds: first state, next state and, per symbol, emission."""

    def __init__(self, first: np.ndarray, follow: np.ndarray, emit: np.ndarray) -> None:
        self.first, self.follow, self.emit = first, follow, emit

    @classmethod
    def from_counts(cls, first: np.ndarray, follow: np.ndarray, emit: np.ndarray) -> Model:
        """Normalised counts. ``PRIOR`` more occurrences of each word go to the states by their size, so that
        a word's state counts for more the more often it was seen."""
        use, size = emit.sum(1, keepdims=True), emit.sum(0) / emit.sum()
        emit = (use + 0.5) * (emit + PRIOR * size) / (use + PRIOR)
        first, follow = first + 0.1, follow + 0.1
        return cls(first / first.sum(), follow / follow.sum(1, keepdims=True), emit / emit.sum(0))


def by_length(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of sequences by falling length, their starts, and how many reach each step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    reach = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:] if len(lengths) else np.zeros(0, int)
    return order, offsets[:-1][order], reach


def forward_scores(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence, by the scaled forward recursion."""
    order, starts, reach = by_length(offsets)
    logs = np.zeros(len(order))
    state = np.broadcast_to(model.first, (len(order), len(model.first)))
    for step, active in enumerate(reach.tolist()):
        state = state[:active] @ model.follow if step else state[:active]
        state = state * model.emit[symbols[starts[:active] + step]]
        scale = state.sum(1)
        state /= scale[:, None]
        logs[:active] += np.log(scale)
    out = np.empty(len(order))
    out[order] = logs
    return out


def expected_counts(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected first states, state changes and emissions, and the log likelihood (one Baum-Welch pass)."""
    _, starts, reach = by_length(offsets)
    states, places, scales = [], [], []
    state = np.broadcast_to(model.first, (len(starts), len(model.first)))
    for step, active in enumerate(reach.tolist()):
        places.append(symbols[starts[:active] + step])
        state = (state[:active] @ model.follow if step else state[:active]) * model.emit[places[-1]]
        scales.append(state.sum(1)[:, None])
        state = state / scales[-1]
        states.append(state)
    follow, ahead = np.zeros_like(model.follow), np.ones((0, len(model.first)), model.follow.dtype)
    for step in range(len(states) - 1, -1, -1):
        ahead = np.concatenate([ahead, np.ones((len(states[step]) - len(ahead), len(model.first)), ahead.dtype)])
        if step:
            back = model.emit[places[step]] * ahead / scales[step]
            follow += states[step - 1][:len(back)].T @ back
            ahead, states[step] = back @ model.follow.T, states[step] * ahead
        else:
            states[0] = states[0] * ahead
    odds, at = np.concatenate(states), np.concatenate(places)
    emit = np.column_stack([np.bincount(at, column, len(model.emit)) for column in odds.T])
    return states[0].sum(0), follow * model.follow, emit, float(sum(np.log(s).sum() for s in scales))


def segments(offsets: np.ndarray, size: int = SEGMENT_WORDS) -> np.ndarray:
    """Offsets that also cut longer sequences every ``size`` symbols."""
    pieces = -(-np.diff(offsets) // size)
    cut = np.repeat(offsets[:-1] - size * (np.cumsum(pieces) - pieces), pieces) + size * np.arange(pieces.sum())
    return np.r_[cut, offsets[-1]]


def packed_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ``values`` as binary rows."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values)])


def unpacked_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined symbols of binary rows, and where each row starts."""
    lengths = pc.binary_length(column).to_numpy() // 4
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    first = np.frombuffer(column.buffers()[1], kind, 1, column.offset * np.dtype(kind).itemsize)[0] if len(column) else 0
    return np.frombuffer(column.buffers()[2] or b"", np.int32, int(lengths.sum()), int(first)), np.r_[0, np.cumsum(lengths)].astype(np.int64)


def start_model(symbols: np.ndarray, offsets: np.ndarray, size: int) -> Model:
    """A model of ``size`` symbols fitted on a few texts, from fixed random odds with lasting states."""
    if not len(symbols):
        symbols, offsets = np.full(1, size - 1), np.array([0, 1])
    rng = np.random.default_rng(7)
    offsets = segments(offsets)
    use = np.bincount(symbols, minlength=size) + 0.01
    # Words of one piece of text start out in one state, so states soon part by language.
    side = rng.integers(STATES, size=len(offsets) - 1)
    seed = np.column_stack([np.bincount(symbols[np.repeat(side == k, np.diff(offsets))], minlength=size)
                            for k in range(STATES)]) + 0.3 * use[:, None] * rng.random((size, STATES))
    model = Model.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 50 * np.eye(STATES), seed)
    for _ in range(START_PASSES):
        model = Model.from_counts(*expected_counts(model, symbols, offsets)[:3])
    return model


def single_precision(model: Model) -> Model:
    """A smaller copy for counting; states are rescaled at every step, so it is exact enough."""
    return Model(*(part.astype(np.float32) for part in (model.first, model.follow, model.emit)))


def slice_counts(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """``expected_counts`` for some pieces of the texts at a time, with emissions of the symbols in use.

    Numbers beyond the model's stand for words outside the table.
    """
    pieces = segments(offsets)
    for at in range(0, len(pieces) - 1, SLICE_SEGMENTS):
        own = pieces[at:at + SLICE_SEGMENTS + 1]
        some = symbols[own[0]:own[-1]]
        present = np.zeros(int(some.max()) + 1, bool)
        present[some] = True
        used, local = np.flatnonzero(present), (np.cumsum(present) - 1)[some]
        known = np.where(used < len(model.emit), used, len(model.emit) - 2)
        first, follow, emit, fit = expected_counts(Model(model.first, model.follow, model.emit[known]), local, own - own[0])
        yield used, first, follow, emit, fit


def refine(model: Model, learn: DataFrame) -> tuple[Model, float]:
    """One Baum-Welch pass over all rows: counts per partition, summed by Spark.

    Returns the next model and the log likelihood of this one.
    """
    size = len(model.emit)  # rows from here on hold first states, state changes and the likelihood
    held = learn.sparkSession.sparkContext.broadcast(single_precision(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + STATES + 2, STATES))
        for batch in batches:
            for used, first, follow, emit, fit in slice_counts(held.value, *unpacked_rows(batch.column(0))):
                total[used] += emit
                total[size:-1] += np.concatenate([first[None], follow])
                total[-1, 0] += fit
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c, pa.float32()) for c in total[used].T)],
                                         names=["entry", *STATE_NAMES])

    counts = learn.select("symbols").mapInArrow(run, "entry int, " + ", ".join(f"{n} float" for n in STATE_NAMES))
    summed = store(counts.groupBy("entry").agg(*(F.sum(n).alias(n) for n in STATE_NAMES)), "state-counts").toArrow()
    held.destroy()  # a pass's model would otherwise stay on every executor
    total = np.zeros((size + STATES + 2, STATES))
    entry = summed.column("entry").to_numpy()
    for k, name in enumerate(STATE_NAMES):
        total[entry, k] = summed.column(name).to_numpy()
    return Model.from_counts(total[size], total[size + 1:-1], total[:size]), float(total[-1, 0])


def rare_word_states(model: Model, learn: DataFrame) -> DataFrame:
    """How often each state emits each ``word`` outside the table."""
    size, model = len(model.emit), single_precision(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = unpacked_rows(batch.column("symbols"))
            words, which = np.unique(batch.column("rare").flatten().to_numpy(), return_inverse=True)
            symbols = symbols.astype(np.int64)
            symbols[symbols == size - 2] = size + which
            total = np.zeros((len(words), STATES))
            for used, _, _, emit, _ in slice_counts(model, symbols, offsets):
                own = used >= size
                total[used[own] - size] += emit[own]
            yield pa.RecordBatch.from_arrays([pa.array(words), *(pa.array(c, pa.float32()) for c in total.T)],
                                             names=["word", *STATE_NAMES])

    counts = learn.select("symbols", "rare").mapInArrow(run, "word long, " + ", ".join(f"{n} float" for n in STATE_NAMES))
    return counts.groupBy("word").agg(*(F.sum(n).alias(n) for n in STATE_NAMES))


def frequent_words(counts: DataFrame) -> tuple[WordTable, int]:
    """The most frequent words, up to ``TABLE_WORDS``, and the least count among them.

    All words of one count are in or out together. A table of how many words have
    each count settles the limit, so no order of all words is needed.
    """
    sizes = counts.groupBy("times").count().toPandas().sort_values("times", ascending=False)
    fitting = sizes[sizes["count"].cumsum() <= TABLE_WORDS]
    least = int(fitting.times.min()) if len(fitting) else np.iinfo(np.int64).max
    top = counts.where(F.col("times") >= least).toArrow()
    words, times = top.column("word").to_numpy().view(np.uint64), top.column("times").to_numpy()
    order = np.lexsort((words, -times))
    return WordTable(words[order], times[order]), least


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score ``docs.text``, learning from the rows whose ``held_out`` is not true.

    Adds ``n_tokens`` and ``n_known`` (seen in training), both with the end,
    ``train_tokens``, ``base_score`` (words drawn by their smoothed frequency)
    and ``score``; drops ``text``.
    """
    training = ~F.coalesce(F.col(held_out), F.lit(False))
    counts = store(count_words(docs.where(training)), "word-counts")
    n_train = docs.where(training).count()
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    # The end is a word of its own, once in each text.
    train_tokens, distinct = total + n_train, words + (n_train > 0)
    table, least = frequent_words(counts)
    # Words outside the table, and one entry for unseen ones.
    rest_size = float(total - table.times.sum() + words - len(table.words) + 1)

    numbered = store(number_words(docs, table).withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")
    learn = numbered.where(training)
    share = max(1, total // START_WORDS)
    sample = learn.where((F.octet_length("symbols") < 4 * START_LENGTH) & (F.pmod(F.xxhash64("symbols"), F.lit(share)) == 0))
    rows = sample.orderBy(F.xxhash64("symbols")).select("symbols").toArrow().column("symbols")
    model = start_model(*unpacked_rows(rows), len(table.words) + 2)
    last = None
    while n_train:
        model, fit = refine(model, learn)
        if last is not None and fit - last < SETTLED * abs(last):
            break
        last = fit

    # Words outside the table: how much likelier each state makes them than their frequency does.
    seen = store(rare_word_states(model, learn), "rare-words")
    sums = np.array(seen.agg(*(F.coalesce(F.sum(n), F.lit(0.0)) for n in STATE_NAMES)).first()) + 1e-9
    ratios = {n: (F.coalesce(F.col(n), F.lit(0.0)) / float(size) + PRIOR) / (F.col("times") + PRIOR)
              for n, size in zip(STATE_NAMES, sums / sums.sum())}
    rare = counts.where(F.col("times") < least).join(seen, "word", "left").select("word", "times", *[r.alias(n) for n, r in ratios.items()])
    # Each state's odds of all words outside the table, the unseen entry included, sum to one.
    whole = rare.agg(*(F.coalesce(F.sum((F.col("times") + 1) * F.col(n)), F.lit(0.0)) for n in STATE_NAMES)).first()
    whole = [(w + 1) / rest_size for w in whole]
    rare = rare.select("word", "times", F.array(*[(F.col(n) / w).cast("float") for n, w in zip(STATE_NAMES, whole)]).alias("odds"))
    unseen = F.array(*[F.lit(1 / w).cast("float") for w in whole])
    found = numbered.select("__row", F.posexplode("rare").alias("place", "word")).join(rare, "word", "left")
    found = found.groupBy("__row").agg(
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + 1.0)).alias("__logs"), F.count("times").alias("__known"),
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("odds", unseen).alias("odds"))))["odds"].alias("__odds"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outside = len(model.emit) - 2
        for batch in batches:
            symbols, offsets = unpacked_rows(batch.column("symbols"))
            ratios = batch.column("__odds").flatten().flatten().to_numpy().reshape(-1, STATES)
            symbols = symbols.astype(np.int64)
            symbols[symbols == outside] = len(model.emit) + np.arange(len(ratios))
            wider = Model(model.first, model.follow, np.concatenate([model.emit, model.emit[outside] * ratios]))
            logs = forward_scores(wider, symbols, offsets) / np.log(10)
            yield extended(batch, {"__path": pa.array(logs, pa.float64())}).drop_columns(["symbols", "__odds"])

    joined = numbered.withColumn("__length", (F.octet_length("symbols") / 4).cast("long")).drop("rare").join(found, "__row", "left")
    schema = extended_schema(joined.drop("symbols", "__odds"), __path="double")
    scored = joined.mapInArrow(run, schema)
    logs, known = F.coalesce("__logs", F.lit(0.0)), F.coalesce("__known", F.lit(0))
    size, n_tokens = F.lit(float(train_tokens + distinct + 1)), F.col("__length")
    n_rest = n_tokens - 1 - F.col("n_table")
    added = {
        "n_tokens": n_tokens, "n_known": F.col("n_table") + known + int(n_train > 0),
        "train_tokens": F.lit(int(train_tokens)).cast("long"),
        "base_score": F.col("table_logs") + logs + float(np.log10(n_train + 1)) - n_tokens * F.log10(size),
        "score": F.col("__path") + logs - n_rest * float(np.log10(rest_size))}
    return scored.select(*[c for c in docs.columns if c != "text" and c not in added], *[c.alias(n) for n, c in added.items()])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "text")
    return score_texts(docs)
