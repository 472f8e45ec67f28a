"""Byte-level BPE encoding and decoding with a given tokenizer file.

Merging bytes pair by pair is slow, so most words never go through it. Greedy
longest match proposes a word's tokens; the proposal is the exact BPE result
if every adjacent pair of tokens is *compatible*, that is if the two tokens'
joined bytes encode to just these two. Pairs recur, so one vectorised lookup
tests all pairs of all new words of a slice. Only words with an incompatible
pair are merged exactly.

Rows: a null or empty text has no tokens and decodes to the empty text.
Repeated rows stay. A column named like an output column is replaced. Texts of
any length are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import extended, extended_schema, gather, text_slices
from tickframe.sources.tables import read_table

ship_by_value(__name__)

# How byte-level tokenizer files split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A task forgets its encoded words beyond this many, which bounds its memory.
CACHED_WORDS = 400_000
SHORT_WORD = 200        # bytes up to which a plain search for the next merge is fastest
NO_MERGE = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level tokenizer files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        symbols = byte_symbols()
        raw = {token: bytes(symbols[c] for c in token) for token in spec["model"]["vocab"]
               if all(c in symbols for c in token)}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.bytes_of = {ids[token]: value for token, value in raw.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for symbol, value in symbols.items():
            self.byte_ids[value] = ids[symbol]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank << 32 | ids[left + right]
        self.table = table_of([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)])
        # Greedy matching may only propose tokens that merging can reach.
        self.whole = {value: ids[token] for token, value in raw.items()
                      if self.merge(value) == [ids[token]]}
        # The longest token that starts with two given bytes.
        self.reach: dict[bytes, int] = {}
        for value in self.whole:
            self.reach[value[:2]] = max(len(value), self.reach.get(value[:2], 1))

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: join the pair of lowest rank, leftmost first, until none is left."""
        tokens = [self.byte_ids[b] for b in word]
        merges, end = self.merges, len(tokens)
        if end <= SHORT_WORD:
            find = merges.get
            found = [find(pair, NO_MERGE) for pair in zip(tokens, tokens[1:])]
            while found and (best := min(found)) != NO_MERGE:
                i = found.index(best)
                tokens[i:i + 2] = [best & 0xFFFFFFFF]
                del found[i]
                if i:
                    found[i - 1] = find((tokens[i - 1], tokens[i]), NO_MERGE)
                if i < len(found):
                    found[i] = find((tokens[i], tokens[i + 1]), NO_MERGE)
            return tokens
        # A queue keeps long words from taking time with the square of their length.
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            best, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= end or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = best & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (tokens[a], tokens[b]) in merges:
                    heapq.heappush(queue, (merges[tokens[a], tokens[b]], a, (tokens[a], tokens[b])))
        return [t for t in tokens if t >= 0]

    def longest_match(self, word: bytes) -> list[int]:
        whole, reach, found, i, n = self.whole, self.reach, [], 0, len(word)
        while i < n:
            for j in range(min(n, i + reach.get(word[i:i + 2], 1)), i, -1):
                token = whole.get(word[i:j])
                if token is not None:
                    found.append(token)
                    break
            i = j
        return found


def table_of(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes and offsets of ``rows``, for ``gather``."""
    return np.frombuffer(b"".join(rows), np.uint8), np.r_[0, np.cumsum([len(r) for r in rows], dtype=np.int64)]


class WordIndex(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes slices of texts; keeps the tokens of words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(WORD_PATTERN)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None
        self.compatible: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.words = WordIndex()
        self.tokens, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        if self.special is None or not any(token in text for token in self.vocabulary.special):
            return self.pattern.findall(text)
        return [word for i, part in enumerate(self.special.split(text))
                for word in ([part] if i % 2 else self.pattern.findall(part))]

    def learn(self, words: list[str]) -> None:
        """Encode new words: propose, check all pairs at once, merge what fails."""
        vocabulary = self.vocabulary
        raw = [word.encode() for word in words]
        found = [[vocabulary.special[word]] if word in vocabulary.special else vocabulary.longest_match(b)
                 for word, b in zip(words, raw)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for tokens in found for t in tokens), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(found)), counts)
        joint = owner[1:] == owner[:-1]
        pairs, where = np.unique((flat[:-1] << 32 | flat[1:])[joint], return_inverse=True)
        fits = np.fromiter(map(self.fits, pairs.tolist()), bool, len(pairs))
        for i in np.unique(owner[1:][joint][~fits[where]]).tolist():
            found[i] = vocabulary.merge(raw[i])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for tokens in found for t in tokens), np.int32, counts.sum())
        self.offsets = np.r_[self.offsets, self.offsets[-1] + np.cumsum(counts)]
        self.tokens = np.r_[self.tokens, flat]

    def fits(self, pair: int) -> bool:
        known = self.compatible.get(pair)
        if known is None:
            left, right = pair >> 32, pair & 0xFFFFFFFF
            joined = self.vocabulary.bytes_of[left] + self.vocabulary.bytes_of[right]
            known = self.compatible[pair] = self.vocabulary.merge(joined) == [left, right]
        return known

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, joined, and the offsets of each text's tokens."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        known, rows = len(self.words), []
        for text in texts:
            words = self.split(text)
            rows.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if len(self.words) > known:
            self.learn(list(self.words)[known:])
        tokens, ends = gather(self.tokens, self.offsets, np.concatenate(rows))
        last = np.r_[0, ends][np.cumsum([len(r) for r in rows])]
        return tokens, np.r_[0, last]


def decode_rows(vocabulary: Vocabulary, tokens: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The text of each row of tokens; bytes that are no UTF-8 become U+FFFD."""
    chars, ends = gather(*vocabulary.table, tokens)
    edges = np.r_[0, ends][offsets]
    joined = chars.tobytes()
    return [joined[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "tokens",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of column ``text`` as ``tokens array<int>``.

    With ``decoded``, also add a column of that name with the text that the ids
    decode to, special tokens included, as a check of the round trip.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            column = batch.column(text)
            for first, last, _, _ in text_slices(column):
                texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
                flat, offsets = encoder.encode(texts)
                added = {tokens: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))}
                if decoded:
                    added[decoded] = pa.array(decode_rows(vocabulary, flat, offsets), pa.string())
                yield extended(batch.slice(first, last - first), added)

    kinds = {tokens: "array<int>"} | ({decoded: "string"} if decoded else {})
    return df.mapInArrow(run, extended_schema(df, **kinds))


def decode_tokens(df: DataFrame, tokenizer_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the text that column ``tokens`` decodes to; null tokens give the empty text."""
    vocabulary = Vocabulary(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row or [] for row in batch.column(tokens).to_pylist()]
            offsets = np.r_[0, np.cumsum([len(row) for row in rows], dtype=np.int64)]
            flat = np.fromiter((t for row in rows for t in row), np.int64, offsets[-1])
            yield extended(batch, {decoded: pa.array(decode_rows(vocabulary, flat, offsets), pa.string())})

    return df.mapInArrow(run, extended_schema(df, **{decoded: "string"}))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, default_tokenizer(), decoded="decoded")
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
