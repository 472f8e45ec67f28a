"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Tokens that share a byte are
linked, and where both cut at the same place a group of linked tokens ends. How
often two ids are linked over the whole corpus tells which id of one vocabulary
stands for an id of the other, as needed to carry embeddings or distilled
probabilities over. ``pair_runs`` counts the linked ids.

Rows: a text has no tokens if it is null, empty, or altered by one of the
tokenizers; its numbers are 0 and its groups empty. Strings of special tokens
are ordinary text. Repeated rows count and are returned one by one. Only the id
and the text are read, so other columns may have any name. Texts of any length
are aligned as a whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.shipping import ship_by_value
from tickframe.llm.arrays import gather, text_slices
from tickframe.llm.bpe import WORD_PATTERN, byte_symbols, default_tokenizer, table_of
from tickframe.llm.pair_runs import (DOCUMENT_BITS, INDEX_TYPE, PairCodes, add_to_documents, count_pairs, pack_run)
from tickframe.session import store
from tickframe.sources.tables import read_table

ship_by_value(__name__)

RUN_LINKS = 4_000_000      # links that a task holds before it writes a run
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SEPARATORS = (b",", b"|", b";")


def byte_ranks(path: str) -> dict[bytes, int]:
    """Ids of a byte-level BPE tokenizer file by their bytes, without special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, symbols = spec["model"]["vocab"], byte_symbols()
    merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(symbols[c] for c in token): i for token, i in ids.items() if token not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


class Aligner:
    """Tokens, groups and links of slices of texts."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.words = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_id = {i: value for value, i in ranks.items()}
        self.tables = [table_of([by_id.get(i, b"") for i in range(max(by_id) + 1)]), table_of(piece_bytes(self.pieces))]
        # Every id's decimal digits with each separator behind them.
        most = max(len(offsets) for _, offsets in self.tables)
        self.digits = table_of([b"%d%s" % (i, end) for i in range(most) for end in SEPARATORS])

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both tokenizers keep, and for both, the tokens of these and how many each has."""
        wanted = [b" " + text.encode() for text in texts]
        kept = np.ones(len(texts), bool)
        flat, counts = [], []
        for rows, table in ((list(map(self.words.encode_ordinary, [" " + t for t in texts])), self.tables[0]),
                            (self.pieces.encode(texts, num_threads=1), self.tables[1])):
            counts.append(np.fromiter(map(len, rows), np.int64, len(rows)))
            flat.append(np.fromiter((t for row in rows for t in row), np.int64, counts[-1].sum()))
            joined, ends = gather(*table, flat[-1])
            joined, edges = joined.tobytes(), np.r_[0, ends][np.r_[0, np.cumsum(counts[-1])]].tolist()
            kept &= np.fromiter((joined[a:b] == text for a, b, text in zip(edges, edges[1:], wanted)), bool, len(texts))
        return kept, [f[np.repeat(kept, n)] for f, n in zip(flat, counts)], [n[kept] for n in counts]

    def align(self, texts: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For texts that are not empty: which have tokens, then for these the numbers
        of tokens, groups and links and the digests of their groups, then for each
        link its two ids and its text."""
        kept, (a, b), (n_a, n_b) = self.tokens(texts)
        if not len(a):
            return kept, dict.fromkeys(COUNTS, n_a), [], a, b, a
        ends = [np.cumsum(np.diff(offsets)[ids]) for ids, (_, offsets) in zip((a, b), self.tables)]
        cut = np.zeros((2, ends[0][-1] + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        both = cut[0] & cut[1]
        # Between two neighbouring cuts of either side lies the overlap of just one linked pair.
        places = np.flatnonzero(cut[0] | cut[1])
        linked = [ids[(np.cumsum(c) - c)[places]] for ids, c in zip((a, b), cut)]
        last = ends[0][np.cumsum(n_a) - 1]
        owner = np.searchsorted(last, places)
        numbers = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[both[places]], minlength=len(last)),
                   "n_links": np.bincount(owner, minlength=len(last))}
        return kept, numbers, self.group_digests(a, b, both[ends[0]], both[ends[1]], n_a + n_b), *linked, owner

    def group_digests(self, a: np.ndarray, b: np.ndarray, a_closes: np.ndarray, b_closes: np.ndarray,
                      counts: np.ndarray) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        a_ends, b_ends = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
        group_a, group_b = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + np.r_[0, b_ends][group_a]] = a * 3 + a_closes
        shown[np.arange(len(b)) + a_ends[group_b]] = b * 3 + 2 * b_closes
        text, ends = gather(*self.digits, shown)
        edges = np.r_[0, ends[np.cumsum(counts) - 1]].tolist()
        view = memoryview(text)
        return [hashlib.sha256(view[first:end - 1]).hexdigest() for first, end in zip(edges, edges[1:])]


def align_tokens(df: DataFrame, byte_tokenizer: str, piece_model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the byte-level tokenizer's tokens (A) of a space and the text with the piece model's (B) of the text.

    Returns ``id`` and, for each row, ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``n_best``, its links whose pair of ids no other pair of the same B id exceeds
    in the whole table; ``count_sum``, the sum of its links' counts in the whole
    table; and ``groups_sha256``, a digest of its groups of ids.
    """
    ranks = byte_ranks(byte_tokenizer)
    with open(piece_model, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    codes = PairCodes(pieces, max(ranks.values()) + 1)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        number = TaskContext.get().partitionId() << 32
        ids, numbers, digests, pairs, owners, size, links = [], [], [], [], [], 0, 0

        def run() -> pa.RecordBatch:
            spread, inside, counts, index = pack_run(codes, np.concatenate(pairs), np.concatenate(owners))
            columns = np.concatenate(numbers, axis=1)
            made = pa.StructArray.from_arrays([pa.concat_arrays(ids), *map(pa.array, columns), pa.array(digests, pa.string())],
                                              names=["id", *COUNTS, "groups_sha256"])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), made), pa.array([spread]),
                 pa.array([inside]), pa.array([counts]), pa.array([index], INDEX_ARROW)],
                names=["run", "documents", "spread", "inside", "counts", "index"])

        for batch in batches:
            for first, last, _, _ in text_slices(batch.column("text")):
                texts = [t or "" for t in batch.column("text").slice(first, last - first).to_pylist()]
                filled = np.flatnonzero(np.fromiter(map(bool, texts), bool, len(texts)))
                kept, found, hashes, a, b, owner = aligner.align([texts[i] for i in filled.tolist()])
                own = filled[kept]
                table, shown = np.zeros((len(COUNTS), len(texts)), np.int64), np.full(len(texts), "", object)
                table[:, own], shown[own] = [found[c] for c in COUNTS], hashes
                ids.append(batch.column("id").slice(first, last - first))
                numbers.append(table)
                digests += shown.tolist()
                pairs.append(codes.encode(b, a))
                owners.append(own[owner] + size)
                size, links = size + len(texts), links + len(a)
                if links >= RUN_LINKS or size >> (DOCUMENT_BITS - 1):
                    yield run()
                    number += 1
                    ids, numbers, digests, pairs, owners, size, links = [], [], [], [], [], 0, 0
        if size:
            yield run()

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id: {kind}, " + ", ".join(f"{c}: long" for c in COUNTS) + ", groups_sha256: string"
    runs = store(rows.mapInArrow(collect, f"run long, documents array<struct<{shape}>>, spread binary, inside binary, "
                                          f"counts binary, index {INDEX_TYPE}"), "runs")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                made = batch.column("documents").slice(i, 1).flatten()
                answers = batch.column("answers")[i].as_py() or []
                totals = np.concatenate([np.zeros(0, np.int64), *(a["counts"] for a in answers)]).astype(np.int64)
                best = np.concatenate([np.zeros(0, bool), *(a["best"] for a in answers)]).astype(bool)
                parts = (batch.column(c)[i].as_py() for c in ("spread", "inside", "counts"))
                n_best, sums = add_to_documents(len(made), *parts, totals, best)
                yield pa.RecordBatch.from_arrays([*made.flatten(), pa.array(n_best), pa.array(sums)],
                                                 names=["id", *COUNTS, "groups_sha256", "n_best", "count_sum"])

    return (runs.drop("index").join(count_pairs(runs, codes), "run", "left")
            .mapInArrow(finish, shape.replace(":", "") + ", n_best long, count_sum long")
            .select(F.col("id").alias(id), *COUNTS, "n_best", "count_sum", "groups_sha256"))


INDEX_ARROW = pa.list_(pa.struct([("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]))


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document under the default tokenizers."""
    return align_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), default_piece_model())
