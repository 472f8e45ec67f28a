"""Token alignment equals a direct count of overlapping tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickframe.llm import pair_runs, token_alignment
from tickframe.llm.bpe import byte_symbols, default_tokenizer

# Made-up texts: odd white space, scripts, special tokens as text and a piece's own space mark.
TEXTS = ["", None, "a", "Hello  world's best   ", " leading", "a<|endoftext|> b <s> <0x41>", "naïve café ßtraße", "日本語のテキスト 🙂🙃",
         "holds ▁ itself", "tab\tand\r\nline", "x" * 3000, "words " * 400, " " * 500, "12345 67,890.1", "\x00 zero"] + \
        [f"made-up text number {i} about tokens {i % 3}" for i in range(40)]


def expected(texts):
    words = Tokenizer.from_file(default_tokenizer())
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_piece_model())
    symbols = byte_symbols()
    rows, links = [], []
    for text in texts:
        a = words.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in words.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(pieces.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        spans = [list(zip([0, *np.cumsum([len(x) for x in side])], np.cumsum([len(x) for x in side]))) for side in (a_bytes, b_bytes)]
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if first <= s and e <= end)
                                   for ids, side in zip((a, b), spans)) for first, end in zip([0, *common], common))
        rows.append((len(a), len(b), len(common), hashlib.sha256(groups.encode()).hexdigest()))
        links.append([(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e])
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(n_a, n_b, n_groups, len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), digest)
            for (n_a, n_b, n_groups, digest), own in zip(rows, links)]


@pytest.mark.parametrize("run_links, held", [(4_000_000, 2_000_000), (50, 30)])
def test_matches_direct_count(spark, monkeypatch, run_links, held):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(pair_runs, "HELD_ENTRIES", held)
    df = spark.createDataFrame([(f"k{i}", t, 1) for i, t in enumerate(TEXTS)], "key string, text string, n_links int")
    rows = token_alignment.align_tokens(df.repartition(3), default_tokenizer(), token_alignment.default_piece_model(), "key").collect()
    assert {r.key: tuple(r)[1:] for r in rows} == {f"k{i}": e for i, e in enumerate(expected(TEXTS))}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(df, default_tokenizer(), token_alignment.default_piece_model()).count() == 0


def test_numbers_unpack():
    for numbers in ([], [0], [5, 1, 70_000], [1 << 40, 3]):
        assert pair_runs.unpacked(pair_runs.packed(np.array(numbers, np.int64))).tolist() == numbers
