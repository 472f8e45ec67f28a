"""Encoding equals the tokenizers library and decodes to the text again."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tickframe.llm import bpe

# Made-up texts with odd white space, scripts, symbols and special tokens.
ODD = ["", None, " ", "\n\n  \n", "Hello  world's best   ", "a<|endoftext|> b", "!!<|endoftext|><|endoftext|>",
       "naïve café ßtraße", "日本語のテキスト", "x" * 5000, "12345 67,890.1", "   x", "🙂🙃 don't we'll",
       "tab\tand\r\nline", "áé", "<|endoftext", "   leading", "ABCdefGHI_jkl--mno***"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_matches_library_on_odd_rows(spark, library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("the and ing.,!?\n '$%éß0123aeiouXYZ") for _ in range(400)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, tokens string")
    rows = bpe.encode_texts(df, bpe.default_tokenizer(), decoded="decoded").orderBy("id").collect()
    for row, text in zip(rows, texts):
        assert row.tokens == library.encode(text or "", add_special_tokens=False).ids, text
        assert row.decoded == (text or "")
    again = bpe.decode_tokens(spark.createDataFrame([([5, 50256],), ([],), (None,)], "tokens array<int>"),
                              bpe.default_tokenizer()).collect()
    assert [r.decoded for r in again] == [library.decode([5, 50256], skip_special_tokens=False), "", ""]


def test_matches_library_on_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = bpe.document_tokens(spark, small_dir).collect()
    assert len(rows) == len(texts)
    assert all(r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids) for r in rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert bpe.encode_texts(df, bpe.default_tokenizer()).count() == 0
