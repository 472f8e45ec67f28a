"""Infilling examples equal a plain rebuilding of them and turn back into their texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tickframe.llm import infill
from tickframe.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, container

# Made-up texts: several scripts, marks of the examples themselves, long and empty ones.
TEXTS = ["", None, "a", "hello brave new world", "naïve 日本語 🙂🙃 text", "holds <S> a mark", "<P", "a<b>c<<S", "x" * 200_000,
         "é" * 70_000 + " end", "line one\nline two\n\nline four", "   "] + [f"made-up text {i} – {'ß' * (i % 7)}" for i in range(200)]


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_version(spark):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "id long, text string, form string")
    rows = infill.infill(df, "id").withColumn("back", infill.restored(infill.F.col("form"), infill.F.col("infilled"))).collect()
    assert {r.id: (r.units, r.form, r.prefix_units, r.middle_units, r.infilled) for r in rows} == \
        {i: expected(i, t) for i, t in enumerate(TEXTS)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in rows)


@pytest.mark.parametrize("unit, pieces", [("word", ["one ", "two\n", "three"]), ("line", ["one two\n", "three"])])
def test_cuts_only_between_units(spark, unit, pieces):
    df = spark.createDataFrame([(i, "one two\nthree") for i in range(100)] + [(None, "one two\nthree")], "id int, text string")
    allowed = {"".join(pieces[:k]) for k in range(len(pieces) + 1)}
    rows = [r for r in infill.infill(df, "id", unit=unit).collect() if r.form == "psm"]
    assert {r.infilled[3:].split("<S>")[0] for r in rows} == allowed
    assert {r.units for r in rows} == {len(pieces)}


def test_empty_table(spark):
    assert infill.infill(spark.createDataFrame([], "id int, text string"), "id").count() == 0


def test_documents_turn_back(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = infill.document_infills(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()


def test_boundary_set_selects_every_member():
    rng = np.random.default_rng(5)
    masks = [np.ones(200_000, bool), rng.random(200_000) < 0.5, rng.random(200_000) < 0.001,
             np.r_[np.zeros(150_000, bool), np.ones(3, bool)], np.zeros(10, bool)]
    for mask in masks:
        found = BoundarySet(mask)
        members = np.flatnonzero(mask)
        assert len(found) == len(members)
        assert np.array_equal(found.select(np.arange(len(members))), members)
    kinds = [type(container(np.flatnonzero(m[:65536]))) for m in masks[:3]]
    assert kinds == [RunContainer, BitmapContainer, ArrayContainer]
