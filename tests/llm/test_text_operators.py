"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickframe.llm import (decontaminate, fingerprints, hidden_markov, jaccard_join, language, quality,
                           repeated_bytes, url_rules)
from tickframe.llm.suffix_order import common_prefixes, suffix_order

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies with few edits, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeiou tnrs".replace(" ", "")) for _ in range(rng.randint(2, 7))) for _ in range(300)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    rows = [None, "", " \n ", "one", "one two", "one two", "é" * 70, "ab" * 80]
    rows += [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 90))) for _ in range(30)]
    rows.append(" ".join(base))
    for edits in range(45):  # a family of copies larger than a small group
        copy = list(base)
        for _ in range(edits % 5):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, kept string")


def test_near_copies_equal_brute_force(docs, texts):
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(t)) else set() for k, t in texts.items()}
    root = {k: k for k in sets}
    for _ in sets:  # spread the smallest id over all links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    got = jaccard_join.near_copies(docs, size=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rng, compared = random.Random(7), []
    common, passage = [f"c{i}" for i in range(20)], " ".join(f"p{i}" for i in range(27))
    rows = [(i, " ".join(rng.choices(common, k=75)) + " " + passage) for i in range(60)]
    rows.append((60, rows[5][1] + " end"))
    verified = jaccard_join.verified
    monkeypatch.setattr(jaccard_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    got = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 5 if i == 60 else i for i in range(61)}
    assert sum(compared) < 60  # of 1830 pairs that share the passage


def test_sketches_never_differ_in_more_bits_than_sets_in_tokens(spark):
    rng = np.random.default_rng(3)
    pool, sets = rng.integers(0, 2**63, 900, np.uint64), []
    for n in (1, 20, 40, 300, 330, 800):
        tokens = rng.choice(pool, n, replace=False)
        length = 2 ** max(0, int(np.ceil(np.log2(n / 32))))
        sets.append((set(tokens.tolist()), jaccard_join.sketches(np.zeros(n, np.int64), tokens, np.array([length])).view(np.int64).tolist()))
    pairs = [(len(a ^ b), x, y) for a, x in sets for b, y in sets]
    frame = spark.createDataFrame(pairs, "apart long, a_sketch array<long>, b_sketch array<long>")
    for row in frame.select("apart", jaccard_join.sketches_differ().alias("bits")).collect():
        assert row.bits <= row.apart and (row.bits > 0) == (row.apart > 0)


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for key, text in texts.items():
        raw = (text or "").encode()
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = True
        seen.update(windows)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[key] = (len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g))
    got = repeated_bytes.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_common_phrase_in_new_surroundings_is_sorted_in_small_groups(spark, monkeypatch):
    rng, limit, sort = random.Random(4), 1_000, repeated_bytes.earlier_windows

    def bounded(chars, starts, sizes, ids):
        assert sizes.sum() <= limit
        return sort(chars, starts, sizes, ids)

    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", limit)
    monkeypatch.setattr(repeated_bytes, "earlier_windows", bounded)
    rows = [(i, "a very common phrase, here".join("".join(rng.choices(string.ascii_letters, k=60)) for _ in range(2))) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, rows[7][1])], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeats(docs).where("n_removed > 0").collect()} == {3000: 146}


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(60):
        text = np.array([rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 150))] + [0], np.uint8)
        order, raw = suffix_order(text, len(text)), text.tobytes()
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = [0] + [next((k for k in range(50) if raw[i + k:i + k + 1] != raw[j + k:j + k + 1]), 50)
                        for i, j in zip(order, order[1:])]
        assert common_prefixes(text, order, 50).tolist() == shared


def test_fingerprints(spark, docs):
    k = 16
    rows = fingerprints.with_sketch(docs, "text", "sketch", k=k)
    assert all(len(r.sketch) <= k and r.sketch == sorted(set(r.sketch)) for r in rows.collect())
    nexts = fingerprints.with_next_row(docs.select("doc_id", "text"), "doc_id", {"text": "next"}).collect()
    by_id = {r.doc_id: r for r in nexts}
    assert len(nexts) == len(by_id) == docs.count()
    assert all(by_id[i].next == by_id[i - 1].text for i in range(1, len(by_id)))
    assert by_id[0].next == by_id[len(by_id) - 1].text
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.with_next_row(empty, "doc_id", {"text": "next"}).count() == 0


def test_next_row_for_keys_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 8)
    rng = random.Random(5)
    keys = {rng.randrange(-2 ** 63, 2 ** 63) for _ in range(150)} | set(range(150)) | {-2 ** 63, 2 ** 63 - 1}
    order = sorted(keys, reverse=True) + [None]
    rows = spark.createDataFrame([(k, str(k)) for k in order], "id long, text string").repartition(5)
    got = {r.id: r.next for r in fingerprints.with_next_row(rows, "id", {"text": "next"}).collect()}
    assert got == {k: str(n) for k, n in zip(order, order[1:] + order[:1])}


def test_sketches_estimate_and_merge(spark):
    words_ = [f"w{i}" for i in range(3000)]
    a, b = words_[:2000], words_[1000:]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (a, b)]
    df = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(words_), " ".join(a[:50]))], "a string, b string, whole string, few string")
    for name in df.columns:
        df = fingerprints.with_sketch(df, name, f"{name}_s")
    a_, b_, whole, few = (F.col(f"{n}_s") for n in ("a", "b", "whole", "few"))
    r = df.select(fingerprints.resemblance(a_, b_).alias("alike"), fingerprints.containment(a_, b_).alias("held"),
                  fingerprints.distinct_shingles(a_).alias("n"), fingerprints.distinct_shingles(few).alias("exact"),
                  (fingerprints.merge_sketches(a_, b_) == whole).alias("merged")).first()
    assert r.alike == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]), abs=0.1)
    assert r.held == pytest.approx(len(sets[0] & sets[1]) / len(sets[0]), abs=0.15)
    assert r.n == pytest.approx(len(sets[0]), rel=0.25) and r.exact == 46 and r.merged


def test_languages_from_few_texts(spark):
    labelled = spark.createDataFrame([("der Hund", "de"), ("the dog", "en"), ("a cat", "en"), ("", "xx")], "text string, lang string")
    docs = spark.createDataFrame([("Hund",), ("dog",), ("\u4f60\u597d",), ("12",), (None,)], "text string")
    got = {r.text: r.lang_pred for r in language.identify_language(docs, labelled).collect()}
    assert got == {"Hund": "de", "dog": "en", "\u4f60\u597d": "en", "12": "und", None: "und"}


def test_leaks_with_other_numbers_and_names(spark):
    item = "After lunch the farmer Tom bought 12 apples and 7 pears from Anna and then gave Tom back 12 kg of plums"
    changed = item.replace("Tom", "Eric").replace("Anna", "Jane").replace("12", "31").replace("7", "9")
    mixed_up = item.replace("12", "5", 1).replace("Tom", "Eric", 1).replace("7", "12")
    rows = [(1, "Some words. " + item + " and more"), (2, "Intro: " + changed), (3, "nothing of the kind here at all, only words"),
            (4, None), (5, ""), (6, mixed_up)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {1, 2} <= set(found) and not {3, 4, 5} & set(found)
    assert found[1].exact and not found[2].exact
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_repeated_phrase_of_an_item_is_no_leak(spark):
    item = "if seven old trains leave the same station at noon which one will arrive first"
    phrase = "seven old trains leave the same station at"
    docs = spark.createDataFrame([(1, f"{phrase} dawn. " * 5), (2, f"so {item} then")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert [(r.doc_id, r.share) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(2, 1.0)]


def test_excerpts_and_short_items_are_leaks(spark):
    item = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(80))
    part = item.split()
    rows = [(1, "before " + " ".join(part[30:43]) + " after"), (2, "before " + " ".join(part[30:42]) + " after"),
            (3, "Well, who wrote Hamlet? Nobody knows."), (4, "who wrote it"), (5, "we met 31 times"), (6, "we met 12 times"),
            (7, "another text under the same id stands here, word by word")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, share string")
    benchmark = spark.createDataFrame(
        [(1, item), (2, "Who wrote Hamlet?"), (3, "We met 12 times"), (4, ""), (5, " . "), (6, "some first text of nine words under this id"),
         (6, "another text under the same id stands here, word by word")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (6, 3), (7, 6)}


def test_url_verdicts(spark):
    rows = [("http://a.Example.net/en/1", "example.net/en/", "allow"), ("https://x.net/de", "net/", "block"),
            ("http://m.example.com/de/3?q=1", "example.com/de/", "block"), ("http://b.org/fr/#a", "org/fr/", "allow"),
            ("http://x.net", None, "allow"), (None, None, "allow"), ("no scheme", None, "allow"),
            ("http://cheap-pills.info/a/9", None, "block"), ("http://garden.info/a/9", None, "allow")]
    urls = spark.createDataFrame([(u, "old") for u, _, _ in rows], "url string, verdict string")
    labelled = spark.createDataFrame([(f"http://cheap-pills.info/b/{i}", True) for i in range(20)]
                                     + [(f"http://garden.info/b/{i}", False) for i in range(20)], "url string, blocked boolean")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(urls, labelled).collect()}
    assert got == {u: (rule, verdict) for u, rule, verdict in rows}
    assert url_rules.judge_urls(urls.limit(0), labelled.limit(0)).count() == 0


def test_held_out_accuracy(spark, mid_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, mid_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.9 * len(rows)
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, mid_dir).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) > 0.95 * len(rows)


def test_markov_probabilities_sum_to_one_and_beat_word_frequencies(spark, small_dir):
    rng = np.random.default_rng(1)
    model = hidden_markov.Model.from_counts(rng.random(3), rng.random((3, 3)), rng.random((4, 3)))
    pairs = np.array([[a, b] for a in range(4) for b in range(4)])
    logs = hidden_markov.forward_scores(model, pairs.ravel(), np.arange(0, 33, 2))
    assert np.exp(logs).sum() == pytest.approx(1.0)
    rows = hidden_markov.document_likelihoods(spark, small_dir).collect()
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert all(r.n_known <= r.n_tokens for r in rows)


def test_empty_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b c"), (2, "")], "doc_id long, text string")
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    known = none.selectExpr("text", "text AS lang")
    for rows in (docs, none):
        assert jaccard_join.near_copies(rows).count() == rows.count()
        assert repeated_bytes.remove_repeats(rows).count() == rows.count()
        assert quality.score_quality(rows, labels).count() == rows.count()
        assert language.identify_language(rows, known).count() == rows.count()
        assert hidden_markov.score_texts(rows.selectExpr("*", "false AS held_out")).count() == rows.count()
