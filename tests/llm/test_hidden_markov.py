"""The hidden Markov model against sums over all state paths."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tickframe.llm import hidden_markov as hm


def test_forward_recursion_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(2)
    model = hm.Model.from_counts(rng.random(3), rng.random((3, 3)), rng.random((4, 3)))
    texts = [[0, 1, 3], [2], [1, 1, 0, 2, 3], [3, 3]]
    first, follow, emit, fits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)), []
    for text in texts:
        odds = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.first[path[0]] * model.emit[text[0], path[0]]
            for (a, b), symbol in zip(zip(path, path[1:]), text[1:]):
                p *= model.follow[a, b] * model.emit[symbol, b]
            odds[path] = p
        total = sum(odds.values())
        fits.append(math.log(total))
        for path, p in odds.items():
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                follow[a, b] += p / total
            for state, symbol in zip(path, text):
                emit[symbol, state] += p / total
    order = sorted(range(4), key=lambda i: -len(texts[i]))  # counts do not depend on the order of texts
    symbols, offsets = np.concatenate([texts[i] for i in order]), np.r_[0, np.cumsum([len(texts[i]) for i in order])]
    assert np.allclose(hm.forward_scores(model, symbols, offsets), [fits[i] for i in order])
    found = hm.expected_counts(model, symbols, offsets)
    assert np.allclose(found[0], first) and np.allclose(found[1], follow) and np.allclose(found[2], emit)
    assert found[3] == pytest.approx(sum(fits))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two invented languages with long tails of rare words."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        tongue = "ab"[i % 2]
        picked = np.minimum(rng.zipf(1.4, size=int(rng.integers(1, 60))), 3000)
        rows.append((i, i % 7 == 2, " ".join(f"{tongue}{w}" for w in picked), "old"))
    rows.append((400, False, None, "old"))
    return spark.createDataFrame(rows, "id long, held_out boolean, text string, score string").repartition(3)


@pytest.mark.parametrize("table", [400_000, 40])
def test_scores_grow_over_frequencies_and_repeat(corpus, monkeypatch, table):
    """Also where most words lie outside the table that tasks hold."""
    monkeypatch.setattr(hm, "TABLE_WORDS", table)
    one, two = ({r.id: r for r in hm.score_texts(corpus).collect()} for _ in range(2))
    assert one.keys() == set(range(401))
    assert all(math.isclose(one[i].score, two[i].score, rel_tol=1e-6) for i in one)
    held = [r for r in one.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert one[400].n_tokens == one[400].n_known == 1


def test_word_odds_sum_to_one(spark, corpus, monkeypatch):
    """One-word texts of every known word, an unseen one and the empty text's end share the first step's odds."""
    monkeypatch.setattr(hm, "TABLE_WORDS", 40)
    known = sorted({w for r in corpus.where("not held_out").collect() for w in (r.text or "").split()})
    probes = spark.createDataFrame([(1000 + i, True, w, "") for i, w in enumerate([*known, "unseen", ""])], corpus.schema)
    scores = [10 ** r.score for r in hm.score_texts(corpus.where("not held_out").union(probes)).where("id >= 1000").collect()]
    assert len(scores) == len(known) + 2
    # Each one-word text also ends, so together they are less likely than one, but never more.
    assert 0 < sum(scores) <= 1 + 1e-6
