"""Top-k search equals a direct comparison of every query with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import top_k_search as search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k, every):
    vectors = {}
    for i, v, *_ in rows:
        if i is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        vectors[i] = max(vectors.get(i, v), v)
    whole = {i: [max(-(1 << 20), min(1 << 20, math.floor(64 * float(np.float32(x))))) for x in v] for i, v in vectors.items()}
    out = {}
    for q, a in whole.items():
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)
            out |= {(q, r): (i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


def found(spark, rows, k=5, every=3, **settings):
    df = spark.createDataFrame([(i, v, "old") for i, v in rows], SCHEMA)
    result = search.top_k(df, k, F.col("vec_id") % every == 0, **settings).collect()
    assert len({(r.query_id, r["rank"]) for r in result}) == len(result)
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in result}


@pytest.mark.parametrize("settings", [{}, {"group_queries": 7}])
def test_matches_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(search, "SLICE_VECTORS", 100)
    monkeypatch.setattr(search, "CHUNK_SCORES", 500)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 4
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.1).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 500)]                      # one common vector
    rows += [(i, (rng.normal(size=8) * 10.0 ** (i % 5)).tolist()) for i in range(500, 540)]
    assert found(spark, rows, **settings) == brute_force(rows, 5, 3)


def test_bounds_spare_far_vectors():
    """Queries of one tight cluster do not ask for the vectors of another."""
    rng = np.random.default_rng(4)
    ends = np.eye(16)[:2] * 640
    cells = search.Cells(ends, float((ends ** 2).sum(1).max()) + 1e4)
    vectors = np.floor(np.repeat(ends, 50, axis=0) + rng.normal(size=(100, 16)))
    far = cells.distances(vectors)
    home = far.argmin(1)
    reach = np.array([cells.distances(vectors[home == c], True)[:, c].max() for c in (0, 1)])
    radii = search.search_radii(cells, reach, home, far.min(1), 5)
    assert (far <= radii)[np.arange(100), home].all()
    assert not (far <= radii)[np.arange(100), 1 - home].any()


def test_odd_rows(spark):
    rows = [(0, [0.5, 1.0]), (3, None), (6, [float("nan"), 1.0]), (9, [None, 1.0]), (12, [float("inf")]), (15, []),
            (1, [2.0]), (2, [0.5, 1.0, 3.0]), (2, [0.4, 1.0, 3.0]), (None, [1.0]), (18, [3e38, -3e38]), (0, [0.5, 1.0])]
    assert found(spark, rows) == brute_force(rows, 5, 3)
    assert found(spark, []) == found(spark, [(3, None)]) == found(spark, [(3, [1.0])]) == found(spark, [(1, [1.0]), (2, [1.0])]) == {}


def test_given_vectors(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    result = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.nearest_vectors(spark, small_dir).collect()}
    assert result == brute_force(rows, 20, 20)
