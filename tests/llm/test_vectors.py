from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import forest, topk, vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with copies, a repeated row, and rows that can't take part."""
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * random.normal(size=16)).astype("f4").tolist(), "x") for i in range(600)]
    rows += [(600 + i, rows[0][1], "x") for i in range(30)] + [rows[5]]
    rows += [(900, None, "x"), (None, rows[1][1], "x"), (950, [float("nan")] * 16, "x"), (901, [None] * 16, "x"),
             (902, [], "x"), (1000, [0.0] * 16, "x"), (903, [math.inf] * 16, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def usable(df):
    out = {r.vec_id: np.array(r.embedding, float) for r in df.collect()
           if r.vec_id is not None and r.embedding and None not in r.embedding}
    return {i: v for i, v in sorted(out.items()) if np.isfinite(v).all()}


def brute(vectors, score, k=5):
    out = {}
    for q in (i for i in vectors if i % 50 == 0):
        ranked = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


def test_inner_products_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 200)  # several blocks
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 640)  # several groups of queries
    whole = {i: np.floor(256 * v) for i, v in usable(vectors).items()}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_products(vectors, F.col("vec_id") % 50 == 0).collect()}
    assert got == brute(whole, lambda a, b: a @ b)


def test_neighbours_found_and_their_cosines(vectors):
    used = {i: v for i, v in usable(vectors).items() if v.any()}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    expected = brute(used, cosine)
    rows = forest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    assert len(rows) == len(expected)
    hits = {(q, i) for (q, _), (i, _) in expected.items()} & {(r.query_id, r.vec_id) for r in rows}
    assert len(hits) >= 0.9 * len(expected)
    assert all(r.score == pytest.approx(cosine(used[r.query_id], used[r.vec_id]), abs=1e-12) for r in rows)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [2.0, 1.0], "x")], SCHEMA)
    for search in (topk.top_products, forest.nearest_neighbours):
        assert [(r.query_id, r["rank"], r.vec_id) for r in search(two, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1)]
        assert search(two.limit(0), F.col("vec_id") % 50 == 0).count() == 0
        assert search(two.filter("vec_id = 0"), F.col("vec_id") % 50 == 0).count() == 0
