"""Approximate nearest neighbours by cosine from a forest of hash prefixes.

Every tree gives each vector a long string of bits (on which side of random planes it lies) and keeps
the strings as one sorted array. Vectors that share a prefix with the query lie side by side there.
A search descends to the longest prefix that any vector shares and then ascends in all trees at once,
one bit at a time, until enough candidates have turned up; their true cosines decide.

``share`` is the part of a block's vectors that a search gathers before it stops. Embeddings close to
random need many candidates, clustered ones few.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_search import best, nearest, usable

BITS = 24


def forest_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                  k: int, trees: int, share: float, seed: int = 11) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and cosines of each query's ``k`` nearest found vectors other than itself."""
    planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], BITS))
    powers = 1 << np.arange(BITS)[::-1]
    strings = [((vectors @ p > 0) @ powers) for p in planes]
    order = [np.argsort(s, kind="stable") for s in strings]
    strings = [s[o] for s, o in zip(strings, order)]
    asked = [((queries @ p > 0) @ powers) for p in planes]
    free = np.arange(BITS + 1)  # bits below the prefix: 0 is the whole string
    first = np.stack([np.searchsorted(s, a[:, None] >> free << free) for s, a in zip(strings, asked)], 2)
    last = np.stack([np.searchsorted(s, ((a[:, None] >> free) + 1) << free) for s, a in zip(strings, asked)], 2)
    enough = min(len(ids) - 1, max(20 * k, int(share * len(ids))))
    norms, out = np.sqrt((vectors * vectors).sum(1)), []
    for i, query in enumerate(queries):
        level = int(((last[i] - first[i]).sum(1) >= enough).argmax())
        while True:
            found = np.zeros(len(ids), bool)
            for tree in range(trees):
                found[order[tree][first[i, level, tree]:last[i, level, tree]]] = True
            found[ids == query_ids[i]] = False
            if level == BITS or found.sum() >= enough:
                break
            level += 1
        rows = np.flatnonzero(found)
        # Summed row by row, so a cosine doesn't depend on which other rows were found.
        cosine = (vectors[rows] * query).sum(1) / (norms[rows] * np.sqrt((query * query).sum()))
        out.append(best(rows, cosine, k))
    return out


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, trees: int = 32,
                       share: float = 0.45) -> DataFrame:
    """Each query's ``k`` nearest vectors found: query_id, rank, vec_id and score, the exact cosine.

    ``is_query`` is a condition on vec_id. Zero vectors take no part.
    """
    vectors = usable(embeddings).filter(F.exists("vector", lambda x: x != 0))
    return nearest(vectors, is_query, k, partial(forest_search, trees=trees, share=share), "double")
