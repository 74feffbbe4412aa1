"""Exact search for the largest inner products by Fagin's threshold algorithm.

For every dimension the vectors are listed by their value there. A query reads all lists from the
end that suits the sign of its own value, scores each vector when it first shows up in any list, and
stops as soon as the bound for all unseen vectors (the query against the values just read) is below
the k-th best score. The result is exact; how early the search stops depends on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_search import best, nearest, usable

#: Entries read from each list at first; every further step reads four times as deep.
FIRST_DEPTH = 16


def threshold_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                     ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of each query's ``k`` best vectors other than itself."""
    lists = np.argsort(vectors, axis=0, kind="stable")
    out = []
    for query, own in zip(queries, query_ids):
        used = np.flatnonzero(query)
        descending = query[used] > 0
        seen = ids == own
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth, done = 0, len(ids)
        while True:
            deeper = min(done, max(FIRST_DEPTH, 4 * depth)) if len(used) else done
            places = np.arange(depth, deeper)[:, None]
            shown = np.zeros(done, bool)
            if len(used):
                shown[lists[np.where(descending, done - 1 - places, places), used]] = True
            else:
                shown[:] = True  # every product is zero
            fresh = np.flatnonzero(shown & ~seen)
            seen |= shown
            rows, scores = best(np.r_[rows, fresh], np.r_[scores, vectors[fresh] @ query], k)
            depth = deeper
            if depth == done or seen.all():
                break
            last = lists[np.where(descending, done - depth, depth - 1), used]
            if len(rows) == k and vectors[last, used] @ query[used] < scores[-1]:
                break
        out.append((rows, scores))
    return out


def top_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products over components turned into floor(scale * x).

    ``is_query`` is a condition on vec_id. Returns query_id, rank, vec_id and score (whole numbers).
    """
    whole = usable(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return nearest(whole, is_query, k, threshold_search, "double").withColumn("score", F.col("score").cast("long"))
