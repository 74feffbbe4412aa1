"""Search a set of query vectors against all vectors.

The vectors are dealt out to tasks once and stay there. The queries pass over them in groups of bounded
size: a group is broadcast, every task searches its vectors a batch at a time and keeps the best matches
of each query, and the best of all tasks follow from these few rows. The work is queries times vectors by
nature; what is moved grows only with the number of vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Vectors of one task, as long as the session has that many shuffle partitions; bytes of a group of queries.
VECTORS, QUERY_BYTES = 8192, 16 << 20

#: (query vectors, vectors, query ids, vector ids, k) to, per query, row numbers and scores of matches.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable(embeddings: DataFrame) -> DataFrame:
    """One finite vector per vec_id, as (vec_id, vector, dims), dealt out by vec_id.

    Rows with a NULL id or vector, an empty vector, or NULL, NaN or infinite components take no
    part. Of several vectors with one id the smallest takes part.
    """
    most = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(most, -(-embeddings.count() // VECTORS)))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
            .repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("dims", F.size("vector")))


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best matches of every query: query_id, rank (from 1), vec_id and score.

    Ties go to the smaller vec_id. A query is no match of itself. Vectors are only compared with
    queries of as many dimensions.
    """
    spark = vectors.sparkSession
    path = f"{checkpoint_root(spark)}/matches-{uuid.uuid4().hex}"
    vectors = vectors.select("vec_id", "vector", "dims").checkpoint()
    queries = vectors.filter(is_query)
    size = queries.agg(F.sum(F.col("dims").cast("long") * 8)).first()[0] or 0
    groups = max(1, -(-size // QUERY_BYTES))
    schema = f"query_id long, vec_id long, score {score_type}"
    for group in range(groups):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toPandas()
        shared = spark.sparkContext.broadcast({
            dims: (some["vec_id"].to_numpy(np.int64), np.stack([np.asarray(v, float) for v in some["vector"]]))
            for dims, some in asked.groupby("dims")})

        def match(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            found = {dims: pd.DataFrame({"query_id": [], "vec_id": [], "score": []}) for dims in shared.value}
            for batch in batches:
                for dims, others in batch.groupby("dims"):
                    if dims in found:
                        found[dims] = leaders(found[dims], *shared.value[dims], others.sort_values("vec_id"), k, search)
            yield from found.values()

        vectors.mapInPandas(match, schema).write.mode("append").parquet(path)
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def leaders(known: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, others: pd.DataFrame, k: int,
            search: Search) -> pd.DataFrame:
    """The ``k`` best matches of every query among ``known`` ones and the vectors ``others``."""
    ids = others["vec_id"].to_numpy(np.int64)
    matches = search(queries, np.stack([np.asarray(v, float) for v in others["vector"]]), query_ids, ids, k)
    fresh = pd.DataFrame({"query_id": np.repeat(query_ids, [len(rows) for rows, _ in matches]),
                          "vec_id": ids[np.concatenate([rows for rows, _ in matches])],
                          "score": np.concatenate([scores for _, scores in matches])})
    both = pd.concat([known, fresh]) if len(known) else fresh
    return both.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their rows, ties to the smaller row."""
    if len(rows) > 4 * k:
        enough = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[enough], scores[enough]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
