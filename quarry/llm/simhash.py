"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is 1 when over half of a text's word shingles have it in their
hash. Texts that share most shingles have fingerprints a few bits apart, and documents are grouped
by every chain of such links.

All links are found without comparing all pairs. The 64 bits are cut into blocks, two more than
the allowed distance, so fingerprints within the distance agree on two blocks at least. For every
pair of blocks, the distinct fingerprints that agree there form a shard, and a BK-tree over the
shard (children keyed by their Hamming distance to the parent) finds its close members, following
only edges that the triangle inequality leaves open. A shard's tree goes where the shard's
fingerprints are instead of being broadcast, as no bound on its size could be promised otherwise.
Exact copies are one fingerprint, however many they are, so groups of copies never grow a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.operators.joins import checked_broadcast
from quarry.session import checkpoint_root

SEED = 42
#: Shingles hashed before their bits are added up, so that a long text needs little memory.
CHUNK = 65_536
#: Fingerprints of one part of a shard; a tree holds two parts at most.
SHARD_POINTS = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles; 0 without words, the hash of all words below one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    first, last = starts[:n].tolist(), ends[len(words) - n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(first[at:at + CHUNK], last[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit integer, from the whole text.

    A-Z count as a-z and words end at ASCII white space. NULL counts as an empty text.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return prints(text)


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKTree:
    """BK-tree over distinct fingerprints, searched for many fingerprints at once.

    A node's children lie at ``first[node]:first[node + 1]`` of ``child``, ordered by distance.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        parent = np.full(len(points), -1)
        edge = np.zeros(len(points), np.int64)
        waiting, above = np.arange(1, len(points)), np.zeros(max(0, len(points) - 1), np.int64)
        while len(waiting):  # the first point of each (parent, distance) becomes the child, the rest go below it
            apart = bits_apart(points[waiting], points[above])
            _, chosen, group = np.unique(above * 65 + apart, return_index=True, return_inverse=True)
            node = waiting[chosen]
            parent[node], edge[node] = above[chosen], apart[chosen]
            rest = np.ones(len(waiting), bool)
            rest[chosen] = False
            waiting, above = waiting[rest], node[group][rest]
        order = np.lexsort((edge, parent))
        self.child = order[1:]  # the root has no parent and sorts first
        self.edge = edge
        self.first = np.searchsorted(parent[self.child], np.arange(len(points) + 1))

    def pairs(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All (index of query, index of point) at most ``radius`` bits apart, a tree level at a time."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        while len(query):
            apart = bits_apart(queries[query], self.points[node])
            near = apart <= radius
            yield query[near], node[near]
            count = self.first[node + 1] - self.first[node]
            query, apart = np.repeat(query, count), np.repeat(apart, count)
            offset = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            node = self.child[np.repeat(self.first[node], count) + offset]
            open_ = np.abs(self.edge[node] - apart) <= radius
            query, node = query[open_], node[open_]


def link_shard(points: np.ndarray, radius: int, block: int = 512) -> np.ndarray:
    """For each distinct fingerprint, the first one of its chain of links within the shard."""
    group = np.arange(len(points))
    tree = BKTree(points)
    for at in range(0, len(points), block):
        found = [*tree.pairs(points[at:at + block], radius)]
        a = np.concatenate([q for q, _ in found]) + at
        b = np.concatenate([n for _, n in found])
        while True:
            a_group, b_group = group[a], group[b]
            if (a_group == b_group).all():
                break
            low = np.minimum(a_group, b_group)
            np.minimum.at(group, a_group, low)
            np.minimum.at(group, b_group, low)
            while (group != group[group]).any():
                group = group[group]
    return group


def block_keys(point: Column, radius: int) -> Column:
    """Shard keys of a fingerprint: its values on every pair of ``radius + 2`` blocks of bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned(point, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"), parts[i].alias("a"), parts[j].alias("b"))
                     for k, (i, j) in enumerate(combinations(range(blocks), 2))])


def near_links(points: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints ``point`` into the groups of all links.

    One link per fingerprint and shard at most: from it to the first of its group in the shard. A shard of
    over ``SHARD_POINTS`` fingerprints is cut into parts, and every two parts meet in a tree of their own.
    """
    keyed = points.select("point", F.explode(block_keys(F.col("point"), radius)).alias("key"))
    large = (keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SHARD_POINTS).alias("parts"))
             .filter(F.col("parts") > 1).checkpoint())
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("point"), parts)
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(mine, other), F.greatest(mine, other)))
    shards = (keyed.join(checked_broadcast(large), "key", "left").select("point", "key", F.explode(meets).alias("pair"))
              .groupBy("key", "pair").agg(F.sort_array(F.collect_list("point")).alias("points"))
              .filter(F.size("points") > 1).select("points"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for shard in batch["points"]:
                shard = np.asarray(shard, np.int64)
                if len(shard) == 2:
                    first = np.array([0, 0 if bits_apart(shard[0], shard[1]) <= radius else 1])
                else:
                    first = link_shard(shard, radius)
                linked = np.flatnonzero(first != np.arange(len(shard)))
                a.append(shard[linked])
                b.append(shard[first[linked]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return shards.mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, point (its fingerprint) and component_id.

    ``component_id`` is the smallest doc_id that chains of fingerprints at most ``radius`` bits
    apart reach, the row's own included. Texts without words have fingerprint 0 and link like any
    other. Rows with a NULL doc_id take part; a group of only such rows has a NULL component.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle).alias("point")).checkpoint()
    points = prints.groupBy("point").agg(F.min("doc_id").alias("least"))
    groups = connected_components(near_links(points, radius))
    grouped = (points.join(groups.withColumnRenamed("node", "point"), "point", "left")
               .withColumn("component", F.coalesce("component", "point")))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("point", "component_id")
    return prints.join(named, "point", "left").select("doc_id", "point", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: the one with the smallest doc_id.

    Of repeated rows with that id one stays. Rows with a NULL doc_id can't stand for a group and
    stay as they are.
    """
    named = docs.filter(F.col("doc_id").isNotNull())
    groups = near_duplicate_groups(named, shingle, radius)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.filter(F.col("doc_id").isNull())))
