"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of the links (a, b): node and component, the smallest node it is linked with.

    Two steps alternate until nothing changes. Each gives a node's neighbours (first the larger,
    then the smaller ones) the smallest node among them, which leaves the components as they are
    and turns them into stars. Minima are pre-aggregated and the joins can be split, so a node
    with very many links needs no task of its own. Links of a node to itself and repeated links
    change nothing. Every step is checkpointed, so a lost executor costs one step.
    """
    checkpoint_root(links.sparkSession)
    edges = _down(links).checkpoint()
    before = None
    while True:
        edges = _step(edges, both_ways=True)
        edges = _step(edges, both_ways=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (links.filter("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _step(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest node around: larger neighbours if ``both_ways``, else smaller ones."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = around.join(least, "a")
    if both_ways:
        return _down(joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _down(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
