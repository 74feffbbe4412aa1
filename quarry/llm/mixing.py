"""Mix sources to target shares by choosing whole documents, some of them more than once.

Every source has a weight and a budget of words. Whole copies of a source come first; what is left
of the budget is a subset-sum problem over document lengths. Documents are counted by exact length.
A proportional share of each length is taken outright, and bounded-knapsack dynamic programming
over the remaining lengths closes the gap, exactly wherever some choice of lengths can. Which
documents of a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words left to the dynamic programme; larger gaps are first narrowed from the longest documents down.
EXACT = 50_000
#: Hash slots by which documents of one length are taken before any has to be ranked.
SLOTS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of ``text``, words ending at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict, weights: Sequence[float], share: float, most: float) -> dict:
    """Words to take from each source: ``share`` of all words, split by weight.

    Weights repeat over the sources in code-point order, NULL last. No source gives over ``most``
    times its size; what it can't give is split among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while open_:
        each = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * each > most * sizes[s]]
        if not full:
            return targets | {s: w * each for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``."""
    total = int(lengths @ counts)
    take = np.array([c * budget // total if total else 0 for c in counts.tolist()], np.int64)
    gap = budget - int(lengths @ take)
    for i in np.argsort(-lengths):
        if gap <= EXACT:
            break
        more = min(int(counts[i] - take[i]), (gap - EXACT) // int(lengths[i])) if lengths[i] else 0
        take[i] += more
        gap -= more * int(lengths[i])
    return take + _knapsack(lengths, counts - take, gap)


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: counts are split into powers of two, sums are the bits of one integer."""
    parts = []
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, power = min(count, budget // length) if length else 0, 1
        while count:
            power = min(power, count)
            parts.append((i, power, power * length))
            count, power = count - power, power * 2
    mask, reached = (1 << (budget + 1)) - 1, [1]
    for _, _, words in parts:
        if reached[-1] >> budget & 1:
            break
        reached.append(reached[-1] | reached[-1] << words & mask)
    left, take = reached[-1].bit_length() - 1, np.zeros(len(lengths), np.int64)
    for k in range(len(reached) - 1, 0, -1):
        if not reached[k - 1] >> left & 1:
            i, power, words = parts[k - 1]
            take[i] += power
            left -= words
    return take


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2, seed: int = 13, keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """Per row of ``docs``: doc (a struct of the columns ``keep``), size, source_size, target, copies.

    ``copies`` (0 to ``most``) says how often the mixture takes the document.

    Sizes are numbers of words. NULL sources are one source; documents without words are in every
    whole copy of their source. Repeated rows count each. The copies of a source hold its target's
    words, short of it by less than the shortest text that could still be added.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("rank"),
                        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"))  # never NULL
    sized = sized.withColumn("slot", F.pmod("rank", F.lit(SLOTS)).cast("int"))
    slots = sized.groupBy("group", "size", "slot").agg(F.count("*").alias("n"))
    lengths = sized.groupBy("group", "size").agg(F.count("*").alias("n"))
    # One row per source reaches Spark's driver: the mixture's weights are stated per source anyway.
    totals = {r[0][1:] if r[0] else None: int(r[1])
              for r in lengths.groupBy("group").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = source_targets(totals, weights, share, most)

    def plan(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        name = key[0][1:] if key[0] else None
        size, target = totals[name], targets[name]
        whole = min(most, int(target // size)) if size else 1
        lengths = lengths.sort_values("size")
        extra = choose_counts(lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64),
                              int(target - whole * size))
        return pd.DataFrame({"group": key[0], "size": lengths["size"], "source_size": size,
                             "target": float(target), "whole": whole, "extra": extra})

    plans = lengths.groupBy("group").applyInPandas(
        plan, "group string, size long, source_size long, target double, whole int, extra long")
    # Slots of a length are taken in order, so ranks are only needed among the few documents of a slot.
    before = F.sum("n").over(Window.partitionBy("group", "size").orderBy("slot")) - F.col("n")
    planned = slots.withColumn("before", before).join(plans, ["group", "size"]).withColumn(
        "some", F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("before")))).drop("n", "before", "extra")
    place = F.row_number().over(Window.partitionBy("group", "size", "slot").orderBy("rank"))
    return (sized.join(planned, ["group", "size", "slot"]).withColumn("place", place)
            .select("doc", "size", "source_size", "target",
                    (F.col("whole") + (F.col("place") <= F.col("some")).cast("int")).alias("copies")))


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as ``mix_sources`` takes it."""
    mixed = mix_sources(docs, keep=docs.columns, **settings)
    return mixed.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")
