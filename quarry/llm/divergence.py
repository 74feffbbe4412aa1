"""Audit how far the sources of each language differ in their words.

A source's share of a term is its smoothed frequency in parts per billion. Two results come from it:
how far each pair of sources of a language lies apart (the shares' differences, summed over all terms),
and which terms each source uses more than its language does.

The difference between a source and its language depends on two counts only: the term's occurrences in
the source and in the language. So terms are grouped into cells by these counts, and one difference is
worked out per cell. Cells of equal difference are merged and ranked by how many terms lie before them;
only the cells that reach the top are expanded into terms, ties in code-point order. All arithmetic is in
whole numbers, so results are exact and reruns agree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: UTF-8 bytes of terms, A-Z in lower case: ASCII letters and all characters beyond ASCII. Others end a term.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256))
PARTS = 1_000_000_000
#: Different terms a task counts before it passes them on.
HELD = 1_000_000
#: Term counts that one task compares between sources, and numbers it holds at a time for that.
BUCKET = 50_000
CELLS = 4_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: n, its occurrences, and docs, the documents that have it.

    Tasks count before they pass anything on, so a term in every text is a few rows. The result is dealt
    out by lang and term.
    """
    def rows(found: dict) -> pd.DataFrame:
        parts = [(lang, source, term.decode("utf-8", "replace"), n, docs[term])
                 for (lang, source), (all_, docs) in found.items() for term, n in all_.items()]
        return pd.DataFrame(parts, columns=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                occurring, docs = found[lang, source]
                terms = text.encode().translate(LETTERS).split()
                held -= len(occurring)
                occurring.update(terms)
                docs.update(set(terms))
                held += len(occurring)
                if held > HELD:
                    yield rows(found)
                    found.clear()
                    held = 0
        if found:
            yield rows(found)

    return (docs.filter(F.length("text") > 0).select("lang", "source", "text")
            .mapInPandas(count, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, terms: Column, prior: int) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` words, in whole parts per billion, from 1."""
    exact = lambda c: c.cast("decimal(20,0)")
    part = F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * exact(n + prior), exact(total + prior * terms))
    return part.cast("long") + 1


def telling_terms(kept: DataFrame, groups: DataFrame, prior: int, top: int) -> DataFrame:
    """Per lang and source, the ``top`` terms whose share exceeds the language's most: item, value and rank."""
    mine = ["lang", "source"]
    cells = kept.groupBy(*mine, "n", "in_lang").agg(F.count("*").alias("terms")).join(groups, mine)
    value = share(F.col("n"), F.col("total"), F.col("vocabulary"), prior) - \
        share(F.col("in_lang"), F.col("lang_total"), F.col("vocabulary"), prior)
    cells = cells.select(*mine, "n", "in_lang", "terms", value.alias("value")).filter("value > 0")
    merged = cells.groupBy(*mine, "value").agg(F.sum("terms").alias("terms"))
    best = Window.partitionBy(*mine).orderBy(F.desc("value"))
    # Every value has a term, so no more than ``top`` values can reach the top.
    reached = (merged.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= top)
               .withColumn("before", F.sum("terms").over(best) - F.col("terms")).filter(F.col("before") < top)
               .select(*mine, "value"))
    expanded = kept.join(cells.join(reached, [*mine, "value"]), [*mine, "n", "in_lang"])
    rank = F.row_number().over(Window.partitionBy(*mine).orderBy(F.desc("value"), "term"))
    return (expanded.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select(*mine, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def pair_distances(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources over some terms, given as (term, source, share).

    ``sources`` has every source with ``absent``, its share of a term that it lacks.
    """
    names = sources["source"].to_numpy()
    absent = sources["absent"].to_numpy(np.int64)
    row, known = pd.factorize(terms["term"])
    column = pd.Index(names).get_indexer(terms["source"])
    shares = terms["share"].to_numpy(np.int64)
    order = np.argsort(row, kind="stable")
    row, column, shares = row[order], column[order], shares[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, CELLS // len(names))
    for start in range(0, len(known), step):
        a, b = np.searchsorted(row, [start, start + step])
        block = np.tile(absent, (min(step, len(known) - start), 1))
        block[row[a:b] - start, column[a:b]] = shares[a:b]
        for i in range(len(names)):
            sums[i] += np.abs(block - block[:, i:i + 1]).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"source": names[one], "item": names[other], "value": sums[one, other]})


def source_distances(kept: DataFrame, groups: DataFrame, prior: int) -> DataFrame:
    """Per lang and source, every other source of the language: item, value and rank, the farthest first.

    Terms are dealt out in buckets, each with the list of the language's sources. The result has a row for
    every pair of them, so their number is taken to be small next to the corpus.
    """
    buckets = 1 + kept.count() // BUCKET
    size = lambda n: F.when(F.col("vocabulary") > 0, share(n, F.col("total"), F.col("vocabulary"), prior)).otherwise(0)
    terms = kept.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"), "term", "source", size(F.col("n")).alias("share"))
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"),
                            "source", size(F.lit(0)).alias("absent"))

    def compare(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return pair_distances(terms, sources).assign(lang=key[0])

    summed = (terms.groupBy("lang", "bucket").cogroup(sources.groupBy("lang", "bucket"))
              .applyInPandas(compare, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """Differences between the sources of each language: lang, source, part, item, value and rank.

    Part ``pair`` lists for each source all others of its language, part ``term`` its ``top`` most telling
    terms. A language's terms are those in at least ``min_docs`` of its documents; ``prior`` is added to every
    count. NULL texts are empty, NULL languages and sources count as the empty string, repeated rows count
    each. A source without terms still takes part in the pairs; without documents there are no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    in_lang = Window.partitionBy("lang", "term")
    kept = (count_terms(docs).withColumn("in_lang", F.sum("n").over(in_lang))
            .withColumn("docs", F.sum("docs").over(in_lang)).filter(F.col("docs") >= min_docs).drop("docs").checkpoint())
    langs = (kept.select("lang", "term", "in_lang").distinct().groupBy("lang")
             .agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "vocabulary", "lang_total"]).checkpoint())
    return source_distances(kept, groups, prior).unionByName(telling_terms(kept, groups, prior, top))
