"""Remove passages that repeat across documents, sentence by sentence.

Runs of consecutive sentences with ``MIN_WORDS`` words or more are compared by a hash over all documents.
A run's first occurrence (smallest doc_id, then position) stays; the sentences of all others go. Runs compare
by their lower-case words, so white space and letter case make no difference, and short phrases that
languages repeat anyway are left alone.

Not every run needs a hash. From each sentence on, the shortest long enough run is taken, and the shortest one
that ends with it: together these cover every longer run that repeats, from its first sentence to its last.
A sentence goes whole or not at all. Very long ones, such as texts without full stops, are cut behind certain
words first; equal passages are cut at equal places, wherever they begin.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
#: Sentences with more words are cut behind about every eighth, chosen by the word itself.
LONG = 40
CUT_EVERY = 8
SENTENCE_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\n+")
WORD = re.compile(r"\S+\s*")


def sentences(text: str) -> list[str]:
    """The text cut behind every sentence and line, and within very long ones; joined, the parts are the text again."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    parts = []
    for a, b in zip([0, *ends], [*ends, len(text)]):
        if b - a > 2 * LONG and len(text[a:b].split()) > LONG:
            cuts = [a + m.end() for m in WORD.finditer(text[a:b]) if zlib.crc32(m.group().strip().lower().encode()) % CUT_EVERY == 0]
            parts += [text[c:d] for c, d in zip([a, *cuts], [*cuts, b])]
        else:
            parts.append(text[a:b])
    return [p for p in parts if p] or [text]


def runs(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(hash, first sentence, sentence behind the last) of the shortest runs from and up to every sentence."""
    words = [s.lower().split() for s in sentences(text)]
    total = np.r_[0, np.cumsum([len(w) for w in words])]
    number = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    spans = {*zip(number.tolist(), ends.tolist()), *zip(starts.tolist(), (number + 1).tolist())}
    plain = [" ".join(w) for w in words]
    return [(xxhash.xxh3_64_intdigest(" ".join(filter(None, plain[a:b]))) - (1 << 63), a, b)
            for a, b in sorted(spans) if a >= 0 and b <= len(words)]


def hashed_runs(docs: DataFrame) -> DataFrame:
    """One row per run: run (its hash), doc_id, start and end (sentence numbers)."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                found = [np.array(runs(t), np.int64).reshape(-1, 3) for t in part["text"]]
                rows = np.concatenate(found)
                yield pd.DataFrame({"run": rows[:, 0], "doc_id": np.repeat(part["doc_id"].to_numpy(np.int64), [len(f) for f in found]),
                                    "start": rows[:, 1], "end": rows[:, 2]})

    return docs.mapInPandas(find, "run long, doc_id long, start int, end int")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text without repeated passages, and removed, the spans cut out.

    ``removed`` lists (start, end) in characters of the original text. Nothing is removed from NULL
    and empty texts. Rows with a NULL doc_id stay as they are and don't count as occurrences; rows
    that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    found = hashed_runs(docs.filter(F.col("doc_id").isNotNull() & (F.length("text") > 0)))
    first = F.struct("doc_id", "start")
    repeated = (found.groupBy("run").agg(F.min(first).alias("first"), F.max(first).alias("last"))
                .filter(F.col("first") != F.col("last")).select(F.bitwise_not("run").alias("key"), "first"))
    # The join has a key of its own: sharing the aggregate's shuffle, it could not split a run that very many texts have.
    extra = (found.withColumn("key", F.bitwise_not("run")).join(repeated, "key").filter(first != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    @F.pandas_udf("struct<text:string,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [cut_sentences(t, s) for t, s in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    whole = F.struct("text", F.array().cast("array<struct<start:int,end:int>>").alias("removed"))
    joined = docs.join(extra, "doc_id", "left").withColumn(
        "cut", F.when(F.col("spans").isNull(), whole).otherwise(cut("text", "spans")))
    return joined.select("doc_id", "cut.text", "cut.removed")


def cut_sentences(text: str | None, spans) -> tuple[str | None, list[dict]]:
    """The text without the sentences in ``spans``, and the characters cut out."""
    if text is None or spans is None:
        return text, []
    parts = sentences(text)
    gone = np.zeros(len(parts), bool)
    for span in spans:
        gone[span["start"]:span["end"]] = True
    at, removed = 0, []
    for part, out in zip(parts, gone):
        if out and removed and removed[-1]["end"] == at:
            removed[-1]["end"] = at + len(part)
        elif out:
            removed.append({"start": at, "end": at + len(part)})
        at += len(part)
    return "".join(p for p, out in zip(parts, gone) if not out), removed
