"""Score documents with a bigram language model of the corpus, by stupid backoff.

A word after another scores count(pair) / count(first word); a pair that no other document has backs
off to 0.4 times the word's own share of all words. Counts are those of all other documents: a
document's own words never speak for it.

The count table is relational and partitioned by hash. Documents are gathered into blocks, a block
lists its distinct words and pairs once, with counts, and the lists are cut into hash ranges.
Each range adds up its part of the table and returns the totals to the blocks, which sum the scores
of their documents. Counts are added up within blocks before they are shuffled, so a word that every
document has costs one entry per block and no range or task is larger for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

BACKOFF = 0.4
#: Words of one block, and distinct n-grams of one hash range.
BLOCK_WORDS, RANGE_GRAMS = 1_000_000, 2_000_000


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, the bytes of each place together, with their size in front."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Hashes in rising order, as the steps between them."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def encode_block(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, words per text, and the distinct words' hashes, rising."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.large_string())))
    flat = words.flatten()
    lengths = np.diff(words.offsets.to_numpy())
    blank = np.array([not t.strip(" \t\n\r\v\f") for t in texts], bool)  # these give one empty word
    keep = np.repeat(~blank, lengths)
    coded = flat.filter(pa.array(keep)).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    order = np.argsort(hashes)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[coded.indices.to_numpy(zero_copy_only=False)], np.where(blank, 0, lengths), hashes[order]


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_WORDS`` words: block, docs, lengths, words and hashes."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        waiting, size = [], 0

        def block() -> pd.DataFrame:
            nonlocal number, waiting, size
            ids, texts = (pd.concat([w[i] for w in waiting], ignore_index=True) for i in (0, 1))
            words, lengths, hashes = encode_block(texts)
            number, waiting, size = number + 1, [], 0
            return pd.DataFrame([{"block": number, "docs": [None if pd.isna(i) else int(i) for i in ids], "lengths": lengths,
                                  "words": pack(words), "hashes": pack_sorted(hashes), "size": len(words) + len(hashes)}])

        for batch in batches:
            texts = batch["text"].fillna("")
            spaces = texts.str.len().cumsum() // 1_000_000  # cut the batch before it is counted
            for _, part in texts.groupby(spaces, sort=False):
                waiting.append((batch["doc_id"][part.index], part))
                size += int(part.str.len().sum()) // 6
                if size >= BLOCK_WORDS:
                    yield block()
        if waiting:
            yield block()

    return docs.select("doc_id", "text").mapInPandas(
        gather, "block long, docs array<long>, lengths array<int>, words binary, hashes binary, size long")


def block_grams(words: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct n-gram hashes of a block in order, and each position's word and pair among them.

    The first word of a text has no pair and stands for itself there.
    """
    single = hashes[words]
    pair = single.copy()
    inner = np.ones(len(words), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    mixed = (single[at - 1] ^ (single[at - 1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + single[at]
    pair[at] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams, place = np.unique(np.r_[hashes, pair[at]], return_inverse=True)
    one = place[:len(hashes)][words]
    two = one.copy()
    two[at] = place[len(hashes):]
    return grams, one, two, inner


def gram_counts(grams: np.ndarray, one: np.ndarray, two: np.ndarray, inner: np.ndarray) -> np.ndarray:
    return np.bincount(one, minlength=len(grams)) + np.bincount(two[inner], minlength=len(grams))


def own_counts(doc: np.ndarray, gram: np.ndarray, size: int) -> np.ndarray:
    """For every position, how often its document holds its n-gram."""
    _, place, count = np.unique(doc * size + gram, return_inverse=True, return_counts=True)
    return count[place]


def document_scores(words: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, totals: np.ndarray,
                    corpus_words: int) -> np.ndarray:
    """Summed log scores of a block's documents, given the corpus counts of its n-grams."""
    grams, one, two, inner = block_grams(words, lengths, hashes)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    others = np.maximum(corpus_words - lengths[doc], 1)
    word = totals[one] - own_counts(doc, one, len(grams))
    pair = np.zeros(len(words), np.int64)
    pair[inner] = totals[two[inner]] - own_counts(doc[inner], two[inner], len(grams))
    before = np.r_[1, word[:-1]]
    share = np.where(word > 0, word, BACKOFF) / others  # a word that no other document has backs off once more
    score = np.where(pair > 0, pair / np.maximum(before, 1), np.where(inner, BACKOFF, 1.0) * share)
    return np.bincount(doc, np.log(score), minlength=len(lengths))


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, log_score (summed) and mean_log_score (per word).

    Words end at ASCII white space. Texts without words, NULL ones included, score 0 with a NULL
    mean. Every row counts as a document of its own, repeated ones too.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/words-{uuid.uuid4().hex}"
    word_blocks(docs).write.parquet(path)  # fixes which documents form a block
    blocks = spark.read.parquet(path)
    each = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    corpus_words, grams = (int(n or 0) for n in blocks.agg(F.sum(each), F.sum("size")).first())
    ranges = 1 + grams // RANGE_GRAMS
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams, *places = block_grams(unpack(row.words).astype(np.int64), row.lengths, unpack_sorted(row.hashes))
                counts = gram_counts(grams, *places)
                cuts = np.r_[0, np.searchsorted(grams, edges), len(grams)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        yield pd.DataFrame([{"range": i, "block": row.block, "grams": pack_sorted(grams[a:b]),
                                             "counts": pack(counts[a:b])}])

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        grams = [unpack_sorted(g) for g in asked["grams"]]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpack(c) for c in asked["counts"]])).astype(np.int64)[place]
        parts = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pd.DataFrame({"block": asked["block"], "range": asked["range"], "totals": [pack(p) for p in parts]})

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in blocks.itertuples():
            parts = [unpack(t).astype(np.int64) for t in answers.sort_values("range")["totals"]]
            totals = np.concatenate([np.empty(0, np.int64), *parts])
            sums = document_scores(unpack(row.words).astype(np.int64), row.lengths, unpack_sorted(row.hashes),
                                   totals, corpus_words)
            out.append(pd.DataFrame({"doc_id": pd.array(row.docs, "Int64"), "n_words": row.lengths, "log_score": sums}))
        return pd.concat(out) if out else pd.DataFrame({"doc_id": [], "n_words": [], "log_score": []})

    # A few blocks make a task's input; their n-grams make many times that, so each gets its own batch.
    asked = blocks.select("block", "lengths", "words", "hashes").mapInPandas(
        ask, "range int, block long, grams binary, counts binary")
    answers = asked.groupBy("range").applyInPandas(add_up, "block long, range int, totals binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, n_words int, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
