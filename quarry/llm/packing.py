"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths,
as each document attends to itself only). Pieces go in by falling length. Each takes, among the
open sequences with room under every capacity, the one that fits best by the weighted norm of what
stays free, or by the weighted dot product of the piece's needs and the room.

Every task packs the documents it tokenises, in groups of ``GROUP`` pieces, so memory does not grow with
the input. What ends up in part-filled sequences, mostly the last one of each group, is packed once more,
together with that of other tasks. So the number of sequences hardly depends on how the input is dealt out.
"""

from __future__ import annotations

import os
import sys
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Pieces packed together, and ids kept meanwhile.
GROUP = 50_000
GROUP_TOKENS = 8_000_000
#: Documents handed to a Python worker at a time: both sides hold a whole such batch of texts.
BATCH_SETTING, BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000
#: Characters of text tokenised at a time, words handed to the tokenizer at a time, rows returned at a time.
CHARS, WORDS, ROWS = 2_000_000, 20_000, 2_000
#: Words whose token ids a Python worker remembers.
REMEMBERED = 500_000
#: Part of a sequence that must stay free for its pieces to be packed once more.
LOOSE = 1 / 64


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


class WordTokenizer:
    """Token ids of texts by a tokenizer of lower-case words that marks the last piece of every word.

    Such a tokenizer never joins text across white space, nor a letter with a full stop or comma
    that ends a word - unless it first turns the letter into a letter and a mark, as it does with U+0130.
    Texts are cut there and each distinct word is tokenised once; later ones are looked up, as most words
    of a corpus repeat. Remembered words stay in one Arrow array, which takes a small part of the memory
    that as many Python strings do.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith(word_end)]] = True
        self.last_sign = rf"([^\PL{marked_letters(self.tokenizer)}])([.,])(\s|$)"
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens; none for NULL."""
        texts = texts.fillna("")
        block = texts.str.len().cumsum() // CHARS
        for _, some in texts.groupby(block, sort=False):
            yield from self._encode(some)

    def _encode(self, texts: pd.Series) -> list[np.ndarray]:
        plain = pc.replace_substring_regex(pc.ascii_lower(pa.array(texts, pa.large_string())),
                                           self.last_sign, r"\1 \2\3")
        words = pc.ascii_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        if len(self.known) > REMEMBERED:
            self.forget()
        before, place = len(self.known), pc.index_in(distinct, value_set=self.known)
        if place.null_count:
            self.learn(distinct.filter(place.is_null()).to_pylist())
            learnt = pc.index_in(distinct, value_set=self.known[before:])
            place = pc.coalesce(place, pc.add(learnt, pa.scalar(before, pa.int32())))
        each = place.to_numpy()[coded.indices.to_numpy(zero_copy_only=False)]
        n = self.lengths[each]
        behind = np.cumsum(n)
        first = (np.cumsum(self.lengths) - self.lengths)[each]
        ids = self.ids[np.repeat(first - behind + n, n) + np.arange(n.sum())]
        offsets = words.offsets.to_numpy()
        cuts = np.r_[0, behind][offsets[1:-1] - offsets[0]]
        del plain, words, coded, distinct, place, offsets
        pa.default_memory_pool().release_unused()  # Arrow would keep a block's memory beside what Python keeps
        return np.split(ids, cuts)

    def learn(self, words: list[str]) -> None:
        """Tokenise new words: plain ones many to a line, told apart by their last pieces, others alone."""
        plain, other = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        for at in range(0, len(plain), WORDS):
            some = plain[at:at + WORDS]
            ids = self.tokens([" ".join(some[i:i + 200]) for i in range(0, len(some), 200)])
            ids = np.concatenate(ids)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(some):
                self.remember(some, ids, np.diff(ends, prepend=0))
            else:
                other += some
        for at in range(0, len(other), WORDS):
            ids = self.tokens(other[at:at + WORDS])
            self.remember(other[at:at + WORDS], np.concatenate(ids), np.array([len(i) for i in ids]))

    def tokens(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known = pa.concat_arrays([self.known, pa.array(words, pa.large_string())])
        self.ids, self.lengths = np.r_[self.ids, ids], np.r_[self.lengths, lengths]


def marked_letters(tokenizer) -> str:
    """Letters that the tokenizer's normaliser gives another end than a letter."""
    if tokenizer.normalizer is None:
        return ""
    letters = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L"]
    return "".join(c for c in letters if not tokenizer.normalizer.normalize_str(c)[-1:].isalpha())


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so its words serve the worker's next tasks too."""
    return WordTokenizer(path)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every piece must fit an empty sequence.

    ``rule`` picks among the sequences with room: "norm" the one with the least weighted norm left
    afterwards, "dot" the one with the least weighted dot product of need and room. A capacity
    weighs as much as all pieces together use up of it.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    used = np.array([lengths.sum(), len(lengths), (lengths ** 2).sum()]) / full
    weight = used / max(used.sum(), 1e-9)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((0, 3), np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(lengths[order]) != 0]) if len(order) else []
    for pieces in np.split(order, starts[1:]):  # equal pieces go in together, as many as fit where they fit best
        size = int(lengths[pieces[0]]) if len(pieces) else 0
        need = np.array([size, 1, size * size])
        fits = (left // np.maximum(need, 1)).min(1)
        open_ = np.flatnonzero(fits)
        room = left[open_] / full
        after = room - need / full
        score = (weight * after * after).sum(1) if rule == "norm" else (weight * room * need / full).sum(1)
        open_ = open_[np.argsort(score, kind="stable")]
        takes = np.diff(np.minimum(np.cumsum(np.r_[0, fits[open_]]), len(pieces)))
        missing, each = len(pieces) - int(takes.sum()), int((full // np.maximum(need, 1)).min())
        new = np.full(-(-missing // each), each)
        new[-1:] -= new.sum() - missing
        bins = np.r_[open_, len(left) + np.arange(len(new))]
        takes = np.r_[takes, new]
        left = np.concatenate([left, np.tile(full, (len(new), 1))])
        place = np.arange(len(pieces)) - np.repeat(np.cumsum(takes) - takes, takes)
        sequence[pieces] = np.repeat(bins, takes)
        offset[pieces] = full[0] - left[sequence[pieces], 0] + place * size
        left[bins] -= takes[:, None] * need
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), end: int = 0,
                   rule: str = "norm", keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    A document is its text's token ids and the id ``end``; a NULL text is empty. Only documents of
    more than ``capacity.tokens`` ids are cut, into full pieces and one last piece. Returned per
    piece: doc_id, piece (from 0), start, length, ids_crc32 (of little-endian unsigned 32-bit
    ids), sequence_id, offset and, with ``keep_ids``, the ids. Pieces fill a sequence gaplessly from
    offset 0. Repeated rows are packed each.
    """
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
              + ", ids array<int>" * keep_ids)
    columns = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, pieces, tokens = word_tokenizer(tokenizer), [], 0
        first = TaskContext.get().partitionId() << 40

        def packed() -> Iterator[pd.DataFrame]:
            nonlocal first, pieces, tokens
            out = pd.DataFrame(pieces, columns=[c for c in columns if c not in ("sequence_id", "offset")])
            out["doc_id"] = out["doc_id"].astype("Int64")
            sequence, out["offset"] = best_fit(out["length"].to_numpy(np.int64), capacity, rule)
            room = capacity.tokens - np.bincount(sequence, out["length"])[sequence]
            out["sequence_id"] = pd.Series(sequence + first).where(room < LOOSE * capacity.tokens).astype("Int64")
            first, pieces, tokens = first + len(out), [], 0
            yield from (out[columns][at:at + ROWS] for at in range(0, len(out), ROWS))

        for batch in batches:
            for doc, ids in zip(batch["doc_id"], words.encode(batch["text"])):
                ids = np.append(ids, np.uint32(end))
                for n, at in enumerate(range(0, len(ids), capacity.tokens)):
                    part = ids[at:at + capacity.tokens]
                    row = (None if pd.isna(doc) else int(doc), n, at, len(part), zlib.crc32(part.astype("<u4").tobytes()))
                    pieces.append((*row, part.view(np.int32)) if keep_ids else row)
                tokens += len(ids)
                if len(pieces) >= GROUP or keep_ids and tokens >= GROUP_TOKENS:
                    yield from packed()
        if pieces:
            yield from packed()

    path = f"{checkpoint_root(docs.sparkSession)}/packed-{uuid.uuid4().hex}"
    conf = docs.sparkSession.conf
    batch = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, min(int(batch), BATCH) if int(batch) > 0 else BATCH)  # 0 or less: no limit
    try:
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(pack, schema).write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, batch)
    return pack_loose(docs.sparkSession.read.parquet(path), capacity, rule)


def pack_loose(pieces: DataFrame, capacity: Capacity, rule: str) -> DataFrame:
    """``pieces`` with those that have no sequence yet packed together, in as many groups as memory asks for."""
    loose = pieces.filter("sequence_id IS NULL")
    count, tokens = loose.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups, columns = 1 + max(count // GROUP, tokens // GROUP_TOKENS), pieces.columns

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, rows["offset"] = best_fit(rows["length"].to_numpy(np.int64), capacity, rule)
        rows["sequence_id"] = sequence + (1 << 62) + (key[0] << 32)
        return rows[columns]

    dealt = loose.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    packed = dealt.groupBy("group").applyInPandas(pack, pieces.schema)
    return pieces.filter("sequence_id IS NOT NULL").unionByName(packed)
