"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Near words are found by asymmetric chunks. One word of a pair contributes two disjoint chunks, its
halves; of the other word count those positional grams that lie within one position of a chunk. One
edit leaves a half whole, moved by as much as the lengths differ. Many words share a half, such as a
common ending, so the half with the edit is cut once more: one of its parts is whole as well, and words
meet on both. What meets is then verified. Every near pair is found, and found once in each direction.

A word's form is its most frequent near word, if that is clearly more frequent; following forms to the
last one leads to the root that a group of variants shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Latin letters up to U+00FF, A-Z in lower case; everything else ends a word.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Different words a task counts before it passes them on.
HELD = 100_000


def count_words(docs: DataFrame) -> DataFrame:
    """Per word of all texts: word and n, its occurrences. Words are runs of A-Z, a-z and U+00C0 to U+00FF.

    Only A-Z are lower-cased. NULL and empty texts have no words; repeated rows count each.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):  # one text at a time is held as such
                counts.update(text.as_py().encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > HELD:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    texts = docs.select("text").filter(F.length("text") > 0)
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cuts(length: Column) -> list[Column]:
    """Where a word is cut: its halves, and each half once more."""
    half = F.floor(length / 2).cast("int")
    return [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]


def _keys(length: Column, shift: int) -> list[Column]:
    """For each part that the edit may be in, a hash of the word without it.

    ``length`` is that of the word whose chunks are met; this word is ``shift`` characters longer.
    """
    cuts = _cuts(length)
    return [F.xxhash64(length, F.lit(part), F.substring(F.col("word"), F.lit(1), cuts[part]),
                       F.substring(F.col("word"), cuts[part + 1] + 1 + shift, length))
            for part in range(4)]


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair (word, near, near_n) of different words (word, n) that are one edit apart.

    Words have at least four characters and occur in ``words`` once.
    """
    size = F.length("word")
    # An edit within a run of equal letters fits two neighbouring parts; it counts for the first of them.
    # ``after`` is what follows the part before: where that is equal too, the pair has been found there.
    chunks = words.select("word", F.explode(F.array(*[
        F.struct(key.alias("key"), (size - cut if part else F.lit(None).cast("int")).alias("after"))
        for part, (key, cut) in enumerate(zip(_keys(size, 0), _cuts(size)))])).alias("c")).select("word", "c.*")
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*[
        key for shift in (-1, 0, 1) for key in _keys(size - shift, shift)])).alias("key"))
    return (chunks.join(grams, "key")
            .filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
                    & (F.col("after").isNull() | (F.right("word", "after") != F.right("near", "after"))))
            .select("word", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Per row (word, form): word and root, the end of the chain of forms. Chains have no circles.

    Every step doubles the length of chain that is followed, so a few steps are enough.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(onward, "root", "left").checkpoint()
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Per word of the texts: word, form, root, n, n_near and form_n.

    Words (see ``count_words``) have at least ``min_length`` characters, 4 or more, and ``min_count``
    occurrences. ``form`` is the near word with the most occurrences (ties: the first in code-point
    order) if it has at least ``times`` (above 1) the word's own, else NULL, as is its count ``form_n``.
    ``root`` is the word itself if it has no form. Texts without words, or no rows, give no rows.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    clear = -F.col("best.n") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
