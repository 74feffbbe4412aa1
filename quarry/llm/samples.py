"""Bounded training samples: labelled texts for the classifiers of this package."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   per_class: int, max_chars: int) -> pd.DataFrame:
    """At most ``per_class`` distinct texts with label 0 and as many with label 1, as (text, label).

    Only labels for which ``usable`` is TRUE are looked at. Ids are chosen by hash, so reruns agree. Texts over
    ``max_chars`` and NULL texts are never chosen; a classifier still scores them whole. If that leaves only
    one of two labels, it is an error. The sample is the only thing that reaches Spark's driver, at most
    ``2 * per_class * max_chars`` characters.
    """
    marked = labels.filter(usable).select("doc_id", F.col(label).cast("int").alias("label"))
    texts = documents.select("doc_id", "text").filter(F.length("text") <= max_chars)
    open_ = marked.join(texts.select("doc_id"), "doc_id", "left_semi")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = None
    for value in (0, 1):
        part = open_.filter(F.col("label") == value).orderBy(*order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
              .toPandas().sort_values(["doc_id", "text"]).drop_duplicates("text")[["text", "label"]].reset_index(drop=True))
    if sample["label"].nunique() < 2 <= marked.filter(F.col("label").isin(0, 1)).select("label").distinct().count():
        raise ValueError(f"no text of up to {max_chars} characters for one of the two values of {label}")
    return sample
