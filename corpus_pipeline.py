"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, folder): it takes the documents that the stage before
kept and returns those it keeps, with the columns of ``documents``; the last one returns packed
pieces. ``run`` writes every stage's result to the shared folder before the next one reads it, so
a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.mixing import mixture
from quarry.llm.packing import pack_documents
from quarry.llm.secret_scan import redact
from quarry.llm.simhash import keep_one_per_group
from quarry.llm.toxicity import toxicity_score
from quarry.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, finds clean."""
    return docs.filter(toxicity_score(F.col("text"), queries.toxicity_model(spark, folder)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles link at 3 bits."""
    return keep_one_per_group(docs, shingle=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts blacked out."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents by source weight; favoured sources come up to twice."""
    return mixture(docs, weights=(5, 2, 1), share=1.5, most=2)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 2048 tokens."""
    return pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
