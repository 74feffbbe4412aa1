"""The operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (divergence, forest, lm_score, mixing, packing, passages, personal_data, quality,
                        secret_scan, simhash, topk, toxicity)
from quarry.llm.samples import labelled_texts

#: Bounds of a classifier's training sample: texts of each label, characters of a text.
SAMPLE_PER_CLASS = 1000
SAMPLE_MAX_CHARS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: its id's checksum modulo the number of folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def span_digest(found: DataFrame, known: list[str], more: list[str]) -> DataFrame:
    """Per (doc_id, found): the number of spans of each kind, a digest of those of known kinds, and all spans as text."""
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in known],
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(known))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), *[count(kind).alias(f"n_{kind}") for kind in more])


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of known shapes, and all spans found."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return span_digest(found, [k for k in secret_scan.KINDS if k != "entropy"], ["entropy"])


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of known kinds, and all spans found."""
    spans = personal_data.personal_spans(F.col("text"), personal_data.train(spark))
    return span_digest(table(spark, folder, "documents").select("doc_id", spans.alias("found")),
                       list(personal_data.KNOWN), list(personal_data.PROPOSED))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the 50 most telling terms of each source."""
    return divergence.audit_sources(table(spark, folder, "documents"), min_docs=30, prior=5, top=50)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Model trained on the labelled documents outside fold 0 of 5."""
    return toxicity.train(labelled_texts(
        table(spark, folder, "documents"), table(spark, folder, "labels"), "toxic",
        fold("doc_id", 5) != 0, SAMPLE_PER_CLASS, SAMPLE_MAX_CHARS))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents held out from training marked."""
    scored = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), toxicity_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mixture takes from every document, next to its source's size and target."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document and their places in sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), keep_ids=False)


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the documents held out from training (fold 2 of 4) marked."""
    documents = table(spark, folder, "documents")
    model = quality.train(labelled_texts(documents, table(spark, folder, "labels"), "quality",
                                         fold("doc_id", 4) != 2, SAMPLE_PER_CLASS, SAMPLE_MAX_CHARS))
    scored = documents.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                              quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return topk.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours found for every fiftieth embedding."""
    return forest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return lm_score.score_documents(table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    return passages.drop_repeated_passages(table(spark, folder, "documents"))
