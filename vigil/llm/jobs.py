"""Corpus jobs over the landed tables: each is a function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (centroids, collocations, decontamination, exact_dedup, language, line_dedup,
                       personal_data, quality, secret_scan, simhash, substring_dedup, toxicity,
                       trie_bpe)
from vigil.sources.tables import read_table

TOXIC_FROM = 0.7


def _of_kind(spans: str, kind_no: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_no"] == kind_no)).cast("long")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats another document's or its own, with the keeper's id."""
    return line_dedup.duplicate_lines(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    vocabulary = trie_bpe.read_vocabulary(tokenizer or default_tokenizer())
    return trie_bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary,
                                     with_ids=False)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Model learnt from the labelled documents outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, and whether it reaches the rejection limit."""
    scored = toxicity.toxicity(read_table(spark, data_dir, "documents"),
                               toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False))
                         .alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or edited, with their place and score."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of earlier documents, and the rest's digest."""
    return substring_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"),
                                                     with_text=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each known format per document, and the spans of all secrets."""
    found = secret_scan.secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind_no"] < 3)
    counts = [_of_kind("spans", k).alias(f"n_{kind}")
              for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of personal data of each fixed format per document, and all found spans."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    kinds = personal_data.KINDS
    known = F.filter("spans", lambda s: s["kind_no"] < 4)
    return found.select("doc_id", *[_of_kind("spans", k).alias(f"n_{kinds[k]}") for k in range(4)],
                        F.sha2(secret_scan.listed(known, kinds), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans"), kinds).alias("spans"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, learnt from the documents that name theirs."""
    model = language.train(read_table(spark, data_dir, "documents"))
    return language.identify(read_table(spark, data_dir, "pages"), model)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the inertia of its cluster and of all."""
    return centroids.clusters(read_table(spark, data_dir, "embeddings"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language that occur far more often than their parts suggest."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document; the one with the largest id stays.

    The upper half of the ids is indexed first, as no document of the lower half can take
    the place of one there.
    """
    docs = read_table(spark, data_dir, "documents")
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    upper = F.coalesce(F.col("doc_id") >= sum(e or 0 for e in ends) // 2, F.lit(False))
    return exact_dedup.exact_duplicates(docs.where(upper), docs.where(~upper))
