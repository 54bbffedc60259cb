"""The corpus operators over a folder of landed tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    infilling, main_text, mixing, near_copies, near_vectors, packing, quality_rules, site_quality, spelling,
    token_counts, top_scores, url_filter,
)
from candlewick.sources.tables import read_table


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.fit_urls(url_filter.labelled_by_terms(pages)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece token counts of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, with its site taken into account."""
    return site_quality.classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return top_scores.top_scores(top_scores.quantized(read_table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.rules_from_labels(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule", "n_capitals")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(read_table(spark, folder, "pages"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as hashes of the new text and of the text restored from it."""
    made = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    again = infilling.restored(F.col("output"), F.col("form"))
    return made.withColumn("output_sha256", F.sha2("output", 256)).withColumn("restored_sha256", F.sha2(again, 256)).drop("output")


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the near-duplicates of its label that it is linked to."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The common words of all documents, some damaged by a letter, with the form that each is led to."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"), damage=spelling.DAMAGE)
