"""The operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (backoff_scores, decontamination, filter_audit, language, mixing, near_duplicates, page_text,
                          quality_rules, token_counts, url_filter, vector_search)
from tillroll.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHINGLE_WORDS, DIFFERING_BITS = 3, 2
BENCHMARK_WINDOW = 10


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages have an acceptable address?"""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does each document give to a mix with set source weights?"""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a third of them held out to measure accuracy."""
    return language.identify(read_table(spark, folder, "documents"))


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How usual are each document's word pairs in the corpus?"""
    return backoff_scores.score_documents(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, DIFFERING_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors to every hundredth one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark?"""
    return decontamination.leak_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                       window=BENCHMARK_WINDOW)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens does each document cost?  The vocabulary is found through TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like ordinary text of some language?"""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def audit_quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What does each quality filter remove, whatever the order they run in?"""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
