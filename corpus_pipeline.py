"""Prepare a training corpus: keep texts in a known language, one of each group of near
duplicates, and none that holds benchmark passages, then mix the sources to their weights.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame with the columns of
``docs``; it is written as Parquet and read again before the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, mixing, near_duplicates
from tillroll.llm.jobs import BENCHMARK_WINDOW, DIFFERING_BITS, SHINGLE_WORDS
from tillroll.session import storage_path
from tillroll.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that no label names go, and those without text in any.

    The model learns from the labels present.  Without any label no language is known,
    and every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.detect(model, F.col("text"))
    return docs.filter((found["lang_pred"] != language.UNDETERMINED) & ~found["foreign"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_of_each(docs, shingle=SHINGLE_WORDS, distance=DIFFERING_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"), window=BENCHMARK_WINDOW)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents occur as often as the mix takes them."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus, made from the ``documents`` table of ``folder``."""
    docs, base = read_table(spark, folder, "documents"), storage_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
