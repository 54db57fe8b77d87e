"""Prepare a document table for language-model training, stage by stage.

Every stage takes all documents that the one before it kept and returns the ones it keeps, with their columns as they
were; the last one returns packed sequences. Ids tell documents apart: rows that share an id are kept or dropped
together, and rows without an id are always kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotidy.llm import exact_copies, jobs, languages, near_copies, packing, toxicity, word_tokens
from hydrotidy.session import cut_lineage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``dropped``.

    The ids are written first, so Spark knows their size: it broadcasts a small list and shuffles for a large one.
    """
    return docs.join(cut_lineage(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and texts in none of the languages that ``lang`` names."""
    found = languages.identify_languages(docs, languages.train_models(docs))
    return without(docs, found.where("rejected"))


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic texts, by a model learned from the table ``labels``."""
    labels = jobs.table(spark, root, "labels").where(jobs.fold(3) != 1)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return without(docs, scores.where(F.col("score") >= jobs.TOXIC_SCORE))


def no_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of equal texts."""
    return without(docs, exact_copies.exact_copies(docs).where(~F.col("kept")))


def no_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of every group of documents that share four fifths of their runs of five words."""
    groups = near_copies.near_copies(docs, percent=80, words=5)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 1024 ids."""
    return packing.pack_documents(docs, word_tokens.read_definition())


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written before the next reads it."""
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
