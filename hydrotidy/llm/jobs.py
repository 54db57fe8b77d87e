"""Corpus jobs by name: each reads its tables under a data root and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotidy.llm import bpe, exact_copies, languages, licenses, mixing, near_copies, neighbours, packing, page_text, token_files, toxicity
from hydrotidy.llm.word_tokens import read_definition
from hydrotidy.operators.joins import join_null_safe

# Documents that score at least this count as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under the data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A fixed fold number for every document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies.exact_copies(table(spark, root, "documents"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks()
    encoded = bpe.decode_ids(bpe.encode_texts(table(spark, root, "documents"), ranks), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return packing.pack_documents(table(spark, root, "documents"), read_definition())


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as grammar-compressed token files, and what these files hold."""
    folder = token_files.write_token_files(table(spark, root, "documents"), read_definition())
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, from models that never saw fold 2 of 4."""
    docs = table(spark, root, "documents")
    found = languages.identify_languages(docs, languages.train_models(docs.where(fold(4) != 2)))
    return found.withColumn("held_out", fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, from labels outside fold 1 of 3."""
    docs = table(spark, root, "documents")
    model = toxicity.train_toxicity(docs, table(spark, root, "labels").where(fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies.near_copies(table(spark, root, "documents"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(table(spark, root, "pages"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and how many of its words the mix takes.

    Sources weigh 1, 2, 3 and so on again, in the order of their names.
    """
    docs = mixing.measured(table(spark, root, "documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    mix, targets = mixing.mix_sources(docs, weights)
    # A document with words is known by its source and the place of its first one.
    taken = mix.groupBy("source", "start").agg(F.sum("n_words").alias("taken")).withColumn("worded", F.lit(True))
    rows = join_null_safe(docs.withColumn("worded", F.col("size") > 0), taken, ["source", "start", "worded"])
    rows = join_null_safe(rows, targets.withColumnRenamed("words", "source_size"), ["source"])
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
