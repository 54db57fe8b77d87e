r"""Exact duplicates by merging sorted digest runs up a tree, in DataFrame operations only.

Each scan partition forms a run: its distinct text digests with their smallest id and row count. In every round,
``fan_in`` neighbouring runs meet, sorted by digest, and are merged into one, keeping the smallest id and adding up
the counts; after ``log(runs)`` rounds one run remains. A digest that a third of all rows share enters each merge at
most ``fan_in`` times. The result goes back down the same way: first to the runs, then to their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.session import cut_lineage

# A run of white space that isn't already a single space.
ODD_SPACE = r"(?:[\x09-\x0D]|\x20(?=[\x20\x09-\x0D]))[\x20\x09-\x0D]*"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 and length of every text with white space runs made one space, and the scan partition it came from."""
    text = F.regexp_replace(F.coalesce(docs[text_col].cast("string"), F.lit("")), ODD_SPACE, " ")
    return docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.spark_partition_id().alias("run")).select(
        "doc_id", "run", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size")
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: runs ``fan_in * k`` up to ``fan_in * (k + 1) - 1`` become run ``k``.

    The smallest id travels as a struct, which Spark can't keep in a hash table: it merges the runs in the order of their
    digests, holding one digest at a time, however many there are.
    """
    met = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
    smallest = F.min(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id")))
    merged = met.groupBy("run", "digest", "size").agg(smallest.alias("smallest"), F.sum("group_size").alias("group_size"))
    return merged.select("run", "digest", "size", "smallest.keep_id", "group_size")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after white space runs become one space; null counts as empty. Digests are trusted
    only together with the text's length in bytes. Of each group the smallest id is kept; rows that repeat that id
    are all marked as kept. A null id is never kept and never represents others unless all ids of its group are null.
    An empty table gives an empty result.
    """
    digests = cut_lineage(text_digests(docs, id_col, text_col))
    first = merge_runs(digests.select("run", "digest", "size", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")), 1)
    top = digests.agg(F.max("run")).first()[0] or 0
    merged = merge_runs(first, fan_in)
    while top >= fan_in:
        top //= fan_in
        merged = merge_runs(merged, fan_in)
    to_runs = first.select("run", "digest", "size").join(merged.drop("run"), ["digest", "size"])
    return digests.join(to_runs, ["run", "digest", "size"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
