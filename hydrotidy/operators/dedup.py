"""Keep-first deduplication.

``keep_first`` is a ``row_number() == 1`` rank filter.  Rows are dealt out by
their keys before they are ranked.  Left alone, Spark also ranks the rows of
every scan task before the shuffle, and so sorts all that a split holds; a few
megabytes of well compressed lines are millions of rows.  For the same reason
the number of tasks is the session's ``spark.sql.shuffle.partitions``: without
a number, Spark merges tasks by their compressed bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: str = "line_no", extra_order: list[str] | None = None, always: Column | None = None) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order``; nulls are one key value. Rows where ``always`` holds all stay."""
    order_cols = [F.col(order).asc()] + [F.col(c).asc() for c in (extra_order or [])]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stays = F.col("_rn") == 1
    if always is not None:
        stays = stays | always
    return df.repartition(tasks, *keys).withColumn("_rn", F.row_number().over(w)).where(stays).drop("_rn")
