"""Running totals along linked lists that no task could hold.

A list is a table of ``item, next`` in any order. In every round some items join the one before them: an item whose coin
shows heads takes in its successor if that one's coin shows tails, about a quarter of all items. Coins are hashes of item
and round, so an item knows its successor's coin and both find each other by one grouping, without a join. What is left
at last fits one task and is walked there; then the rounds are undone, last one first, and every item gets its total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.session import cut_lineage

# Items that one task walks by itself at the end.
WALKED = 1 << 16


def coin(item: Column, round_: int) -> Column:
    """Heads (0) or tails (1), fixed for an item and a round."""
    return F.xxhash64(F.lit(round_), item).bitwiseAND(F.lit(1).cast("long"))


def walk(items: DataFrame, totals: list[str]) -> DataFrame:
    """Totals before every item of lists that together fit one task."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches) or [pd.DataFrame(columns=names)])
        rows = {item: (follower, values) for item, follower, *values in frame.itertuples(index=False)}
        out = []
        for head in rows.keys() - {follower for follower, _ in rows.values()}:
            before = [0] * len(totals)
            while head in rows:
                out.append((head, *before))
                head, values = rows[head]
                before = [a + b for a, b in zip(before, values, strict=True)]
        yield pd.DataFrame(out, columns=["item", *totals])

    names = ["item", "next", *totals]
    return items.select("item", F.coalesce("next", F.lit(-1)).alias("next"), *totals).coalesce(1).mapInPandas(work, f"item long, {', '.join(f'{t} long' for t in totals)}")


def totals_before(items: DataFrame, totals: list[str], walked: int = WALKED) -> DataFrame:
    """Per ``item``, the sums of the columns ``totals`` over all items before it in its list.

    ``items`` holds ``item, next`` (long, from 0 up) and the totals. The last item of a list has a null ``next``; no two
    items share one, and no list is a ring. An empty table gives an empty result.
    """
    items = cut_lineage(items.select("item", "next", *totals))
    taken: list[DataFrame] = []
    while items.count() > walked:
        heads = F.col("next").isNotNull() & (coin(F.col("item"), len(taken)) == 0) & (coin(F.col("next"), len(taken)) == 1)
        met = items.withColumn("at", F.when(heads, F.col("next")).otherwise(F.col("item"))).withColumn("first", F.col("item") != F.col("at"))
        merged = met.groupBy("at").agg(
            F.max(F.when(F.col("first"), F.col("item"))).alias("into"),
            F.max(F.when(~F.col("first"), F.col("next"))).alias("next"),
            *(F.sum(t).alias(t) for t in totals),
            *(F.sum(F.when(F.col("first"), F.col(t)).otherwise(0)).alias(f"{t}_before") for t in totals),
        )
        merged = cut_lineage(merged)
        taken.append(merged.where("into is not null").select(F.col("at").alias("item"), "into", *(f"{t}_before" for t in totals)))
        items = merged.select(F.coalesce("into", "at").alias("item"), "next", *totals)
    known = cut_lineage(walk(items, totals))
    for part in reversed(taken):
        found = part.join(known.withColumnRenamed("item", "into"), "into")
        known = cut_lineage(known.unionByName(found.select("item", *((F.col(t) + F.col(f"{t}_before")).alias(t) for t in totals))))
    return known
