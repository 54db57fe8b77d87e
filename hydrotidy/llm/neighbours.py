"""Exact nearest neighbours by inner product: a block matrix join with int8 tiles.

Queries and candidates are dealt into blocks by a hash of their id, and every pair of blocks meets in one task. There
the vectors are rounded to int8 and multiplied; known bounds on the rounding error leave the few pairs that can be
among the nearest, and only these are recomputed in double precision. Each tile hands on its best candidates, which
are merged per query. A tile's memory depends on the block sizes alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null, empty nor zero and has only finite components, as ``vec_id, vector, size``."""
    v = vectors[vector_col].cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector")).where(
        vectors[id_col].isNotNull() & finite & F.exists(v, lambda x: x != 0)
    ).withColumn("size", F.size("vector"))


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, the norms of the rounded rows and the norms of what rounding took away."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1.0
    q = np.rint(x / scale[:, None]).astype(np.int8)
    back = q * scale[:, None]
    return q, scale, np.sqrt((back**2).sum(axis=1)), np.sqrt(((x - back) ** 2).sum(axis=1))


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest candidates of every query (ties to smaller ids), never the query itself."""
    q, qs, qn, qe = quantised(queries)
    c, cs, cn, ce = quantised(candidates)
    wide = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64  # whole numbers stay exact
    product = (q.astype(wide) @ c.T.astype(wide)).astype(np.float64) * qs[:, None] * cs[None, :]
    error = (qe[:, None] * (cn + ce)[None, :] + qn[:, None] * ce[None, :]) * (1 + 1e-9) + 1e-300
    same = query_ids[:, None] == ids[None, :]
    low = np.where(same, -np.inf, product - error)
    kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(query_ids), -np.inf)
    near = (product + error >= kth[:, None]) & ~same
    for i, query in enumerate(query_ids.tolist()):
        left = np.flatnonzero(near[i])
        scores = (candidates[left] * queries[i]).sum(axis=1)
        order = np.lexsort((ids[left], -scores))[:k]
        yield from ((query, int(ids[left[j]]), float(scores[j])) for j in order)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every query row: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``vec_id``. Nearness is the inner product in double precision, ties go to the
    smaller id. Vectors that are null, zero or hold null or non-finite components take no part; vectors of different
    lengths are never compared. Rows that share an id and vector count once. Fewer than ``k`` candidates are all
    returned.
    """
    usable = usable_vectors(vectors, id_col, vector_col).dropDuplicates(["vec_id"])
    total, asked = usable.agg(F.count("*"), F.count_if(is_query)).first()
    q_blocks, c_blocks = -(-asked // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1
    by_id = lambda salt, blocks: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = usable.where(is_query).withColumns({"asks": F.lit(True), "q": by_id(0, q_blocks)}).withColumn("c", every(c_blocks))
    candidates = usable.withColumns({"asks": F.lit(False), "c": by_id(1, c_blocks)}).withColumn("q", every(q_blocks))

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        asks = rows["asks"].to_numpy(bool)
        ids, x = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        asked = np.flatnonzero(asks)
        if len(asked) < len(rows):
            for at in range(0, len(asked), 256):
                part = asked[at : at + 256]
                found += best_in_tile(ids[part], x[part], ids[~asks], x[~asks], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-rows["score"], rows["vec_id"], strict=True))
        return pd.DataFrame({"query_id": rows["query_id"].iloc[0], "rank": range(1, len(best) + 1), "vec_id": [i for _, i in best], "score": [-s for s, _ in best]})

    tiles = queries.unionByName(candidates).groupBy("size", "q", "c").applyInPandas(tile, "query_id long, vec_id long, score double")
    return tiles.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
