"""Pack token sequences into fixed windows by solving for repeat counts of length combinations.

Every document is cut into full windows and a rest. The rests' lengths form a histogram of at most one entry per
length, whatever the number of documents. Combinations of two or three lengths that fill a window exactly are the
columns of a non-negative least-squares problem whose solution says how often to repeat each; rounded, they take most
rests whole. What is left is packed greedily: first into any combination still possible, then cut into power-of-two
pieces, which always tile windows without a gap. The last window's pieces become sequences of a power of two each.

The plan names places by (length, rank among the rests of that length), so documents find theirs without meeting in
one task, even if a third of them share a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.llm.rows import keyed_text
from hydrotidy.llm.text_arrays import chunks
from hydrotidy.llm.word_tokens import ended_documents, library_encoder
from hydrotidy.session import cut_lineage

RANKS = 1 << 44


def combinations(window: int) -> np.ndarray:
    """Pairs and triples of lengths that fill the window; one part of a triple is a multiple of a 32nd of it."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    step = max(1, window // 32)
    triples = {tuple(sorted((a, b, window - a - b), reverse=True)) for a in range(step, window - 1, step) for b in range(1, window - a)}
    return np.array(pairs + sorted(triples), np.int64)


def repeat_counts(columns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often to use each combination."""
    used = (columns > 0).astype(float)
    size = len(histogram)
    cover = lambda x: np.bincount(columns.ravel(), (x[:, None] * used).ravel(), minlength=size)
    v = np.ones(len(columns))
    for _ in range(20):
        v = (cover(v)[columns] * used).sum(axis=1)
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - ((cover(y) - histogram)[columns] * used).sum(axis=1) / (1.05 * norm))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


@dataclass
class Plan:
    """Places of all rests. ``keys`` are ``length * RANKS + first rank``, each with a sequence and an offset.

    Rests of length L from rank ``whole[L]`` on are cut; ``before[b, L]`` counts the pieces of 2**b from shorter
    lengths, ``base[b]`` the ids in larger pieces, and ``tail`` holds the starts of the last, shorter sequences.
    """

    window: int
    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    whole: np.ndarray
    before: np.ndarray
    base: np.ndarray
    first_cut: int
    tail: np.ndarray
    total: int


def plan_windows(histogram: np.ndarray) -> Plan:
    """Plan for ``histogram[length]`` rests of each length below the window, which is the histogram's size."""
    window = len(histogram)
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    columns = combinations(window)
    columns = columns[((columns == 0) | (left[columns] > 0)).all(axis=1)]
    places: list[tuple[int, int, int]] = []
    taken = np.zeros(window, np.int64)
    sequences = 0
    if len(columns):
        wanted = repeat_counts(columns, left)
        order = np.argsort(-wanted, kind="stable")
        for limited in (True, False):
            for j in order:
                parts = Counter(int(n) for n in columns[j] if n)
                n = min(int(left[size]) // times for size, times in parts.items())
                n = min(n, round(wanted[j])) if limited else n
                if n <= 0:
                    continue
                offset = 0
                for size in parts.elements():
                    places.append((size * RANKS + int(taken[size]), sequences, offset))
                    taken[size] += n
                    left[size] -= n
                    offset += size
                sequences += n
    places.sort()
    bits = window.bit_length() - 1
    has = (np.arange(window)[None, :] >> np.arange(bits)[:, None]) & 1
    pieces = has * left[None, :]
    before = np.cumsum(pieces, axis=1) - pieces
    ids = pieces.sum(axis=1) << np.arange(bits)
    base = np.concatenate((np.cumsum(ids[::-1])[::-1][1:], [0]))
    cut = int(ids.sum())
    rest, tail = cut % window, [cut - cut % window]
    for b in reversed(range(bits)):
        if rest >> b & 1:
            tail.append(tail[-1] + (1 << b))
    keys, at, offset = (np.array(c, np.int64) for c in zip(*places, strict=True)) if places else (np.zeros(0, np.int64),) * 3
    return Plan(window, keys, at, offset, taken, before, base, sequences, np.array(tail), sequences + cut // window + len(tail) - 1)


def place_rests(plan: Plan, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start within the rest, length, sequence and offset of every piece of the given rests."""
    whole = ranks < plan.whole[lengths]
    rows = np.flatnonzero(whole)
    keys = lengths[rows] * RANKS + ranks[rows]
    slot = np.searchsorted(plan.keys, keys, side="right") - 1
    out = [(rows, np.zeros_like(rows), lengths[rows], plan.sequences[slot] + keys - plan.keys[slot], plan.offsets[slot])] if len(rows) else []
    for b in range(len(plan.base)):
        rows = np.flatnonzero(~whole & (lengths >> b & 1 == 1))
        size = lengths[rows]
        number = plan.before[b, size] + ranks[rows] - plan.whole[size]
        at = plan.base[b] + (number << b)
        region = np.searchsorted(plan.tail, at, side="right") - 1
        full = at < plan.tail[0]
        sequence = plan.first_cut + np.where(full, at // plan.window, plan.tail[0] // plan.window + region)
        offset = np.where(full, at % plan.window, at - plan.tail[region])
        out.append((rows, size >> (b + 1) << (b + 1), np.full(len(rows), 1 << b), sequence, offset))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def measured(docs: DataFrame, definition: bytes, window: int, end_id: int) -> DataFrame:
    """Per document its number of ids, checksums of every piece it may be cut into, and its rank within its task."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, windows, seen = TaskContext.get().partitionId(), 0, np.zeros(window, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in chunks(texts):
                ids, bounds = ended_documents(library_encoder(shared.value), texts[start:stop], end_id)
                data = memoryview(ids.astype("<u4").tobytes())
                full, whole, cut = [], [], []
                for a, b in zip((4 * bounds[:-1]).tolist(), (4 * bounds[1:]).tolist(), strict=True):
                    rest = b - (b - a) % (4 * window)
                    full.append([zlib.crc32(data[i : i + 4 * window]) for i in range(a, rest, 4 * window)])
                    whole.append(zlib.crc32(data[rest:b]))
                    cut.append(power_pieces(data[rest:b]))
                counts = np.diff(bounds)
                rests, n_full = counts % window, counts // window
                places = pd.Series(rests).groupby(rests).cumcount().to_numpy() + seen[rests]
                seen += np.bincount(rests, minlength=window)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[start:stop].array,
                        "doc_tokens": counts,
                        "task": task,
                        "rest": rests,
                        "place": places,
                        "windows_before": windows + np.cumsum(n_full) - n_full,
                        "full": full,
                        "whole": whole,
                        "cut": cut,
                    }
                )
                windows += int(n_full.sum())

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, doc_tokens long, task int, rest int, place long, windows_before long, full array<long>, whole long, cut array<long>"
    return docs.mapInPandas(run, schema)


def power_pieces(data: memoryview) -> list[int]:
    """Checksums of the pieces of a rest cut at powers of two, the smallest piece (the last one) first."""
    size, at, out = len(data) // 4, len(data), []
    for b in range(size.bit_length()):
        if size >> b & 1:
            out.append(zlib.crc32(data[at - (4 << b) : at]))
            at -= 4 << b
    return out


def pack_documents(
    docs: DataFrame, definition: bytes, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every document is its ids and ``end_id`` (so null and empty texts are one id long). Each id lies in one piece;
    a sequence's pieces leave no gap; every sequence holds ``window`` ids or a smaller power of two. ``window`` must
    be a power of two. Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    rows = cut_lineage(measured(keyed_text(docs, id_col, text_col), definition, window, end_id))
    counts = cut_lineage(rows.groupBy("task", "rest").agg(F.count("*").alias("n"), F.sum(F.size("full")).alias("windows")))
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("ranks_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    tasks = counts.groupBy("task").agg(F.sum("windows").alias("windows"))
    every = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("windows").over(every), F.lit(0)).alias("task_windows"))
    histogram = np.zeros(window, np.int64)
    for size, n in counts.groupBy("rest").agg(F.sum("n")).collect():
        histogram[size] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_windows(histogram))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = plan.value
        for batch in batches:
            rests = batch["rest"].to_numpy(np.int64)
            row, start, length, sequence, offset = place_rests(p, rests, batch["rank"].to_numpy(np.int64)) if len(batch) else [np.zeros(0, np.int64)] * 5
            keep = length > 0
            row, start, length, sequence, offset = row[keep], start[keep], length[keep], sequence[keep], offset[keep]
            whole, cut = batch["whole"].to_numpy(), batch["cut"].tolist()
            bit_rank = [(int(size) & (int(n) - 1)).bit_count() for size, n in zip(rests[row], length, strict=True)]
            crc = [whole[i] if n == rests[i] else cut[i][k] for i, n, k in zip(row, length, bit_rank, strict=True)]
            n_full = batch["full"].map(len).to_numpy(np.int64)
            owner = np.repeat(np.arange(len(batch)), n_full)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_full) - n_full, n_full)
            at = np.concatenate((owner, row))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array.take(at),
                    "start": np.concatenate((nth * p.window, n_full[row] * p.window + start)),
                    "length": np.concatenate((np.full(len(owner), p.window), length)),
                    "ids_crc32": [*(c for row in batch["full"] for c in row), *crc],
                    "doc_tokens": batch["doc_tokens"].to_numpy()[at],
                    "sequence_id": np.concatenate((p.total + batch["first_window"].to_numpy(np.int64)[owner] + nth, sequence)),
                    "offset": np.concatenate((np.zeros(len(owner), np.int64), offset)),
                }
            )

    ranked = rows.join(ranks.select("task", "rest", "ranks_before"), ["task", "rest"]).join(tasks, "task")
    placed = ranked.select(
        "doc_id", "doc_tokens", "rest", (F.col("ranks_before") + F.col("place")).alias("rank"), (F.col("task_windows") + F.col("windows_before")).alias("first_window"), "full", "whole", "cut"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return placed.mapInPandas(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
