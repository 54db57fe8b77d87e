"""Token-id files compressed by a grammar, in document order, with access to single documents.

Documents are sorted by id, encoded, and written in blocks. In each block the most frequent pairs of neighbouring ids
are replaced by new symbols, again and again (Re-Pair, many pairs a round). A block keeps its rules and how many ids
each stands for, so a document is decoded from its own symbols alone. A pair never crosses the end of a document.

A block is a little-endian byte string: the magic ``RPG1``; five unsigned 32-bit counts (documents, symbols in use,
rules, sequence length, bytes per sequence entry); then arrays of unsigned 32-bit integers: each document's number of
sequence entries, the symbols in use, the two symbols of every rule, the ids every rule stands for; then the sequence
as indexes into the symbols in use. Symbols from ``FIRST_RULE`` on are rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotidy.llm.rows import keyed_text
from hydrotidy.llm.text_arrays import chunks, gather
from hydrotidy.llm.word_tokens import ended_documents, library_encoder
from hydrotidy.session import cut_lineage, ensure_checkpoint_dir

MAGIC = b"RPG1"
FIRST_RULE = 1 << 24
ROUNDS = 8
RULES_A_ROUND = 4096
LEAST_USES = 8


def frequent_places(symbols: np.ndarray) -> np.ndarray:
    """Where pairs begin that may occur ``LEAST_USES`` times, among them all that do.

    Pairs are counted by a short hash. That is much faster than telling them apart, which most pairs then don't need.
    """
    hashes = (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(14)
    return np.flatnonzero(np.bincount(hashes)[hashes] >= LEAST_USES)


def replace_pairs(symbols: np.ndarray, last: np.ndarray, next_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: give the most frequent pairs new symbols. Returns the new sequence, its document ends and the rules.

    Where two chosen pairs overlap, the more frequent one is replaced; of equal ones, the first.
    """
    none = np.zeros((0, 2), np.uint32)
    if len(symbols) < 2:
        return symbols, last, none
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    often = frequent_places(symbols)
    codes, pairs = pd.factorize(keys[often])
    inside = ~last[often]
    uses = np.bincount(codes[inside], minlength=len(pairs))
    top = np.flatnonzero(uses >= LEAST_USES)
    top = top[np.argsort(-uses[top], kind="stable")][:RULES_A_ROUND]
    rank = np.full(len(pairs), len(pairs), np.int32)
    rank[top] = np.arange(len(top))
    here = np.full(len(keys), len(pairs), np.int32)
    here[often] = np.where(inside, rank[codes], len(pairs))
    first = here < len(pairs)
    first[1:] &= here[1:] < here[:-1]
    first[:-1] &= here[:-1] <= here[1:]
    at = np.flatnonzero(first)
    kept = np.flatnonzero(np.bincount(here[at], minlength=len(top)) >= LEAST_USES // 2)
    if not len(kept):
        return symbols, last, none
    number = np.full(len(top) + 1, -1, np.int64)
    number[kept] = np.arange(len(kept))
    at = at[number[here[at]] >= 0]
    out = symbols.copy()
    out[at] = next_rule + number[here[at]]
    stays = np.ones(len(symbols), bool)
    stays[at + 1] = False
    ends = last.copy()
    ends[at] = last[at + 1]
    chosen = pairs[top[kept]]
    rules = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    return out[stays], ends[stays], rules


def rule_expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that all rules stand for, one after the other, and how many each has."""
    symbols, sizes = rules.reshape(-1), np.full(len(rules), 2, np.int64)
    while (nested := symbols >= FIRST_RULE).any():
        width = 1 + nested.astype(np.int64)
        owner = np.repeat(np.arange(len(rules)), sizes)
        grown = np.repeat(symbols, width)
        first = np.cumsum(width) - width
        grown[first[nested]] = rules[symbols[nested] - FIRST_RULE, 0]
        grown[first[nested] + 1] = rules[symbols[nested] - FIRST_RULE, 1]
        symbols, sizes = grown, np.bincount(owner, weights=width, minlength=len(rules)).astype(np.int64)
    return symbols, sizes


def pack_block(ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """Compress the documents ``ids[bounds[i]:bounds[i + 1]]``, none of them empty, into one block."""
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[bounds[1:] - 1] = True
    rules = np.zeros((0, 2), np.uint32)
    for _ in range(ROUNDS):
        size = len(symbols)
        symbols, last, new = replace_pairs(symbols, last, FIRST_RULE + len(rules))
        rules = np.concatenate((rules, new))
        if len(symbols) > 0.99 * size:
            break
    codes, used = pd.factorize(symbols)
    ends = np.flatnonzero(last) + 1
    width = 2 if len(used) <= 1 << 16 else 4
    head = np.array([len(ends), len(used), len(rules), len(codes), width], "<u4")
    parts = (head, np.diff(ends, prepend=0), used, rules, rule_expansions(rules)[1])
    return MAGIC + b"".join(p.astype("<u4").tobytes() for p in parts) + codes.astype(f"<u{width}").tobytes()


class Block:
    """A block read back; ``document`` decodes one document, ``all_ids`` every one."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token block")
        documents, used, rules, length, width = np.frombuffer(data, "<u4", 5, 4).tolist()
        at = 24

        def take(count: int) -> np.ndarray:
            nonlocal at
            at += 4 * count
            return np.frombuffer(data, "<u4", count, at - 4 * count)

        self.bounds = np.concatenate(([0], np.cumsum(take(documents).astype(np.int64))))
        symbols, pairs, sizes = take(used), take(2 * rules).reshape(-1, 2), take(rules).astype(np.int64)
        self.codes = np.frombuffer(data, f"<u{width}", length, at)
        expanded, _ = rule_expansions(pairs)
        terminal = symbols < FIRST_RULE
        self.pool = np.concatenate((expanded, symbols[terminal]))
        self.sizes = np.ones(used, np.int64)
        self.starts = np.empty(used, np.int64)
        self.starts[terminal] = len(expanded) + np.arange(int(terminal.sum()))
        which = symbols[~terminal] - FIRST_RULE
        self.sizes[~terminal] = sizes[which]
        self.starts[~terminal] = (np.cumsum(sizes) - sizes)[which]

    def document(self, i: int) -> np.ndarray:
        codes = self.codes[self.bounds[i] : self.bounds[i + 1]]
        return gather(self.pool, self.starts[codes], self.sizes[codes])

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Every id in order, and each document's start among them with the end of the last."""
        sizes = self.sizes[self.codes]
        return gather(self.pool, self.starts[self.codes], sizes), np.concatenate(([0], np.cumsum(sizes)))[self.bounds]


def write_token_files(
    docs: DataFrame, definition: bytes, folder: str | None = None, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Encode all documents in ascending id order and write them as blocks; returns the folder.

    Each text is followed by ``end_id``, so null and empty texts hold that id alone; null ids come first. Repeated
    rows are written as often as they occur. Without ``folder`` a new one in the session's checkpoint folder is used.
    """
    spark = docs.sparkSession
    folder = folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in chunks(texts):
                ids, bounds = ended_documents(library_encoder(shared.value), texts[start:stop], end_id)
                yield pd.DataFrame(
                    {"shard": [shard], "block": [block], "n_ids": [len(ids)], "doc_ids": [batch["doc_id"].iloc[start:stop].tolist()], "data": [pack_block(ids, bounds)]}
                )
                block += 1

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = keyed_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, f"shard int, block int, n_ids long, doc_ids array<{kind}>, data binary").write.parquet(folder)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of blocks: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers and include the end id.
    """
    blocks = spark.read.parquet(folder)
    order = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("first")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(name="Row"):
                ids, bounds = Block(row.data).all_ids()
                cut = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.first + bounds[:-1], "n_tokens": np.diff(bounds), "ids": cut})

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    placed = blocks.join(offsets, ["shard", "block"]).select("doc_ids", "data", "first")
    return placed.mapInPandas(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
