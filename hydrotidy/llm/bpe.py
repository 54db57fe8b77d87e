"""Byte-level BPE without replaying merges: tokens found by an automaton, joined by a memoised neighbour test.

A word's bytes become Latin-1 characters, so that an Aho-Corasick automaton over all tokens gives the longest token
starting at each byte. Encoding takes the longest token whose neighbour on the left is *compatible* (encoding both
together gives just these two) and steps back where none fits. The result is exactly that of merging by rank, in time
linear in the text.
"""

from __future__ import annotations

import base64
import functools
import os

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hydrotidy.llm.rows import keyed_text, map_texts
from hydrotidy.llm.text_arrays import gather
from hydrotidy.llm.word_tokens import WordEncoder, tokenizer_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Neighbour pairs a worker remembers (about 130 bytes each) before it starts anew.
REMEMBERED_PAIRS = 500_000


def token_list(ranks: bytes) -> list[tuple[int, bytes]]:
    """Ranks and tokens of a rank file, in order."""
    return sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))


class BytePairCoder:
    """Encodes single words for a rank file (one base64 token and its rank a line).

    Ranks count up from 0 without gaps, and the 256 single bytes come first.
    """

    def __init__(self, ranks: bytes):
        self.tokens = [token for _, token in token_list(ranks)]
        self.sizes = [len(t) for t in self.tokens]
        self.rank_of = {t: i for i, t in enumerate(self.tokens)}
        self.shorter = [self._longest_proper_prefix(t) for t in self.tokens]
        self.merged: dict[tuple[int, int], int] = {}
        self.left = list(range(len(self.tokens)))
        self.right = list(range(len(self.tokens)))
        self.remembered: dict[int, bool] = {}
        for rank, token in enumerate(self.tokens):
            self._find_halves(rank, token)
        self.remembered.clear()
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()

    def _longest_proper_prefix(self, token: bytes) -> int:
        return next((self.rank_of[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.rank_of), -1)

    def _find_halves(self, rank: int, token: bytes) -> None:
        """The two earlier tokens whose merge makes this one."""
        first = self.shorter[rank]
        while first >= 0:
            second = self.rank_of.get(token[self.sizes[first] :], rank)
            if first < rank and second < rank and self._survives(first, second):
                self.merged[first, second] = rank
                self.left[rank], self.right[rank] = first, second
                return
            first = self.shorter[first]

    def _survives(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` leaves the boundary between them.

        Merges are undone from the latest on. At each step the tokens touching the boundary are ``a`` and ``b``; if
        their own merge ranks before the merge that ended this state, it would have crossed the boundary. Equal ranks
        merge from left to right, so a merge across the boundary comes before one on its right.
        """
        until = len(self.tokens)
        while True:
            if self.merged.get((a, b), until) < until:
                return False
            if a > b:
                if self.right[a] == a:
                    return True
                until, a = a, self.right[a]
            else:
                if self.left[b] == b:
                    return True
                until, b = b + 1, self.left[b]

    def compatible(self, a: int, b: int) -> bool:
        """``_survives``, remembered."""
        key = a << 32 | b
        known = self.remembered.get(key)
        if known is None:
            if len(self.remembered) >= REMEMBERED_PAIRS:
                self.remembered.clear()
            known = self.remembered[key] = self._survives(a, b)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern."""
        data = word.encode("utf-8", "surrogatepass")
        whole = self.rank_of.get(data)
        if whole is not None:
            return [whole]
        end = len(data)
        longest = [0] * end
        for stop, (rank, before) in self.automaton.iter(data.decode("latin-1")):
            longest[stop - before] = rank
        dead = bytearray(end + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while True:
            stop = at + self.sizes[token]
            if not dead[stop] and (not ids or self.compatible(ids[-1], token)):
                ids.append(token)
                if stop == end:
                    return ids
                at, token = stop, longest[stop]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                dead[at] = 1
                token = ids.pop()
                at -= self.sizes[token]


class TokenBytes:
    """The bytes of every token, for decoding."""

    def __init__(self, ranks: bytes):
        tokens = [t for _, t in token_list(ranks)]
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in order, and each id's number of bytes."""
        sizes = self.sizes[ids]
        return gather(self.pool, self.starts[ids], sizes), sizes


@functools.lru_cache(maxsize=2)
def text_encoder(ranks: bytes) -> WordEncoder:
    """An encoder of whole texts, one per worker and rank file."""
    own = BytePairCoder(ranks)
    return WordEncoder(lambda words: map(own.encode_word, words), cached_words=250_000)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file of the tokenizer folder (a megabyte or so; it travels with the tasks)."""
    with open(os.path.join(tokenizer_folder(folder), name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null and empty texts have no ids. Repeated rows give repeated results; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        ids, bounds = text_encoder(shared.value)(rows["text"].tolist())
        cut = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pd.DataFrame({"doc_id": rows["doc_id"].array, "n_tokens": np.diff(bounds), "ids": cut})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(keyed_text(docs, id_col, text_col), work, f"doc_id {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows of ``encode_texts``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        own = TokenBytes(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                counts = rows["n_tokens"].to_numpy(np.int64)
                data, sizes = own.decode(np.frombuffer(b"".join(rows["ids"]), "<u4"))
                ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
                yield rows.assign(decoded=[data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)])

    return encoded.mapInPandas(run, f"{encoded.schema.simpleString()[7:-1].replace(':', ' ')}, decoded binary")
