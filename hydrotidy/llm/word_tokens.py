r"""Token ids of whole texts, encoding each distinct word once.

The byte-level tokenizers split a text by a fixed pattern and encode every match on its own:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

``piece_starts`` finds those matches for a whole batch at once; ``WordEncoder`` looks each distinct match up in a
cache and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd

from hydrotidy.llm.text_arrays import LETTER, SPACE, Points, char_classes, gather, span_hashes

# Distinct words a worker keeps in each of two generations (about 150 bytes a word). When the new one is full it becomes
# the old one, and only words that are still in use move on.
CACHED_WORDS = 500_000


def piece_starts(points: Points) -> np.ndarray:
    """Positions where the split pattern's matches begin, over all texts of the batch."""
    v = points.values
    n = len(v)
    kind = char_classes()[v]
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    firsts = points.bounds[:-1][np.diff(points.bounds) > 0]
    begins[firsts] = True
    is_first = np.zeros(n + 1, bool)
    is_first[firsts] = True
    is_first[n] = True
    # The last blank before a visible character stands alone or, if it is a plain space, joins that character.
    last_blank = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~is_first[1:n]) if n else np.zeros(0, int)
    begins[last_blank] = True
    begins[last_blank[v[last_blank] == 0x20] + 1] = False
    # English contractions: an apostrophe that begins a match, with the letters after it.
    mark = np.flatnonzero((v == 0x27) & begins)
    mark = mark[mark + 1 < n]
    mark = mark[(kind[mark + 1] == LETTER) & ~is_first[mark + 1]]
    second = v[mark + 1]
    third = np.where((mark + 2 < n) & ~is_first[np.minimum(mark + 2, n)], v[np.minimum(mark + 2, n - 1)], 0)
    one = np.isin(second, [ord(c) for c in "stmd"])
    two = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (second == ord(a)) & (third == ord(b))
    begins[mark[one | two] + 1] = False
    ends = np.concatenate((mark[one] + 2, mark[two] + 3))
    begins[ends[ends < n]] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encodes batches of texts through ``encode``, which gives the ids of each of a list of words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], cached_words: int = CACHED_WORDS):
        self.encode = encode
        self.cached_words = cached_words
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (uint32), and each text's start among them with the end of the last."""
        points = Points(texts)
        if not len(points.values):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = piece_starts(points)
        lengths = np.diff(starts, append=len(points.values))
        codes, distinct = pd.factorize(span_hashes(points.values, starts, lengths))
        at = np.empty(len(distinct), np.int64)
        at[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known
        keys = distinct.tolist()
        if self.older:
            self.known.update((k, self.older[k]) for k in keys if k in self.older and k not in self.known)
        missing = [i for i, k in enumerate(keys) if k not in self.known]
        words = [points.text[a : a + n] for a, n in zip(starts[at[missing]].tolist(), lengths[at[missing]].tolist(), strict=True)]
        for i, ids in zip(missing, self.encode(words) if words else [], strict=True):
            self.known[keys[i]] = array("I", ids).tobytes()
        found = [self.known[k] for k in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), np.uint32)
        counts = sizes[codes]
        ids = gather(pool, (np.cumsum(sizes) - sizes)[codes], counts)
        ends = np.concatenate(([0], np.cumsum(counts)))
        return ids, ends[np.searchsorted(starts, points.bounds)]


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or what TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.cache
def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level models use for each byte: itself, or the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def library_encoder(definition: bytes) -> WordEncoder:
    """One encoder per worker for a byte-level ``tokenizers`` JSON definition.

    Words go straight to the library's BPE model, as the split is already done. Strings of special tokens are ordinary
    text.
    """
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(definition.decode()).model, byte_letters()
    spelled = lambda word: word.encode("utf-8", "surrogatepass").decode("latin-1").translate(letters)
    return WordEncoder(lambda words: ([t.id for t in model.tokenize(spelled(w))] for w in words))


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """A ``tokenizers`` JSON definition (a few megabytes; it travels with the tasks)."""
    with open(os.path.join(tokenizer_folder(folder), name), "rb") as f:
        return f.read()


def ended_documents(encoder: WordEncoder, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids with ``end_id`` after each text, and each text's start among them with the end of the last."""
    ids, bounds = encoder(texts)
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
