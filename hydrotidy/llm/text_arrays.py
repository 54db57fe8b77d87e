"""Whole batches of texts as numpy arrays: character classes, word spans and 64-bit span hashes.

Python loops over words cost a microsecond each; these helpers treat all texts of a batch as one array of code
points, so splitting and hashing cost a few nanoseconds a character. Hashes are position-weighted sums of mixed
code points: two different spans collide with a chance of about 2**-63.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
CODE_POINTS = 0x110000
# Characters worked on at once; bounds a task's memory at about 60 bytes a character.
CHUNK_CHARS = 500_000


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit scrambling of unsigned integers."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def char_hashes() -> np.ndarray:
    """A 64-bit value for every code point."""
    return mix64(np.arange(CODE_POINTS))


@functools.cache
def _weights(size: int) -> np.ndarray:
    return mix64(np.arange(size) + (1 << 40))


def position_weights(size: int) -> np.ndarray:
    """A 64-bit weight for each position in a span; sizes are rounded up so few tables are built."""
    return _weights(1 << max(10, int(size - 1).bit_length()))[:size]


@functools.cache
def char_classes() -> np.ndarray:
    r"""Class of every code point: LETTER (\p{L}), NUMBER (\p{N}), SPACE (\s) or OTHER."""
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, CODE_POINTS)))
    table = np.zeros(CODE_POINTS, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start() : m.end()] = kind
    table[0xD800:0xE000] = OTHER
    return table


@functools.cache
def lower_case() -> np.ndarray:
    """Lower-case code point of every code point that has a single one; others map to themselves."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    for i in range(0x1F000):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def chunks(texts: list[str], max_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Split ``texts`` into ranges of about ``max_chars`` characters; a longer text gets a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


class Points:
    """The code points of several texts in one array, with each text's start (and the end of the last)."""

    def __init__(self, texts: list[str]):
        self.text = "".join(texts)
        self.values = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the maximal runs where ``inside`` holds; runs end where a text ends."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.bounds[1:-1]
        edges = edges[edges < len(inside)]
        first[edges] = inside[edges]
        after = np.flatnonzero(~inside)
        starts = np.flatnonzero(first)
        stops = np.concatenate((after, [len(inside)]))[np.searchsorted(after, starts)]
        if len(starts):
            stops[:-1] = np.minimum(stops[:-1], starts[1:])
        return starts, stops - starts

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text that each position lies in."""
        return np.searchsorted(self.bounds, starts, side="right") - 1


def span_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of every span ``values[start:start+length]``; lengths are at least 1."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    hashed = char_hashes()[values[np.repeat(starts, lengths) + within]]
    hashed *= position_weights(int(lengths.max()))[within]
    return np.add.reduceat(hashed, begins)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``pool[start:start+length]`` over all spans (lengths may be 0)."""
    begins = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - begins, lengths) + np.arange(int(lengths.sum()))]
