"""Licence notices in texts: known phrases word by word, and notices that reword a template.

A template matches a window of words that contains at least a given share of its distinct words, in its order. Windows run
over line breaks and leave room for a few added words, so neither wrapping nor the text's length matters. This is an exact
set-similarity join: words are ordered by how often the corpus uses them, rarest first, and a window that reaches the share
must contain one of a template's first few words (prefix), within reach of the others (length). Of these windows only those
count that hold the words in the template's order (position), so words scattered over a sentence make no notice.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.llm.rows import keyed_text, map_texts
from hydrotidy.llm.text_arrays import Points, chunks, span_hashes

# Phrases whose presence alone tells the licence.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Usual short notices, by label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "This library is free software under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
)
CONTAINMENT = 0.9
# Words that may be added to a template, for each of its words; two at least.
ADDED = 1.25


class Words:
    """The words of several texts: ASCII letters in lower case, digits and all characters beyond ASCII."""

    def __init__(self, texts: list[str]):
        points = Points(texts)
        v = points.values
        low = np.where((v >= 65) & (v <= 90), v + 32, v)
        inside = (low >= 0x80) | ((low >= 48) & (low <= 57)) | ((low >= 97) & (low <= 122))
        starts, lengths = points.spans(inside)
        self.hashes = span_hashes(low, starts, lengths)
        self.text = points.text_of(starts)
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))


def word_hashes(text: str) -> list[int]:
    """Hashes of one text's words, in order."""
    return Words([text]).hashes.tolist()


def count_words(docs: DataFrame, words: list[int]) -> dict[int, int]:
    """How often each of a few given words occurs in all texts of ``docs`` (``doc_id, text``)."""
    wanted = np.unique(np.array(words, np.uint64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in chunks(texts):
                hashes = Words(texts[start:stop]).hashes
                at = np.searchsorted(wanted, hashes).clip(max=len(wanted) - 1)
                total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        yield pd.DataFrame({"word": np.arange(len(wanted)), "n": total})

    counts = docs.select("text").mapInPandas(run, "word int, n long").groupBy("word").agg(F.sum("n")).collect()
    found = dict(counts)
    return {int(w): found.get(i, 0) for i, w in enumerate(wanted)}


def in_order(window: list[int], places: dict[int, list[int]]) -> int:
    """How many distinct words of a template a window holds in the template's order.

    ``places`` has each word's places in the template, last one first: the longest rising series of places is sought.
    """
    ends: list[int] = []
    for word in window:
        for place in places.get(word, ()):
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
    return min(len(ends), len(places))


class Templates:
    """Templates as word sets in corpus order, rarest first."""

    def __init__(self, templates: tuple[tuple[str, str], ...], counts: dict[int, int], share: float, added: float):
        self.words = np.array(sorted(counts), np.uint64)
        place = {w: i for i, w in enumerate(self.words.tolist())}
        self.labels = [label for label, _ in templates]
        texts = [word_hashes(text) for _, text in templates]
        self.sets = [[place[w] for w in sorted(set(t), key=lambda w: (counts[w], w))] for t in texts]
        self.least = [math.ceil(share * len(s)) for s in self.sets]
        self.window = [len(t) + max(2, int(added * len(t))) for t in texts]
        self.orders = [{w: [i for i, x in enumerate(t) if x == w][::-1] for w in set(t)} for t in texts]

    def matches(self, words: Words) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each template found: its label, and text and containment of every window that reaches the share."""
        if not len(self.words):
            return
        at = np.searchsorted(self.words, words.hashes).clip(max=len(self.words) - 1)
        found = np.flatnonzero(self.words[at] == words.hashes)
        which = at[found]
        by_word = np.argsort(which, kind="stable")
        places = np.split(found[by_word], np.searchsorted(which[by_word], np.arange(1, len(self.words))))
        for label, members, least, window, order in zip(self.labels, self.sets, self.least, self.window, self.orders, strict=True):
            first = np.sort(np.concatenate([places[w] for w in members[: len(members) - least + 1]] or [found[:0]]))
            if not len(first):
                continue
            starts = np.sort(np.concatenate([places[w] for w in members]))
            ends = np.minimum(starts + window, words.first[words.text[starts] + 1])
            near = np.searchsorted(first, starts) < np.searchsorted(first, ends)
            starts, ends = starts[near], ends[near]
            common = sum((np.searchsorted(places[w], starts) < np.searchsorted(places[w], ends)).astype(int) for w in members)
            reached = np.flatnonzero(common >= least)
            held = np.array([in_order(words.hashes[a:b].tolist(), order) for a, b in zip(starts[reached], ends[reached], strict=True)], int)
            reached, held = reached[held >= least], held[held >= least]
            yield label, words.text[starts[reached]], np.minimum(held, len(members)) / len(members)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = CONTAINMENT,
    added: float = ADDED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places where a phrase's words stand one after the other; ``first_word`` and ``last_word`` are
    the smallest and largest word numbers (from 0) where one starts, or null. ``labels`` adds those of the templates.
    ``score`` is 1 with a phrase, else the best containment of a matching template, else 0. Null and empty texts have
    no words. Repeated rows give repeated results. An empty table gives an empty result. ``added`` limits how many words
    a notice may have between those of its template, as a share of them.
    """
    texts = keyed_text(docs, id_col, text_col)
    known = Templates(templates, count_words(texts, [w for _, t in templates for w in word_hashes(t)]), containment, added)
    sought = [(word_hashes(phrase), label) for phrase, label in phrases.items()]

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        words = Words(rows["text"].tolist())
        h, n = words.hashes, len(rows)
        base: list[set[str]] = [set() for _ in range(n)]
        more: list[set[str]] = [set() for _ in range(n)]
        score = np.zeros(n)
        places = [np.zeros(0, np.int64)]
        for phrase, label in sought:
            at = np.flatnonzero(h == np.uint64(phrase[0]))
            at = at[at + len(phrase) <= len(h)]
            for i, word in enumerate(phrase[1:], 1):
                at = at[h[at + i] == np.uint64(word)]
            at = at[words.text[at] == words.text[at + len(phrase) - 1]]
            places.append(at)
            for doc in np.unique(words.text[at]):
                base[doc].add(label)
        for label, owners, shares in known.matches(words):
            np.maximum.at(score, owners, shares)
            for doc in np.unique(owners):
                more[doc].add(label)
        at = np.sort(np.concatenate(places))
        owner = words.text[at]
        count = np.bincount(owner, minlength=n)
        ends = np.cumsum(count)
        has = count > 0
        first, last = (pd.array([None] * n, dtype="Int64") for _ in range(2))
        first[has] = (at - words.first[owner])[(ends - count)[has]]
        last[has] = (at - words.first[owner])[ends[has] - 1]
        join = lambda labels: ",".join(sorted(labels))
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].array,
                "n_words": np.diff(words.first),
                "n_base": count,
                "first_word": first,
                "last_word": last,
                "base_labels": [join(b) for b in base],
                "labels": [join(b | m) for b, m in zip(base, more, strict=True)],
                "score": np.where(has, 1.0, score),
            }
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(texts, work, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
