"""Toxicity by weak supervision: many small voters, a model of how far to trust them, and a linear classifier.

Voters are word beginnings ("idiot" also finds "idiots"): a short lexicon, and beginnings that occur in toxic labelled
texts but hardly in clean ones. A generative label model estimates each voter's hit rates in both classes and how
voters go together, with the given label as one more fallible voter. Its posterior labels train a logistic regression,
which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.llm.rows import keyed_text, map_texts
from hydrotidy.llm.text_arrays import LETTER, Points, char_classes, chunks, lower_case, span_hashes
from hydrotidy.session import cut_lineage

# Common insults and slurs on a person's worth.
LEXICON = (
    "idiot", "moron", "stupid", "scum", "trash", "loser", "pathetic", "worthless", "disgusting", "clown",
    "imbecile", "retard", "bastard", "filthy", "vermin", "dumb",
)
LENGTHS = range(3, 9)
# Bounds on what training looks at: labelled rows of each class, and voters.
TRAINING_ROWS = 10_000
MOST_VOTERS = 256
LABEL_TRUST = 0.97


def word_beginnings(texts: list[str], lengths: range | list[int] = LENGTHS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the hashes of that many first letters of all long enough words, and each word's text."""
    points = Points(texts)
    starts, sizes = points.spans(char_classes()[points.values] == LETTER)
    low = lower_case()[points.values]
    owner = points.text_of(starts)
    for n in lengths:
        at = sizes >= n
        yield n, span_hashes(low, starts[at], np.full(int(at.sum()), n)) + np.uint64(n), owner[at]


def lexicon_hashes(words: tuple[str, ...] = LEXICON) -> np.ndarray:
    """The hashes ``word_beginnings`` gives for whole lexicon words (cut to the longest length)."""
    found = [h[0] for w in words for n, h, _ in word_beginnings([w[: LENGTHS[-1]]]) if n == min(len(w), LENGTHS[-1])]
    return np.array(found, np.uint64)


class Voters:
    """Hashes of word beginnings; counts their hits in texts."""

    def __init__(self, lengths: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes)
        self.lengths, self.hashes = lengths[order], hashes[order]

    def hits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Text and voter of every hit."""
        where, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(self.hashes):
            for _, hashes, owner in word_beginnings(texts, sorted(set(self.lengths.tolist()))):
                at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
                hit = self.hashes[at] == hashes
                where.append(owner[hit])
                which.append(at[hit])
        return np.concatenate(where), np.concatenate(which)


def find_beginnings(rows: DataFrame, clean_weight: float = 1.0) -> pd.DataFrame:
    """Word beginnings that are much more common in toxic than in clean rows, with both document counts.

    A clean row counts ``clean_weight`` times as much as a toxic one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy(np.int64)
            for start, stop in chunks(texts):
                for n, hashes, owner in word_beginnings(texts[start:stop]):
                    once = pd.DataFrame({"hash": hashes.view(np.int64), "doc": owner}).drop_duplicates()
                    bad = toxic[start:stop][once["doc"]]
                    counts = once.assign(bad=bad, good=1 - bad).groupby("hash")[["bad", "good"]].sum()
                    yield counts.reset_index().assign(size=n)

    counts = rows.select("text", "toxic").mapInPandas(run, "hash long, bad long, good long, size int").groupBy("hash", "size").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    return counts.where((F.col("bad") >= 2) & (F.col("bad") > 20 * clean_weight * F.col("good"))).orderBy(F.desc("bad"), F.desc("size"), "hash").limit(20 * MOST_VOTERS).toPandas()


def choose_voters(candidates: pd.DataFrame, texts_hit: np.ndarray, voter_hit: np.ndarray) -> list[int]:
    """Greedy cover of the toxic texts; among equals the longer beginning, which is the more specific one."""
    if not len(candidates):
        return []
    hits = np.zeros((int(texts_hit.max(initial=-1)) + 1, len(candidates)), bool)
    hits[texts_hit, voter_hit] = True
    open_, chosen = np.full(len(hits), 3), []  # every text may be covered by three voters
    size = candidates["size"].to_numpy()
    while len(chosen) < MOST_VOTERS:
        gain = hits[open_ > 0].sum(axis=0) + size / 100
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        chosen.append(best)
        open_ -= hits[:, best]
    return chosen


def posterior_labels(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, by expectation maximisation over voters and the given labels.

    A silent voter abstains; only the silence of all is evidence. Voters that fire together within the toxic class share
    one vote's weight: each one's evidence is divided by the sum of its correlations. ``weights`` restores the
    classes' shares in all labelled documents.
    """
    quiet = ~votes.any(axis=1)
    p = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    given = np.where(labels == 1, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    for _ in range(rounds):
        bad, good = weights * p, weights * (1 - p)
        rate = [(w @ votes + 0.1) / (w.sum() + 1) for w in (bad, good)]
        centred = (votes - rate[0]) * np.sqrt(bad)[:, None]
        cov = centred.T @ centred
        spread = np.sqrt(np.diag(cov)) + 1e-9
        together = np.abs(cov / spread[:, None] / spread[None, :]).clip(0, 1)
        weight = 1 / np.maximum(1, (together * (together > 0.1)).sum(axis=0))
        fired = np.log(rate[0] / rate[1]) * weight
        silent = np.log((bad @ quiet + 0.1) / (bad.sum() + 1)) - np.log((good @ quiet + 0.1) / (good.sum() + 1))
        prior = np.log((bad.sum() + 1) / (good.sum() + 1))
        new = 1 / (1 + np.exp(-np.clip(prior + given + votes @ fired + quiet * silent, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new
    return p


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Weights (the last one is the constant) of a ridge logistic regression on weighted rows with soft labels, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (weights * (p - y)) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def trusted_voters(votes: np.ndarray, toxic: np.ndarray, clean_weight: float = 1.0) -> np.ndarray:
    """Voters whose toxic texts are too many, and clean ones too few, to be chance among a million beginnings.

    Chance draws from the given rows, so it goes by their own share of toxic ones.
    """
    bad, good = toxic @ votes, (1 - toxic) @ votes
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    return (bad * -np.log(share) > np.log(1e6)) & (bad > 20 * clean_weight * good)


class ToxicityModel:
    """Voters with the weights of the classifier.

    Its features: which voters fire, whether a trusted one does, and how many hits the trusted ones have.
    """

    def __init__(self, voters: Voters, trusted: np.ndarray, weights: np.ndarray):
        self.voters, self.trusted, self.weights = voters, trusted, weights

    @staticmethod
    def sums(count: int, trusted: np.ndarray, text: np.ndarray, voter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two features that count trusted hits."""
        hits = np.bincount(text[trusted[voter]], minlength=count)
        return (hits > 0).astype(float), np.log1p(hits)

    def score(self, texts: list[str]) -> np.ndarray:
        text, voter = self.voters.hits(texts)
        n = len(self.trusted)
        fired, hits = self.sums(len(texts), self.trusted, text, voter)
        total = self.weights[n] * fired + self.weights[n + 1] * hits + self.weights[-1]
        once = np.unique(text * (n + 1) + voter)
        total += np.bincount(once // (n + 1), self.weights[once % (n + 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from up to ``rows`` toxic and ``rows`` clean labelled documents, picked by a hash of their id.

    Rows are weighted so that both classes have the shares that they have in all labels, whatever the sample's are.
    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; other values are left out).
    """
    marked = labels.select(labels["doc_id"].alias("labelled"), labels["toxic"].cast("int").alias("toxic"))
    pick = lambda value: marked.where(F.col("toxic") == value).orderBy(F.xxhash64("labelled"), "labelled").limit(rows)
    # The picked ids are written first: Spark then knows how few they are and need not shuffle the texts.
    picked = cut_lineage(pick(1).unionByName(pick(0)))
    totals = dict(marked.where("toxic in (0, 1)").groupBy("toxic").count().collect())
    stands_for = np.array([max(totals.get(value, 0) / rows, 1.0) for value in (0, 1)])
    clean_weight = float(stands_for[0] / stands_for[1])
    sample = keyed_text(docs).join(picked, F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    found = find_beginnings(sample, clean_weight)
    fixed = lexicon_hashes()
    sizes = np.array([min(len(w), LENGTHS[-1]) for w in LEXICON])
    candidates = Voters(np.concatenate((sizes, found["size"])).astype(int), np.concatenate((fixed, found["hash"].to_numpy(np.int64).view(np.uint64))))
    keep = np.concatenate(([True], np.diff(candidates.hashes) > 0))
    candidates = Voters(candidates.lengths[keep], candidates.hashes[keep])
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in chunks(texts):
                text, voter = shared.value.hits(texts[start:stop])
                hits = pd.Series(voter).groupby(text).agg(list).reindex(range(stop - start))
                yield pd.DataFrame({"toxic": batch["toxic"].iloc[start:stop].array, "voters": [v if isinstance(v, list) else [] for v in hits]})

    votes = sample.mapInPandas(run, "toxic int, voters array<int>").toPandas()
    toxic = votes["toxic"].to_numpy(np.int64)
    n = votes["voters"].map(len).to_numpy(np.int64)
    text = np.repeat(np.arange(len(votes)), n)
    voter = np.concatenate([*votes["voters"], np.zeros(0)]).astype(np.int64)
    bad = toxic[text] == 1
    chosen = np.array(sorted(set(choose_voters(pd.DataFrame({"size": candidates.lengths}), text[bad], voter[bad])) | set(np.flatnonzero(np.isin(candidates.hashes, fixed)))), np.int64)
    number = np.full(len(candidates.hashes), -1)
    number[chosen] = np.arange(len(chosen))
    used = number[voter] >= 0
    text, voter = text[used], number[voter[used]]
    x = np.zeros((len(votes), len(chosen)))
    x[text, voter] = 1
    trusted = trusted_voters(x, toxic, clean_weight)
    weights = np.zeros(len(chosen) + 3)
    if len(votes):
        features = np.column_stack([x, *ToxicityModel.sums(len(x), trusted, text, voter)])
        row_weights = (stands_for / stands_for.min())[toxic]
        weights = fit_logistic(features, posterior_labels(x, toxic, row_weights), row_weights)
    return ToxicityModel(Voters(candidates.lengths[chosen], candidates.hashes[chosen]), trusted, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``score`` (0 to 1). Null and empty texts score like any text without a hit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": rows["doc_id"].array, "score": shared.value.score(rows["text"].tolist())})

    return map_texts(keyed_text(docs, id_col, text_col), work, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")
