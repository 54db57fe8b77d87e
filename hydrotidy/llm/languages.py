"""Language identification by interpolated Kneser-Ney character models.

A text becomes its lower-case letters with one mark between words. Each language's model gives every character a
probability after the three before it; the language with the lowest mean surprise wins. The models are tables of all
n-grams that the labelled texts hold. Each distinct n-gram of the documents meets them once, in joins; tasks then keep
the surprises of the documents' most frequent n-grams at hand, and the others are joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.llm.rows import keyed_text, map_texts
from hydrotidy.llm.text_arrays import LETTER, Points, char_classes, chunks, lower_case
from hydrotidy.session import cut_lineage

ORDER = 4
# Surprises (one a language and n-gram) that every task has at hand; it joins the others, so results don't depend on it.
HELD_SURPRISES = 2_000_000
# Distinct n-grams a counting task holds before it hands them on.
HELD_GRAMS = 500_000
# Characters that a task turns into n-grams at once.
CHUNK_CHARS = 400_000
# One labelled text in so many is left out of training when the usual surprise is measured.
LEFT_OUT = 5
# Text lengths are told apart by their power of two; a class of lengths needs so many texts, or borrows from its neighbours.
LENGTH_CLASSES = 32
CLASS_TEXTS = 30


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every character of the letter streams with the three before it in one integer, and its text's index."""
    points = Points(texts)
    if not len(points.values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    letter = char_classes()[points.values] == LETTER
    after = np.zeros_like(letter)
    after[1:] = letter[:-1]
    firsts = points.bounds[:-1]
    after[firsts[firsts < len(after)]] = False
    low = lower_case()[points.values]
    keep = np.flatnonzero(letter | after)
    symbols = np.where(letter, (low ^ (low >> 16)) & 0xFFFF, 0)[keep].astype(np.uint64)
    texts_of = points.text_of(keep)
    within = np.arange(len(keep)) - np.searchsorted(texts_of, texts_of)
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(within[back:] >= back, symbols[:-back], 0).astype(np.uint64) << np.uint64(16 * back)
    return grams, texts_of


@dataclass
class CountTables:
    """What interpolated Kneser-Ney estimates need, for n-grams of 1 to ``ORDER`` characters.

    ``grams`` has ``size, lang, gram, n``, where ``n`` counts places at the highest order and distinct characters before
    the n-gram below it. ``discounts`` has a number per size and language, ``unseen`` the probability of new characters.
    """

    grams: DataFrame
    discounts: np.ndarray
    unseen: np.ndarray


@dataclass
class LanguageModels:
    """The languages' count tables, with what is usual for a text's mean surprise, by language and length class.

    ``high`` is what 99 of 100 texts stay below, ``spread`` their standard deviation and ``texts`` how many were measured.
    """

    names: list[str]
    tables: CountTables | None
    high: np.ndarray
    spread: np.ndarray
    texts: np.ndarray


def count_grams(rows: DataFrame) -> DataFrame:
    """Counts of packed n-grams by group (``part, gram, n``) over all rows of ``text, part``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.Series | None = None
        for batch in batches:
            codes, parts = pd.factorize(batch["part"])
            texts = batch["text"].tolist()
            for start, stop in chunks(texts, CHUNK_CHARS):
                grams, owner = letter_grams(texts[start:stop])
                of = codes[start:stop][owner]
                new = [pd.Series(grams[of == i].view(np.int64)).value_counts(sort=False) for i in range(len(parts))]
                new = pd.concat(new, keys=parts, names=["part", "gram"])
                held = new if held is None else pd.concat([held, new]).groupby(level=[0, 1]).sum()
                if len(held) > HELD_GRAMS:
                    yield held.rename("n").reset_index()
                    held = None
        if held is not None and len(held):
            yield held.rename("n").reset_index()

    return rows.mapInPandas(run, "part int, gram long, n long").groupBy("part", "gram").agg(F.sum("n").alias("n"))


def last_characters(size: int) -> Column:
    """The last ``size`` characters of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1 if size < ORDER else -1))


def count_tables(counts: DataFrame, languages: int) -> CountTables:
    """Tables for all orders from the counts ``lang, gram, n`` of the highest one."""
    # Below the highest order an n-gram counts the distinct n-grams that are one character longer and end in it.
    ends = F.array(*(F.struct(F.lit(size).alias("size"), last_characters(size).alias("gram"), last_characters(size + 1).alias("longer")) for size in range(1, ORDER)))
    shorter = counts.select("lang", F.inline(ends)).distinct().groupBy("size", "lang", "gram").agg(F.count("*").alias("n"))
    grams = counts.select(F.lit(ORDER).alias("size"), "lang", "gram", "n").unionByName(shorter)
    grams = cut_lineage(grams)
    discounts, symbols = np.full((ORDER + 1, languages), 0.5), np.zeros(languages)
    for row in grams.groupBy("size", "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"), F.count("*").alias("kinds")).collect():
        if row.once and row.twice:
            discounts[row["size"], row.lang] = row.once / (row.once + 2 * row.twice)
        if row["size"] == 1:
            symbols[row.lang] = row.kinds
    return CountTables(grams, discounts, 1 / (symbols + 1000))


def estimates(discounts: np.ndarray) -> Column:
    """Probabilities by language from ``counts``, ``contexts`` and the shorter n-gram's probabilities ``lower``."""
    cuts = F.array(*map(F.lit, discounts.tolist()))

    def estimate(lower: Column, lang: Column) -> Column:
        context = F.col("contexts")[lang]
        own = F.greatest(F.coalesce(F.col("counts")[lang]["n"], F.lit(0)) - cuts[lang], F.lit(0.0))
        return F.coalesce((own + cuts[lang] * context["kinds"] * lower) / context["total"], lower)

    return F.transform("lower", estimate)


def gram_surprises(wanted: DataFrame, tables: CountTables) -> DataFrame:
    """``wanted`` (distinct ``gram``, and ``n``) with ``surprise``: that of the last character after the others, by language.

    Goes from single characters to whole n-grams, so that a key meets at most as many rows as there are characters.
    """
    below = None
    for size in range(1, ORDER + 1):
        level = tables.grams.where(F.col("size") == size)
        by_language = lambda *cols: F.map_from_entries(F.collect_list(F.struct("lang", F.struct(*cols))))
        counts = level.groupBy("gram").agg(by_language("n").alias("counts"))
        context = F.shiftrightunsigned("gram", 16)
        contexts = level.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        contexts = contexts.groupBy("context").agg(by_language("total", "kinds").alias("contexts"))
        known = wanted.select(last_characters(size).alias("gram")).distinct().withColumn("context", context)
        known = known.join(counts, "gram", "left").join(contexts, "context", "left")
        if below is None:
            known = known.withColumn("lower", F.array(*map(F.lit, tables.unseen.tolist())))
        else:
            known = known.withColumn("suffix", last_characters(size - 1)).join(below, "suffix")
        # One plan a level: a single plan over all levels would be planned anew after each of its many stages.
        below = cut_lineage(known.select(F.col("gram").alias("suffix"), estimates(tables.discounts[size]).alias("lower")))
    return wanted.join(below, F.col("gram") == F.col("suffix")).select("gram", "n", F.transform("lower", lambda p: -F.log(p)).alias("surprise"))


def text_surprises(texts: DataFrame, tables: CountTables) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, size, total``, its characters and the sum of their surprises by language."""
    languages = len(tables.unseen)
    wanted = cut_lineage(count_grams(texts.select("text", F.lit(0).alias("part"))).select("gram", "n"))
    surprises = cut_lineage(gram_surprises(wanted, tables))
    top = surprises.orderBy(F.desc("n"), "gram").limit(max(1, HELD_SURPRISES // languages)).select("gram", "surprise").toArrow()
    keys = top["gram"].to_numpy()
    order = np.argsort(keys)
    values = top["surprise"].combine_chunks().flatten().to_numpy().reshape(len(keys), languages)
    shared = texts.sparkSession.sparkContext.broadcast((keys[order], values[order].T.copy()))

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        keys, values = shared.value
        grams, owner = letter_grams(rows["text"].tolist())
        codes, distinct = pd.factorize(grams.view(np.int64))
        at = np.searchsorted(keys, distinct).clip(max=max(len(keys) - 1, 0))
        held = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
        total = np.zeros((len(rows), languages))
        for i in range(languages if held.any() else 0):
            total[:, i] = np.bincount(owner, np.where(held, values[i][at], 0)[codes], len(rows))
        other = ~held[codes]
        ends = np.searchsorted(owner[other], np.arange(1, len(rows)))
        return pd.DataFrame(
            {"doc_id": rows["doc_id"].array, "size": np.bincount(owner, minlength=len(rows)), "total": list(total), "others": np.split(distinct[codes[other]], ends)}
        )

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = map_texts(texts.select("doc_id", "text"), work, f"doc_id {kind}, size long, total array<double>, others array<long>", CHUNK_CHARS)
    # Written with its row numbers, which would change if a task ran again.
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    shared.destroy()
    others = found.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times")).join(surprises, "gram")
    others = others.groupBy("row").agg(F.array(*(F.sum(F.col("times") * F.col("surprise")[i]) for i in range(languages))).alias("more"))
    total = F.when(F.col("more").isNull(), F.col("total")).otherwise(F.zip_with("total", "more", lambda a, b: a + b))
    return found.join(others, "row", "left").select("doc_id", "size", total.alias("total"))


def length_class(size: np.ndarray) -> np.ndarray:
    """The power of two below each length."""
    return np.log2(np.maximum(size, 1)).astype(int).clip(max=LENGTH_CLASSES - 1)


def usual_surprise(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``high``, ``spread`` and ``texts`` for each length class, from each class's number, sum, sum of squares and high.

    A class with few texts takes in its neighbours. The spread of longer texts is widened as if characters were
    independent, which is the most that it can grow for shorter ones.
    """
    n, total, squares, highs = sums
    mean = total / np.maximum(n, 1)
    variance = np.maximum(squares / np.maximum(n, 1) - mean**2, 0)
    high, spread, texts = np.zeros((3, LENGTH_CLASSES))
    away = np.arange(LENGTH_CLASSES)
    for c in range(LENGTH_CLASSES):
        reach = next((r for r in range(LENGTH_CLASSES) if n[abs(away - c) <= r].sum() >= CLASS_TEXTS), LENGTH_CLASSES)
        weight = np.where(abs(away - c) <= reach, n, 0)
        texts[c] = weight.sum()
        if texts[c] > 1:
            high[c] = highs[weight > 0].max()
            usual = weight @ mean / texts[c]
            widened = variance * 2.0 ** np.maximum(away - c, 0)
            spread[c] = np.sqrt(weight @ (widened + (mean - usual) ** 2) / (texts[c] - 1))
    return high, spread, texts


def train_models(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModels:
    """Models from all n-grams of every row that has a language.

    The usual surprise of a language's texts is measured on texts that a second set of models has not seen.
    """
    rows = labelled.select(F.coalesce(labelled[text_col], F.lit("")).alias("text"), labelled[lang_col].cast("string").alias("name")).where("name is not null")
    names = sorted(r.name for r in rows.select("name").distinct().collect())
    sums = np.zeros((len(names), 4, LENGTH_CLASSES))
    tables = None
    if names:
        left_out = F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0
        lang = (F.array_position(F.array(*map(F.lit, names)), F.col("name")) - 1).cast("int")
        rows = rows.select("text", lang.alias("lang"), left_out.alias("left_out"))
        counts = cut_lineage(count_grams(rows.select("text", (2 * F.col("lang") + F.col("left_out").cast("int")).alias("part"))))
        counts = counts.select((F.col("part") / 2).cast("int").alias("lang"), (F.col("part") % 2 == 1).alias("left_out"), "gram", "n")
        tables = count_tables(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), len(names))
        seen = count_tables(counts.where(~F.col("left_out")).select("lang", "gram", "n"), len(names))
        new = text_surprises(rows.where("left_out").select(F.col("lang").alias("doc_id"), "text"), seen).where("size > 0")
        new = new.select(F.col("doc_id").alias("lang"), F.least(F.floor(F.log2("size")), F.lit(LENGTH_CLASSES - 1)).alias("length"), (F.col("total")[F.col("doc_id")] / F.col("size")).alias("mean"))
        measures = [F.count("*"), F.sum("mean"), F.sum(F.col("mean") ** 2), F.percentile_approx("mean", 0.99)]
        for lang, length, *found in new.groupBy("lang", "length").agg(*measures).collect():
            sums[lang, :, length] = found
    high, spread, texts = np.array([usual_surprise(s) for s in sums]).reshape(-1, 3, LENGTH_CLASSES).transpose(1, 0, 2)
    return LanguageModels(names, tables, high, spread, texts)


def surprise_limits(models: LanguageModels, reject: float) -> np.ndarray:
    """The highest mean surprise by language and length class that is still usual.

    ``reject`` spreads above ``high``, and more where few texts were measured (Student's distribution after Wallace). Fewer than three
    texts give no limit.
    """
    free = np.maximum(models.texts - 1, 1)
    wide = np.sqrt(free * np.expm1((reject * (8 * free + 3) / (8 * free + 1)) ** 2 / free))
    return np.where(models.texts < 3, np.inf, models.high + wide * models.spread * np.sqrt(1 + 1 / np.maximum(models.texts, 1)))


def identify_languages(docs: DataFrame, models: LanguageModels, reject: float = 3.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, lang_pred, score, rejected``.

    Null texts and texts without a letter are ``und`` with score 0 and rejected. A text is also rejected when its mean
    surprise lies more than ``reject`` spreads above what is usual for texts of its length in the best language: it is
    in none of the known languages. Repeated rows give repeated results. Without models every row is ``und``
    and only texts without a letter are rejected. An empty table gives an empty result.
    """
    texts = keyed_text(docs, id_col, text_col)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    if not models.names:

        def unknown(rows: pd.DataFrame) -> pd.DataFrame:
            size = np.bincount(letter_grams(rows["text"].tolist())[1], minlength=len(rows))
            return pd.DataFrame({"doc_id": rows["doc_id"].array, "lang_pred": "und", "score": 0.0, "rejected": size == 0})

        return map_texts(texts, unknown, schema)
    names, limits = np.array(models.names, object), surprise_limits(models, reject)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            size = rows["size"].to_numpy()
            n, has = size.clip(1), size > 0
            entropy = np.stack(rows["total"].to_numpy()) / n[:, None]
            best, low = entropy.argmin(axis=1), entropy.min(axis=1)
            share = 1 / np.exp((low[:, None] - entropy) * np.minimum(n, 30)[:, None]).sum(axis=1)
            rejected = ~has | (low > limits[best, length_class(n)])
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "lang_pred": np.where(has, names[best], "und"), "score": np.where(has, share, 0), "rejected": rejected})

    return text_surprises(texts, models.tables).mapInPandas(decide, schema)
