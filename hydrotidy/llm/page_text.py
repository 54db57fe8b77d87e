"""Main text of web pages by deducing each site's template.

Pages of one host are filled in from a template, so the template's elements occur equally often on every page. For each
host the elements (by their path of containers) are grouped into classes with the same occurrence vector, compared by
a hash over all pages. Elements of a class that occurs once a page, and whose containers do so too, make up the
template; what lies between them are its slots. The article's slots are the text; menus, adverts and the like are not.
Text that at least half of a host's pages repeat before or after an article is part of the template too, unless it makes
up most of the article: then the pages are versions of one.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.llm.text_arrays import mix64
from hydrotidy.session import cut_lineage

CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table figure details dialog noscript template".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr figcaption address summary".split())
NOT_TEXT = frozenset("head nav header footer aside form noscript template dialog script style title button select datalist textarea svg iframe object canvas".split())
UNPARSED = frozenset("script style title button select datalist textarea svg iframe object canvas".split())
# A layout's name on these says what the page has, not what they are.
PAGE_PARTS = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark what is not the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?|popup|"
    r"promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])"
)
# Salts that spread one host's pages over tasks when they meet their template.
SALTS = 64


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the path of containers around it.

    A path joins element names with their class and id (digits dropped). An element that never is text is marked with a
    leading ``!``; one that is text only if it holds the article, such as a form around the page, with ``?``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, str]] = []
        self.opened: dict[str, int] = defaultdict(int)
        self.blocks: list[tuple[str, str]] = []
        self.headings: set[int] = set()
        self.block = self.marked = ""
        self.words: list[str] = []
        self.hidden: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def where(self) -> str:
        return "/".join(mark for _, mark in self.path)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            if self.block in HEADINGS:
                self.headings.add(len(self.blocks))
            self.blocks.append((self.where() + self.marked, text))
        self.block = self.marked = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNPARSED:
            self.hidden.append(tag)
        elif tag in BLOCKS:
            self.end_block()
            given = dict(attrs)
            names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
            self.block = tag
            if tag not in CONTAINERS:
                self.marked = "/!" if names and tag not in HEADINGS and MARKS.search(names) else ""
            else:
                mark = re.sub(r"[\d/!?]+", "", f"{tag} {names}").strip()
                doubtful = tag == "form" or tag not in PAGE_PARTS and MARKS.search(names)
                self.path.append((tag, f"!{mark}" if tag in NOT_TEXT and tag != "form" else f"?{mark}" if doubtful else mark))
                self.opened[self.where()] += 1
        elif tag == "br":
            self.words.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag == "br":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag) :]
        elif tag in BLOCKS:
            self.end_block()
            open_ = [t for t, _ in self.path]
            if tag in open_:
                del self.path[len(open_) - 1 - open_[::-1].index(tag) :]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)


def main_slots(paths: pd.DataFrame) -> list[str]:
    """The article's element(s) in a template, from rows ``path, pages, once, vector, chars`` of one host.

    Elements with the same occurrence vector are a class. A class is valid if it occurs once a page on at least half of
    the pages; it is nested into the template if its containers are part of it.
    """
    total = paths["pages"].max()
    valid = set()
    for _, group in paths.groupby("vector"):
        if 2 * group["once"].min() >= total:
            valid |= set(group["path"])
    template = {p for p in valid if all(p[: m.start()] in valid for m in re.finditer("/", p))}
    chars = {p: n for p, n in zip(paths["path"], paths["chars"], strict=True) if "!" not in p}
    clean = {p for p in chars if "?" not in p}
    total_chars = sum(chars.values())

    def inside(of: Iterable[str]) -> dict[str, int]:
        sums: dict[str, int] = defaultdict(int)
        for path in of:
            for m in re.finditer("/|$", path):
                sums[path[: m.start()]] += chars[path]
        return sums

    every = inside(chars)
    # Doubtful elements around most of the host's text are part of the layout.
    doubtful = {p for p in chars if p.rpartition("/")[2].startswith("?")}
    around = {p for p in doubtful if 2 * every[p] > total_chars}
    layout = {p for p in chars if all(p[: m.start()] in around for m in re.finditer("/|$", p) if p[: m.start()] in doubtful)}
    for usable in (clean, layout):
        for tag in ("article", "main"):
            named = [p for p in template & usable if re.match(rf"{tag}\b", p.rpartition("/")[2])]
            if named:
                return sorted(p for p in named if not any(p.startswith(f"{q}/") for q in named))
    # No such element: the innermost slot that still holds most of the host's text.
    usable = clean if 10 * sum(chars[p] for p in clean) >= total_chars else layout
    text = inside(usable)
    held = {p: text[p] for p in template & usable}
    most = max(held.values(), default=0)
    return [max((p for p in held if 5 * held[p] >= 4 * most), key=lambda p: (p.count("/"), p))] if most else []


def page_paths(page: PageReader, number: int) -> pd.DataFrame:
    """One page's rows for ``main_slots``; ``vector`` hashes the page and how often each element occurs there."""
    chars: dict[str, int] = defaultdict(int)
    for path, text in page.blocks:
        chars[path] += len(text)
    count = np.fromiter(page.opened.values(), np.int64, len(page.opened))
    seed = mix64(np.array([number & (1 << 63) - 1]))[0]
    return pd.DataFrame(
        {"path": list(page.opened), "pages": 1, "once": (count == 1).astype(int), "vector": mix64(count.astype(np.uint64) + seed).view(np.int64), "chars": [chars[p] for p in page.opened]}
    )


def block_hash(path: str, text: str) -> int:
    """A 64-bit hash of a block and its place; never 0."""
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def page_blocks(page: PageReader) -> pd.DataFrame:
    """One page's distinct blocks that may be text, and the page itself as block 0."""
    blocks = {0} | {block_hash(path, text) for path, text in page.blocks if "!" not in path}
    return pd.DataFrame({"block": list(blocks), "pages": 1})


def article_text(page: PageReader, slots: list[str], template: Collection[int] = ()) -> str:
    """The blocks inside the given slots, without the marked elements in them and the template's text around them.

    Between the article's own text everything stays, and so do headings before it.
    """
    inside = lambda path: any((path == s or path.startswith(f"{s}/")) and not re.search("/[!?]", path[len(s) :]) for s in slots)
    texts, own, headings = [], [], []
    for i, (path, text) in enumerate(page.blocks):
        if inside(path):
            texts.append(text)
            own.append(not (template and block_hash(path, text) in template))
            headings.append(i in page.headings)
    if 2 * sum(len(t) for t, o in zip(texts, own, strict=True) if o) <= sum(map(len, texts)):
        return "\n".join(texts)
    first, last = own.index(True), len(own) - own[::-1].index(True)
    return "\n".join([t for t, h in zip(texts[:first], headings, strict=False) if h] + texts[first:last])


def extract_pages(pages: DataFrame, evidence: int = 5) -> DataFrame:
    """Per row of ``page_id, url, html``: ``page_id, url, text, n_chars``.

    White space in a block is one space and blocks are joined by a line feed. Null and empty pages, and pages without an
    article, give an empty text. A page that lacks its host's article element is read by its own structure. Pages
    without a host share one. Repeated rows give repeated results. An empty table gives an empty result.

    Text around an article is the template's only if ``evidence`` pages repeat it, since articles may share a line by chance.
    """
    host = F.lower(F.coalesce(F.regexp_extract(pages["url"], r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    given = pages.select(pages["page_id"], pages["url"], host.alias("host"), F.coalesce(pages["html"], F.lit("")).alias("html"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("host"):
                read = [(PageReader(html), number) for html, number in zip(rows["html"], rows["number"], strict=True)]
                found = pd.concat([page_paths(page, number) for page, number in read])
                sums = found.groupby("path").agg({"pages": "sum", "once": "sum", "vector": np.bitwise_xor.reduce, "chars": "sum"})
                yield pd.DataFrame({"host": str(name), "path": np.array([*sums.index, None], object)[:-1], **{c: sums[c].to_numpy() for c in sums}, "block": None})
                blocks = pd.concat([page_blocks(page) for page, _ in read]).groupby("block").agg({"pages": "sum"}).reset_index()
                yield blocks.assign(host=str(name), path=None, once=0, vector=0, chars=0)[["host", "path", "pages", "once", "vector", "chars", "block"]]

    numbered = given.select("host", "html", F.xxhash64("page_id", "html").alias("number"))
    schema = "host string, path string, pages long, once long, vector long, chars long, block long"
    counts = numbered.mapInPandas(count, schema).groupBy("host", "path", "block")
    counts = counts.agg(F.sum("pages").alias("pages"), F.sum("once").alias("once"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"))
    counts = cut_lineage(counts.where(F.col("path").isNotNull() | (F.col("block") == 0) | (F.col("pages") >= evidence)))
    paths = counts.where("path is not null").select("host", "path", "pages", "once", "vector", "chars")
    sizes = counts.where("block = 0").select("host", F.col("pages").alias("total"))
    repeated = counts.where("block != 0").join(sizes, "host").where("2 * pages >= total")
    repeated = repeated.groupBy("host").agg(F.collect_list("block").alias("repeated"))

    def deduce(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "slots": [main_slots(rows)]})

    templates = paths.groupBy("host").applyInPandas(deduce, "host string, slots array<string>").join(repeated, "host", "left")
    templates = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = given.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, slots, repeated in zip(batch["html"], batch["slots"], batch["repeated"], strict=True):
                page = PageReader(html)
                known = [s for s in (slots if slots is not None else []) if s in page.opened]
                texts.append(article_text(page, known or (main_slots(page_paths(page, 0)) if page.opened else [""]), set(repeated) if repeated is not None else ()))
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = salted.join(templates, ["host", "salt"], "left").select("page_id", "url", "html", "slots", "repeated")
    return joined.mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
