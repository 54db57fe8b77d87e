"""Corpus operators against brute force, exact round trips and small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrotidy.llm import bpe, exact_copies, languages, licenses, near_copies, neighbours, packing, page_text, token_files, toxicity, word_tokens
from hydrotidy.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, size int, run int, rest int"


def documents(spark, texts):
    """A document table with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, ties, copies, one very long one and unusual characters."""
    rng = random.Random(5)
    words = ["ab", "It's", "we'll", "no", "été", "12", "--", "日本", "x́", "😀", "END"]
    many = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    return [None, "", "  \n ", "a", "a", "a  b\tc", "a b c", "<|endoftext|>", "word " * 30_000, "x" * 20_000, *many, *many[:20]]


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for fan_in in (2, 64):
        assert {tuple(r) for r in exact_copies.exact_copies(documents(spark, texts), fan_in=fan_in).collect()} == want
    assert exact_copies.exact_copies(documents(spark, [])).count() == 0


def test_byte_pairs_match_library_and_decode(spark, texts):
    import tiktoken

    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    found = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(documents(spark, texts), ranks), ranks).collect()}
    for i, t in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(t or "")
        assert found[i].decoded == (t or "").encode()


def library_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [np.array([*e.ids, 0], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_rare_pairs_are_told_from_frequent_ones_before_they_are_counted():
    symbols = np.random.default_rng(5).integers(0, 50_000, 100_000).astype(np.uint32)
    at = np.arange(token_files.LEAST_USES) * 1000
    symbols[at], symbols[at + 1] = 7, token_files.FIRST_RULE + 3
    places = token_files.frequent_places(symbols)
    assert set(at) <= set(places.tolist()) and len(places) < 1000


def test_token_files_round_trip(spark, texts):
    folder = token_files.write_token_files(documents(spark, texts), word_tokens.read_definition())
    found = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for i, ids in enumerate(library_ids(texts)):
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_token_block_gives_single_documents():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 5, n).astype(np.uint32) for n in (1, 3000, 2, 700)]
    data = token_files.pack_block(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
    block = token_files.Block(data)
    assert all((block.document(i) == p).all() for i, p in enumerate(parts))
    assert len(data) < 2 * sum(map(len, parts))


def test_packing_covers_every_id_once(spark, texts):
    want = library_ids(texts)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(spark, texts), word_tokens.read_definition(), window=64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    for i, ids in enumerate(want):
        at = 0
        for start, length, crc, total in sorted(pieces[i]):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(ids[start : start + length].tobytes()))
            at += length
        assert at == len(ids)


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5)])
def test_near_copies_equal_brute_force(spark, texts, percent, words):
    rng = random.Random(2)
    base = [f"w{rng.randint(0, 500)}" for _ in range(150)]
    chain = []  # each text differs a little from the one before, so the ends are linked only through the middle
    for i in range(30):
        base[i * 4] = f"new{i}"
        chain.append(" ".join(base))
    short = [" ".join(f"v{rng.randint(0, 1)}" for _ in range(rng.randint(4, 14))) for _ in range(150)]
    every = [*texts, *chain, *short]
    sets = []
    for t in every:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(len(w) - words, 0) + 1)} - {()})
    component = list(range(len(every)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = near_copies.near_copies(documents(spark, every), percent, words).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), component[i]) for i in range(len(every))}
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_keys_of_near_copies_are_shuffled_once(spark, monkeypatch):
    cut, written = near_copies.cut_lineage, []
    monkeypatch.setattr(near_copies, "cut_lineage", lambda df: (written.append(df), cut(df))[1])
    members = spark.createDataFrame([(64, 1), (64, 2), (128, 2), (192, 3)], "key long, rep long")
    near_copies.meeting(members, 90)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert written[0].select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {tuple(r) for r in written[0].select("key", "rep").collect()} == {(64, 1), (64, 2)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 5) for i in range(5, 41)} | {(100, 100), (101, 100)}


def test_nearest_vectors_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(80)]
    rows += [(80 + i, rows[3][1]) for i in range(30)]  # many equal vectors
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [1.0])]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    x = {i: np.array(v, np.float32).astype(float) for i, v in rows[:110]}
    for query in (i for i in x if i % 20 == 0):
        order = sorted((i for i in x if i != query), key=lambda i: (-(x[i] * x[query]).sum(), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == order


def test_languages_and_rejection(spark):
    """Made-up sentences in two simple vocabularies."""
    rng = random.Random(1)
    make = lambda words: " ".join(rng.choices(words, k=25))
    one, two = ["the", "cat", "sat", "with", "them"], ["der", "hund", "und", "nicht", "auch"]
    train = spark.createDataFrame([(make(one), "en") for _ in range(40)] + [(make(two), "de") for _ in range(40)] + [("x", None)], "text string, lang string")
    models = languages.train_models(train)
    found = languages.identify_languages(documents(spark, [make(one), make(two), None, "12 --", "жщюя ъыэ " * 9]), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:4]] == ["en", "de", "und", "und"]
    assert [r.rejected for r in found] == [False, False, True, True, True]
    empty = languages.train_models(train.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(documents(spark, ["a", ""]), empty).collect()} == {"und"}


def test_rare_language_keeps_its_model(spark, monkeypatch):
    """Made-up texts: half a million n-grams of one language are all more frequent than any of the other two."""
    rng = random.Random(6)
    long = "".join(map(chr, rng.choices(range(0x4E00, 0x9F00), k=520_000)))
    rare = {"fi": "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan", "pl": "wszyscy ludzie rodzą się wolni i równi pod względem godności"}
    train = spark.createDataFrame([(long * 4, "zh"), *((text, lang) for lang, text in rare.items())], "text string, lang string")
    models = languages.train_models(train)
    docs = documents(spark, ["ihmiset vapaina ja arvoltaan", "ludzie wolni i równi", long[5000:5100]])
    found = languages.identify_languages(docs, models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["fi", "pl", "zh"]
    monkeypatch.setattr(languages, "HELD_SURPRISES", 30)
    joined = languages.identify_languages(docs, models).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in joined] == [(r.lang_pred, r.rejected) for r in found]
    assert [r.score for r in joined] == pytest.approx([r.score for r in found])


def test_unknown_language_in_a_known_script(spark):
    """Made-up languages of one alphabet that differ in how often they use its letters; two are known."""
    rng = random.Random(7)
    alphabet = "etaoinshrdlucmfwypvbgkjqxz"

    def language(letters, power=1.5):
        weights = [(i + 1) ** -power for i in range(len(letters))]
        return lambda: " ".join("".join(rng.choices(letters, weights, k=rng.randint(2, 8))) for _ in range(100))

    one, two, unknown, letters = language(alphabet), language(alphabet[5:] + alphabet[:5]), language(alphabet[::-1]), language(alphabet, 0)
    models = languages.train_models(spark.createDataFrame([(make(), lang) for lang, make in (("one", one), ("two", two)) for _ in range(150)], "text string, lang string"))
    found = languages.identify_languages(documents(spark, [make() for make in (one, two, unknown, letters) for _ in range(20)]), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:40]] == ["one"] * 20 + ["two"] * 20
    assert [r.rejected for r in found] == [False] * 40 + [True] * 40


def test_toxicity_learns_stems(spark):
    """Made-up texts; a made-up stem marks the toxic ones, and the held-out half has endings never seen."""
    rng = random.Random(4)
    clean = lambda: " ".join(rng.choices(["river", "water", "level", "rain", "gauge", "station"], k=20))
    texts = [f"{clean()} grubnak{'abcdefgh'[i % 8]} {clean()}" if i % 3 == 0 else clean() for i in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(150, 300))
    empty = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(documents(spark, [None, ""]), empty).count() == 2


def test_toxicity_keeps_class_shares_in_samples(spark):
    """Made-up texts: "bleak" is in half of the toxic ones, and in nearly as many clean ones, since these are many."""
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choices(["river", "water", "level", "rain", "gauge", "station"], k=20))
    toxic = [f"{filler()} {'bleak' if i % 2 else 'grubnak'} {filler()}" for i in range(200)]
    clean = [f"{filler()} {'bleak' if i % 50 == 0 else ''} {filler()}" for i in range(4000)]
    docs = documents(spark, toxic + clean)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("toxic"))
    for rows in (200, 10_000):
        scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, rows)).orderBy("doc_id").collect()]
        assert min(scores[:200:2]) >= 0.7 > max(scores[200:])


def test_licenses(spark):
    texts = [None, "All rights\nreserved, ALL RIGHTS RESERVED", "released, under the mit license!", "Under license", "rights reserved"]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (6, 2, 0, 3, "reserved")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "mit", 1.0)
    assert all(found[i].labels == "" and found[i].first_word is None for i in (0, 3, 4))


def test_wrapped_and_scattered_notices(spark):
    """Usual notices as files wrap them, and a made-up text that holds a notice's words far apart."""
    texts = [
        "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        " ".join(f"{word} {'river water level ' * 20}" for word in ("released", "under", "the", "mit", "license")),
        "Released by its authors under the terms of the MIT License",
        "released under the",
        "mit license",
    ]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "bsd", "mpl-2.0", "", "mit", "", ""]


def test_page_text(spark):
    """Made-up pages of one site, one broken, one without an article, one null."""
    page = '<body><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><article><h1>T{0} &amp; co</h1><p>One\n two<br>three<p>Four</p><div class="comments">Hi</div><script>"</p>"</script></article><footer>f</footer>'
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(4)]
    pages += [(4, "http://b.example/", "<body><div class='nav-bar'>Menu</div><div id='c1'><p>Long enough text</p></div></body>"), (5, None, None), (6, "http://a.example/", "<p>cut <b")]
    found = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"T{i} & co\nOne two three\nFour" for i in range(4))
    assert found[1].n_chars == len(found[1].text)
    assert found[5].text == "" and len(found) == 7


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single right-sidebar"><div class="sidebar">Links</div><article>{}</article></body>',
        '<body class="header-image"><main class="nav-open"><p>{}</main></body>',
        '<body><article class="post content-sidebar"><p>{}</p><div class="share">Share</div></article></body>',
        '<body><form id="page"><div class="has-sidebar"><article>{}</article><div class="sidebar">Links</div></div></form></body>',
        '<body><p>Skip</p><div class="has-sidebar"><div id="text">{}</div><div class="sidebar">Links</div></div></body>',
    ],
)
def test_layout_names_do_not_hide_the_article(spark, page):
    """Made-up pages whose outer elements name what the layout has."""
    texts = [f"Article {i} " + "with a text longer than the links and menus around it" * 2 for i in range(4)]
    pages = spark.createDataFrame([(i, "http://a.example/", page.format(t)) for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_pages(pages).orderBy("page_id").collect()] == texts


def test_text_repeated_over_a_host_is_template(spark):
    """Made-up pages: an advert inside every article of one host, and a host that holds copies of one page, all its own text."""
    page = "<body><article><p>Article {}</p><p class='ad'>Buy now</p><p>More {}</p></article></body>"
    pages = [(i, "http://a.example/", page.format(i, i)) for i in range(12)] + [(i, "http://b.example/", page.format(0, 0).replace(" class='ad'", "")) for i in range(12, 24)]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Article {i}\nMore {i}" for i in range(12)] + ["Article 0\nBuy now\nMore 0"] * 12


@pytest.mark.parametrize("pages", [2, 9, 12])
def test_articles_stay_whole_on_hosts_of_any_size(spark, pages):
    """Made-up hosts: one article under changing menus, recipes with common headings, open options, marked paragraphs."""
    same = "<body><nav>Menu {0}</nav><article><h1>Floods</h1><p>The river rose.</p><p>It fell again.</p></article></body>"
    recipe = "<body><article><h2>Ingredients</h2><p>{0} eggs and much more</p><h2>Method</h2><p>Beat them {0} times</p></article></body>"
    options = "<body><article><datalist><option>a<option>b</datalist><p>Seen {0}</p></article></body>"
    marked = "<body><article><h1 class='header'>Title {0}</h1><p class='notice'>We moved</p><p>Body {0}</p></article></body>"
    hosts = {
        same: "Floods\nThe river rose.\nIt fell again.",
        recipe: "Ingredients\n{0} eggs and much more\nMethod\nBeat them {0} times",
        options: "Seen {0}",
        marked: "Title {0}\nBody {0}",
    }
    rows = [(i, f"http://{h}.example/", page.format(i)) for h, page in enumerate(hosts) for i in range(pages)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert page_text.extract_pages(found.selectExpr("page_id", "url", "text as html").limit(0)).count() == 0
    assert {(r.url, r.page_id, r.text) for r in found.collect()} == {(f"http://{h}.example/", i, text.format(i)) for h, text in enumerate(hosts.values()) for i in range(pages)}


@pytest.mark.parametrize(
    "text,labels",
    [
        ("Released to you by MIT under some license of the state", ""),
        ("All the seats are taken; rights of way reserved", ""),
        ("It is released under\nthe (old) MIT\nlicense.", "mit"),
        ("Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this fine software", "mit"),
        ("x " * 5000 + "All of our rights reserved", "reserved"),
    ],
)
def test_notices_need_their_words_in_order(spark, text, labels):
    """Made-up sentences that hold a template's words, as a notice or by chance."""
    docs = documents(spark, [text, None])
    assert [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == [labels, ""]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_exact_copies_merge_in_order(spark):
    plan = exact_copies.merge_runs(spark.range(9).selectExpr("0 as run", "id as digest", "1 as size", "id as keep_id", "1L as group_size"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "Sort [" in plan
