"""Mixing sources: targets, the splitting tree and the words taken. All documents are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hydrotidy.llm import mixing


def shared_by_hand(sizes: dict, weights: dict, most: int) -> dict:
    """Share all words by weight; give what sources can't take to the others until none is above its limit."""
    left, open_, target = sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, None: 50, "d": 300, "e": 7}
    weights = dict(zip(sizes, [1, 2, 3, 1, 2, 3], strict=True))
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, words long, weight int")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(shared_by_hand(sizes, weights, 3))


def test_tree_keeps_quotas_and_follows_the_urn(spark):
    quotas = spark.createDataFrame([([4000, 1000, 0, 3],)], "quotas array<bigint>")
    sums, left = Counter(), []
    for seed in range(20):
        rows = mixing.split_quotas(quotas, 9, seed).collect()
        by_source = defaultdict(list)
        for r in sorted(rows, key=lambda r: r["shard"]):
            by_source[r["source_no"]].append((r["first"], r["quota"]))
            sums[r["shard"]] += r["quota"]
        for source, total in enumerate([4000, 1000, 0, 3]):
            parts = by_source[source]
            assert [first for first, _ in parts] == [sum(q for _, q in parts[:i]) for i in range(9)]
            assert sum(q for _, q in parts) == total
        left += [q for _, q in by_source[1]]
    assert max(sums.values()) - min(sums.values()) <= 40
    # 556 of 5003 balls are drawn per shard: 111 of the second source, with a standard deviation of 8.9.
    mean = sum(left) / len(left)
    assert abs(mean - 1000 / 9) < 1
    assert 7.5 < (sum((x - mean) ** 2 for x in left) / len(left)) ** 0.5 < 10.5


def test_every_pass_takes_each_word_once(spark):
    docs = [(i, "word " * (i % 60), ("big", "big", "small", None)[i % 4], 1, "clash") for i in range(400)]
    docs += [(400, None, "big", 1, ""), (401, "long " * 20_000, "long", 1, ""), (402, "", "empty", 1, ""), (3, "twice the id", "small", 1, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, shard int, start string")
    placed = mixing.measured(frame)
    weights = spark.createDataFrame([("big", 1), ("small", 5), (None, 9), ("long", 1), ("empty", 1)], "source string, weight int")
    mix, targets = mixing.mix_sources(placed, weights, block_words=50, shard_blocks=40)
    rows = mix.collect()
    assert rows == mix.collect()
    words = {t["source"]: (t["words"], t["target"]) for t in targets.collect()}
    seen = Counter((r["source"], r["pass_no"], r["start"] + r["first_word"] + i) for r in rows for i in range(r["n_words"]))
    assert max(seen.values()) == 1
    taken = Counter()
    for (source, pass_no, _), n in seen.items():
        taken[source, pass_no] += n
    for source, (size, target) in words.items():
        total = sum(n for (s, _), n in taken.items() if s == source)
        assert abs(total - target) <= 50, source
        assert all(taken[source, p] == size for p in range(int(target // size) if size else 0))
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["place"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_no_documents_give_no_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    mix, targets = mixing.mix_sources(mixing.measured(docs), spark.createDataFrame([("a", 1)], "source string, weight int"))
    assert mix.count() == targets.count() == 0
