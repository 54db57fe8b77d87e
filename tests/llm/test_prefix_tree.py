"""Totals along linked lists, and the tree of common openings against one built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hydrotidy.llm.list_ranking import totals_before
from hydrotidy.llm.prefix_tree import prefix_tree


def tree_by_hand(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the tree, from a dictionary of all openings."""
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    out = set()

    def visit(opening: tuple) -> tuple[int, int]:
        below = [visit(child) for child in children[opening]]
        leaves = sum(b[0] for b in below) or 1
        saved = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved += sum(b[1] for b in below)
        ends = ",".join(str(c) for c in members[opening] if len(talks[c]) == len(opening))
        parent = members[opening[:-1]][0] if opening else None
        out.add((members[opening][0], len(opening), parent, len(members[opening]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if talks:
        visit(())
    return out


def test_totals_along_lists(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    lists = [order[:200], order[200:299], order[299:]]
    rows = [(item, follower, item % 7, 1) for chain in lists for item, follower in zip(chain, [*chain[1:], None], strict=True)]
    expected = {item: (sum(i % 7 for i in chain[:k]), k) for chain in lists for k, item in enumerate(chain)}
    items = spark.createDataFrame(rows, "item long, next long, weight long, one long")
    for walked in (20, 1000):
        found = totals_before(items, ["weight", "one"], walked)
        assert {r["item"]: (r["weight"], r["one"]) for r in found.collect()} == expected
    assert totals_before(items.limit(0), ["weight"]).count() == 0


def test_tree_equals_one_built_by_hand(spark):
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "so", "long ago"])) for _ in range(rng.randrange(6))] for c in range(60)}
    talks[70] = [("user", "again")] * 40
    rows = [(c, None if t == 0 else t * 400, role, text or None, "other") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody", "")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids).collect()} == tree_by_hand(talks)
    assert prefix_tree(turns.limit(0)).count() == 0
