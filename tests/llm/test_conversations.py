"""Repair of conversations against a search over all edits, and repaired turns. All turns here are made up."""

from __future__ import annotations

import heapq
import itertools
import re

import pytest

from hydrotidy.llm import conversation_repair as repair
from hydrotidy.llm.ordered_digests import digests


def search_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest edits, least in ASCII order, by trying them all in the order of their price."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(roles) > len(turns) + 4:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if fault in (repair.SOUND, repair.TRUNCATED):
                extra = 3 if fault == repair.TRUNCATED else 0
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, roles + role))
    raise AssertionError


@pytest.mark.parametrize("length", range(5))
def test_edits_equal_a_search_over_all_edits(length):
    symbols = [(initial, fault) for initial in "sua?" for fault in (repair.SOUND, repair.TRUNCATED)] + [("u", repair.BLANK)]
    every = list(itertools.product(symbols, repeat=length))
    for turns in every[:: max(1, len(every) // 150)]:
        runs = []
        repair.merge_runs(runs, [(*turn, 1) for turn in turns])
        assert repair.cheapest_edits(runs) == search_repair(list(turns)), turns


def test_long_runs_cost_the_same_as_their_turns_one_by_one():
    runs = [("s", 0, 3), ("u", 0, 13), ("u", 1, 6), ("a", 0, 9), ("u", 3, 5), ("a", 1, 1)]
    single = [(initial, fault, 1) for initial, fault, n in runs for _ in range(n)]
    assert repair.cheapest_edits(runs) == repair.cheapest_edits(single)
    cost, edits = repair.cheapest_edits([("u", repair.SOUND, 1_000_001)])
    assert (cost, len(edits)) == (3 * 500_001, 1_000_002)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "What now?"),
        (1, 1, "user", "What now?"),
        (1, 5, "assistant", "Go on"),
        (2, None, "assistant", " "),
        (2, 2, "user", None),
        (3, 0, None, "Hello."),
        (None, 0, "user", "Nobody's turn."),
    ]
    turns = repair.read_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as fault", "2 as n"))
    plans = repair.plan_repairs(turns)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 3, 0, 1, 1, 1, 7, "KKDK"),
        (2, 0, 2, 0, 0, 0, 8, "DD"),
        (3, 0, 0, 0, 0, 0, 4, "D"),
    ]
    repaired = repair.apply_repairs(turns, plans)
    assert [tuple(r) for r in repaired.collect()] == [
        (1, 0, "K", "system", "Be brief."),
        (1, 1, "K", "user", "What now?"),
        (1, 2, "K", "assistant", "Go on"),
    ]
    assert repair.plan_repairs(turns.limit(0)).count() == repair.apply_repairs(turns.limit(0), plans.limit(0)).count() == 0


def test_digests_of_groups_that_span_batches(spark):
    import hashlib

    rows = spark.range(25_000).selectExpr("id div 12000 as k", "cast(id as string) as piece").coalesce(1)
    found = dict(map(tuple, digests(rows, "k", "piece", ",", "sha").collect()))
    assert found == {k: hashlib.sha256(",".join(map(str, range(k * 12000, min(25_000, k * 12000 + 12000)))).encode()).hexdigest() for k in range(3)}
