r"""Cheapest repair of conversations by a run-length dynamic programme.

A repaired conversation holds an optional system turn, then pairs of a user and an assistant turn. Reading its roles
leaves one of four states, so what a turn may become, and at which price, is a 4 x 4 matrix; matrices of successive turns
multiply with minimum and sum in place of sum and product. A turn's matrix depends only on its symbol (role and fault).
Equal symbols in a row form a run, which a few cached powers of its matrix cross at once, however long it is. The prices
from every run to the end then tell which edit is right at each turn, from the first one on.

A conversation's turns stream through one task in order. What that task holds of them is runs and edits, never texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 60
# States by what was read last: nothing, system, user, assistant. The next pair continues with EXPECTED.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (0, NEVER, NEVER, 0)
# A turn's fault, from the first that applies.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
INITIALS = "sua"
LEGAL = ("su", "ua", "au")
WHITE = " \t\n\x0b\x0c\r"
# SHA-256 of the empty text: the digest of a conversation without turns.
NOTHING_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

Vector = tuple[int, int, int, int]
Matrix = tuple[Vector, Vector, Vector, Vector]


def after_keep(state: int, initial: str) -> int | None:
    """State after a turn whose role begins with ``initial`` is kept, if the pattern allows it."""
    if initial == "s":
        return SYSTEM if state == START else None
    return EXPECTED[state] if initial == "?ua"[EXPECTED[state] - 1] else None


def times(m: Matrix, v: Vector) -> Vector:
    """Least price from every state when ``v`` holds the prices after ``m``."""
    return tuple(min(a + b for a, b in zip(row, v, strict=True)) for row in m)


def product(a: Matrix, b: Matrix) -> Matrix:
    """Prices of ``a`` followed by ``b``."""
    columns = [times(a, column) for column in zip(*b, strict=True)]
    return tuple(zip(*columns, strict=True))


def inserted(v: Vector) -> Vector:
    """Least prices when turns may be inserted first."""
    for _ in EXPECTED:
        v = tuple(min(price, INSERT + v[EXPECTED[q]]) for q, price in enumerate(v))
    return v


@functools.cache
def turn_matrix(initial: str, fault: int) -> Matrix:
    """Price from state to state over one turn, insertions before it included."""
    rows = [[NEVER] * 4 for _ in range(4)]
    for q in range(4):
        rows[q][q] = DELETE
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            rows[q][EXPECTED[q]] = min(rows[q][EXPECTED[q]], REROLE + extra)
            kept = after_keep(q, initial)
            if kept is not None:
                rows[q][kept] = min(rows[q][kept], KEEP + extra)
    columns = [inserted(column) for column in zip(*rows, strict=True)]
    return tuple(zip(*columns, strict=True))


@functools.cache
def power(initial: str, fault: int, exponent: int) -> Matrix:
    """Matrix of ``2 ** exponent`` equal turns."""
    if not exponent:
        return turn_matrix(initial, fault)
    half = power(initial, fault, exponent - 1)
    return product(half, half)


def across(initial: str, fault: int, count: int, v: Vector) -> Vector:
    """Prices before a run of ``count`` equal turns, from those after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            v = times(power(initial, fault, exponent), v)
    return v


@functools.lru_cache(1 << 16)
def unroll(initial: str, fault: int, exponent: int, state: int, after: Vector) -> tuple[str, int]:
    """Edits of ``2 ** exponent`` equal turns entered in ``state``, least in ASCII order, and the state they leave."""
    if exponent:
        middle = relative(times(power(initial, fault, exponent - 1), after))
        first, state = unroll(initial, fault, exponent - 1, state, middle)
        second, state = unroll(initial, fault, exponent - 1, state, after)
        return first + second, state
    before = times(turn_matrix(initial, fault), after)
    edits = ""
    while True:
        price = before[state]
        if after[state] + DELETE == price:
            return edits + "D", state
        if before[EXPECTED[state]] + INSERT == price:
            edits, state = edits + "I", EXPECTED[state]
            continue
        extra = CUT_OFF if fault == TRUNCATED else 0
        kept = after_keep(state, initial)
        if kept is not None and after[kept] + KEEP + extra == price:
            return edits + "K", kept
        return edits + "R", EXPECTED[state]


def relative(v: Vector) -> Vector:
    """Prices less their least one; choices depend on differences alone, so few vectors ever occur."""
    least = min(v)
    return tuple(x - least for x in v)


def cheapest_edits(runs: list[tuple[str, int, int]]) -> tuple[int, str]:
    """Price and edits (K, R, D, I) of the cheapest repair of turns given as runs of initial, fault and length."""
    v = inserted(ENDS)
    later = []
    for initial, fault, count in reversed(runs):
        later.append(v)
        v = across(initial, fault, count, v)
    edits, state = [], START
    for (initial, fault, count), after in zip(runs, reversed(later), strict=True):
        # Parts of a run from its largest power down; each needs the prices behind it.
        parts = [e for e in range(count.bit_length()) if count >> e & 1]
        behind = [after]
        for e in parts[:-1]:
            behind.append(times(power(initial, fault, e), behind[-1]))
        for e, part in zip(reversed(parts), reversed(behind), strict=True):
            text, state = unroll(initial, fault, e, state, relative(part))
            edits.append(text)
    while state not in (START, ASSISTANT):
        edits.append("I")
        state = EXPECTED[state]
    return v[START], "".join(edits)


def merge_runs(runs: list[tuple[str, int, int]], more: list[tuple[str, int, int]]) -> None:
    """Append ``more`` to ``runs``, joining equal neighbours."""
    for initial, fault, count in more:
        if runs and runs[-1][:2] == (initial, fault):
            runs[-1] = (initial, fault, runs[-1][2] + count)
        else:
            runs.append((initial, fault, count))


def described(turns: DataFrame) -> DataFrame:
    """Equal turns of a conversation as one row with their number, and how many of them carry which fault."""
    body = F.rtrim("text", F.lit(WHITE))
    rows = turns.select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64("text").alias("d1"),
        F.xxhash64(F.lit(1), "text").alias("d2"),
        (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    )
    same = ["conv_id", "role", "d1", "d2"]
    groups = rows.groupBy(*same, "turn").agg(F.count("*").alias("n"), F.first("blank").alias("blank"), F.first("cut").alias("cut"))
    seen = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), BLANK).when(seen, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    return groups.withColumn("fault", fault)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the price of its repair and the edits."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_id, runs, last, low, high, distinct = None, [], None, 0, -1, 0

        def result() -> tuple:
            cost, edits = cheapest_edits(runs)
            faults = [sum(n for _, f, n in runs if f == fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = sum(n - 1 for _, _, n in runs) + sum(a[0] + b[0] not in LEGAL for a, b in zip(runs, runs[1:], strict=False))
            return (open_id, high - low + 1 - distinct if distinct else 0, *faults, illegal, cost, edits)

        for batch in batches:
            done = []
            for conv, initial, fault, n, known, turn in zip(*(batch[c].to_numpy() for c in batch), strict=True):
                if open_id is None or conv != open_id:
                    if open_id is not None:
                        done.append(result())
                    open_id, runs, last, distinct = conv, [], None, 0
                if known and turn != last:
                    low, high, last, distinct = turn if last is None else low, turn, turn, distinct + 1
                initial = initial if initial and initial in INITIALS else "?"
                repeats = fault if fault == BLANK else DUPLICATE
                merge_runs(runs, [(initial, int(fault), 1), (initial, repeats, int(n) - 1)][: 1 + (n > 1)])
            yield pd.DataFrame(done, columns=columns)
        if open_id is not None:
            yield pd.DataFrame([result()], columns=columns)

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    placed = described(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "d1", "d2")
    narrow = placed.select("conv_id", F.left("role", F.lit(1)).alias("initial"), "fault", "n", F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    return narrow.mapInPandas(work, f"conv_id {kind}, {', '.join(f'{c} long' for c in columns[1:-1])}, audit string")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, edit, role, text``, together and in order within a partition.

    Each conversation's edits come before its turns in the same partition, so texts only stream by.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_id, edits, at, state, place = None, "", 0, START, 0
        for batch in batches:
            out = []

            def put(edit: str, role: str, text: str) -> None:
                nonlocal place
                out.append((open_id, place, edit, role, text))
                place += 1

            def insert() -> None:
                nonlocal at, state
                while at < len(edits) and edits[at] == "I":
                    state = EXPECTED[state]
                    put("I", NAMES[state], "")
                    at += 1

            for conv, is_plan, role, text in zip(batch["conv_id"], batch["is_plan"], batch["role"], batch["text"], strict=True):
                if is_plan:
                    open_id, edits, at, state, place = conv, text, 0, START, 0
                    insert()
                    continue
                edit = edits[at]
                at += 1
                if edit == "K":
                    state = after_keep(state, role[:1])
                    put("K", role, text)
                elif edit == "R":
                    state = EXPECTED[state]
                    put("R", NAMES[state], text)
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "place", "edit", "role", "text"])

    rows = turns.select("conv_id", F.lit(False).alias("is_plan"), "turn", "role", F.xxhash64("text").alias("d1"), F.xxhash64(F.lit(1), "text").alias("d2"), "text")
    null = F.lit(None)
    heads = plans.select("conv_id", F.lit(True).alias("is_plan"), null.cast("long").alias("turn"), null.cast("string").alias("role"), null.cast("long").alias("d1"), null.cast("long").alias("d2"), F.col("audit").alias("text"))
    order = ["conv_id", F.col("is_plan").desc(), F.col("turn").asc_nulls_first(), "role", "d1", "d2"]
    met = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions(*order)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return met.select("conv_id", "is_plan", "role", "text").mapInPandas(work, f"conv_id {kind}, place long, edit string, role string, text string")


def read_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of turns that name a conversation; null roles and texts are empty."""
    text = (F.coalesce(conversations[c].cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.select(conversations["conv_id"], conversations["turn"].cast("long").alias("turn"), *text).where("conv_id is not null")
