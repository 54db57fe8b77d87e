r"""Exact n-gram Jaccard join by count vectors in R-trees.

A document's distinct word n-grams are hashed into groups. If two sets differ in at most d n-grams, they differ in at
most d groups. Every document names its d + 1 + s largest groups, in an order that depends on a group's content alone;
so two linked documents name at least s + 1 groups of equal content, and no link is missed. Documents that share fewer
groups with others are done: a passage that many documents quote doesn't bring them together. Documents with equal sets
are one class from the start.

Within a bucket (the classes that name a group), every class is first compared with the smallest one, its pivot. Most
buckets then hold a single component and are done. The others meet by pivot: the classes' count vectors (n-grams per
group, as points) form an R-tree, where the overlap of two sets is at most the sum of the smaller counts, so a subtree
whose largest counts give too small a sum is skipped. Surviving pairs of different components are verified on their sets
at once, and only links that join two components leave the task, fewer than the classes that entered it. A large group
is split into blocks that meet pair by pair in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.llm.components import connected_components
from hydrotidy.llm.rows import keyed_text, map_texts
from hydrotidy.llm.text_arrays import Points, gather, mix64, span_hashes
from hydrotidy.session import cut_lineage

DIMENSIONS = 32
# Classes of one group that a task compares with as many others; and rows of small groups that one call takes together.
BLOCK = 8000
BUNDLE = 4000
# N-grams that one step of a comparison looks at together.
COMPARED = 4_000_000
LEVEL_STEP = 1.3
# A key's lowest bits hold its size class.
LEVELS = 64


def shingle_sets(texts: list[str], words: int = 3) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's n-grams of ``words`` words (of all its words, if it has fewer)."""
    points = Points(texts)
    v = points.values
    low = np.where((v >= 65) & (v <= 90), v + 32, v)
    starts, lengths = points.spans(~((v == 32) | ((v >= 9) & (v <= 13))))
    by_place = [span_hashes(low, starts, lengths)]
    while len(by_place) < words:
        by_place.append(mix64(by_place[-1]))

    def grams(start: int, stop: int, size: int) -> np.ndarray:
        """Hashes of all n-grams of ``size`` words between two word positions."""
        count = stop - start - size + 1
        total = np.full(max(count, 0), size, np.uint64)
        for place in range(size if count > 0 else 0):
            total += by_place[place][start + place : start + place + count] * np.uint64(2 * place + 1)
        return mix64(total)

    bounds = np.searchsorted(starts, points.bounds).tolist()
    whole = grams(0, len(starts), words)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out.append(np.unique(whole[a : b - words + 1]) if b - a >= words else grams(a, b, b - a) if b > a else whole[:0])
    return out


def level_of(size: int) -> int:
    """Size class of a set; sizes within a class differ by at most the factor ``LEVEL_STEP``."""
    return int(np.floor(np.log(max(size, 1)) / np.log(LEVEL_STEP)))


def level_plan(level: int, percent: int) -> tuple[int, int, int]:
    """Of a size class: a bound of its set sizes, the number of groups, and how many more than one linked sets share."""
    largest = int(np.ceil(LEVEL_STEP ** (level + 1)))
    differences = largest * (100 - percent) // percent
    return largest, differences + differences // 4 + 12, differences // 8 + 1


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a document's largest groups, for every size class that the smaller set of a link may have.

    Linked sets of x and y n-grams differ in at most (x + y) * (100 - percent) / (100 + percent) of them, and the
    smaller one has at least ``percent`` % of the larger one's size. Sets that can't differ at all need no key.
    """
    size = len(shingles)
    mixed = mix64(shingles)
    keys = [np.zeros(0, np.uint64)]
    own = level_of(size)
    for level in range(level_of(-(-size * percent // 100)), own + 1) if size else ():
        largest, groups, spare = level_plan(level, percent)
        partner = size * 100 // percent if level == own else min(largest, size)
        differences = (size + partner) * (100 - percent) // (100 + percent)
        if not differences:
            continue
        of = ((shingles >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        sums = np.zeros(groups, np.uint64)
        sums[of[first]] = np.add.reduceat(mixed, first)
        named = mix64(sums + mix64(np.arange(groups, dtype=np.uint64) + np.uint64(level << 32)))
        order = np.lexsort((named, -np.bincount(of, minlength=groups)))[: differences + spare + 1]
        keys.append(named[order] & ~np.uint64(LEVELS - 1) | np.uint64(level % LEVELS))
    return np.concatenate(keys).view(np.int64)


def meeting(members: DataFrame, percent: int) -> DataFrame:
    """The rows ``key, rep`` of documents that share enough keys with others to be linked."""
    # Most keys have one document. Counting beside the rows shuffles all keys once, where a join with counts does so twice.
    counted = members.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    shared = cut_lineage(counted.select("key", "rep", F.col("key").bitwiseAND(LEVELS - 1).cast("int").alias("level")))
    needed = F.array(*(F.lit(level_plan(level, percent)[2] + 1) for level in range(LEVELS)))[F.col("level")]
    enough = shared.groupBy("rep", "level").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    return shared.join(enough, ["rep", "level"], "left_semi").select("key", "rep")


def describe(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set and its group keys."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(rows["text"].tolist(), words)
        total = [(int(mix64(s).sum()) if len(s) else 0, int(np.bitwise_xor.reduce(s)) if len(s) else 0) for s in sets]
        signed = np.array(total, np.uint64).reshape(-1, 2).view(np.int64)
        keys = [group_keys(s, percent) for s in sets]
        return pd.DataFrame({"doc_id": rows["doc_id"].array, "size": [len(s) for s in sets], "f1": signed[:, 0], "f2": signed[:, 1], "keys": keys})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, work, f"doc_id {kind}, size long, f1 long, f2 long, keys array<long>")


def count_points(sets: list[np.ndarray]) -> np.ndarray:
    """Every set's number of n-grams per group, a row each."""
    return np.array([np.bincount((s & (DIMENSIONS - 1)).astype(np.int64), minlength=DIMENSIONS) for s in sets])


class CountTree:
    """R-tree over count vectors, packed by sorting; a node is the largest count of each dimension below it."""

    FAN_OUT = 16

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points = points
        self.order = np.lexsort((*points.T[: min(4, points.shape[1])], sizes))
        boxes, least = points[self.order], sizes[self.order]
        self.levels = [(boxes, least)]
        while len(boxes) > 1:
            cuts = np.arange(0, len(boxes), self.FAN_OUT)
            boxes, least = np.maximum.reduceat(boxes, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((boxes, least))

    def reachable(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Rows whose overlap with ``point`` may reach the threshold."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[depth]
            bound = np.minimum(boxes[at], point).sum(axis=1)
            at = at[(100 + percent) * bound >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * self.FAN_OUT + np.arange(self.FAN_OUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets overlap enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * common >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def joining_links(component: np.ndarray, block: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of rows whose sets overlap enough, each joining two components that no earlier pair joined.

    Rows of one block aren't compared, unless all are in one.
    """
    sizes = np.array([len(s) for s in sets])
    tree = CountTree(count_points(sets), sizes)
    component = np.unique(component, return_inverse=True)[1]
    largest = np.bincount(component).argmax()
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(codes.max() + 1, bool)
    apart = block.min() != block.max()
    links = []
    for i in np.flatnonzero(component != largest):
        near = tree.reachable(tree.points[i], int(sizes[i]), percent)
        near = near[(component[near] != component[i]) & ~(apart & (block[near] == block[i]))]
        mine = codes[starts[i] : starts[i] + sizes[i]]
        own[mine] = True
        for part in np.split(near, np.flatnonzero(np.diff(np.cumsum(sizes[near]) // COMPARED)) + 1) if len(near) else ():
            common = np.add.reduceat(own[gather(codes, starts[part], sizes[part])], np.cumsum(sizes[part]) - sizes[part], dtype=np.int64)
            for j in part[(100 + percent) * common >= percent * (sizes[i] + sizes[part])]:
                if component[j] != component[i]:
                    links.append((i, j))
                    component[component == component[j]] = component[i]
        own[mine] = False
    return links


def search_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join different components within each ``pivot, low, high`` group of classes with their sets."""

    def search_all(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in frame.groupby(["pivot", "low", "high"], sort=False):
            ids = rows["rep"].to_numpy()
            sets = [np.asarray(s, np.int64) for s in rows["shingles"]]
            found += [(ids[i], ids[j]) for i, j in joining_links(rows["component"].to_numpy(), rows["block"].to_numpy(), sets, percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = groups.schema["rep"].dataType.simpleString()
    return groups.groupBy("bundle").applyInPandas(search_all, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, percent: int = 90, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of linked documents: their n-grams of ``words`` words have a Jaccard similarity of at least ``percent`` %.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable by links). Null and empty texts, and those
    of white space only, have no n-grams and are linked with nothing. Rows that repeat an id are repeated in the
    result. A null id is never another's component. An empty table gives an empty result.
    """
    texts = keyed_text(docs, id_col, text_col)
    rows = cut_lineage(describe(texts, percent, words))
    same = ["f1", "f2", "size"]
    classes = rows.where("size > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    classes = cut_lineage(classes)
    reps = rows.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = cut_lineage(meeting(reps.select(F.explode("keys").alias("key"), F.col("doc_id").alias("rep")), percent))
    pivots = members.groupBy("key").agg(F.min("rep").alias("pivot"), F.max("rep").alias("last"), F.count("*").alias("n")).where("pivot < last")
    shared = cut_lineage(members.join(pivots.drop("last"), "key"))

    wanted = shared.select(F.col("rep").alias("doc_id")).distinct()
    needed = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    as_lists = lambda r: pd.DataFrame({"doc_id": r["doc_id"].array, "shingles": [s.view(np.int64) for s in shingle_sets(r["text"].tolist(), words)]})
    kind = docs.schema[id_col].dataType.simpleString()
    sets = cut_lineage(map_texts(needed, as_lists, f"doc_id {kind}, shingles array<long>"))

    star = shared.where("rep > pivot").select(F.col("pivot").alias("a"), F.col("rep").alias("b")).distinct()
    links = cut_lineage(verified(star, sets, percent))
    labels = connected_components(links)
    named = shared.join(labels.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed = named.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("key")
    # Buckets of one pivot hold much the same classes; together they take each class, and its set, once.
    left = cut_lineage(named.join(mixed, "key").groupBy("pivot", "rep").agg(F.first("component").alias("component")))
    blocks = left.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    left = left.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = left.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    left = cut_lineage(left.select("pivot", "rep", "component", "block", "low", "high"))
    bundle = F.pmod(F.xxhash64("pivot", "low", "high"), F.lit(max(1, left.count() // BUNDLE)))
    groups = left.withColumn("bundle", bundle).join(sets.withColumnRenamed("doc_id", "rep"), "rep")
    more = cut_lineage(search_groups(groups, percent))
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    named = classes.join(labels.withColumnRenamed("id", "rep"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    found = rows.join(named, same, "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
