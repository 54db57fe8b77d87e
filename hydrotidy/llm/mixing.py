r"""Mix sources to target weights by a splitting tree, in DataFrame operations only.

Every source's documents form one long sequence of words, cut into blocks of equal length. The mix takes so many whole
blocks of each source that its words meet the target. To spread them over output shards, the blocks of all sources are
split in two at random, as if drawn from an urn: how many of each source go left follows the multivariate hypergeometric
distribution. Both halves are split again until each shard has its own exact numbers. No two shards take the same block
twice in one pass, since each takes a range of its own from the source's permuted blocks; a source wanted more than once
is permuted anew for every pass. Last, each shard shuffles its documents.

Only numbers travel down the tree, one per source and shard. All chance comes from hashes, so a rerun gives equal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.operators.joins import join_null_safe
from hydrotidy.operators.running import SUM, running
from hydrotidy.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Rows that one window of a source covers on average.
BLOCK_ROWS = 1024
# Rounds of the block permutation.
ROUNDS = 48
# Levels of the tree between two exchanges, which spread its nodes.
LEVELS = 6


def measured(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document's number of words and the place of its first one (``start``) among its source's words.

    Documents of a source follow each other in a random but fixed order.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        docs[source_col].alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col], text).alias("lot"),
    )
    rows = cut_lineage(rows)
    ranges = max(1, rows.count() // BLOCK_ROWS)
    rows = rows.withColumn("range", F.pmod("lot", F.lit(ranges)))
    return cut_lineage(running(rows, ["source"], "range", ["lot", "doc_id", "size"], SUM, start=F.col("size")).drop("range", "lot"))


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Share the words of all sources by weight: ``source, weight, words`` and each one's ``target``.

    No target exceeds ``most_repeats`` times its source; what a source can't take goes to the others by weight. Sources
    stop at their limit in the order of limit by weight, so one pass in that order finds the level that all others get.
    """
    limit = F.col("words") * most_repeats
    in_order = Window.orderBy((limit / F.col("weight")), F.col("source").asc_nulls_last())
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = in_order.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("words").over(Window.partitionBy())
    level = (everything - F.coalesce(F.sum(limit).over(up_to_here), F.lit(0))) / F.sum("weight").over(from_here)
    levels = sizes.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("level")


# One ball colour after another: of the balls left (``all``), ``x.quota`` have colour ``x``, and ``draws`` are still to be
# taken. Their number ``n`` is the hypergeometric quantile of ``x.chance``. Each probability follows from the one before
# it; those left out on either side are too small to count in double precision.
LET = "element_at(transform(array({value}), {name} -> {use}), 1)"
STEP = "a.w * (x.quota - k) * (s.draws - k) / ((k + 1.0D) * (s.all - x.quota - s.draws + k + 1))"
SUM_UP = f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'sum', 0D), (a, k) -> named_struct('w', {STEP}, 'sum', a.sum + a.w)).sum"
COUNT = (
    "aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'sum', 0D, 'n', r.low), "
    f"(a, k) -> named_struct('w', {STEP}, 'sum', a.sum + a.w, 'n', a.n + if(a.sum + a.w < bar, 1L, 0L))).n"
)
LIKELY = "cast(floor((s.draws + 1D) * (x.quota + 1D) / (s.all + 2D)) as bigint)"
REACH = "cast(30 + 9 * sqrt(s.draws * (x.quota / greatest(s.all, 1L)) * (1 - x.quota / greatest(s.all, 1L))) as bigint)"
RANGE = (
    f"named_struct('low', greatest(0L, s.draws - s.all + x.quota, {LIKELY} - {REACH}), "
    f"'high', least(s.draws, x.quota, {LIKELY} + {REACH}))"
)
DRAWN = LET.format(value=RANGE, name="r", use=LET.format(value=f"x.chance * {SUM_UP}", name="bar", use=f"least({COUNT}, r.high)"))
TAKE = LET.format(value=DRAWN, name="n", use="named_struct('all', s.all - x.quota, 'draws', s.draws - n, 'left', concat(s.left, array(n)))")
URN = "named_struct('all', all, 'draws', cast(floor(all * (half / width)) as bigint), 'left', cast(array() as array<bigint>))"
DRAW_LEFT = f"aggregate(urns, {URN}, (s, x) -> {TAKE}, s -> s.left)"


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's number of blocks among the shards: ``shard, source_no, first, quota``.

    ``quotas`` has one row: the array ``quotas`` by source number. ``first`` counts the source's blocks in earlier shards.
    """
    nodes = quotas.selectExpr("0 as shard", f"{shards} as width", "quotas", "transform(quotas, q -> 0L) as firsts")
    chance = f"(pmod(xxhash64({seed}L, shard, width, i), {1 << 52}L) + 0.5D) / {1 << 52}L"
    for level in range((shards - 1).bit_length()):
        urns = nodes.selectExpr(
            "*",
            "width div 2 as half",
            "aggregate(quotas, 0L, (a, q) -> a + q) as all",
            f"transform(quotas, (q, i) -> named_struct('quota', q, 'chance', {chance})) as urns",
        )
        nodes = urns.withColumn("left", F.expr(DRAW_LEFT)).selectExpr(
            """inline(if(half = 0, array(named_struct('shard', shard, 'width', width, 'quotas', quotas, 'firsts', firsts)), array(
                named_struct('shard', shard, 'width', int(half), 'quotas', left, 'firsts', firsts),
                named_struct('shard', int(shard + half), 'width', int(width - half),
                    'quotas', zip_with(quotas, left, (q, n) -> q - n), 'firsts', zip_with(firsts, left, (f, n) -> f + n)))))"""
        )
        if level % LEVELS == LEVELS - 1:
            nodes = nodes.repartition("shard")
    return nodes.selectExpr("shard", "posexplode(arrays_zip(firsts, quotas)) as (source_no, both)").selectExpr("shard", "source_no", "both.firsts as first", "both.quotas as quota")


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a fixed random permutation of 0 to ``size - 1`` puts ``place``.

    Each round pairs all places by a random sum and swaps a pair, or not, by a coin that both ends of it see.
    """

    def round_(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(i, *key), size) - x, size)
        return F.when(F.xxhash64(i, F.greatest(x, partner), *key).bitwiseAND(F.lit(1).cast("long")) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, round_)


def mix_sources(placed: DataFrame, weights: DataFrame, most_repeats: int = 3, block_words: int = 4096, shard_blocks: int = 1024, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``measured`` documents, and each source's target.

    ``weights``: ``source, weight`` above 0, one row per source (null is one); others are left out. Together the sources
    keep their number of words; see ``source_targets``. The mix has one row per stretch of a document: ``shard`` and
    ``place`` there, ``source, doc_id, start`` as in ``placed``, ``first_word`` (from 0, within the document), ``n_words``
    and ``pass_no``. Documents without words, empty tables and sources without words give no rows.
    """
    sizes = join_null_safe(placed.groupBy("source").agg(F.sum("size").alias("words")), weights.select("source", "weight"), ["source"], "inner")
    targets = cut_lineage(source_targets(sizes, most_repeats).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    zero = F.lit(0).cast("long")
    width = F.ceil(F.col("words") / F.ceil(F.col("words") / block_words))
    wanted = F.least(F.round("target").cast("long"), F.col("words") * most_repeats)
    plan = targets.where("words > 0").withColumns({"width": width, "wanted": wanted}).withColumn("blocks", F.ceil(F.col("words") / F.col("width")))
    plan = plan.withColumns({"passes": F.floor(F.col("wanted") / F.col("words")), "rest": F.col("wanted") % F.col("words")})
    plan = plan.withColumn("quota", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / F.col("width")))
    plan = cut_lineage(plan.withColumn("cut_to", F.when(F.col("rest") % F.col("width") > 0, F.col("rest") % F.col("width"))))

    everything = targets.join(plan.select("source_no", "quota"), "source_no", "left").select("source_no", F.coalesce("quota", zero).alias("quota"))
    shards = max(1, -(-(everything.agg(F.sum("quota")).first()[0] or 0) // shard_blocks))
    quotas = everything.agg(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda s: s["quota"]).alias("quotas"))
    parts = split_quotas(quotas, shards, seed).where("quota > 0")
    ranks = parts.select("shard", "source_no", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("rank"))

    sources = plan.select("source_no", "width", "blocks", F.col("quota").alias("all"), "cut_to")
    draws = ranks.join(sources, "source_no").withColumn("pass_no", F.floor(F.col("rank") / F.col("blocks")))
    block = permuted(F.col("rank") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass_no"))
    taken = F.when(F.col("rank") == F.col("all") - 1, F.coalesce("cut_to", "width")).otherwise(F.col("width"))
    draws = draws.select("shard", "source_no", "pass_no", block.alias("block"), taken.alias("taken"))

    docs = join_null_safe(placed.where("size > 0"), plan.select("source", "source_no", "width"), ["source"], "inner")
    within = F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((F.col("start") + F.col("size") - 1) / F.col("width")))
    pieces = docs.withColumn("block", F.explode(within)).join(draws, ["source_no", "block"])
    begin = F.greatest("start", F.col("block") * F.col("width"))
    end = F.least(F.col("start") + F.col("size"), F.col("block") * F.col("width") + F.col("taken"))
    pieces = pieces.withColumns({"first_word": begin - F.col("start"), "n_words": end - begin}).where("n_words > 0")
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "shard", "doc_id", "start", "pass_no", "block"), "source_no", "start", "pass_no", "block")
    mix = pieces.withColumn("place", F.row_number().over(shuffled) - 1)
    return mix.select("shard", "place", "source", "doc_id", "start", "first_word", "n_words", "pass_no"), targets.select("source", "weight", "words", "target")
