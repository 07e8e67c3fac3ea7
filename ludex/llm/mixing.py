"""Mixing sources to target weights with integer quotas of equal-token blocks.

Every source has a token target.  The whole mix is cut into blocks of equally
many tokens, and Sainte-Laguë's highest quotients deal the blocks first to the
sources and then to the shards of each source.  A shard lays its documents in
a seeded order on a circle and takes its quota as one run of blocks from a
seeded start, going round again when the quota exceeds what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.llm.words import WORD_PATTERN

BLOCK_TOKENS = 16
MAX_REPEATS = 3
#: Documents a shard is meant to hold, and the most shards that a source has.
SHARD_DOCUMENTS = 1000
MAX_SHARDS = 4096


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, cycle: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, tokens``: a share of all tokens by weight, capped.

    Sources by code point, null last, weigh ``cycle``, repeating.  A target
    stops at ``max_repeats`` times its source's tokens, and what it would have
    had beyond goes to the others by weight, until none exceeds its cap.  In
    order of cap over weight the capped sources come first, so one pass of
    running sums finds the level that all others share.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    cap = F.col("tokens") * float(max_repeats)
    rows = sources.withColumn("weight", F.element_at(weights, ((by_name - 1) % len(cycle)) + 1)).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    free = F.sum("tokens").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", free / F.sum("weight").over(rest))
    rows = rows.withColumn("capped", F.col("level") * F.col("weight") > F.col("cap"))
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(F.col("cap"), level * F.col("weight")))
    return rows.withColumn("target", target).select("source", "tokens", "weight", "target")


def highest_quotients(rows: DataFrame, within: Sequence[str], claim: str, seats: str, key: Sequence[str]) -> DataFrame:
    """Add ``quota``: Sainte-Laguë's division of ``seats`` in proportion to ``claim``.

    Seat after seat goes to the row with the highest claim / (2 * seats it has
    + 1), equal quotients by ``key``, which names a row.  ``seats`` is the same
    in all rows of a group ``within``.  Rounding n shares moves the divisor by
    at most n/2 seats in all, which bounds what each row can end with from
    both sides; only the quotients in between are ranked, 3 n at most.
    """
    group = Window.partitionBy(*within)
    claims, n = F.sum(claim).over(group), F.count(F.when(F.col(claim) > 0, 1)).over(group)
    ratio = F.when((claims > 0) & (F.col(seats) > 0), F.col(claim) / claims).otherwise(0.0)
    rows = rows.withColumn("_sure", F.greatest(F.floor(ratio * (F.col(seats) - n / 2) - 0.501), F.lit(0)))
    rows = rows.withColumn("_most", F.when(ratio > 0, F.ceil(ratio * (F.col(seats) + n / 2) + 0.501)).otherwise(0))
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    steps = F.sequence(F.col("_sure"), F.col("_most") - 1)
    offers = rows.where("_most > _sure").withColumn("_k", F.explode(steps))
    quotient = F.col(claim) / (2 * F.col("_k") + 1)
    offers = offers.withColumn("_place", F.row_number().over(group.orderBy(quotient.desc(), *key, "_k")))
    won = offers.where("_place <= _open").groupBy(*key).agg(F.count("*").alias("_won"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"w.{c}")) for c in key]
    joined = rows.alias("r").join(won.alias("w"), same, "left")
    quota = (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long")
    return joined.select("r.*", quota.alias("quota")).drop("_sure", "_most", "_open")


def mix_sources(
    documents: DataFrame,
    cycle: Sequence[float] = (1, 2, 3),
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """How many words of every document a mix by source weights takes.

    ``documents`` has ``doc_id, text, source``; other columns are dropped.
    Returns ``doc_id, size, source_size, target, taken``: words of the text, of
    its source, the source's target in words, and the words of this document
    in the mix, repeats counted.  The words of a source add up to its target
    within half a block, and within ``max_repeats`` times each shard's words.
    No document exceeds ``max_repeats`` times its size.  Null and empty texts have size 0 and none taken, a null
    source is a source of its own, repeated rows are documents of their own,
    and the same rows with the same seed always give the same mix.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = stored(sized.withColumn("place", place), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("documents"))
    sources = stored(sources, "sources")
    targets = capped_targets(sources.select("source", "tokens"), cycle, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_tokens).cast("long")
    quotas = highest_quotients(targets.withColumn("blocks", blocks), [], "target", "blocks", ["source"])
    sources = sources.drop("tokens").alias("s").join(
        quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source"))
    ).select("q.*", F.least(F.ceil(F.col("documents") / SHARD_DOCUMENTS), F.lit(MAX_SHARDS)).alias("shards"))
    sources = stored(sources.drop("blocks"), "quotas")

    shard = F.pmod(F.xxhash64("place"), F.col("shards"))
    of_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    rows = sized.alias("d").join(sources.alias("s"), of_source).select(
        "d.*", F.col("tokens").alias("source_size"), "target", "quota", shard.alias("shard")
    )
    rows = stored(rows, "shards")
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("held"), F.first("quota").alias("blocks"))
    shards = highest_quotients(shards, ["source"], "held", "blocks", ["source", "shard"])
    mine = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    lined = rows.drop("quota").withColumn("end", F.sum("size").over(mine.rowsBetween(Window.unboundedPreceding, 0)))
    same = F.col("l.source").eqNullSafe(F.col("h.source")) & (F.col("l.shard") == F.col("h.shard"))
    lined = lined.alias("l").join(shards.alias("h"), same).select("l.*", "held", "quota")

    words = F.least(F.col("quota") * block_tokens, F.col("held") * max_repeats)
    lined = lined.withColumn("words", words).withColumn("rounds", F.floor(F.col("words") / F.greatest("held", F.lit(1))))
    run = F.col("words") - F.col("rounds") * F.col("held")
    n_blocks = F.greatest(F.floor(F.col("held") / block_tokens), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), n_blocks) * block_tokens
    lined = lined.withColumn("run", run).withColumn("start", start)

    def inside(first: Column, last: Column) -> Column:
        begin = F.col("end") - F.col("size")
        return F.greatest(F.least(F.col("end"), last) - F.greatest(begin, first), F.lit(0))

    stop = F.col("start") + F.col("run")
    once_more = inside(F.col("start"), F.least(stop, F.col("held"))) + inside(F.lit(0), stop - F.col("held"))
    taken = F.col("rounds") * F.col("size") + once_more
    return lined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
