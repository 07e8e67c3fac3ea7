"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id that ``links`` (two BIGINT columns) mention.

    ``component_id`` is the smallest id reachable.  Each round points the
    larger neighbours of every id at its smallest neighbour, then the smaller
    ones, so long chains shorten by a constant factor a round.  Minima are
    combined before each shuffle and joined back, which adaptive execution
    splits when one id has very many links.  Null ids and links of an id with
    itself are ignored; an empty table gives an empty result.
    """
    u, v = links.columns[:2]
    links = links.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
    links = stored(links.where("a > b").distinct(), "links")
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        links = stored(small.select("x.a", F.col("x.m").alias("b")).where("a > b").distinct(), "links")
    return links.union(links.select("b", "b").distinct()).toDF("id", "component_id")
