"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.runtime import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> tuple[DataFrame, int]:
    """``id, component`` for every id in the two columns of ``links``, and the number of rounds taken.

    ``component`` is the smallest id that can be reached.  Every round hangs
    the larger neighbours of each id on its smallest neighbour, then the
    smaller ones, so a chain shrinks by a constant factor a round however long
    it is.  Null ids and links of an id with itself are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    u, v = links.columns
    edges = links.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b")).where(F.col(u) != F.col(v)).distinct().checkpoint()
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, now, rounds = None, state(edges), 0
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        edges = hung.select("x.a", F.col("x.m").alias("b")).where("a != b").distinct().checkpoint()
        before, now, rounds = now, state(edges), rounds + 1
    return edges.union(edges.select("b", "b").distinct()).toDF("id", "component"), rounds
