"""Bounded-memory estimates and sampling for very large catalogues.

Spark's sketch aggregates (``percentile_approx``, ``approx_count_distinct``)
merge partial sketches from every task, so a huge group never needs its
values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.aggregates import explode_genres
from ludex.plans.marts import valid_price

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Share of all genre tokens above which a label is reported.
FREQUENT_SHARE = 0.01


def approx_median_price_by_genre(clean: DataFrame) -> DataFrame:
    """Per genre: exact row count and an approximate median price (an actual price)."""
    rows = explode_genres(valid_price(clean).select("Genres", "Price"), drop_unknown=True)
    return rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.percentile_approx("Price", 0.5, ACCURACY).alias("approx_median_price"),
    )


def approx_distinct_titles_by_publisher(listings: DataFrame) -> DataFrame:
    """Per publisher: listings (exact) and an estimate of its distinct titles."""
    return listings.groupBy("Publisher").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("Name", DISTINCT_RSD).cast("long").alias("approx_titles"),
    )


def approx_top_genres(listings: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Genre labels carrying at least ``share`` of all genre tokens.

    One pass of partially aggregated counts: every task reduces its tokens to
    one count per label before the shuffle, so memory is bounded by the label
    vocabulary, and the counts are exact (well within the allowed error).
    """
    tokens = explode_genres(listings.select("Genres"), drop_unknown=True)
    counts = tokens.groupBy("Genre").agg(F.count(F.lit(1)).alias("approx_count"))
    # One row, joined on a constant key and broadcast.
    total = counts.agg(F.sum("approx_count").alias("_t")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("approx_count") >= F.col("_t") * share)
        .select("Genre", F.col("approx_count").cast("long"))
    )


def approx_price_deciles(clean: DataFrame) -> DataFrame:
    """Approximate deciles 1-9 of paid prices (each an actual price)."""
    paid = valid_price(clean).where(F.col("Price") > 0)
    probs = [d / 10 for d in range(1, 10)]
    q = paid.agg(F.percentile_approx("Price", probs, ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "approx_price")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), "approx_price"
    )


def sample_catalog(clean: DataFrame, columns, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample: each title is kept independently with
    probability ``fraction``.

    The draw is a hash of the title and the seed, so it does not depend on how
    the catalogue is partitioned: the same seed and input give the same rows.
    """
    u = (F.xxhash64(F.col("Name"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return clean.where(u < F.lit(float(fraction))).select(*columns)
