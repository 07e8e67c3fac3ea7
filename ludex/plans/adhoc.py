"""Parameterised ad-hoc queries over the clean catalogue.

These answer the same questions as the marts but over different rows: free
and negative prices stay in, ``Unknown`` is a genre, and results are cut to
the largest groups.  Do not swap one for the similar mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import exact_mean, round_half_even
from ludex.functions.dates import SEASON_ORDER, season_rank
from ludex.operators.aggregates import clamp, explode_genres, top_groups, value_stats
from ludex.operators.quantiles import exact_median
from ludex.plans.cleaning import CLEAN_COLUMNS, catalogue_order
from ludex.plans.marts import free_share


def search_games(
    clean: DataFrame, max_price: float | None = None, name_contains: str | None = None, limit: int = 50
) -> DataFrame:
    """First matching games in catalogue order.

    ``max_price`` keeps priced games at or below it; ``name_contains`` is a
    regular expression searched anywhere in the title, ignoring case by
    Unicode rules.  ``limit`` is clamped to 1..500.
    """
    rows = clean
    if max_price is not None:
        rows = rows.where(F.col("Price").isNotNull() & (F.col("Price") <= float(max_price)))
    if name_contains:
        rows = rows.where(F.col("Name").rlike("(?iu)" + name_contains))
    return rows.orderBy(*catalogue_order()).limit(clamp(limit, 1, 500)).select(*CLEAN_COLUMNS)


def pricing_by_month(clean: DataFrame) -> DataFrame:
    """Price statistics per release month over every priced game (free and negative included)."""
    rows = clean.where(F.col("Price").isNotNull() & F.col("ReleaseMonth").isNotNull()).select("ReleaseMonth", "Price")
    stats = value_stats(
        rows, ["ReleaseMonth"], "Price", "games_count", "avg_price", "median_price", "min_price", "max_price", places=2
    )
    return stats.orderBy("ReleaseMonth")


def pricing_by_season(clean: DataFrame) -> DataFrame:
    """Price statistics per known season over every priced game."""
    season = F.regexp_replace(F.col("ReleaseSeason"), r"(?U)^\s+|\s+$", "")
    rows = (
        clean.where(F.col("Price").isNotNull())
        .withColumn("ReleaseSeason", season)
        .where(F.col("ReleaseSeason").isin(*SEASON_ORDER))
        .select("ReleaseSeason", "Price")
    )
    stats = value_stats(
        rows, ["ReleaseSeason"], "Price", "games_count", "avg_price", "median_price", "min_price", "max_price", places=2
    )
    return stats.orderBy(season_rank(F.col("ReleaseSeason")))


def price_vs_review_ratio(clean: DataFrame, limit: int = 2000) -> DataFrame:
    """First rated, priced games in catalogue order (limit clamped to 100..20000), unrounded."""
    rows = clean.where(F.col("Price").isNotNull() & F.col("ReviewRatio").isNotNull())
    return (
        rows.orderBy(*catalogue_order())
        .limit(clamp(limit, 100, 20000))
        .select("Name", "Price", "ReviewRatio", "Genres", "Publisher")
    )


def _ratio_summary(rows: DataFrame, key: str, top_n: int) -> DataFrame:
    base = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("games_count"),
        exact_mean(F.col("ReviewRatio"), 18, places=3).alias("avg_review_ratio"),
    )
    # The median is only needed for the groups that make the cut.
    top = top_groups(base, "games_count", key, clamp(top_n, 5, 100))
    # ``top`` holds at most 100 rows, so broadcasting it is bounded.
    med = exact_median(
        rows.join(F.broadcast(top.select(key)), key, "left_semi"),
        [key],
        "ReviewRatio",
        "median_review_ratio",
        few_groups=True,
    )
    return (
        top.join(med, key, "left")
        .select(
            key,
            "games_count",
            "avg_review_ratio",
            round_half_even(F.col("median_review_ratio"), 3).alias("median_review_ratio"),
        )
        .orderBy(F.col("games_count").desc(), F.col(key))
    )


def reviews_by_genre(clean: DataFrame, top_n: int = 25) -> DataFrame:
    """Largest genres by rated game count, with mean and median review ratio.

    ``Unknown`` counts as a genre here; only empty labels are dropped.
    """
    rows = explode_genres(
        clean.where(F.col("ReviewRatio").isNotNull()).select("Genres", "ReviewRatio"), drop_unknown=False
    ).select("Genre", "ReviewRatio")
    return _ratio_summary(rows, "Genre", top_n)


def reviews_by_publisher(clean: DataFrame, top_n: int = 25) -> DataFrame:
    """Largest publishers by rated game count; a publisher name is one label even with commas."""
    publisher = F.regexp_replace(F.col("Publisher"), r"(?U)^\s+|\s+$", "")
    rows = (
        clean.where(F.col("ReviewRatio").isNotNull())
        .withColumn("Publisher", publisher)
        .where(F.col("Publisher") != "")
        .select("Publisher", "ReviewRatio")
    )
    return _ratio_summary(rows, "Publisher", top_n)


def free_vs_paid(clean: DataFrame) -> DataFrame:
    """Free versus paid over every catalogue game; a missing price counts as free."""
    return free_share(clean.select("IsFree"))


def avg_price_by_genre(clean: DataFrame, top_n: int = 25) -> DataFrame:
    """Largest genres by priced game count, with mean and median price."""
    rows = explode_genres(clean.where(F.col("Price").isNotNull()).select("Genres", "Price"), drop_unknown=False).select(
        "Genre", "Price"
    )
    base = rows.groupBy("Genre").agg(F.count(F.lit(1)).alias("games_count"), exact_mean(F.col("Price"), places=2).alias("avg_price"))
    top = top_groups(base, "games_count", "Genre", clamp(top_n, 5, 100))
    med = exact_median(rows.join(F.broadcast(top.select("Genre")), "Genre", "left_semi"), ["Genre"], "Price", "median_price")
    return (
        top.join(med, "Genre", "left")
        .select(
            "Genre",
            "games_count",
            "avg_price",
            round_half_even(F.col("median_price"), 2).alias("median_price"),
        )
        .orderBy(F.col("games_count").desc(), F.col("Genre"))
    )
