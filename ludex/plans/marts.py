"""The seven published marts, as functions of the clean catalogue.

Every function takes the clean catalogue (``ludex.plans.cleaning``) and
returns the mart as a DataFrame; publishing is done by the jobs in
``ludex.plans.publishing``.  Filters are applied before any genre explosion
so the explode, the only row-multiplying step, sees as few rows as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import PRICE_BANDS, exact_mean, month_label, price_band, round_half_even
from ludex.functions.dates import season_rank
from ludex.operators.aggregates import explode_genres, value_stats
from ludex.operators.quantiles import exact_median, exact_medians
from ludex.plans.cleaning import catalogue_order

# Mart names as published.
PRICING_BY_SEASON = "q1_pricing_by_season"
PRICING_BY_MONTH = "q1_pricing_by_month"
REVIEW_FEATURES = "q2_reviews_features"
GENRE_REVIEWS = "q2_genre_review_ratio"
MARKET_SEGMENTS = "q3_market_segments"
FREE_VS_PAID = "q3_free_vs_paid"
GENRE_SEGMENTS = "q3_genre_price_segments"

# Premium tier lower bound.
PREMIUM_PRICE = 30


def valid_price(df: DataFrame) -> DataFrame:
    """Rows whose price is known and not negative."""
    return df.where(F.col("Price").isNotNull() & (F.col("Price") >= 0))


def _priced_releases(clean: DataFrame, paid_only: bool) -> DataFrame:
    rows = valid_price(clean).where(F.col("ReleaseMonth").isNotNull())
    if paid_only:
        rows = rows.where(F.col("Price") > 0)
    return rows


def pricing_by_season_mart(clean: DataFrame, paid_only: bool = True) -> DataFrame:
    """Release count and price statistics per release season (Winter first)."""
    rows = _priced_releases(clean, paid_only).select("ReleaseSeason", "Price")
    stats = value_stats(
        rows, ["ReleaseSeason"], "Price", "releases_count", "avg_price", "median_price", "min_price", "max_price", places=2
    )
    return stats.orderBy(season_rank(F.col("ReleaseSeason")), F.col("ReleaseSeason"))


def pricing_by_month_mart(clean: DataFrame, paid_only: bool = True) -> DataFrame:
    """Release count and price statistics per calendar month, pooled over years."""
    rows = _priced_releases(clean, paid_only).select("ReleaseMonth", "Price")
    stats = value_stats(
        rows, ["ReleaseMonth"], "Price", "releases_count", "avg_price", "median_price", "min_price", "max_price", places=2
    )
    return stats.withColumn("MonthName", month_label(F.col("ReleaseMonth"))).orderBy("ReleaseMonth")


def reliably_reviewed(clean: DataFrame, min_total_reviews: int = 10) -> DataFrame:
    """Priced games whose review ratio is within [0, 1] and that have enough reviews."""
    return clean.where(
        F.col("Price").isNotNull()
        & F.col("ReviewRatio").isNotNull()
        & F.col("ReviewRatio").between(0, 1)
        & (F.col("TotalReviews") >= min_total_reviews)
    )


def review_features_mart(clean: DataFrame, min_total_reviews: int = 10) -> DataFrame:
    """Reliably reviewed games with rounded price and ratio, in catalogue order."""
    rows = reliably_reviewed(clean, min_total_reviews)
    return rows.orderBy(*catalogue_order()).select(
        "Name",
        round_half_even(F.col("Price"), 2).alias("Price"),
        round_half_even(F.col("ReviewRatio"), 4).alias("ReviewRatio"),
        "TotalReviews",
        "Genres",
    )


def genre_reviews_mart(clean: DataFrame, min_total_reviews: int = 10) -> DataFrame:
    """Per genre of reliably reviewed games: count, ratio and price mean and
    median, and mean review total (unrounded inputs, rounded outputs)."""
    rows = explode_genres(
        reliably_reviewed(clean, min_total_reviews).select("Genres", "Price", "ReviewRatio", "TotalReviews"),
        drop_unknown=True,
    ).select("Genre", "Price", "ReviewRatio", "TotalReviews")
    base = rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("games_count"),
        exact_mean(F.col("ReviewRatio"), 18, places=3).alias("avg_review_ratio"),
        exact_mean(F.col("Price"), places=2).alias("avg_price"),
        exact_mean(F.col("TotalReviews"), places=1).alias("avg_total_reviews"),
    )
    meds = exact_medians(rows, ["Genre"], {"median_review_ratio": "ReviewRatio", "median_price": "Price"})
    out = base.join(meds, "Genre", "left")
    return out.select(
        "Genre",
        "games_count",
        "avg_review_ratio",
        round_half_even(F.col("median_review_ratio"), 3).alias("median_review_ratio"),
        "avg_price",
        round_half_even(F.col("median_price"), 2).alias("median_price"),
        "avg_total_reviews",
    ).orderBy(F.col("games_count").desc(), F.col("Genre"))


def market_segments_mart(clean: DataFrame) -> DataFrame:
    """Every validly priced game with its free flag, genres and price tier."""
    return valid_price(clean).orderBy(*catalogue_order()).select(
        "Name",
        round_half_even(F.col("Price"), 2).alias("Price"),
        "IsFree",
        "Genres",
        price_band(F.col("Price")).alias("PriceBand"),
    )


def free_share(rows: DataFrame) -> DataFrame:
    """One row: total, free and paid counts and the two rounded percentages
    (0.0 for an empty input)."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("IsFree")).alias("free_games"),
    ).withColumn("paid_games", F.col("total_games") - F.col("free_games"))

    def pct(c):
        share = F.try_divide(F.col(c).cast("double"), F.col("total_games").cast("double")) * 100
        return F.coalesce(round_half_even(share, 2), F.lit(0.0))

    return counts.select(
        F.col("total_games").cast("long"),
        F.col("free_games").cast("long"),
        F.col("paid_games").cast("long"),
        pct("free_games").alias("free_pct"),
        pct("paid_games").alias("paid_pct"),
    )


def free_vs_paid_mart(clean: DataFrame) -> DataFrame:
    """Free versus paid split among validly priced games."""
    return free_share(valid_price(clean).select("IsFree"))


def segment_metrics(rows: DataFrame, key: str) -> DataFrame:
    """Free share, paid price mean and median, paid count and premium share per ``key``.

    ``rows`` are validly priced rows carrying ``key``, ``Price`` and ``IsFree``.
    One aggregate computes all counts (no self-joins); the paid median is the
    only second pass.
    """
    paid = F.col("Price") > 0
    base = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("games_count"),
        F.count_if(F.col("IsFree")).alias("free_games"),
        F.count_if(paid).alias("_paid"),
        F.count_if(F.col("Price") >= PREMIUM_PRICE).alias("_premium"),
        exact_mean(F.when(paid, F.col("Price")), places=2).alias("_avg_paid"),
    )
    med = exact_median(rows.where(paid), [key], "Price", "_median_paid")
    out = base.join(med, key, "left")
    free_pct = round_half_even(F.col("free_games").cast("double") / F.col("games_count") * 100, 2)
    has_paid = F.col("_paid") > 0
    return out.select(
        key,
        F.col("games_count").cast("long"),
        F.col("free_games").cast("long"),
        free_pct.alias("free_pct"),
        round_half_even(F.lit(100.0) - free_pct, 2).alias("paid_pct"),
        F.when(has_paid, F.col("_avg_paid")).alias("avg_price_paid"),
        F.when(has_paid, round_half_even(F.col("_median_paid"), 2)).alias("median_price_paid"),
        F.when(has_paid, F.col("_paid").cast("long")).alias("paid_games"),
        F.when(
            has_paid, round_half_even(F.col("_premium").cast("double") / F.col("_paid") * 100, 2)
        ).alias("pct_premium_paid"),
    )


def genre_segments_mart(clean: DataFrame, min_games_per_genre: int = 50) -> DataFrame:
    """Segment metrics per genre with at least ``min_games_per_genre`` rows."""
    rows = explode_genres(valid_price(clean).select("Genres", "Price", "IsFree"), drop_unknown=True)
    metrics = segment_metrics(rows.select("Genre", "Price", "IsFree"), "Genre")
    return metrics.where(F.col("games_count") >= min_games_per_genre).orderBy(
        F.col("games_count").desc(), F.col("Genre")
    )


__all__ = [
    "PRICE_BANDS",
    "pricing_by_season_mart",
    "pricing_by_month_mart",
    "review_features_mart",
    "genre_reviews_mart",
    "market_segments_mart",
    "free_vs_paid_mart",
    "genre_segments_mart",
    "segment_metrics",
    "free_share",
    "valid_price",
    "reliably_reviewed",
]
