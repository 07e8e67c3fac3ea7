"""Further breakdowns of the clean catalogue: time series, tiers, genre structure.

All are aggregates over the clean catalogue.  Genre lists are exploded only
after filtering, the largest groups (one genre, one season) are reduced by
map-side partial aggregation, and exact medians and quartiles use the
distributed operator in ``ludex.operators.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import exact_mean, genre_tokens, owner_bounds, price_band, round_half_even
from ludex.operators.aggregates import explode_genres, top_groups, value_stats
from ludex.operators.quantiles import exact_median, exact_quantiles
from ludex.plans.cleaning import CLEAN_COLUMNS
from ludex.plans.marts import reliably_reviewed, segment_metrics, valid_price


def _paid(clean: DataFrame) -> DataFrame:
    return valid_price(clean).where(F.col("Price") > 0)


def price_trend_by_year(clean: DataFrame) -> DataFrame:
    """Paid price statistics per release year."""
    rows = _paid(clean).where(F.col("ReleaseYear").isNotNull()).select("ReleaseYear", "Price")
    return value_stats(
        rows, ["ReleaseYear"], "Price", "releases_count", "avg_price", "median_price", "min_price", "max_price", places=2
    ).orderBy("ReleaseYear")


def pricing_by_year_month(clean: DataFrame) -> DataFrame:
    """Paid release count, mean and median price per release year and month."""
    rows = _paid(clean).where(F.col("ReleaseYear").isNotNull() & F.col("ReleaseMonth").isNotNull())
    rows = rows.select("ReleaseYear", "ReleaseMonth", "Price")
    return value_stats(
        rows, ["ReleaseYear", "ReleaseMonth"], "Price", "releases_count", "avg_price", "median_price", places=2
    ).orderBy("ReleaseYear", "ReleaseMonth")


def owners_by_price_band(clean: DataFrame) -> DataFrame:
    """Games per (price tier, owner range) and their share of the tier."""
    counts = (
        valid_price(clean)
        .groupBy(price_band(F.col("Price")).alias("PriceBand"), "EstimatedOwners")
        .agg(F.count(F.lit(1)).alias("games_count"))
    )
    band = Window.partitionBy("PriceBand")
    return counts.withColumn("band_pct", F.col("games_count") / F.sum("games_count").over(band) * 100)


def review_density_by_price_band(clean: DataFrame) -> DataFrame:
    """Review volume and sentiment per price tier (unrounded)."""
    rows = valid_price(clean).withColumn("PriceBand", price_band(F.col("Price")))
    base = rows.groupBy("PriceBand").agg(
        F.count(F.lit(1)).alias("games_count"),
        exact_mean(F.col("TotalReviews")).alias("avg_total_reviews"),
        F.count("ReviewRatio").alias("rated_games"),
        exact_mean(F.col("ReviewRatio"), 18).alias("avg_review_ratio"),
    )
    med = exact_median(rows.select("PriceBand", "TotalReviews"), ["PriceBand"], "TotalReviews", "median_total_reviews")
    return base.join(med, "PriceBand", "left").select(
        "PriceBand", "games_count", "avg_total_reviews", "median_total_reviews", "rated_games", "avg_review_ratio"
    )


def genre_price_band_matrix(clean: DataFrame) -> DataFrame:
    """Games per genre and price tier."""
    rows = explode_genres(valid_price(clean).select("Genres", "Price"), drop_unknown=True)
    return rows.groupBy("Genre", price_band(F.col("Price")).alias("PriceBand")).agg(
        F.count(F.lit(1)).alias("games_count")
    )


def genre_pair_cooccurrence(clean: DataFrame) -> DataFrame:
    """How often two genres are listed on the same game, with lift.

    Pairs are formed inside each game's own (small, de-duplicated) label list,
    never across games, so the work is linear in games times labels squared.
    """
    labels = clean.select(F.array_distinct(genre_tokens(F.col("Genres"), drop_unknown=True)).alias("labels")).where(
        F.size("labels") > 0
    )
    singles = labels.select(F.explode("labels").alias("g"))
    per_label = singles.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    # One row; joined on a constant key and broadcast.
    n_games = labels.agg(F.count(F.lit(1)).alias("N")).withColumn("_one", F.lit(1))
    pairs = labels.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("labels"),
                    lambda a: F.transform(
                        F.filter(F.col("labels"), lambda b: a < b), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
                    ),
                )
            )
        ).alias("p")
    ).select("p.genre_a", "p.genre_b")
    counted = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("games"))
    a = per_label.select(F.col("g").alias("genre_a"), F.col("n").alias("n_a"))
    b = per_label.select(F.col("g").alias("genre_b"), F.col("n").alias("n_b"))
    joined = counted.join(a, "genre_a").join(b, "genre_b").withColumn("_one", F.lit(1)).join(F.broadcast(n_games), "_one")
    return joined.select(
        "genre_a",
        "genre_b",
        "games",
        (F.col("games").cast("double") * F.col("N") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def genre_price_quartiles(clean: DataFrame) -> DataFrame:
    """Exact price quartiles per genre (linear interpolation)."""
    rows = explode_genres(valid_price(clean).select("Genres", "Price"), drop_unknown=True).select("Genre", "Price")
    counts = rows.groupBy("Genre").agg(F.count(F.lit(1)).alias("games_count"))
    q = exact_quantiles(rows, ["Genre"], "Price", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, medians=("p50",))
    return counts.join(q, "Genre", "left").select("Genre", "games_count", "p25", "p50", "p75")


def price_histogram(clean: DataFrame) -> DataFrame:
    """Paid prices in five-dollar buckets (100 and above in one bucket)."""
    rows = _paid(clean)
    bucket = F.when(F.col("Price") >= 100, F.lit(100)).otherwise(F.floor(F.col("Price") / 5) * 5).cast("int")
    counts = rows.groupBy(bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("games_count"))
    # The window runs over the bucket counts (at most 21 rows), not over games.
    total = Window.partitionBy()
    return counts.withColumn("share_pct", F.col("games_count") / F.sum("games_count").over(total) * 100).orderBy(
        "bucket_low"
    )


def season_genre_pricing(clean: DataFrame) -> DataFrame:
    """Paid release count, mean and median price per season and genre."""
    rows = explode_genres(
        _paid(clean).where(F.col("ReleaseMonth").isNotNull()).select("ReleaseSeason", "Genres", "Price"), drop_unknown=True
    ).select("ReleaseSeason", "Genre", "Price")
    return value_stats(rows, ["ReleaseSeason", "Genre"], "Price", "releases_count", "avg_price", "median_price", places=2)


def top_rated_per_genre(clean: DataFrame, per_genre: int = 10) -> DataFrame:
    """The best-reviewed reliably reviewed games in each genre.

    Ranked by ratio, then review total, then title; a title counts once per
    genre.  ``row_number() <= n`` lets Spark keep only the top rows of each
    genre before the shuffle.
    """
    labels = F.array_distinct(genre_tokens(F.col("Genres"), drop_unknown=True))
    rows = reliably_reviewed(clean).select(F.explode(labels).alias("Genre"), "Name", "ReviewRatio", "TotalReviews")
    w = Window.partitionBy("Genre").orderBy(F.col("ReviewRatio").desc(), F.col("TotalReviews").desc(), F.col("Name"))
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_genre)
        .select("Genre", F.col("rank").cast("int"), "Name", "ReviewRatio", "TotalReviews")
    )


def estimated_reach_by_genre(clean: DataFrame) -> DataFrame:
    """Per genre: games, games with an owner range, and summed range bounds."""
    rows = explode_genres(
        clean.select("Genres", owner_bounds(F.col("EstimatedOwners")).alias("b")), drop_unknown=True
    )
    return rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.count("b.low").alias("ranged_games"),
        F.coalesce(F.sum("b.low"), F.lit(0)).cast("long").alias("owners_low"),
        F.coalesce(F.sum("b.high"), F.lit(0)).cast("long").alias("owners_high"),
    )


def publisher_price_segments(clean: DataFrame, min_games: int = 50) -> DataFrame:
    """The genre segment metrics per publisher, for publishers with enough priced games."""
    rows = valid_price(clean).select("Publisher", "Price", "IsFree")
    return segment_metrics(rows, "Publisher").where(F.col("games_count") >= min_games)


def publisher_release_activity(clean: DataFrame) -> DataFrame:
    """Releases per publisher and year with the publisher's share of the year."""
    counts = (
        clean.where(F.col("ReleaseYear").isNotNull())
        .groupBy("Publisher", "ReleaseYear")
        .agg(F.count(F.lit(1)).alias("releases"))
    )
    years = counts.groupBy("ReleaseYear").agg(F.sum("releases").alias("_all"))
    share = (F.col("releases") / F.col("_all") * 100).alias("year_share_pct")
    return counts.join(years, "ReleaseYear").select("Publisher", "ReleaseYear", "releases", share)


def genre_year_counts(clean: DataFrame) -> DataFrame:
    """Releases per genre and year, as a share of that year's labelled games."""
    games = clean.where(F.col("ReleaseYear").isNotNull()).select(
        "ReleaseYear", genre_tokens(F.col("Genres"), drop_unknown=True).alias("labels")
    ).where(F.size("labels") > 0)
    per_year = games.groupBy("ReleaseYear").agg(F.count(F.lit(1)).alias("_games"))
    counts = games.select("ReleaseYear", F.explode("labels").alias("Genre")).groupBy("Genre", "ReleaseYear").agg(
        F.count(F.lit(1)).alias("releases")
    )
    return counts.join(per_year, "ReleaseYear").select(
        "Genre", "ReleaseYear", "releases", (F.col("releases") / F.col("_games") * 100).alias("year_share_pct")
    )


def genre_season_cube(clean: DataFrame) -> DataFrame:
    """Paid release count and mean price for genre x season, genre totals,
    season totals and the grand total (``all`` shown as null).

    Rows with a genre count exploded (game, genre) rows; rows without a genre
    count each game once, including games without any kept label.
    """
    paid = _paid(clean).where(F.col("ReleaseSeason").isNotNull()).select("Genres", "ReleaseSeason", "Price")
    exploded = explode_genres(paid, drop_unknown=True)
    by_genre = (
        exploded.rollup("Genre", "ReleaseSeason")
        .agg(F.count(F.lit(1)).alias("releases"), exact_mean(F.col("Price"), places=2).alias("avg_price"))
        .where(F.col("Genre").isNotNull())
    )
    by_season = paid.rollup("ReleaseSeason").agg(
        F.count(F.lit(1)).alias("releases"), exact_mean(F.col("Price"), places=2).alias("avg_price")
    )
    by_season = by_season.select(F.lit(None).cast("string").alias("Genre"), "ReleaseSeason", "releases", "avg_price")
    return by_genre.unionByName(by_season).select("Genre", "ReleaseSeason", "releases", "avg_price")


def reviews_by_owner_range(clean: DataFrame) -> DataFrame:
    """Review volume and sentiment per owner range (unrounded)."""
    base = clean.groupBy("EstimatedOwners").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.count("ReviewRatio").alias("rated_games"),
        exact_mean(F.col("ReviewRatio"), 18).alias("avg_review_ratio"),
    )
    med = exact_median(
        clean.select("EstimatedOwners", "TotalReviews"), ["EstimatedOwners"], "TotalReviews", "median_total_reviews"
    )
    return base.join(med, "EstimatedOwners", "left").select(
        "EstimatedOwners", "games_count", "median_total_reviews", "rated_games", "avg_review_ratio"
    )


def top_publishers_by_reviews(clean: DataFrame, top_n: int = 25) -> DataFrame:
    """Publishers with the most reviews, with their pooled positive share."""
    base = clean.groupBy("Publisher").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.sum("TotalReviews").cast("long").alias("total_reviews"),
        F.sum("PositiveReviews").cast("long").alias("positive_reviews"),
    )
    top = top_groups(base, "total_reviews", "Publisher", max(int(top_n), 0))
    return top.select(
        "Publisher",
        "games_count",
        "total_reviews",
        "positive_reviews",
        F.try_divide(F.col("positive_reviews").cast("double"), F.when(F.col("total_reviews") != 0, F.col("total_reviews")))
        .alias("pooled_ratio"),
    )


def price_review_correlation_by_genre(clean: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per genre with enough reliably reviewed rows: Pearson r of price and
    ratio, and the least-squares slope of ratio on price."""
    rows = explode_genres(reliably_reviewed(clean).select("Genres", "Price", "ReviewRatio"), drop_unknown=True)
    agg = rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.covar_samp("Price", "ReviewRatio").alias("_cov"),
        F.var_samp("Price").alias("_vx"),
        F.var_samp("ReviewRatio").alias("_vy"),
    )
    ok_x = F.col("_vx") > 0
    ok_y = F.col("_vy") > 0
    return agg.where(F.col("games_count") >= min_rows).select(
        "Genre",
        "games_count",
        F.when(ok_x & ok_y, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("pearson_r"),
        F.when(ok_x, F.col("_cov") / F.col("_vx")).alias("slope"),
    )


def catalog_quality_summary(clean: DataFrame) -> DataFrame:
    """Per clean column: rows, nulls, ``Unknown`` fills and exact distinct values.

    The table is unpivoted to (column, value) so the distinct counts are one
    partially aggregated grouping instead of fourteen distinct aggregates.
    """
    text = {f.name for f in clean.schema.fields if f.name in CLEAN_COLUMNS and f.dataType.simpleString() == "string"}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c) == "Unknown" if c in text else F.lit(False)).alias("is_unknown"),
            )
            for c in CLEAN_COLUMNS
        ]
    )
    cells = clean.select(F.inline(entries))
    per_value = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_unknown")).alias("_u")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum("_u").cast("long").alias("unknowns"),
        F.count("value").cast("long").alias("distinct_values"),
    )



def genre_review_trend(clean: DataFrame) -> DataFrame:
    """Per genre and release year of reliably reviewed games: games and the
    exact median review ratio (3 places)."""
    rows = explode_genres(
        reliably_reviewed(clean).where(F.col("ReleaseYear").isNotNull()).select("Genres", "ReleaseYear", "ReviewRatio"),
        drop_unknown=True,
    ).select("Genre", "ReleaseYear", "ReviewRatio")
    base = rows.groupBy("Genre", "ReleaseYear").agg(F.count(F.lit(1)).alias("games"))
    med = exact_median(rows, ["Genre", "ReleaseYear"], "ReviewRatio", "_median")
    return base.join(med, ["Genre", "ReleaseYear"], "left").select(
        "Genre", "ReleaseYear", "games", round_half_even(F.col("_median"), 3).alias("median_review_ratio")
    )
