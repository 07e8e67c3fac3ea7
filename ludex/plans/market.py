"""The market over time and between publishers, from all cleaned listings of every title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import coerce_double, owner_bounds, round_half_even, utc_date
from ludex.operators.dedupe import keep_last
from ludex.operators.sequences import with_previous
from ludex.plans.cleaning import record_order
from ludex.runtime import broadcast_if_small

MICROS_PER_DAY = 86_400_000_000.0
# Publishers of one game that are compared in one piece.
TILE_PUBLISHERS = 256


def _exact_weighted_mean(value: Column, weight: Column) -> Column:
    """Mean of ``value`` with whole ``weight``s by exact decimal sums; floating point beyond their range."""
    total = F.sum(F.try_multiply(value.try_cast("decimal(26,9)"), weight.cast("decimal(11,0)"))).try_cast("decimal(27,9)")
    fits = F.count_if(value.try_cast("decimal(26,9)").isNull()) == 0
    exact = F.when(fits, F.try_divide(total, F.sum(weight).cast("decimal(11,0)")))
    return F.coalesce(round_half_even(exact, 2), round_half_even(F.sum(value * weight) / F.sum(weight), 2))


def _monthly_prices(listings: DataFrame) -> DataFrame:
    """``Name, month, until, Price``: a title's price at the end of ``month`` and of those up to ``until``, the next with a listing."""
    month = F.trunc(utc_date(F.col("delivered_at")), "month")
    monthly = keep_last(listings.withColumn("month", month), ["Name", "month"], record_order()).select("Name", "month", "Price")
    # At most one row a month for any title.
    return monthly.withColumn("until", F.lead("month").over(Window.partitionBy("Name").orderBy("month")))


def catalog_state_by_month(listings: DataFrame) -> DataFrame:
    """The catalogue as it stood at the end of every month: titles, free and paid ones, and paid prices.

    A title's state at the end of a month is its last listing until then.  It
    enters the count of its price in the month of that listing and leaves it
    in the month of the next one, so a month costs a row for every price that
    occurs, not one for every title.
    """
    monthly = _monthly_prices(listings)
    enters, leaves = F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))
    moves = monthly.select("Price", F.explode(F.array(enters, leaves)).alias("move"))
    moves = moves.select("Price", "move.*").where("month is not null").groupBy("Price", "month").agg(F.sum("n").alias("n"))

    by_price = Window.partitionBy("Price").orderBy("month")
    # One row, joined on a constant key and broadcast.
    last = monthly.agg(F.max("month").alias("last")).withColumn("_one", F.lit(1))
    levels = moves.select("Price", "month", F.sum("n").over(by_price).alias("n"), F.lead("month").over(by_price).alias("next"))
    levels = levels.where("n > 0").withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one")
    upto = F.coalesce(F.add_months("next", -1), "last")
    levels = levels.select("Price", "n", F.explode(F.sequence("month", upto, F.expr("interval 1 month"))).alias("month"))

    paid = F.col("Price") > 0
    state = levels.groupBy("month").agg(
        F.sum("n").alias("titles"),
        F.coalesce(F.sum(F.when(F.coalesce("Price", F.lit(0.0)) == 0, F.col("n"))), F.lit(0)).alias("free_titles"),
        F.coalesce(F.sum(F.when(paid, F.col("n"))), F.lit(0)).alias("paid_titles"),
    )
    prices = levels.where(paid)
    ranks = Window.partitionBy("month").orderBy("Price")
    ranked = prices.select("month", "Price", F.sum("n").over(ranks).alias("upto"), F.sum("n").over(Window.partitionBy("month")).alias("all"))
    middle = lambda plus: F.min(F.when(F.col("upto") >= F.expr(f"(all + {plus}) div 2"), F.col("Price")))
    medians = ranked.groupBy("month").agg(round_half_even((middle(1) + middle(2)) / 2, 2).alias("median_price"))
    means = prices.groupBy("month").agg(_exact_weighted_mean(F.col("Price"), F.col("n")).alias("avg_price"))
    return state.join(means, "month", "left").join(medians, "month", "left").select(
        "month", "titles", "free_titles", "paid_titles", "avg_price", "median_price"
    )


def price_index_by_month(listings: DataFrame) -> DataFrame:
    """Monthly price index of titles that have a price above 0 in both of two successive months.

    Titles whose price stands from one month to the next are only counted,
    through the months in which they begin and cease to be; only a new listing
    adds a change of price.
    """
    by_name = Window.partitionBy("Name").orderBy("month")
    prices = _monthly_prices(listings).withColumn("before", F.lag("Price").over(by_name))
    paid, paid_before = F.col("Price") > 0, F.coalesce(F.col("before") > 0, F.lit(False))
    change = F.when(paid & paid_before, F.log(F.col("Price") / F.col("before")))
    moves = F.array(
        F.struct("month", F.when(paid & paid_before, 1).otherwise(0).alias("n"), change.alias("change")),
        F.struct(F.add_months("month", 1).alias("month"), F.when(paid & ~paid_before, 1).otherwise(0).alias("n"), F.lit(None).cast("double").alias("change")),
        F.struct(F.col("until").alias("month"), F.when(paid, -1).otherwise(0).alias("n"), F.lit(None).cast("double").alias("change")),
    )
    moves = prices.select(F.explode(moves).alias("move")).select("move.*").where("month is not null")
    moves = moves.groupBy("month").agg(F.sum("n").alias("n"), F.coalesce(F.sum("change"), F.lit(0.0)).alias("change"))
    span = prices.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # One row a month from here on.
    upto = Window.partitionBy(F.lit(1)).orderBy("month")
    rows = months.join(moves, "month", "left").select("month", "change", F.sum(F.coalesce("n", F.lit(0))).over(upto).alias("matched_titles"))
    step = F.coalesce(F.try_divide("change", F.col("matched_titles").cast("double")), F.lit(0.0))
    return rows.select("month", "matched_titles", (F.exp(F.sum(step).over(upto)) * 100).alias("price_index"))


def _counted(listings: DataFrame) -> DataFrame:
    """Listings whose two review counts were numbers."""
    numbers = [coerce_double(F.col(f"raw_{c}")).isNotNull() for c in ("PositiveReviews", "NegativeReviews")]
    return listings.where(numbers[0] & numbers[1])


def price_cut_review_response(listings: DataFrame) -> DataFrame:
    """Every price cut, with the reviews gained per day before and after it.

    Only listings with a price and two review counts that are numbers take
    part; of several with one delivery time the last stands for all.
    """
    priced = _counted(listings).where("Price >= 0")
    standing = keep_last(priced, ["Name", "delivered_at"], record_order()).select("Name", "delivered_at", "Price", "TotalReviews")
    columns = ["delivered_at", "Price", "TotalReviews"]
    seq = with_previous(standing, "Name", [F.col("delivered_at")], lag_cols=columns, lead_cols=columns[::2])

    def rate(start: str, end: str) -> Column:
        days = (F.unix_micros(f"{end}delivered_at") - F.unix_micros(f"{start}delivered_at")) / F.lit(MICROS_PER_DAY)
        return F.try_subtract(f"{end}TotalReviews", f"{start}TotalReviews") / days

    return seq.where("Price < _prev_Price").select(
        "Name",
        F.col("delivered_at").alias("cut_at"),
        F.col("_prev_Price").alias("old_price"),
        F.col("Price").alias("new_price"),
        rate("_prev_", "").alias("reviews_per_day_before"),
        rate("", "_next_").alias("reviews_per_day_after"),
    )


def owner_range_comparisons(listings: DataFrame) -> DataFrame:
    """Every listing with a usable owner range and review counts next to the title's previous such listing.

    ``doubtful`` marks those whose range moved down while their reviews grew.
    """
    bounds = owner_bounds(F.col("EstimatedOwners"))
    usable = _counted(listings).withColumns({"low": bounds["low"], "high": bounds["high"]}).where("low is not null and high is not null")
    seq = with_previous(usable, "Name", record_order(), lag_cols=["feed_id", "EstimatedOwners", "TotalReviews", "low", "high"])
    down = "low <= _prev_low and high <= _prev_high and (low < _prev_low or high < _prev_high)"
    return seq.where("_has_prev").select(
        "Name",
        "feed_id",
        "row_no",
        "source",
        F.col("_prev_feed_id").alias("prev_feed_id"),
        F.col("_prev_EstimatedOwners").alias("old_owners"),
        F.col("EstimatedOwners").alias("new_owners"),
        F.col("_prev_TotalReviews").alias("old_reviews"),
        F.col("TotalReviews").alias("new_reviews"),
        F.coalesce(F.expr(f"{down} and TotalReviews > _prev_TotalReviews"), F.lit(False)).alias("doubtful"),
    )


def publisher_catalog_overlap(listings: DataFrame, identities: DataFrame, tile_publishers: int = TILE_PUBLISHERS) -> DataFrame:
    """For every two publishers with a game in common: how many, which, and how many each has.

    ``identities`` is the result of ``resolve_game_identity``; titles without
    an app id are no game, and ``Unknown`` is no publisher.  The publishers of
    one game are dealt into tiles, and each pair of tiles is joined on its own,
    so a game with very many publishers is spread over many tasks.
    """
    published = listings.where("Publisher != 'Unknown'").select("Name", "Publisher").distinct()
    games = published.join(identities.where("app_ids > 0").select("Name", "game_key"), "Name").select("game_key", "Publisher").distinct()
    sizes = games.groupBy("game_key").agg(F.count("*").alias("n")).where("n > 1")
    tile = lambda: F.pmod(F.xxhash64("Publisher"), F.col("tiles"))
    dealt = games.join(sizes.select("game_key", F.ceil(F.col("n") / tile_publishers).alias("tiles")), "game_key")
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    left = dealt.select("game_key", F.col("Publisher").alias("publisher_a"), tile().alias("i"), others.alias("j"))
    right = dealt.select("game_key", F.col("Publisher").alias("publisher_b"), tile().alias("j"), others.alias("i"))
    pairs = left.join(right, ["game_key", "i", "j"]).where("publisher_a < publisher_b")
    pairs = pairs.groupBy("publisher_a", "publisher_b").agg(
        F.count("*").alias("shared_games"), F.sort_array(F.collect_list("game_key")).alias("game_keys")
    )
    totals = games.groupBy("Publisher").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        of_side = totals.select(F.col("Publisher").alias(f"publisher_{side}"), F.col("n").alias(f"games_{side}"))
        pairs = pairs.join(broadcast_if_small(of_side), f"publisher_{side}")
    return pairs.select("publisher_a", "publisher_b", "shared_games", "game_keys", "games_a", "games_b")
