"""Listing history: every cleaned listing of a title over time.

Input is the cleaned listings (every record of split-field feeds after
header mapping, shift repair and cleaning, titled records only), in delivery
order ``(delivered_at, feed_id, row_no)``.  Exact repeats of a record change
only ``duplicate_name_report``, which needs them counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.dedupe import keep_first, keep_last
from ludex.operators.sequences import with_previous
from ludex.functions import utc_date
from ludex.operators.quantiles import exact_median
from ludex.runtime import broadcast_if_small
from ludex.plans.cleaning import CLEAN_COLUMNS, LINEAGE_COLUMNS, record_order

# Attributes whose change opens a new version of a title.
VERSIONED_ATTRIBUTES = ("Price", "ReleaseDate", "EstimatedOwners", "Genres", "Publisher")


def current_catalog_latest(listings: DataFrame) -> DataFrame:
    """Each title's most recent listing (later prices and counts replace earlier ones)."""
    return keep_last(listings, ["Name"], record_order()).select(*CLEAN_COLUMNS, *LINEAGE_COLUMNS)


def merge_latest(current: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Upsert a batch of listings into a current-state table.

    New titles are inserted; a title already present is replaced when the
    new listing comes later in delivery order.  Both inputs carry the clean
    columns plus feed_id, row_no, delivered_at and loaded_at.
    """
    cols = [*CLEAN_COLUMNS, *LINEAGE_COLUMNS, "delivered_at", "loaded_at"]
    both = current.select(*cols).unionByName(new_listings.select(*cols))
    return keep_last(both, ["Name"], record_order())


def catalog_history_scd2(listings: DataFrame) -> DataFrame:
    """One row per title and version: a version is a run of listings with
    unchanged price, release date, owner range, genres and publisher.

    Per-title sequences use ``with_previous``, which splits a heavily
    re-listed title over many tasks instead of one window task.
    """
    seq = with_previous(listings, "Name", record_order(), lag_cols=VERSIONED_ATTRIBUTES)
    changed = ~F.col("_has_prev")
    for a in VERSIONED_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    starts = seq.where(changed).select(
        "Name",
        *VERSIONED_ATTRIBUTES,
        "delivered_at",
        "feed_id",
        "row_no",
        "loaded_at",
        "PositiveReviews",
        "NegativeReviews",
        F.lit(1).alias("_one"),
    )
    numbered = with_previous(starts, "Name", record_order(), running_sum="_one").select(
        "Name", F.col("_run__one").cast("int").alias("version"), *VERSIONED_ATTRIBUTES, F.col("delivered_at").alias("valid_from")
    )
    ends = numbered.select("Name", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(ends, ["Name", "version"], "left").select(
        "Name",
        "version",
        *VERSIONED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def price_change_history(listings: DataFrame) -> DataFrame:
    """Every listing whose price differs from the title's previous listing (null is a value)."""
    seq = with_previous(listings, "Name", record_order(), lag_cols=["Price"])
    return seq.where(F.col("_has_prev") & ~F.col("Price").eqNullSafe(F.col("_prev_Price"))).select(
        "Name",
        "feed_id",
        "row_no",
        F.col("delivered_at").alias("changed_at"),
        F.col("_prev_Price").alias("old_price"),
        F.col("Price").alias("new_price"),
    )


def free_to_play_conversions(listings: DataFrame) -> DataFrame:
    """Listings at price 0 whose previous priced listing was paid."""
    seq = with_previous(listings, "Name", record_order(), last_non_null=["Price"])
    return seq.where((F.col("Price") == 0) & (F.col("_last_Price") > 0)).select(
        "Name",
        "feed_id",
        "row_no",
        F.col("delivered_at").alias("converted_at"),
        F.col("_last_Price").alias("last_paid_price"),
    )


def feed_snapshot_diff(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each split-field feed against the same partner's previous feed.

    ``feeds`` is the split-field feed table (feed_id, source, delivered_at).
    A feed's price for a title is that of its first listing of the title.
    """
    order = Window.partitionBy("source").orderBy("delivered_at", "feed_id")
    chain = feeds.select(
        "feed_id",
        "source",
        F.lag("feed_id").over(order).alias("prev_feed_id"),
        F.lead("feed_id").over(order).alias("next_feed_id"),
    )
    snap = keep_first(listings, ["feed_id", "Name"], record_order()).select(
        "feed_id", "Name", "Price"
    )
    nxt = broadcast_if_small(chain.select("feed_id", "next_feed_id"))
    prev_side = snap.join(nxt, "feed_id").where(F.col("next_feed_id").isNotNull()).select(
        F.col("next_feed_id").alias("feed_id"), "Name", F.col("Price").alias("_prev_price"), F.lit(True).alias("_in_prev")
    )
    cur_side = snap.select("feed_id", "Name", "Price", F.lit(True).alias("_in_cur"))
    both = cur_side.join(prev_side, ["feed_id", "Name"], "full_outer")
    per_feed = both.groupBy("feed_id").agg(
        F.count_if(F.col("_in_cur")).alias("names"),
        F.count_if(F.col("_in_cur") & F.col("_in_prev").isNull()).alias("added"),
        F.count_if(F.col("_in_prev") & F.col("_in_cur").isNull()).alias("removed"),
        F.count_if(F.col("_in_cur") & F.col("_in_prev") & ~F.col("Price").eqNullSafe(F.col("_prev_price"))).alias(
            "repriced"
        ),
    )
    return chain.join(per_feed, "feed_id", "left").select(
        "feed_id",
        "source",
        "prev_feed_id",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("repriced", F.lit(0)).cast("long").alias("repriced"),
    )


def source_price_comparison(listings: DataFrame) -> DataFrame:
    """Titles whose current prices differ across partners.

    A partner's current price for a title is that of its last listing.
    """
    current = keep_last(listings, ["Name", "source"], record_order())
    priced = current.where(F.col("Price").isNotNull())
    agg = priced.groupBy("Name").agg(
        F.count(F.lit(1)).alias("sources"), F.min("Price").alias("min_price"), F.max("Price").alias("max_price")
    )
    return agg.where(F.col("sources") >= 2).select(
        "Name", "sources", "min_price", "max_price", (F.col("max_price") - F.col("min_price")).alias("spread")
    )


def source_coverage(listings: DataFrame) -> DataFrame:
    """Per partner: feeds, titles, exclusive titles and share of all titles."""
    pairs = listings.select("source", "Name").distinct()
    sources_per_title = pairs.groupBy("Name").agg(F.count(F.lit(1)).alias("_sources"))
    flagged = pairs.join(sources_per_title, "Name")
    per_source = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("_sources") == 1).alias("exclusive_titles")
    )
    feeds = listings.groupBy("source").agg(F.count_distinct("feed_id").alias("feeds"))
    # One row, joined on a constant key and broadcast.
    total = sources_per_title.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return (
        per_source.join(feeds, "source")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            "source",
            F.col("feeds").cast("long"),
            F.col("titles").cast("long"),
            F.col("exclusive_titles").cast("long"),
            (F.col("titles") / F.col("_all") * 100).alias("coverage_pct"),
        )
    )


def duplicate_name_report(listings: DataFrame) -> DataFrame:
    """Titles delivered more than once, with copies, feeds, prices and the kept copy."""
    kept = F.min(F.struct(*record_order()))
    agg = listings.groupBy("Name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("feed_id").alias("feeds"),
        F.count_distinct("Price").alias("distinct_prices"),
        kept.alias("_kept"),
    )
    return agg.where(F.col("copies") > 1).select(
        "Name",
        F.col("copies").cast("long"),
        F.col("feeds").cast("long"),
        F.col("distinct_prices").cast("long"),
        F.col("_kept.feed_id").alias("kept_feed_id"),
        F.col("_kept.row_no").alias("kept_row_no"),
    )


def publisher_price_changes(listings: DataFrame) -> DataFrame:
    """Per publisher and year of change: titles repriced, price changes, and
    the exact median size of a change (between two known prices).

    The publisher and year are those of the listing that carries the new price.
    """
    seq = with_previous(listings, "Name", record_order(), lag_cols=["Price"])
    changes = seq.where(F.col("_has_prev") & ~F.col("Price").eqNullSafe(F.col("_prev_Price"))).select(
        "Publisher",
        F.year(utc_date(F.col("delivered_at"))).cast("int").alias("year"),
        "Name",
        F.abs(F.col("Price") - F.col("_prev_Price")).alias("_step"),
    )
    base = changes.groupBy("Publisher", "year").agg(
        F.count_distinct("Name").alias("titles_repriced"), F.count(F.lit(1)).alias("changes")
    )
    med = exact_median(changes, ["Publisher", "year"], "_step", "median_abs_change")
    return base.join(med, ["Publisher", "year"], "left").select(
        "Publisher",
        "year",
        F.col("titles_repriced").cast("long"),
        F.col("changes").cast("long"),
        "median_abs_change",
    )


def catalog_freshness_by_source(listings: DataFrame, stale_days: int = 365) -> DataFrame:
    """Per partner: titles it lists, how long ago (in days, to the newest
    delivery of any partner) it last listed them, as an exact median, and how
    many of its titles it has not listed for more than ``stale_days``."""
    latest = listings.groupBy("source", "Name").agg(F.max("delivered_at").alias("_last"))
    # One row, joined on a constant key and broadcast.
    newest = listings.agg(F.max("delivered_at").alias("_newest")).withColumn("_one", F.lit(1))
    aged = (
        latest.withColumn("_one", F.lit(1))
        .join(F.broadcast(newest), "_one")
        .withColumn("_age", (F.unix_micros("_newest") - F.unix_micros("_last")) / F.lit(86_400_000_000.0))
    )
    base = aged.groupBy("source").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("_age") > stale_days).alias("stale_titles")
    )
    med = exact_median(aged, ["source"], "_age", "median_age_days")
    return base.join(med, "source", "left").select(
        "source", F.col("titles").cast("long"), "median_age_days", F.col("stale_titles").cast("long")
    )
