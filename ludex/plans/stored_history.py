"""Stored current-state catalogue and stored version history, merged feed by feed.

Both tables are published with a list of the feeds merged into them and a
fingerprint of each feed's listings at that time.

* Feeds not in the list are merged: the current-state catalogue upserts their
  listings (a title's latest listing in delivery order wins), and the version
  history rebuilds the versions of just the titles they touch.
* When a merged feed has changed since, because records landed late or its
  shift decision turned over, the table is rebuilt from all listings.  A
  changed decision renames listings, so their old titles must go as well.

The table is published before the feed list, and both merges are idempotent,
so a run stopped between the two publishes simply merges the same feeds
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.cleaning import CLEAN_COLUMNS, LINEAGE_COLUMNS
from ludex.plans.history import catalog_history_scd2, merge_latest
from ludex.sources.bucketed import read_buckets, replace_buckets, update_buckets
from ludex.sources.publish import latest_version, publish, read_published

_CURRENT_COLUMNS = [*CLEAN_COLUMNS, *LINEAGE_COLUMNS, "delivered_at", "loaded_at"]


def _fingerprints(listings: DataFrame) -> DataFrame:
    content = F.xxhash64("row_no", "loaded_at", *CLEAN_COLUMNS).cast("decimal(38,0)")
    return listings.groupBy("feed_id").agg(F.count("*").alias("listings"), F.sum(content).alias("content"))


def _to_merge(spark: SparkSession, listings: DataFrame, target: str) -> tuple[DataFrame | None, bool]:
    """Listings to merge, None when there are none, and whether to start afresh."""
    feeds_path = _feeds_path(target)
    if latest_version(spark, target) is None or latest_version(spark, feeds_path) is None:
        return listings, True
    merged = read_published(spark, feeds_path)
    if set(merged.columns) != {"feed_id", "listings", "content"}:
        return listings, True
    now = _fingerprints(listings).alias("n")
    joined = now.join(merged.alias("m"), "feed_id", "full")
    new, same = F.col("m.listings").isNull(), F.struct("n.listings", "n.content") == F.struct("m.listings", "m.content")
    counts = joined.agg(F.count_if(new), F.count_if(~new & ~same)).first()
    if counts[1]:
        return listings, True
    return (listings.join(merged, "feed_id", "left_anti") if counts[0] else None), False


def _feeds_path(target: str) -> str:
    return f"{target.rstrip('/')}_feeds"


def merge_current_catalog(spark: SparkSession, listings: DataFrame, target: str) -> DataFrame:
    """Merge what is new in ``listings`` into the stored current-state catalogue and return it.

    The catalogue lies in buckets of titles, and only those with new listings are rewritten.
    """
    fresh, afresh = _to_merge(spark, listings, target)
    schema = listings.select(*_CURRENT_COLUMNS).schema
    if fresh is not None:
        fresh = fresh.select(*_CURRENT_COLUMNS)
        if afresh:
            replace_buckets(merge_latest(spark.createDataFrame([], schema), fresh), target, "Name")
        else:
            update_buckets(fresh, target, "Name", schema, merge_latest)
        publish(_fingerprints(listings), _feeds_path(target), "parquet")
    return read_buckets(spark, target, schema).select(*CLEAN_COLUMNS, *LINEAGE_COLUMNS)


def merge_version_history(spark: SparkSession, listings: DataFrame, target: str) -> DataFrame:
    """Merge what is new in ``listings`` into the stored version history and return it."""
    fresh, afresh = _to_merge(spark, listings, target)
    if fresh is not None:
        if afresh:
            history = catalog_history_scd2(listings)
        else:
            touched = fresh.select("Name").distinct()
            rebuilt = catalog_history_scd2(listings.join(touched, "Name", "left_semi"))
            history = read_published(spark, target).join(touched, "Name", "left_anti").unionByName(rebuilt)
        publish(history, target, "parquet")
        publish(_fingerprints(listings), _feeds_path(target), "parquet")
    return read_published(spark, target)
