"""Runnable jobs: each is a function of ``(spark, tables_dir)``.

``tables_dir`` holds the raw feed tables (``feed_files``, ``listing_rows``,
``feed_lines``) as Parquet.  Jobs that publish (the clean table, marts, the
CSV export) write under ``ludex.runtime.output_root`` and return what they
published; the others return a lazy DataFrame for the caller to act on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans import (
    adhoc,
    analytics,
    approx,
    audits,
    cleaning,
    csv_catalog,
    history,
    identity,
    market,
    marts,
    models,
    publishing,
    stored_history,
)
from ludex.runtime import input_signature, output_root, shared_frame
from ludex.sources import tables, text_feeds


# Layout version of incrementally maintained state (streams, merged tables).
# State written under another version is never resumed; raising it starts
# them afresh after a change to what they store.
STATE_VERSION = 2


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [tables.table_path(tables_dir, n) for n in names]


def clean_catalog_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue computed from the raw tables.

    Shared and persisted within the application, so the marts and queries
    run in one session clean the feeds once.
    """
    return shared_frame(
        spark,
        "clean_catalog",
        _inputs(tables_dir, "listing_rows", "feed_files"),
        lambda: cleaning.clean_catalog(tables.listing_rows(spark, tables_dir), tables.feed_files(spark, tables_dir)),
    )


def clean_inputs(spark: SparkSession, tables_dir: str) -> str:
    """A name for the state of the raw tables and of the cleaning rules."""
    state = (STATE_VERSION, input_signature(spark, _inputs(tables_dir, "listing_rows", "feed_files")))
    return hashlib.sha1(repr(state).encode("utf-8")).hexdigest()[:16]


def stored_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean table; stored first if there is none for the raw tables as they are now."""
    inputs = clean_inputs(spark, tables_dir)
    if not publishing.clean_table_is_of(spark, tables_dir, inputs):
        publishing.publish_clean_table(spark, tables_dir, clean_catalog_plan(spark, tables_dir), inputs=inputs)
    return publishing.read_clean_table(spark, tables_dir)


def _feed_decisions(spark: SparkSession, tables_dir: str):
    records, feeds = cleaning.listing_records(tables.listing_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))
    return cleaning.feed_decisions(feeds, records)


def cleaned_records_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record of split-field feeds, mapped, repaired and cleaned.

    Exact repeats are counted once; the shift decision of each feed is taken
    over all its records, as the clean catalogue takes it.  The plan is
    shared within the application but not persisted: it is as large as the
    raw records, so each job recomputes it from the scan.
    """

    def build() -> DataFrame:
        decisions, n_feeds = _feed_decisions(spark, tables_dir)
        distinct = cleaning.distinct_records(tables.listing_rows(spark, tables_dir))
        return cleaning.cleaned_records(distinct, decisions, n_feeds)

    return shared_frame(spark, "cleaned_records", _inputs(tables_dir, "listing_rows", "feed_files"), build, persist=False)


def listings_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings: distinct titled records."""
    return cleaned_records_plan(spark, tables_dir).where(F.col("Name") != "")


def all_cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled record with repeats counted each time.

    Jobs whose result repeats cannot change start here: telling repeats apart
    takes a shuffle of all records and reads their long descriptions.
    """

    def build() -> DataFrame:
        decisions, n_feeds = _feed_decisions(spark, tables_dir)
        rows = cleaning.cleaned_records(tables.listing_rows(spark, tables_dir), decisions, n_feeds)
        return rows.where(F.col("Name") != "")

    return shared_frame(spark, "all_cleaned_rows", _inputs(tables_dir, "listing_rows", "feed_files"), build, persist=False)


def text_records_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records of text feeds (tolerant CSV scan), shared within the application."""
    return shared_frame(
        spark,
        "text_records",
        _inputs(tables_dir, "feed_lines", "feed_files"),
        lambda: text_feeds.scan_text_feeds(
            tables.feed_files(spark, tables_dir),
            tables.feed_lines(spark, tables_dir),
            f"{output_root(spark, tables_dir)}/text_feed_files",
        ),
    )


# ---------------------------------------------------------------- cleaning


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean catalogue from split-field feeds and publish it."""
    clean, inputs = clean_catalog_plan(spark, tables_dir), clean_inputs(spark, tables_dir)
    stored = publishing.publish_clean_table(spark, tables_dir, clean, inputs=inputs)
    return stored.select(*cleaning.CLEAN_COLUMNS, *cleaning.LINEAGE_COLUMNS)


# ---------------------------------------------------------------- marts


def mart_pricing_by_season(spark: SparkSession, tables_dir: str, paid_only: bool = True) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.PRICING_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.PRICING_BY_SEASON, marts.pricing_by_season_mart(clean, paid_only))


def mart_pricing_by_month(spark: SparkSession, tables_dir: str, paid_only: bool = True) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.PRICING_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.PRICING_BY_MONTH, marts.pricing_by_month_mart(clean, paid_only))


def mart_review_features(spark: SparkSession, tables_dir: str, min_total_reviews: int = 10) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.REVIEW_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.REVIEW_FEATURES, marts.review_features_mart(clean, min_total_reviews))


def mart_genre_reviews(spark: SparkSession, tables_dir: str, min_total_reviews: int = 10) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.REVIEW_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.GENRE_REVIEWS, marts.genre_reviews_mart(clean, min_total_reviews))


def mart_market_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.SEGMENT_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.MARKET_SEGMENTS, marts.market_segments_mart(clean))


def mart_free_vs_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.SEGMENT_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.FREE_VS_PAID, marts.free_vs_paid_mart(clean))


def mart_genre_segments(spark: SparkSession, tables_dir: str, min_games_per_genre: int = 50) -> DataFrame:
    clean = publishing.require_clean_columns(clean_catalog_plan(spark, tables_dir), publishing.SEGMENT_REQUIRED)
    return publishing.publish_mart(spark, tables_dir, marts.GENRE_SEGMENTS, marts.genre_segments_mart(clean, min_games_per_genre))


def build_pricing_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored clean table and publish the season and month marts."""
    return publishing.build_pricing_marts(spark, tables_dir)


def build_review_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored clean table and publish the review feature and genre review marts."""
    return publishing.build_review_marts(spark, tables_dir)


def build_segment_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored clean table and publish the three segment marts."""
    return publishing.build_segment_marts(spark, tables_dir)


def refresh_all_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean table from all feeds, then publish all seven marts from it."""
    return publishing.refresh_all_marts(spark, tables_dir, clean_catalog_plan(spark, tables_dir))


def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean catalogue as one headed CSV file, read back."""
    return publishing.export_clean_csv(spark, tables_dir, clean_catalog_plan(spark, tables_dir))


def replace_redelivered_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the stored clean table for files that partners delivered again; returns the affected titles."""
    replaced = publishing.replaced_feeds(tables.feed_files(spark, tables_dir), tables.listing_rows(spark, tables_dir))
    return publishing.replace_redelivered_feeds(spark, tables_dir, all_cleaned_rows(spark, tables_dir), replaced)


# ---------------------------------------------------------------- ad-hoc queries


def search_games(
    spark: SparkSession, tables_dir: str, max_price: float | None = None, name_contains: str | None = None, limit: int = 50
) -> DataFrame:
    return adhoc.search_games(stored_catalog(spark, tables_dir), max_price, name_contains, limit)


def pricing_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.pricing_by_month(stored_catalog(spark, tables_dir))


def pricing_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.pricing_by_season(stored_catalog(spark, tables_dir))


def price_vs_review_ratio(spark: SparkSession, tables_dir: str, limit: int = 2000) -> DataFrame:
    return adhoc.price_vs_review_ratio(stored_catalog(spark, tables_dir), limit)


def reviews_by_genre(spark: SparkSession, tables_dir: str, top_n: int = 25) -> DataFrame:
    return adhoc.reviews_by_genre(stored_catalog(spark, tables_dir), top_n)


def reviews_by_publisher(spark: SparkSession, tables_dir: str, top_n: int = 25) -> DataFrame:
    return adhoc.reviews_by_publisher(stored_catalog(spark, tables_dir), top_n)


def free_vs_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.free_vs_paid(stored_catalog(spark, tables_dir))


def avg_price_by_genre(spark: SparkSession, tables_dir: str, top_n: int = 25) -> DataFrame:
    return adhoc.avg_price_by_genre(stored_catalog(spark, tables_dir), top_n)


def publish_dashboard_data(
    spark: SparkSession,
    tables_dir: str,
    max_price: float | None = None,
    name_contains: str | None = None,
    search_limit: int = 50,
    scatter_limit: int = 2000,
    top_n: int = 25,
) -> DataFrame:
    """Answer all ad-hoc queries from the stored clean table and publish them together."""
    return publishing.publish_dashboard_data(spark, tables_dir, max_price, name_contains, search_limit, scatter_limit, top_n)


# ---------------------------------------------------------------- models


def review_ratio_price_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.review_ratio_price_fit(clean_catalog_plan(spark, tables_dir))


def kmeans_market_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.kmeans_market_segments(clean_catalog_plan(spark, tables_dir))


def free_to_play_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.free_to_play_classifier(clean_catalog_plan(spark, tables_dir))


def owners_range_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.owners_range_predictor(clean_catalog_plan(spark, tables_dir))


def price_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_recommendation(clean_catalog_plan(spark, tables_dir))


def forecast_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every title's reviews half a year ahead (published); returns the same for the half year gone by."""
    proof, coming = models.forecast_reviews(listings_plan(spark, tables_dir))
    publishing.publish_table(spark, tables_dir, "review_forecasts", coming)
    return proof


# ---------------------------------------------------------------- streams


def _stream_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{output_root(spark, tables_dir)}/streams/v{STATE_VERSION}/{name}"


def incremental_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the clean catalogue from the listing stream; resumes from saved progress."""
    from ludex.streaming.incremental import run_incremental_clean

    table = run_incremental_clean(
        spark,
        tables.table_path(tables_dir, "listing_rows"),
        tables.feed_files(spark, tables_dir),
        _stream_state(spark, tables_dir, "incremental_clean_catalog"),
    )
    return table.select(*cleaning.CLEAN_COLUMNS, *cleaning.LINEAGE_COLUMNS)


def streaming_free_vs_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free versus paid split kept current as listing records stream in."""
    from ludex.sources.publish import publish, read_published
    from ludex.streaming.incremental import run_incremental_clean

    state = _stream_state(spark, tables_dir, "streaming_free_vs_paid")
    result_path = f"{state}/free_vs_paid"

    def update(clean: DataFrame, version: str) -> None:
        publish(adhoc.free_vs_paid(clean), result_path, "parquet", version_tag=version)

    run_incremental_clean(
        spark, tables.table_path(tables_dir, "listing_rows"), tables.feed_files(spark, tables_dir), state, on_update=update
    )
    return read_published(spark, result_path, "parquet")


def streaming_arrivals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and late listing records per partner and delivery day, from the stream."""
    from ludex.streaming.arrivals import run_arrival_counts

    return run_arrival_counts(
        spark,
        tables.table_path(tables_dir, "listing_rows"),
        tables.feed_files(spark, tables_dir),
        _stream_state(spark, tables_dir, "streaming_arrivals_by_source"),
    )


# ---------------------------------------------------------------- text feeds


def scan_text_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of raw CSV text feeds with ten positional text fields."""
    return text_records_plan(spark, tables_dir)


def clean_catalog_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue from split-field and text feeds together, published."""
    ff = tables.feed_files(spark, tables_dir)
    clean = cleaning.clean_catalog_all_feeds(
        tables.listing_rows(spark, tables_dir), ff, text_records_plan(spark, tables_dir), tables.feed_lines(spark, tables_dir)
    )
    stored = publishing.publish_clean_table(spark, tables_dir, clean, publishing.ALL_FEEDS_TABLE)
    return stored.select(*cleaning.CLEAN_COLUMNS, *cleaning.LINEAGE_COLUMNS)


def clean_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The clean catalogue of a CSV file or a folder of CSV files, published."""
    catalogue = csv_catalog.csv_catalog(spark, path, f"{output_root(spark, path)}/csv_records")
    return publishing.publish_table(spark, path, publishing.CSV_TABLE, catalogue)


# ---------------------------------------------------------------- analytics


def price_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_trend_by_year(clean_catalog_plan(spark, tables_dir))


def pricing_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pricing_by_year_month(clean_catalog_plan(spark, tables_dir))


def owners_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.owners_by_price_band(clean_catalog_plan(spark, tables_dir))


def review_density_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.review_density_by_price_band(clean_catalog_plan(spark, tables_dir))


def genre_price_band_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_price_band_matrix(clean_catalog_plan(spark, tables_dir))


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_pair_cooccurrence(clean_catalog_plan(spark, tables_dir))


def season_genre_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.season_genre_pricing(clean_catalog_plan(spark, tables_dir))


def top_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_rated_per_genre(clean_catalog_plan(spark, tables_dir))


def genre_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_price_quartiles(clean_catalog_plan(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_histogram(clean_catalog_plan(spark, tables_dir))


def estimated_reach_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.estimated_reach_by_genre(clean_catalog_plan(spark, tables_dir))


def publisher_price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.publisher_price_segments(clean_catalog_plan(spark, tables_dir))


def publisher_release_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.publisher_release_activity(clean_catalog_plan(spark, tables_dir))


def genre_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_year_counts(clean_catalog_plan(spark, tables_dir))


def genre_season_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_season_cube(clean_catalog_plan(spark, tables_dir))


def reviews_by_owner_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.reviews_by_owner_range(clean_catalog_plan(spark, tables_dir))


def top_publishers_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_publishers_by_reviews(clean_catalog_plan(spark, tables_dir))


def price_review_correlation_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_review_correlation_by_genre(clean_catalog_plan(spark, tables_dir))


def catalog_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.catalog_quality_summary(clean_catalog_plan(spark, tables_dir))


# ---------------------------------------------------------------- estimates and samples


def approx_median_price_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_price_by_genre(clean_catalog_plan(spark, tables_dir))


def approx_distinct_titles_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_titles_by_publisher(all_cleaned_rows(spark, tables_dir))


def approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_genres(all_cleaned_rows(spark, tables_dir))


def approx_price_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_deciles(clean_catalog_plan(spark, tables_dir))


def sample_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_catalog(clean_catalog_plan(spark, tables_dir), cleaning.CLEAN_COLUMNS)


# ---------------------------------------------------------------- listing history


def current_catalog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge feeds not merged yet into the stored current-state catalogue; return it."""
    target = f"{output_root(spark, tables_dir)}/stored/v{STATE_VERSION}/current_catalog"
    return stored_history.merge_current_catalog(spark, all_cleaned_rows(spark, tables_dir), target)


def catalog_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge feeds not merged yet into the stored version history; return it."""
    target = f"{output_root(spark, tables_dir)}/stored/v{STATE_VERSION}/catalog_history"
    return stored_history.merge_version_history(spark, all_cleaned_rows(spark, tables_dir), target)


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change_history(all_cleaned_rows(spark, tables_dir))


def free_to_play_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.free_to_play_conversions(all_cleaned_rows(spark, tables_dir))


def feed_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = tables.feed_files(spark, tables_dir).where(F.col("format") == "fields").select("feed_id", "source", "delivered_at")
    return history.feed_snapshot_diff(all_cleaned_rows(spark, tables_dir), feeds)


def source_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.source_price_comparison(all_cleaned_rows(spark, tables_dir))


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.source_coverage(all_cleaned_rows(spark, tables_dir))


def duplicate_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.duplicate_name_report(listings_plan(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.near_duplicate_titles(clean_catalog_plan(spark, tables_dir))


def resolve_game_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.resolve_game_identity(all_cleaned_rows(spark, tables_dir))


def publisher_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.publisher_price_changes(all_cleaned_rows(spark, tables_dir))


def catalog_freshness_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.catalog_freshness_by_source(all_cleaned_rows(spark, tables_dir))


def genre_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.genre_review_trend(clean_catalog_plan(spark, tables_dir))


# ---------------------------------------------------------------- the market over time


def catalog_state_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.catalog_state_by_month(all_cleaned_rows(spark, tables_dir))


def price_index_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_index_by_month(all_cleaned_rows(spark, tables_dir))


def price_cut_review_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_cut_review_response(all_cleaned_rows(spark, tables_dir))


def owner_range_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose owner range fell while their reviews grew; publishes how many each feed has of those compared."""
    compared = market.owner_range_comparisons(listings_plan(spark, tables_dir)).persist()
    counts = compared.groupBy("feed_id").agg(F.count("*").alias("compared"), F.count_if("doubtful").alias("returned"))
    publishing.publish_table(spark, tables_dir, "owner_range_checks", counts)
    return compared.where("doubtful").drop("doubtful")


def publisher_catalog_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = all_cleaned_rows(spark, tables_dir)
    return market.publisher_catalog_overlap(listings, identity.resolve_game_identity(listings))


# ---------------------------------------------------------------- feed audits


def profile_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    decisions, _ = _feed_decisions(spark, tables_dir)
    return audits.profile_feed_columns(decisions)


def map_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = audits.feed_headers(tables.feed_files(spark, tables_dir), tables.feed_lines(spark, tables_dir))
    return audits.map_feed_headers(feeds)


def feed_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_row_count_check(
        tables.feed_files(spark, tables_dir), tables.listing_rows(spark, tables_dir), text_records_plan(spark, tables_dir)
    )


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    decisions, _ = _feed_decisions(spark, tables_dir)
    return audits.feed_quality_report(cleaned_records_plan(spark, tables_dir), decisions)


def quarantine_rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set rejected records aside in their own published table and return them."""
    rejected = audits.quarantine_rejected_listings(cleaned_records_plan(spark, tables_dir), clean_catalog_plan(spark, tables_dir))
    return publishing.publish_table(spark, tables_dir, publishing.QUARANTINE_TABLE, rejected)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_row_report(tables.listing_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def release_date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.release_date_parse_audit(cleaned_records_plan(spark, tables_dir))


def price_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.price_parse_audit(cleaned_records_plan(spark, tables_dir))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "annotations"}]
