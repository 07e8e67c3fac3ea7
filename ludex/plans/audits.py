"""Feed and cleaning audits: what partners delivered and how cleaning read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import is_number_text, release_date_format, utc_date
from ludex.operators.headers import feed_layouts, header_mapping_report
from ludex.plans.cleaning import record_order
from ludex.runtime import broadcast_if_small

_TRIM = r"(?U)^\s+|\s+$"


def _trimmed(c: str) -> F.Column:
    return F.regexp_replace(F.coalesce(F.col(c), F.lit("")), _TRIM, "")


def profile_feed_columns(decisions: DataFrame) -> DataFrame:
    """Per split-field feed with records: size, the two shift shares and the decision."""
    return decisions.where(F.col("rows").isNotNull()).select(
        "feed_id",
        F.col("rows").cast("long"),
        "name_date_share",
        "appid_letter_share",
        F.col("shifted").cast("boolean"),
    )


def map_feed_headers(feeds_with_header: DataFrame) -> DataFrame:
    """Which delivered header name supplies each canonical column, per feed."""
    return header_mapping_report(feed_layouts(feeds_with_header))


def feed_headers(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every feed with its header text: the header column for split-field
    feeds, line 0 of the file for text feeds."""
    first_lines = (
        feed_lines.where(F.col("line_no") == 0)
        .groupBy("feed_id")
        .agg(F.first("line").alias("_line0"))
    )
    return feed_files.join(first_lines, "feed_id", "left").select(
        "feed_id",
        "source",
        "format",
        "delivered_at",
        F.when(F.col("format") == "text", F.col("_line0")).otherwise(F.col("header")).alias("header"),
    )


def feed_row_count_check(feed_files: DataFrame, listing_rows: DataFrame, text_records: DataFrame) -> DataFrame:
    """Declared against received records per feed."""
    fields = listing_rows.groupBy("feed_id").agg(F.count_distinct("row_no").alias("_fields"))
    texts = text_records.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_texts"))
    joined = feed_files.join(fields, "feed_id", "left").join(texts, "feed_id", "left")
    received = F.when(F.col("format") == "text", F.coalesce("_texts", F.lit(0))).otherwise(
        F.coalesce("_fields", F.lit(0))
    )
    out = joined.select("feed_id", "source", "format", "declared_rows", received.cast("long").alias("received"))
    return out.select(
        "feed_id",
        "source",
        "format",
        "declared_rows",
        "received",
        (F.col("received") - F.col("declared_rows")).alias("difference"),
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("received"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def _flags(records: DataFrame) -> DataFrame:
    """Per record: the audit flags of cleaning."""
    price_text = _trimmed("raw_Price")
    release_bad = (F.col("ReleaseDate") != "") & F.col("ReleaseYear").isNull()
    pos_bad = (_trimmed("raw_PositiveReviews") != "") & ~is_number_text(F.col("raw_PositiveReviews"))
    neg_bad = (_trimmed("raw_NegativeReviews") != "") & ~is_number_text(F.col("raw_NegativeReviews"))
    return records.withColumns(
        {
            "_blank_name": F.col("Name") == "",
            "_bad_price": (price_text != "") & F.col("Price").isNull(),
            "_bad_date": release_bad,
            "_bad_positive": pos_bad,
            "_bad_negative": neg_bad,
        }
    )


def feed_quality_report(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per split-field feed: size, shift decision, unmapped columns and dirt counts.

    ``records`` are the cleaned records with exact repeats counted once.
    """
    flagged = _flags(records)
    agg = flagged.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_blank_name").alias("blank_names"),
        F.count_if("_bad_price").alias("bad_prices"),
        F.count_if(F.col("Price") == 0).alias("free_prices"),
        F.count_if("_bad_date").alias("bad_dates"),
        F.count_if(F.col("_bad_positive") | F.col("_bad_negative")).alias("bad_counts"),
    )
    feeds = decisions.select("feed_id", "source", "delivered_at", "shifted", "unmapped_columns")
    return broadcast_if_small(feeds).join(agg, "feed_id").select(
        "feed_id",
        "source",
        "delivered_at",
        F.col("rows").cast("long"),
        "shifted",
        F.col("unmapped_columns").cast("int"),
        *[F.col(c).cast("long") for c in ("blank_names", "bad_prices", "free_prices", "bad_dates", "bad_counts")],
    )


def quarantine_rejected_listings(records: DataFrame, clean: DataFrame) -> DataFrame:
    """Every record that cleaning drops or that carries an unreadable value, with reasons."""
    # Joined on (title, feed, position): each kept row matches its own record,
    # so a title listed in many feeds never becomes one skewed join key.
    kept = clean.select("Name", "feed_id", "row_no", F.lit(True).alias("_kept"))
    # One position may have been loaded twice with different content; cleaning keeps the first load.
    raw = sorted(c for c in records.columns if c.startswith("raw_"))
    loads = Window.partitionBy("Name", "feed_id", "row_no").orderBy(*record_order(), *raw)
    flagged = _flags(records).withColumn("_load", F.row_number().over(loads))
    flagged = flagged.join(kept, ["Name", "feed_id", "row_no"], "left")
    not_first = (~F.col("_blank_name")) & (F.col("_kept").isNull() | (F.col("_load") > 1))
    reasons = F.array_compact(
        F.array(
            *[
                F.when(cond, F.lit(name))
                for name, cond in (
                    ("bad_date", F.col("_bad_date")),
                    ("bad_negative", F.col("_bad_negative")),
                    ("bad_positive", F.col("_bad_positive")),
                    ("bad_price", F.col("_bad_price")),
                    ("blank_name", F.col("_blank_name")),
                    ("not_first", F.coalesce(not_first, F.lit(False))),
                )
            ]
        )
    )
    return (
        flagged.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("feed_id", "row_no", "source", F.coalesce("raw_Name", F.lit("")).alias("raw_name"), "reasons")
    )


def late_row_report(listing_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Late arrival of records (over 24 hours after delivery) per partner and delivery month."""
    feeds = feed_files.select("feed_id", "source", "delivered_at")
    rows = listing_rows.select("feed_id", "loaded_at").join(broadcast_if_small(feeds), "feed_id")
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("delivered_at")
    rows = rows.withColumns(
        {"_delay_h": delay_us / F.lit(3_600_000_000.0), "month": F.trunc(utc_date(F.col("delivered_at")), "month")}
    )
    agg = rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay_h") > 24).alias("late_rows"),
        F.max("_delay_h").alias("max_delay_hours"),
    )
    return agg.select(
        "source",
        "month",
        F.col("rows").cast("long"),
        F.col("late_rows").cast("long"),
        (F.col("late_rows") / F.col("rows") * 100).alias("late_pct"),
        "max_delay_hours",
    )


def release_date_parse_audit(records: DataFrame) -> DataFrame:
    """Which release-date layouts occur, and how many values fail to parse."""
    rows = records.select(F.col("ReleaseDate").alias("_text")).withColumn("outcome", release_date_format(F.col("_text")))
    return rows.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_text").alias("distinct_texts")
    )


def price_parse_audit(records: DataFrame) -> DataFrame:
    """How cleaning read each raw price text: blank, free wording, zero, paid, negative, unparsed."""
    text = _trimmed("raw_Price")
    outcome = (
        F.when(text == "", F.lit("blank"))
        .when(F.col("Price").isNull(), F.lit("unparsed"))
        .when((F.col("Price") == 0) & text.contains("Free"), F.lit("free_word"))
        .when(F.col("Price") == 0, F.lit("zero"))
        .when(F.col("Price") < 0, F.lit("negative"))
        .otherwise(F.lit("paid"))
    )
    rows = records.select(text.alias("_text"), outcome.alias("outcome"))
    return rows.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_text").alias("distinct_texts")
    )


__all__ = [
    "profile_feed_columns",
    "map_feed_headers",
    "feed_headers",
    "feed_row_count_check",
    "feed_quality_report",
    "quarantine_rejected_listings",
    "late_row_report",
    "release_date_parse_audit",
    "price_parse_audit",
]
