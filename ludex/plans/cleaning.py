"""Raw listing feeds to the typed clean catalogue.

The flow per delivered record:

1. Map the feed's header spellings to canonical columns (per feed).
2. Decide, per feed, whether its records are shifted by one field: the header
   carries ``AppID``, ``Name`` and ``Release date`` and, over all the feed's
   records, more than 60% of name fields parse as a date and more than 60% of
   app-id fields contain an ASCII letter.  A shifted feed reads its title from
   the app-id field, its release date from the name field and its owner range
   from the release-date field.
3. Clean every field with the column rules in ``ludex.functions``.
4. Drop records without a title and keep, per title (case-sensitive), the
   first record in delivery order ``(delivered_at, feed_id, row_no)``.

Steps 1-2 produce a feed-level table (one row per delivered file) which is
joined to the records; it is broadcast only after its row count is checked.
The shift statistics are a map-side-combined aggregate, so the records are
scanned, joined and cleaned in one pass, and the only record-level shuffle is
the keep-first on the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import (
    clean_price,
    coerce_count,
    fill_unknown,
    flag_free,
    normalize_text,
    parse_release_date,
    release_season,
    review_ratio,
)
from ludex.operators.dedupe import keep_first
from ludex.operators.headers import CANONICAL_COLUMNS, check_layouts, feed_layouts, pos_col
from ludex.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small
from ludex.sources.tables import RECORD_FIELDS

# Columns of the clean catalogue, in order.
CLEAN_COLUMNS = (
    "Name",
    "ReleaseDate",
    "Price",
    "EstimatedOwners",
    "Genres",
    "Publisher",
    "PositiveReviews",
    "NegativeReviews",
    "IsFree",
    "ReleaseYear",
    "ReleaseMonth",
    "ReleaseSeason",
    "TotalReviews",
    "ReviewRatio",
)
# Which delivered record the catalogue row came from.
LINEAGE_COLUMNS = ("feed_id", "row_no")
# Share of a feed's records that must look shifted before it is repaired.
SHIFT_THRESHOLD = 0.6

ASCII_LETTER = r"[A-Za-z]"


def catalogue_order() -> list[Column]:
    """Delivery order of records, which is also the clean catalogue's row order."""
    return [F.col("delivered_at"), F.col("feed_id"), F.col("row_no")]


def shift_statistics(records: DataFrame) -> DataFrame:
    """Per feed: record count and the two shares that drive the shift repair.

    Fields are taken by position (app id first, title second); empty or
    missing values count as failures.  Repeated records count each time.
    """
    # The normalised text is its own projection so the date attempts below
    # reference it instead of repeating the normalisation per attempt.
    probe = records.select(
        "feed_id",
        normalize_text(F.col("name")).alias("_name_text"),
        F.coalesce(F.col("app_id"), F.lit("")).rlike(ASCII_LETTER).alias("_appid_letter"),
    )
    return probe.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(parse_release_date("_name_text").isNotNull().cast("double")).alias("name_date_share"),
        F.avg(F.col("_appid_letter").cast("double")).alias("appid_letter_share"),
    )


def feed_decisions(feeds: DataFrame, records: DataFrame, header_col: str = "header") -> tuple[DataFrame, int]:
    """Per feed: header layout, shift statistics, the shift decision and the
    field position that feeds each canonical column once the decision is applied.

    ``feeds`` holds feed_id, source, delivered_at and the header text.
    Returns the decisions and the number of feeds (checked with the header
    mapping in one small job; it decides whether the table is broadcast).
    """
    layouts = feed_layouts(feeds, header_col)
    n_feeds = check_layouts(layouts)
    stats = shift_statistics(records)
    return apply_shift_decision(layouts.join(stats, "feed_id", "left")), n_feeds


def apply_shift_decision(d: DataFrame) -> DataFrame:
    """Decide each feed's shift from its layout and shares, and the field
    position that feeds each canonical column once the decision is applied.

    ``d`` holds a feed layout (``feed_layouts``) with ``rows``,
    ``name_date_share`` and ``appid_letter_share`` (null for a feed without
    records).
    """
    shifted = (
        F.col("probe_ok")
        & (F.coalesce(F.col("name_date_share"), F.lit(0.0)) > SHIFT_THRESHOLD)
        & (F.coalesce(F.col("appid_letter_share"), F.lit(0.0)) > SHIFT_THRESHOLD)
    )
    d = d.withColumn("shifted", shifted)
    eff = {}
    for canon in CANONICAL_COLUMNS:
        eff[f"src_{canon}"] = F.col(pos_col(canon))
    eff["src_Name"] = F.when(F.col("shifted"), F.col("pos_AppID")).otherwise(F.col(pos_col("Name")))
    eff["src_ReleaseDate"] = F.when(F.col("shifted"), F.col("pos_NameHeader")).otherwise(F.col(pos_col("ReleaseDate")))
    eff["src_EstimatedOwners"] = F.when(F.col("shifted"), F.col("pos_ReleaseHeader")).otherwise(
        F.col(pos_col("EstimatedOwners"))
    )
    return d.withColumns({k: v.cast("int") for k, v in eff.items()}).withColumn(
        "unmapped_columns",
        sum(F.col(pos_col(c)).isNull().cast("int") for c in CANONICAL_COLUMNS),
    )


# The free-text description (position 6) never feeds a catalogue column, so
# it is left out of the positional lookup and pruned from the scan.
_LOOKUP_FIELDS = tuple((i, f) for i, f in enumerate(RECORD_FIELDS, start=1) if f != "about")


def field_at(position: str) -> Column:
    """The record field at the 1-based header position held in column
    ``position``; empty text when there is none.

    Written as one SQL expression so building it costs one call into the JVM.
    """
    cases = " ".join(f"WHEN `{position}` = {i} THEN `{f}`" for i, f in _LOOKUP_FIELDS)
    return F.expr(f"coalesce(CASE {cases} END, '')")


def clean_fields(df: DataFrame) -> DataFrame:
    """Clean the raw canonical fields ``raw_<Canonical>`` into the catalogue columns."""
    df = df.withColumns(
        {
            "Name": normalize_text(F.col("raw_Name")),
            "ReleaseDate": normalize_text(F.col("raw_ReleaseDate")),
            "Price": clean_price(F.col("raw_Price")),
            "EstimatedOwners": fill_unknown(normalize_text(F.col("raw_EstimatedOwners"))),
            "Genres": fill_unknown(normalize_text(F.col("raw_Genres"))),
            "Publisher": fill_unknown(normalize_text(F.col("raw_Publisher"))),
            "PositiveReviews": coerce_count(F.col("raw_PositiveReviews")),
            "NegativeReviews": coerce_count(F.col("raw_NegativeReviews")),
        }
    )
    # Separate projections: each derived value is computed once and then
    # referenced, instead of being inlined into every expression that uses it.
    df = df.withColumn("_release", parse_release_date("ReleaseDate"))
    return df.withColumns(
        {
            "IsFree": flag_free(F.col("Price")),
            "ReleaseYear": F.year("_release").cast("int"),
            "ReleaseMonth": F.month("_release").cast("int"),
            "TotalReviews": F.try_add("PositiveReviews", "NegativeReviews"),
        }
    ).withColumns(
        {
            "ReleaseSeason": release_season(F.col("ReleaseMonth")),
            "ReviewRatio": review_ratio(F.col("PositiveReviews"), F.col("TotalReviews")),
        }
    ).drop("_release")


def cleaned_records(records: DataFrame, decisions: DataFrame, n_feeds: int) -> DataFrame:
    """Every record with its feed's decision applied and its fields cleaned.

    ``records`` carries feed_id, row_no, the ten positional fields and
    loaded_at.  Keeps the raw canonical texts (``raw_<Canonical>``) for audits.
    The feed table (``n_feeds`` rows, one per delivered file) is broadcast
    when it is within ``BROADCAST_ROW_LIMIT``; otherwise it is joined by
    shuffle on feed_id.
    """
    keep = [
        "feed_id",
        "source",
        "delivered_at",
        "shifted",
        "unmapped_columns",
        *[f"src_{c}" for c in CANONICAL_COLUMNS],
    ]
    d = decisions.select(*keep)
    if n_feeds <= BROADCAST_ROW_LIMIT:
        d = F.broadcast(d)
    joined = records.join(d, "feed_id")
    joined = joined.withColumns({f"raw_{c}": field_at(f"src_{c}") for c in CANONICAL_COLUMNS})
    return clean_fields(joined).drop(*[f"src_{c}" for c in CANONICAL_COLUMNS])


def listing_records(listing_rows: DataFrame, feed_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split-field feeds and their records: (records, feeds with header)."""
    feeds = feed_files.where(F.col("format") == "fields").select("feed_id", "source", "delivered_at", "header")
    return listing_rows, feeds


def cleaned_listings(listing_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every record of split-field feeds after header mapping, shift repair and cleaning.

    Records whose feed is not a split-field feed in ``feed_files`` are left out.
    Records without a title are kept; ``Name`` is then empty.
    """
    records, feeds = listing_records(listing_rows, feed_files)
    decisions, n_feeds = feed_decisions(feeds, records)
    return cleaned_records(records, decisions, n_feeds)


def record_order() -> list[Column]:
    """Total order of records: delivery order, then load time, then the
    cleaned values, so that even two loads of one record that differ in
    content are always ordered the same way."""
    return catalogue_order() + [
        F.col("loaded_at"),
        F.col("Price"),
        F.col("ReleaseDate"),
        F.col("EstimatedOwners"),
        F.col("Genres"),
        F.col("Publisher"),
        F.col("PositiveReviews"),
        F.col("NegativeReviews"),
    ]


def clean_catalog_from_records(cleaned: DataFrame) -> DataFrame:
    """Titles only, first record per title in delivery order.

    Ties on the delivery key (the same record loaded twice) are broken by load
    time and then the cleaned values, so the result never depends on the
    physical order of the input.
    """
    return first_listings(cleaned).drop("loaded_at")


def first_listings(cleaned: DataFrame) -> DataFrame:
    """The clean catalogue with each kept record's ``loaded_at``, which later merges need to settle ties."""
    titled = cleaned.where(F.col("Name") != "").select(*CLEAN_COLUMNS, *LINEAGE_COLUMNS, "delivered_at", "loaded_at")
    return keep_first(titled, ["Name"], record_order())


def upsert_first(current: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Merge newly cleaned records into a stored result of ``first_listings``.

    A new title is inserted; an existing title is replaced when the new
    record comes earlier in delivery order.  Equivalent to rebuilding the
    table from all records seen so far, at the cost of one keep-first over
    the table plus the batch.
    """
    return first_listings(current.unionByName(cleaned.select(*current.columns)))


def clean_catalog(listing_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The clean catalogue: the fourteen clean columns, the kept record's
    feed_id and row_no, and its feed's delivered_at (for catalogue order)."""
    return clean_catalog_from_records(cleaned_listings(listing_rows, feed_files))


def distinct_records(listing_rows: DataFrame) -> DataFrame:
    """Records with exact repeats (equal in every column) counted once.

    The long description is compared through two independent hashes instead
    of its full text, which keeps the shuffle narrow.
    """
    keyed = listing_rows.withColumns(
        {"_about_h1": F.xxhash64("about"), "_about_h2": F.hash("about"), "_about_len": F.length("about")}
    )
    cols = [c for c in listing_rows.columns if c != "about"] + ["_about_h1", "_about_h2", "_about_len"]
    return keyed.dropDuplicates(cols).drop("_about_h1", "_about_h2", "_about_len")


def clean_catalog_all_feeds(
    listing_rows: DataFrame, feed_files: DataFrame, text_records: DataFrame, feed_lines: DataFrame
) -> DataFrame:
    """The clean catalogue from split-field feeds and text feeds together.

    Text records (``record_no`` as their position, the file's line 0 as their
    header, delivery time as their load time) go through exactly the same
    mapping, per-feed shift repair, cleaning and keep-first as split-field
    records.
    """
    fields_feeds = feed_files.where(F.col("format") == "fields").select("feed_id", "source", "delivered_at", "header")
    line0 = (
        feed_lines.where(F.col("line_no") == 0)
        .groupBy("feed_id")
        .agg(F.first("line").alias("header"))
    )
    text_feeds = feed_files.where(F.col("format") == "text").select("feed_id", "source", "delivered_at").join(
        line0, "feed_id", "left"
    )
    feeds = fields_feeds.unionByName(text_feeds)
    text_rows = text_records.join(broadcast_if_small(feed_files.select("feed_id", "delivered_at")), "feed_id").select(
        F.col("feed_id").cast("long").alias("feed_id"),
        F.col("record_no").alias("row_no"),
        *RECORD_FIELDS,
        F.col("delivered_at").alias("loaded_at"),
    )
    records = listing_rows.unionByName(text_rows)
    decisions, n_feeds = feed_decisions(feeds, records)
    return clean_catalog_from_records(cleaned_records(records, decisions, n_feeds))
