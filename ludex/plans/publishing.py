"""Stored outputs: the clean table, the seven marts and the CSV export.

Every output is published through ``ludex.sources.publish``: written as a new
version and made current only once complete, so a stopped run leaves the
previous version in place and a rerun publishes the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.plans import adhoc, cleaning, marts
from ludex.runtime import broadcast_if_small, output_root
from ludex.sources.publish import latest_version, new_version_name, publish, publish_together, read_published

CLEAN_TABLE = "games_clean"
ALL_FEEDS_TABLE = "games_clean_all_feeds"
CSV_TABLE = "games_clean_csv"
QUARANTINE_TABLE = "quarantined_listings"

# The stored clean table: the fourteen clean columns, the kept record's
# feed and position, and the feed's delivery time (catalogue order).
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("ReleaseDate", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("EstimatedOwners", T.StringType()),
        T.StructField("Genres", T.StringType()),
        T.StructField("Publisher", T.StringType()),
        T.StructField("PositiveReviews", T.LongType()),
        T.StructField("NegativeReviews", T.LongType()),
        T.StructField("IsFree", T.BooleanType()),
        T.StructField("ReleaseYear", T.IntegerType()),
        T.StructField("ReleaseMonth", T.IntegerType()),
        T.StructField("ReleaseSeason", T.StringType()),
        T.StructField("TotalReviews", T.LongType()),
        T.StructField("ReviewRatio", T.DoubleType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# Clean columns each mart job needs.
PRICING_REQUIRED = ("Price", "ReleaseMonth", "ReleaseSeason")
REVIEW_REQUIRED = ("Name", "Price", "ReviewRatio", "Genres", "TotalReviews")
SEGMENT_REQUIRED = ("Name", "Price", "IsFree", "Genres")

# Marts that aggregate to a handful of rows are published as one ordered file.
AGGREGATE_MARTS = {
    marts.PRICING_BY_SEASON,
    marts.PRICING_BY_MONTH,
    marts.GENRE_REVIEWS,
    marts.FREE_VS_PAID,
    marts.GENRE_SEGMENTS,
}


def clean_table_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{output_root(spark, tables_dir)}/{CLEAN_TABLE}"


def mart_path(spark: SparkSession, tables_dir: str, mart: str) -> str:
    return f"{output_root(spark, tables_dir)}/marts/{mart}"


def require_clean_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail, naming every one of them, if required clean columns are missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"clean table lacks required columns: {', '.join(missing)}")
    return df


def publish_table(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Publish a table as Parquet under the output folder and read it back."""
    target = f"{output_root(spark, tables_dir)}/{name}"
    publish(df, target, "parquet")
    return read_published(spark, target, "parquet", df.schema)


def publish_clean_table(
    spark: SparkSession, tables_dir: str, clean: DataFrame, name: str = CLEAN_TABLE, inputs: str | None = None
) -> DataFrame:
    """Store the clean catalogue as Parquet (sorted in catalogue order) and read it back.

    ``inputs`` names the state of the raw tables it was built from, for ``clean_table_is_of``.
    """
    target = f"{output_root(spark, tables_dir)}/{name}"
    ordered = clean.select(*[f.name for f in CLEAN_SCHEMA.fields]).orderBy(*cleaning.catalogue_order())
    publish(ordered, target, "parquet", version_tag=inputs and f"{inputs}-{new_version_name()}")
    return read_published(spark, target, "parquet", CLEAN_SCHEMA)


def clean_table_is_of(spark: SparkSession, tables_dir: str, inputs: str) -> bool:
    """Whether the stored clean table was built from the raw tables in the state named ``inputs``."""
    version = latest_version(spark, clean_table_path(spark, tables_dir))
    return version is not None and version.rsplit("/", 1)[-1].startswith(f"v-{inputs}-")


def read_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean table under its declared schema; fails if none is published.

    Columns that the stored files lack are left out, not filled with nulls, so
    that ``require_clean_columns`` can name them.
    """
    target = clean_table_path(spark, tables_dir)
    if latest_version(spark, target) is None:
        raise FileNotFoundError(f"no clean table published at {target}; run clean_catalog first")
    present = set(read_published(spark, target).columns)
    return read_published(spark, target, "parquet", T.StructType([f for f in CLEAN_SCHEMA.fields if f.name in present]))


def publish_mart(spark: SparkSession, tables_dir: str, mart: str, df: DataFrame) -> DataFrame:
    """Publish a mart as CSV with a header and return the published rows.

    A mart of several part files comes back in the order it was written: by
    file, by split and by position, whichever files Spark reads together.
    """
    target = mart_path(spark, tables_dir, mart)
    single = f"{mart}.csv" if mart in AGGREGATE_MARTS else None
    publish(df, target, "csv", single_file=single)
    rows = read_published(spark, target, "csv", df.schema)
    if single:
        return rows
    at = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return rows.withColumn("_at", at).orderBy("_at").drop("_at")


# Marts published at the same time; Spark runs their jobs side by side.
PARALLEL_PUBLISHES = 4


def _in_parallel(tasks: dict[str, object]) -> dict[str, object]:
    """Run the callables of ``tasks`` on a few threads; each submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=min(PARALLEL_PUBLISHES, max(len(tasks), 1))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _published_counts(spark: SparkSession, label: str, outputs: dict[str, DataFrame]) -> DataFrame:
    counts = _in_parallel({name: df.count for name, df in outputs.items()})
    rows = [(name, counts[name]) for name in outputs]
    return spark.createDataFrame(rows, T.StructType([T.StructField(label, T.StringType()), T.StructField("rows", T.LongType())]))


def _pricing_marts(clean: DataFrame, paid_only: bool) -> dict[str, DataFrame]:
    return {
        marts.PRICING_BY_SEASON: marts.pricing_by_season_mart(clean, paid_only),
        marts.PRICING_BY_MONTH: marts.pricing_by_month_mart(clean, paid_only),
    }


def _review_marts(clean: DataFrame, min_total_reviews: int) -> dict[str, DataFrame]:
    return {
        marts.REVIEW_FEATURES: marts.review_features_mart(clean, min_total_reviews),
        marts.GENRE_REVIEWS: marts.genre_reviews_mart(clean, min_total_reviews),
    }


def _segment_marts(clean: DataFrame, min_games_per_genre: int) -> dict[str, DataFrame]:
    return {
        marts.MARKET_SEGMENTS: marts.market_segments_mart(clean),
        marts.FREE_VS_PAID: marts.free_vs_paid_mart(clean),
        marts.GENRE_SEGMENTS: marts.genre_segments_mart(clean, min_games_per_genre),
    }


def _publish_all(spark: SparkSession, tables_dir: str, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish several marts side by side; each one is still replaced only when complete."""
    return _in_parallel(
        {name: (lambda name=name, df=df: publish_mart(spark, tables_dir, name, df)) for name, df in built.items()}
    )


def build_pricing_marts(spark: SparkSession, tables_dir: str, paid_only: bool = True) -> DataFrame:
    clean = require_clean_columns(read_clean_table(spark, tables_dir), PRICING_REQUIRED)
    return _published_counts(spark, "mart", _publish_all(spark, tables_dir, _pricing_marts(clean, paid_only)))


def build_review_marts(spark: SparkSession, tables_dir: str, min_total_reviews: int = 10) -> DataFrame:
    clean = require_clean_columns(read_clean_table(spark, tables_dir), REVIEW_REQUIRED)
    return _published_counts(spark, "mart", _publish_all(spark, tables_dir, _review_marts(clean, min_total_reviews)))


def build_segment_marts(spark: SparkSession, tables_dir: str, min_games_per_genre: int = 50) -> DataFrame:
    clean = require_clean_columns(read_clean_table(spark, tables_dir), SEGMENT_REQUIRED)
    return _published_counts(spark, "mart", _publish_all(spark, tables_dir, _segment_marts(clean, min_games_per_genre)))


def refresh_all_marts(spark: SparkSession, tables_dir: str, clean: DataFrame) -> DataFrame:
    """Publish the clean table built from the raw feeds (``clean``), then all
    seven marts from the stored table.

    Each output is replaced only when complete, and every step is a pure
    function of the raw tables, so a rerun after a stop publishes exactly
    what an uninterrupted run would.
    """
    stored = publish_clean_table(spark, tables_dir, clean)
    outputs: dict[str, DataFrame] = {CLEAN_TABLE: stored}
    built = {**_pricing_marts(stored, True), **_review_marts(stored, 10), **_segment_marts(stored, 50)}
    outputs.update(_publish_all(spark, tables_dir, built))
    return _published_counts(spark, "output", outputs)


def export_clean_csv(spark: SparkSession, tables_dir: str, clean: DataFrame) -> DataFrame:
    """Publish the catalogue as one CSV file in catalogue order and read it back.

    Text columns read back as text (an empty field as empty text); numbers
    and flags are parsed, an empty field giving null.
    """
    target = f"{output_root(spark, tables_dir)}/export/{CLEAN_TABLE}"
    ordered = clean.orderBy(*cleaning.catalogue_order()).select(*cleaning.CLEAN_COLUMNS)
    schema = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name in cleaning.CLEAN_COLUMNS])
    publish(ordered, target, "csv", single_file=f"{CLEAN_TABLE}.csv")
    back = read_published(spark, target, "csv", schema)
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in cleaning.CLEAN_COLUMNS])


DASHBOARD = "dashboard"


def publish_dashboard_data(
    spark: SparkSession,
    tables_dir: str,
    max_price: float | None = None,
    name_contains: str | None = None,
    search_limit: int = 50,
    scatter_limit: int = 2000,
    top_n: int = 25,
) -> DataFrame:
    """Answer the eight ad-hoc queries from the stored clean table and publish them together.

    Each result is a folder of the dashboard's current version, its rows
    numbered by ``position``.  Returns ``query, position, label`` of every
    published row, the label being its first column.
    """
    clean = require_clean_columns(read_clean_table(spark, tables_dir), CLEAN_SCHEMA.names)
    results = {
        "search_games": adhoc.search_games(clean, max_price, name_contains, search_limit),
        "pricing_by_month": adhoc.pricing_by_month(clean),
        "pricing_by_season": adhoc.pricing_by_season(clean),
        "price_vs_review_ratio": adhoc.price_vs_review_ratio(clean, scatter_limit),
        "reviews_by_genre": adhoc.reviews_by_genre(clean, top_n),
        "reviews_by_publisher": adhoc.reviews_by_publisher(clean, top_n),
        "free_vs_paid": adhoc.free_vs_paid(clean),
        "avg_price_by_genre": adhoc.avg_price_by_genre(clean, top_n),
    }
    # Every result is small by its limits, so one task can number its rows in order.
    position = (F.monotonically_increasing_id() + 1).cast("int").alias("position")
    numbered = {name: rows.coalesce(1).select(position, "*") for name, rows in results.items()}
    target = f"{output_root(spark, tables_dir)}/{DASHBOARD}"
    publish_together(numbered, target)
    version = latest_version(spark, target)
    labels = [
        spark.read.schema(rows.schema).parquet(f"{version}/{name}").select(
            F.lit(name).alias("query"), "position", F.col(rows.columns[1]).cast("string").alias("label")
        )
        for name, rows in numbered.items()
    ]
    return reduce(DataFrame.union, labels)


REDELIVERY_REPORT = "replaced_feeds"


def replaced_feeds(feed_files: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """``feed_id, replaced_by`` of split-field feeds whose file was delivered again, by the next delivery that has rows."""
    feeds = feed_files.where("format = 'fields'").join(listing_rows.select("feed_id").distinct(), "feed_id", "left_semi")
    following = F.lead("feed_id").over(Window.partitionBy("file_name").orderBy("delivered_at", "feed_id"))
    return feeds.select("feed_id", following.alias("replaced_by")).where("replaced_by is not null")


def replace_redelivered_feeds(spark: SparkSession, tables_dir: str, listings: DataFrame, replaced: DataFrame) -> DataFrame:
    """Withdraw replaced feeds' rows from the stored clean table and restore each title's next valid listing.

    Publishes the corrected table if any title is affected, and which feeds
    were replaced.  Returns one row for every affected title.  The corrected
    table stands until the catalogue is built from the raw feeds again, which
    keeps every title's first listing whatever feed it came from.
    """
    replaced = publish_table(spark, tables_dir, REDELIVERY_REPORT, replaced)
    withdrawn = broadcast_if_small(replaced.select("feed_id"))
    clean = read_clean_table(spark, tables_dir)
    # Read from the version that is current now, also after a new one is published.
    old = clean.join(withdrawn, "feed_id", "left_semi")
    names = broadcast_if_small(old.select("Name"))
    valid = listings.join(withdrawn, "feed_id", "left_anti").join(names, "Name", "left_semi")
    new = cleaning.clean_catalog_from_records(valid).select(*clean.columns).persist()
    if not old.isEmpty():
        publish_clean_table(spark, tables_dir, clean.join(names, "Name", "left_anti").unionByName(new))
    columns = lambda side, rows: rows.select("Name", *[F.col(c).alias(f"{side}_{n}") for c, n in (("feed_id", "feed_id"), ("row_no", "row_no"), ("Price", "price"))])
    action = F.when(F.col("new_feed_id").isNull(), "removed").otherwise("replaced").alias("action")
    report = columns("old", old).join(columns("new", new), "Name", "left")
    return report.select("Name", action, "old_feed_id", "old_row_no", "old_price", "new_feed_id", "new_row_no", "new_price")
