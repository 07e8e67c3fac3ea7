"""Readers for the raw listing-feed tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Columns
are selected by name so the scans prune to what a plan uses and fail early
if a delivery lacks a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludex.runtime import spread

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# Positional fields of a delivered record, in header position order.
RECORD_FIELDS = (
    "app_id",
    "name",
    "release_date",
    "estimated_owners",
    "price",
    "about",
    "genres",
    "publisher",
    "positive",
    "negative",
)

LISTING_ROWS_SCHEMA = T.StructType(
    [T.StructField("feed_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "feed_files": FEED_FILES_SCHEMA,
    "listing_rows": LISTING_ROWS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table and project it onto its declared columns and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records, spread over the cluster's cores when they arrive in too few splits."""
    return spread(read_table(spark, tables_dir, "listing_rows"))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")
