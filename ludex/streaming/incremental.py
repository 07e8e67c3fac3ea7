"""Keep the clean catalogue current while listing records stream in.

``listing_rows`` is read as a file stream.  Every micro-batch is handled by
``CatalogueUpdater.process`` (``foreachBatch``), which writes only files named
by the batch id, so a batch replayed after a stop rewrites exactly the same
files and the stream's own checkpoint resumes where it stopped:

* ``landed/batch=<id>``: the batch's records (the full history needed when a
  feed's shift decision changes);
* ``feed_stats/batch=<id>``: per-feed partial shift statistics of the batch;
  a feed's decision is taken over the sum of all its partials, so it is
  revised as more of its records arrive;
* ``known_feeds/batch=<id>``: the feeds whose ``feed_files`` row was there;
* ``clean``: the clean table in buckets of titles, of which a batch rewrites
  those it touches (see ``ludex.sources.bucketed``).

Records may land before their feed's row.  They wait in ``landed`` and are
merged by the first batch that knows the feed, or at the end of a run that
brought no new records.

Normal batches upsert: the batch's cleaned records and the buckets they fall in go
through the same keep-first as the batch job, so a late record that comes
earlier in delivery order replaces the kept one.  A batch that changes some
feed's shift decision rebuilds the table from all landed records.  Repeated
records change nothing.  After the whole input is consumed the table equals
the batch clean catalogue.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions import normalize_text, parse_release_date
from ludex.operators.headers import check_layouts, feed_layouts
from ludex.plans import cleaning
from ludex.plans.publishing import CLEAN_SCHEMA
from ludex.runtime import BROADCAST_ROW_LIMIT
from ludex.sources.bucketed import is_stored, read_buckets, replace_buckets, update_buckets
from ludex.sources.publish import write_once
from ludex.sources.tables import LISTING_ROWS_SCHEMA

_STATE_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])
_FEED_SCHEMA = T.StructType([T.StructField("feed_id", T.LongType())])

def listing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``listing_rows`` read as a stream of Parquet files.

    ``path`` is a folder that receives new files, or a single file (then its
    folder is watched for that file name).
    """
    reader = spark.readStream.schema(LISTING_ROWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


class CatalogueUpdater:
    """``foreachBatch`` handler maintaining the clean table under ``state_dir``."""

    def __init__(
        self,
        feed_files: DataFrame,
        state_dir: str,
        on_update: Callable[[DataFrame, str], None] | None = None,
    ):
        """``on_update`` gets the clean table after each change and the name of its version."""
        self.state_dir = state_dir.rstrip("/")
        self.feeds = feed_files.where(F.col("format") == "fields").select("feed_id", "source", "delivered_at", "header")
        self.on_update = on_update

    # Paths -------------------------------------------------------------
    def _landed(self) -> str:
        return f"{self.state_dir}/landed"

    def _stats(self) -> str:
        return f"{self.state_dir}/feed_stats"

    def _known(self) -> str:
        return f"{self.state_dir}/known_feeds"

    def clean_path(self) -> str:
        return f"{self.state_dir}/clean"

    # State -------------------------------------------------------------
    def _read_dir(self, spark: SparkSession, path: str, upto: int, schema) -> DataFrame:
        """Batches <= ``upto`` of a folder written as ``<path>/batch=<id>``."""
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return spark.createDataFrame([], with_batch)
        df = spark.read.schema(with_batch).parquet(path)
        return df.where(F.col("batch") <= upto)

    def _decisions(self, spark: SparkSession, upto: int) -> tuple[DataFrame, int]:
        """Feed decisions from the summed statistics of batches <= ``upto``."""
        stats_schema = T.StructType(
            [
                T.StructField("feed_id", T.LongType()),
                T.StructField("rows", T.LongType()),
                T.StructField("date_hits", T.DoubleType()),
                T.StructField("letter_hits", T.DoubleType()),
            ]
        )
        parts = self._read_dir(spark, self._stats(), upto, stats_schema)
        summed = parts.groupBy("feed_id").agg(
            F.sum("rows").alias("rows"),
            (F.sum("date_hits") / F.sum("rows")).alias("name_date_share"),
            (F.sum("letter_hits") / F.sum("rows")).alias("appid_letter_share"),
        )
        layouts = feed_layouts(self.feeds)
        n_feeds = check_layouts(layouts)
        d = layouts.join(summed, "feed_id", "left")
        return cleaning.apply_shift_decision(d), n_feeds

    def _waiting(self, spark: SparkSession, upto: int) -> DataFrame | None:
        """Records of batches <= ``upto`` that landed before their feed was known and now can be merged."""
        known = self._read_dir(spark, self._known(), upto, _FEED_SCHEMA)
        landed = self._read_dir(spark, self._stats(), upto, _FEED_SCHEMA)
        feeds = self.feeds.select("feed_id").join(landed, "feed_id", "left_semi").join(known, "feed_id", "left_anti")
        if feeds.isEmpty():
            return None
        rows = self._read_dir(spark, self._landed(), upto, LISTING_ROWS_SCHEMA).drop("batch")
        return rows.join(feeds, "feed_id", "left_semi")

    def _rebuild(self, records: DataFrame, version: str) -> None:
        """Store the clean table of all ``records``."""
        table = cleaning.first_listings(records).select(*_STATE_SCHEMA.names)
        replace_buckets(table, self.clean_path(), "Name", version)
        self._updated(table.sparkSession, version)

    def _merge(self, records: DataFrame, version: str) -> None:
        """Merge ``records`` into the stored clean table."""
        fresh = records.where("Name != ''").select(*_STATE_SCHEMA.names)
        update_buckets(fresh, self.clean_path(), "Name", _STATE_SCHEMA, cleaning.upsert_first, version)
        self._updated(fresh.sparkSession, version)

    def _updated(self, spark: SparkSession, version: str) -> None:
        if self.on_update is not None:
            self.on_update(read_buckets(spark, self.clean_path(), _STATE_SCHEMA).select(*CLEAN_SCHEMA.names), version)

    def merge_waiting(self, spark: SparkSession) -> None:
        """Merge records whose feed became known after the last batch.

        Merging a record again changes nothing, so the next batch may repeat it.
        """
        last = self._read_dir(spark, self._known(), 2**62, _FEED_SCHEMA).agg(F.max("batch")).first()[0]
        waiting = self._waiting(spark, 2**62 if last is None else last)
        if waiting is None:
            return
        decisions, n_feeds = self._decisions(spark, 2**62)
        self._merge(cleaning.cleaned_records(waiting, decisions, n_feeds), f"late-feeds-{uuid.uuid4().hex}")

    # Batch -------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*[f.name for f in LISTING_ROWS_SCHEMA.fields])
        # The batch id is the folder's partition value, not a data column.
        write_once(rows, f"{self._landed()}/batch={batch_id}")
        probe = rows.select(
            "feed_id",
            normalize_text(F.col("name")).alias("_name_text"),
            F.coalesce(F.col("app_id"), F.lit("")).rlike(cleaning.ASCII_LETTER).alias("_letter"),
        )
        stats = probe.groupBy("feed_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(parse_release_date("_name_text").isNotNull().cast("double")).alias("date_hits"),
            F.sum(F.col("_letter").cast("double")).alias("letter_hits"),
        )
        write_once(stats, f"{self._stats()}/batch={batch_id}")

        before, _ = self._decisions(spark, batch_id - 1)
        after, n_feeds = self._decisions(spark, batch_id)
        flipped = (
            before.where(F.col("rows").isNotNull())
            .select("feed_id", F.col("shifted").alias("_was"))
            .join(after.select("feed_id", "shifted"), "feed_id")
            .where(F.col("_was") != F.col("shifted"))
            .limit(1)
            .count()
        )
        version = f"batch-{batch_id:012d}"
        if flipped or not is_stored(spark, self.clean_path()):
            landed = self._read_dir(spark, self._landed(), batch_id, LISTING_ROWS_SCHEMA).drop("batch")
            self._rebuild(cleaning.cleaned_records(landed, after, n_feeds), version)
        else:
            waiting = self._waiting(spark, batch_id - 1)
            self._merge(cleaning.cleaned_records(rows if waiting is None else rows.unionByName(waiting), after, n_feeds), version)
        write_once(self.feeds.select("feed_id"), f"{self._known()}/batch={batch_id}")


def run_incremental_clean(
    spark: SparkSession,
    listing_path: str,
    feed_files: DataFrame,
    state_dir: str,
    on_update: Callable[[DataFrame, str], None] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume everything available in ``listing_path`` and return the maintained table.

    Progress is kept in ``state_dir/_checkpoint``; calling again after a stop
    resumes from there.
    """
    updater = CatalogueUpdater(feed_files, state_dir, on_update)
    query = (
        listing_stream(spark, listing_path, files_per_batch)
        .writeStream.foreachBatch(updater.process)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not is_stored(spark, updater.clean_path()):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    updater.merge_waiting(spark)
    return read_buckets(spark, updater.clean_path(), _STATE_SCHEMA).select(*CLEAN_SCHEMA.names)


__all__ = ["CatalogueUpdater", "run_incremental_clean", "listing_stream", "BROADCAST_ROW_LIMIT"]
