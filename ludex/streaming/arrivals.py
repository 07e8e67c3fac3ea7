"""Arriving listing records per partner and delivery day, from the listing stream.

Event time is the feed's delivery time; a record is late when it lands more
than 48 hours after the end of its delivery's UTC day.  Lateness is a
property of the record (its load time against its feed's day), so the counts
never depend on arrival order.

Each micro-batch (``foreachBatch``) writes, under files named by its batch
id so a replay rewrites the same files:

* ``unmatched/batch=<id>``: records that landed before their feed's row; they
  join the counts as soon as the feed is known;
* ``counts/batch=<id>``: on-time and late counts per (source, day);
* ``late_rows/batch=<id>``: the late records themselves (the side output);
* ``progress/batch=<id>``: the latest load time seen, the stream's clock;
* ``emitted/batch=<id>``: the counts of the days not yet emitted whose
  48-hour allowance has passed on the stream's clock (the latest load time
  seen); each day is emitted once.  Records of a day that arrive after its
  emission still count in the final per-day totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions import utc_date
from ludex.runtime import broadcast_if_small
from ludex.sources.publish import write_once
from ludex.streaming.incremental import listing_stream

# Grace period after the end of a delivery day.
ALLOWANCE_HOURS = 48

_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


_UNMATCHED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _day_end_micros(day: F.Column) -> F.Column:
    return (F.unix_date(day).cast("long") + 1) * F.lit(86_400_000_000)


def classify(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Records joined to their feed, with delivery day and lateness."""
    f = broadcast_if_small(feeds.select("feed_id", "source", "delivered_at"))
    joined = rows.select("feed_id", "row_no", "loaded_at").join(f, "feed_id")
    joined = joined.withColumn("day", utc_date(F.col("delivered_at")))
    allowance = F.lit(ALLOWANCE_HOURS * 3_600_000_000)
    return joined.withColumn("late", F.unix_micros("loaded_at") > _day_end_micros(F.col("day")) + allowance)


def count_days(classified: DataFrame) -> DataFrame:
    """On-time and late records per partner and delivery day."""
    return classified.groupBy("source", "day").agg(
        F.count_if(~F.col("late")).cast("long").alias("on_time_rows"),
        F.count_if(F.col("late")).cast("long").alias("late_rows"),
    )


class ArrivalCounter:
    """``foreachBatch`` handler for per-day arrival counts."""

    def __init__(self, feed_files: DataFrame, state_dir: str):
        self.feeds = feed_files
        self.state_dir = state_dir.rstrip("/")

    def _exists(self, spark: SparkSession, path: str) -> bool:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, spark: SparkSession, name: str, schema: T.StructType, upto: int | None) -> DataFrame:
        path = f"{self.state_dir}/{name}"
        if not self._exists(spark, path):
            return spark.createDataFrame([], schema)
        parts = spark.read.schema(schema).parquet(path)
        return parts if upto is None else parts.where(F.col("batch") <= upto)

    def late_matches(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Classified records that landed before their feed's row and have found it since."""
        return classify(self._read(spark, "unmatched", _UNMATCHED_SCHEMA, upto), self.feeds)

    def counts(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        parts = self._read(spark, "counts", _COUNT_SCHEMA, upto).drop("batch")
        parts = parts.unionByName(count_days(self.late_matches(spark, upto)))
        return parts.groupBy("source", "day").agg(
            F.sum("on_time_rows").cast("long").alias("on_time_rows"), F.sum("late_rows").cast("long").alias("late_rows")
        )

    def _clock(self, spark: SparkSession, upto: int):
        path = f"{self.state_dir}/progress"
        if not self._exists(spark, path):
            return None
        schema = T.StructType([T.StructField("max_loaded_at", T.TimestampType()), T.StructField("batch", T.LongType())])
        row = spark.read.schema(schema).parquet(path).where(F.col("batch") <= upto).agg(F.max("max_loaded_at")).collect()
        return row[0][0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch id is the folder's partition value, not a data column.
        unmatched = f"{self.state_dir}/unmatched/batch={batch_id}"
        arrived = batch.select("feed_id", "row_no", "loaded_at")
        write_once(arrived.join(self.feeds.select("feed_id"), "feed_id", "left_anti"), unmatched)
        # Read back, so that a replay with more feeds counts no record twice.
        waiting = spark.read.schema(_UNMATCHED_SCHEMA).parquet(unmatched).select("feed_id").distinct()
        rows = classify(arrived.join(waiting, "feed_id", "left_anti"), self.feeds)
        write_once(count_days(rows), f"{self.state_dir}/counts/batch={batch_id}")
        write_once(rows.where(F.col("late")), f"{self.state_dir}/late_rows/batch={batch_id}")
        write_once(batch.agg(F.max("loaded_at").alias("max_loaded_at")), f"{self.state_dir}/progress/batch={batch_id}")
        now = self._clock(spark, batch_id)
        if now is None:
            return
        allowance = F.lit(ALLOWANCE_HOURS * 3_600_000_000)
        closes = _day_end_micros(F.col("day")) + allowance
        now_us = F.unix_micros(F.lit(now).cast("timestamp"))
        due = self.counts(spark, batch_id).where(closes <= now_us)
        before = self._read(spark, "emitted", _COUNT_SCHEMA, batch_id - 1)
        before = before.select(F.col("source").alias("_source"), F.col("day").alias("_day"))
        same = F.col("source").eqNullSafe(F.col("_source")) & F.col("day").eqNullSafe(F.col("_day"))
        write_once(due.join(before, same, "left_anti"), f"{self.state_dir}/emitted/batch={batch_id}")


def run_arrival_counts(spark: SparkSession, listing_path: str, feed_files: DataFrame, state_dir: str, files_per_batch=None):
    """Consume everything available and return the final per-day counts."""
    counter = ArrivalCounter(feed_files, state_dir)
    query = (
        listing_stream(spark, listing_path, files_per_batch)
        .writeStream.foreachBatch(counter.process)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return counter.counts(spark).select("source", "day", "on_time_rows", "late_rows")
