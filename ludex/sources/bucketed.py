"""Stored tables in hash buckets, of which an update rewrites only those it touches.

    <target>/data/<write>/bucket=<b>/   immutable files of the buckets that a write changed
    <target>/v-<...>/, _LATEST          the current list of buckets and where each one lies

An update writes the changed buckets next to the old ones and then publishes a
new list (see ``ludex.sources.publish``).  Until that is done readers see the
previous list with all its files, so a run that stops between buckets changes
nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.sources.publish import is_complete, latest_version, publish, read_published

# A table is dealt into buckets of about so many rows, and anew once they hold this many times more.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 16
GROWTH = 4

_LIST = "bucket int, path string, rows bigint"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _listed(spark: SparkSession, target: str) -> list:
    """``bucket, path, rows`` of all buckets in order."""
    return read_published(spark, target, "parquet").orderBy("bucket").collect()


def _load(spark: SparkSession, target: str, entries: list, schema: T.StructType) -> DataFrame:
    paths = [f"{target.rstrip('/')}/{e.path}" for e in entries if e.path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current table; fails if nothing is published."""
    return _load(spark, target, _listed(spark, target), schema)


def _write(table: DataFrame, target: str, key: str, buckets: int, keep: list, version_tag: str | None) -> None:
    """Write the rows of ``table`` as buckets and publish them with the buckets in ``keep``."""
    spark, folder = table.sparkSession, f"data/{uuid.uuid4().hex}"
    path = f"{target.rstrip('/')}/{folder}"
    table.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = spark.read.schema(T.StructType([*table.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    entries = {b: (b, None, 0) for b in range(buckets)} | {e.bucket: tuple(e) for e in keep}
    entries |= {b: (b, f"{folder}/bucket={b}", n) for b, n in written.groupBy("bucket").count().collect()}
    publish(spark.createDataFrame(list(entries.values()), _LIST).coalesce(1), target, "parquet", version_tag=version_tag)


def replace_buckets(table: DataFrame, target: str, key: str, version_tag: str | None = None) -> None:
    """Store ``table`` as the whole content of ``target``."""
    table = table.persist()
    _write(table, target, key, max(LEAST_BUCKETS, table.count() // ROWS_PER_BUCKET), [], version_tag)
    table.unpersist()


def update_buckets(
    fresh: DataFrame,
    target: str,
    key: str,
    schema: T.StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    version_tag: str | None = None,
) -> None:
    """Merge ``fresh`` into the buckets of ``target`` that its keys fall in.

    ``merge(current, fresh)`` gives the new rows of those buckets; it may only
    depend on rows with equal keys.  With ``version_tag``, a rerun of the same
    step finds its result complete and only makes it current again.
    """
    spark = fresh.sparkSession
    if version_tag and is_complete(spark, f"{target.rstrip('/')}/v-{version_tag}"):
        publish(fresh, target, "parquet", version_tag=version_tag)
        return
    entries = _listed(spark, target)
    if sum(e.rows for e in entries) > GROWTH * ROWS_PER_BUCKET * len(entries):
        current = _load(spark, target, entries, schema)
        replace_buckets(merge(current, fresh), target, key, version_tag)
        return
    fresh = fresh.persist()
    touched = {r[0] for r in fresh.select(_bucket(key, len(entries))).distinct().collect()}
    current = _load(spark, target, [e for e in entries if e.bucket in touched], schema)
    keep = [e for e in entries if e.bucket not in touched]
    _write(merge(current, fresh), target, key, len(entries), keep, version_tag)
    fresh.unpersist()


def is_stored(spark: SparkSession, target: str) -> bool:
    return latest_version(spark, target) is not None
