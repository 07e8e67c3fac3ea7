"""Exact deduplication by a stateful stream.

A stream reads the corpus file by file.  Its keyed state lives on disk
(RocksDB), never expires, and holds per content digest the largest document
id, where that document's text can be read again (file and row), and how many
documents had the digest.  Texts stay out of the state.  Where a digest was
hit again, the text that the state locates is compared byte by byte with those
of all other documents with that digest.  If they agree, the state says which
document stays and how many there are; texts that merely share a digest are
grouped by their full content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.storage import new_folder, stored
from ludex.runtime import broadcast_if_small

#: State on disk; the many small stores of a stream don't reserve disk space in advance.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Documents compared with one copy of the located text; more of them are spread over tasks.
COMPARED_ROWS = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Text with A to Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _keyed(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    at = F.struct("_metadata.file_path", "_metadata.row_index")
    return rows.select("doc_id", normalised(F.col("text")).alias("text"), at.alias("locator")).withColumn(
        "digest", digest(F.col("text"))
    )


def digest_states(
    spark: SparkSession,
    path: str,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = 10_000,
    folder: str | None = None,
) -> DataFrame:
    """``digest, doc_id, locator, copies`` of every text in the Parquet files at ``path``.

    The stream goes on where it stopped when ``folder`` holds its checkpoint:
    only files that have come since are read.
    """
    folder = folder or new_folder(spark, "exact-dedup")
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    parent, _, name = path.rstrip("/").rpartition("/")
    # A stream reads a folder or a pattern; as a pattern the path may also be one file.
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{parent}/{{{name}}}")
    newest = F.max(F.struct("doc_id", "locator")).alias("newest")
    states = _keyed(files, digest).groupBy("digest").agg(newest, F.count("*").alias("copies"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/states/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            states.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(keep)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    columns = "digest string, newest struct<doc_id: bigint, locator: struct<file_path: string, row_index: bigint>>, copies bigint"
    written = spark.read.schema(f"{columns}, batch bigint").option("basePath", f"{folder}/states")
    last = F.max_by(F.struct("newest", "copies"), "batch").alias("last")
    latest = written.parquet(f"{folder}/states").groupBy("digest").agg(last)
    return latest.select("digest", "last.newest.doc_id", "last.newest.locator", "last.copies")


def exact_duplicates(
    spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000
) -> DataFrame:
    """One row per document of ``path``: which document of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when identical after lower-casing A to Z; null counts as empty.  The row
    with the largest doc_id stays; of repeated rows with that same doc_id, the
    last by file and row.  A null doc_id is smaller than all others.  Columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    states = stored(digest_states(spark, path, digest, files_per_batch), "states")
    hits = states.where("copies > 1").select("digest", F.struct("doc_id", "locator").alias("keep"), "copies")
    rows = _keyed(spark.read.parquet(path), digest).join(broadcast_if_small(hits), "digest", "left")
    hit_text = F.when(F.col("copies").isNotNull(), F.col("text")).alias("text")
    rows = stored(rows.select("doc_id", "locator", "digest", "keep", "copies", sha256(F.col("text")).alias("text_sha256"), hit_text), "members")

    several = rows.where("copies is not null").withColumn("parts", F.ceil(F.col("copies") / COMPARED_ROWS))
    located = several.where(F.col("locator") == F.col("keep.locator"))
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    located = located.select("digest", part, F.col("text").alias("located_text"))
    others = several.select("digest", F.pmod(F.xxhash64("locator"), "parts").alias("part"), "text")
    shared = stored(others.join(located, ["digest", "part"]).where("text != located_text").select("digest").distinct(), "shared-digests")

    agreed = rows.join(broadcast_if_small(shared), "digest", "left_anti")
    once = F.col("copies").isNull()
    agreed = agreed.select(
        "doc_id",
        F.when(once, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (once | (F.col("locator") == F.col("keep.locator"))).alias("kept"),
        "text_sha256",
    )
    apart = several.join(broadcast_if_small(shared), "digest", "left_semi").select("digest", "text", "doc_id", "locator", "text_sha256")
    groups = apart.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))
    return agreed.union(
        apart.join(groups, ["digest", "text"]).select(
            "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("locator") == F.col("keep.locator")).alias("kept"), "text_sha256"
        )
    )
