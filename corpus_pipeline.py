"""A corpus pipeline: from raw documents to encoded training text.

``STAGES`` names the stages in order.  Each is a function of ``(spark, docs,
sf_dir)``; its result is written as a table, which the next stage reads.  All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import language_crf, line_templates, mixing, ngram_join, pieces, queries
from ludex.llm.storage import stored
from ludex.runtime import broadcast_if_small

#: Least mean probability of a document's language over its words.
LEAST_CERTAINTY = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without one prevailing language."""
    field = language_crf.fit_to_sample(docs)
    doubtful = language_crf.label_words(docs, field).where(
        (F.col("lang_pred") == language_crf.UNDETERMINED) | (F.col("score") < LEAST_CERTAINTY)
    )
    doubtful = broadcast_if_small(stored(doubtful.select(F.col("doc_id").alias("_id")).distinct(), "doubtful"))
    return docs.join(doubtful, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that had no others.

    Near copies of another document stay whole, so that the next stage knows them.
    """
    shorter = line_templates.drop_recurring_lines(docs, leave_copies=True)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        shorter = shorter.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return shorter.where("dropped_lines = 0 or text rlike '\\\\S'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group whose sets of five-word sequences are 80% alike."""
    similar = stored(ngram_join.similar_documents(docs, n=5, percent=80), "similar")
    repeated = similar.where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(broadcast_if_small(repeated), F.col("doc_id") == F.col("_id"), "left_anti")
    twice = similar.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 and _id is not null")
    twice = broadcast_if_small(stored(twice.select("_id"), "twice"))
    same = F.col("doc_id") == F.col("_id")
    return kept.join(twice, same, "left_anti").union(kept.join(twice, same, "left_semi").dropDuplicates(["doc_id"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents as the mix of their sources takes them.

    A document that the end of a run of blocks cuts counts by its larger part.
    """
    mix = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("_copies")
    )
    joined = docs.join(mix, F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the source bytes they cover."""
    return pieces.encode_texts(docs, queries.piece_model())


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_template_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
