"""The operators applied to whole tables of a corpus folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame over all
rows of its table: ``documents``, ``embeddings``, ``labels`` or ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (
    exact_dedup,
    katz,
    language_crf,
    line_templates,
    mixing,
    near_vectors,
    neighbour_quality,
    ngram_join,
    pieces,
    source_divergence,
    warc,
    whitening,
)
from ludex.llm.storage import new_folder

#: File of the SentencePiece model in the folder named by TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that of TOKENIZER_DIR."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_dedup.exact_duplicates(spark, f"{tables_dir}/documents.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them, as digests."""
    documents = _table(spark, tables_dir, "documents")
    return pieces.encoding_digests(pieces.encode_texts(documents, piece_model(), decode=True))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of sources by weights 1, 2, 3 takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are 90% alike."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), n=3, percent=90)


def katz_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Katz backoff scores of all documents, learned from nine tenths of them."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return katz.katz_scores(_table(spark, tables_dir, "documents"), learned)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    field = language_crf.fit_to_sample(documents.where(~held_out))
    labelled = language_crf.label_words(documents, field)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def lines_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of embeddings with the same label and a cosine of at least 0.98."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source lies from the others of its language, and the terms it is known by."""
    return source_divergence.source_divergences(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading principal components of all embeddings, with variance one."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return neighbour_quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), held_out)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as archives, and the records read back from them."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = new_folder(spark, "warc")
    archives = warc.write_warc(warc.plan_revisits(pages), folder)
    records = warc.read_warc(spark, archives, folder, payloads=False)
    number = lambda urn: F.regexp_extract(urn, r"urn:page:(-?\d+)", 1).cast("bigint")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
