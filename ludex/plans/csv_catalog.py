"""The clean catalogue straight from a folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.dedupe import keep_first
from ludex.operators.headers import CANONICAL_COLUMNS, check_layouts, feed_layouts
from ludex.plans.cleaning import CLEAN_COLUMNS, apply_shift_decision, clean_fields, shift_statistics
from ludex.runtime import broadcast_if_small
from ludex.sources.csv_records import file_headers, kept_records, numbered, read_csv_records


def _field(position: str):
    return F.coalesce(F.try_element_at("fields", F.col(position)), F.lit(""))


def csv_catalog(spark: SparkSession, path: str, work_root: str) -> DataFrame:
    """The fourteen clean columns, ``file_name`` and ``record_no`` of the first record of every title.

    ``path`` is a CSV file or a folder of them.  Each file has its own header,
    whose names say which field feeds which column, and its own decision
    whether its records are shifted by one field.  Records count in the order
    of file names, then of their position.  A file with only a header adds
    nothing; a missing file, an empty folder and a header with two names for
    one column fail the job, naming the path or file.
    """
    records = read_csv_records(spark, path, work_root)
    headers = file_headers(records)
    kept = kept_records(records, headers)

    names = F.array_join(F.transform("header", lambda name: F.replace(name, F.lit(","), F.lit(" "))), ",")
    layouts = feed_layouts(headers.select(F.col("file").alias("feed_id"), names.alias("names_line")), "names_line")
    check_layouts(layouts)
    probes = kept.join(broadcast_if_small(layouts.where("probe_ok").select(F.col("feed_id").alias("file"), "pos_AppID", "pos_NameHeader")), "file")
    shares = shift_statistics(probes.select(F.col("file").alias("feed_id"), _field("pos_AppID").alias("app_id"), _field("pos_NameHeader").alias("name")))
    decisions = apply_shift_decision(layouts.join(shares, "feed_id", "left"))
    positions = decisions.select(F.col("feed_id").alias("file"), *[f"src_{c}" for c in CANONICAL_COLUMNS])

    rows = kept.join(broadcast_if_small(positions), "file")
    rows = clean_fields(rows.select("file", "split", "at", *[_field(f"src_{c}").alias(f"raw_{c}") for c in CANONICAL_COLUMNS]))
    file_name = F.url_decode(F.regexp_extract("file", r"[^/]*$", 0))
    rows = rows.where("Name != ''").select(*CLEAN_COLUMNS, "file", "split", "at", file_name.alias("file_name"))
    first = keep_first(rows, ["Name"], [F.col(c) for c in ("file_name", "file", "split", "at")])
    numbers = numbered(kept.select("file", "split", "at"))
    return first.join(numbers, ["file", "split", "at"]).select(*CLEAN_COLUMNS, "file_name", "record_no")
