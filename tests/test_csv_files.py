"""Quoted CSV files read in splits of any size, and the catalogue made from a folder of them."""

from __future__ import annotations

import csv
import io
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff
from ludex import jobs
from ludex.plans.duckdb_sql import CLEAN_CATALOG_SQL
from test_text_feeds import HEADER10, python_scan


@pytest.fixture
def split_bytes(spark):
    """Sets the size of input splits for one test."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]

    def use(size):
        spark.conf.set(names[0], size)
        spark.conf.set(names[1], 1)

    yield use
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_catalogue_of_a_folder(spark, tmp_path, split_bytes):
    wide = "n,AppID,Name,Release date,Price,Rating,Genres,Publisher,Positive,Negative,Estimated owners"
    files = {
        # Every record is shifted by one field; there is a surplus leading one as well.
        "b.csv": [HEADER10, *(f"{k},Game {k},2020-01-0{k},0 - 10,7,$1,,Puzzle,Pub,3,1" for k in range(1, 6))],
        "a.csv": [wide, '1,5," Game  2 ",2019-05-01,$3.50,,"Indie,Puzzle","X, Ltd.",8,2,0 - 20', "2,6,,,,,,,,,", "1,2,3,4,5,6,7,8,9,10,11,12"],
        "c.csv": [HEADER10],
        "d.csv": [],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("".join(line + "\n" for line in lines))
    for size in (1 << 27, 100):
        split_bytes(size)
        found = {r.Name: r for r in jobs.clean_csv_files(spark, str(tmp_path / "in")).collect()}
        assert set(found) == {f"Game {k}" for k in range(1, 6)}
        first, other = found["Game 2"], found["Game 3"]
        assert (first.file_name, first.record_no, first.Price, first.Publisher, first.EstimatedOwners) == ("a.csv", 1, 3.5, "X, Ltd.", "0 - 20")
        assert (other.file_name, other.record_no, other.ReleaseYear, other.EstimatedOwners) == ("b.csv", 3, 2020, "0 - 10")
    one = jobs.clean_csv_files(spark, str(tmp_path / "in" / "a.csv"))
    assert [r.Name for r in one.collect()] == ["Game 2"]


def test_bad_folders_fail_by_name(spark, tmp_path):
    (tmp_path / "none").mkdir()
    with pytest.raises(Exception, match="none"):
        jobs.clean_csv_files(spark, str(tmp_path / "none"))
    with pytest.raises(Exception, match="missing"):
        jobs.clean_csv_files(spark, str(tmp_path / "missing"))
    (tmp_path / "twice").mkdir()
    (tmp_path / "twice" / "bad.csv").write_text("Name,Price,price\nA,1,2\n")
    with pytest.raises(ValueError, match="bad.csv"):
        jobs.clean_csv_files(spark, str(tmp_path / "twice"))


def test_delivered_feeds_match_sql_over_python_scan(spark, data_root, tmp_path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lines = con.execute(
        f"SELECT DISTINCT feed_id, line_no, line FROM read_parquet('{data_root}/sf0.1/feed_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    feeds = {}
    for feed_id, _, line in lines:
        feeds.setdefault(feed_id, []).append(line)
    for feed_id, text in feeds.items():
        (tmp_path / f"{feed_id:019d}.csv").write_text("".join(line + "\n" for line in text), newline="")
    fields = "app_id name release_date estimated_owners price about genres publisher positive negative".split()
    import pandas as pd

    rows = [(f, i + 1, *r) for f, records in python_scan(feeds).items() for i, r in enumerate(records)]
    con.register("scanned", pd.DataFrame(rows, columns=["feed_id", "row_no", *fields]))
    con.register("headers", pd.DataFrame([(f, t[0]) for f, t in feeds.items()], columns=["feed_id", "header"]))
    con.execute("CREATE VIEW listing_rows AS SELECT *, TIMESTAMPTZ '2020-01-01 00:00:00+00' AS loaded_at FROM scanned")
    con.execute(
        "CREATE VIEW feed_files AS SELECT feed_id, 's' AS source, '' AS file_name, 'fields' AS format, header, "
        "TIMESTAMPTZ '2020-01-01 00:00:00+00' AS delivered_at, NULL::BIGINT AS declared_rows FROM headers"
    )
    want = con.execute(CLEAN_CATALOG_SQL).fetchall()
    found = jobs.clean_csv_files(spark, str(tmp_path)).withColumn("file_name", F.substring_index("file_name", ".", 1).cast("long"))
    only_spark, only_sql, n_spark, n_sql = diff([tuple(r) for r in found.collect()], want)
    assert len(want) > 100 and (n_spark, n_sql) == (0, 0), (only_spark, only_sql)
