"""Stored tables: late records, incomplete clean tables, order of marts, extreme counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ludex import jobs
from ludex.plans import publishing, stored_history
from ludex.plans.cleaning import cleaned_listings
from ludex.sources.publish import latest_version, publish


@pytest.fixture
def tables(spark, data_root, tmp_path):
    spark.conf.set("ludex.output.dir", str(tmp_path / "out"))
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset("ludex.output.dir")


@pytest.mark.parametrize("merge", [stored_history.merge_current_catalog, stored_history.merge_version_history])
def test_records_that_land_late_are_merged(spark, tables, tmp_path, merge):
    rows, feeds = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("listing_rows", "feed_files"))
    late = F.pmod(F.xxhash64("feed_id", "row_no"), F.lit(7)) == 0
    merge(spark, cleaned_listings(rows.where(~late), feeds), str(tmp_path / "a"))
    twice = merge(spark, cleaned_listings(rows, feeds), str(tmp_path / "a"))
    once = merge(spark, cleaned_listings(rows, feeds), str(tmp_path / "b"))
    assert twice.count() == once.count() and twice.exceptAll(once).count() == 0


def test_an_incomplete_clean_table_leaves_the_marts_alone(spark, tables):
    jobs.clean_catalog(spark, tables).count()
    jobs.build_pricing_marts(spark, tables).collect()
    mart = publishing.mart_path(spark, tables, "q1_pricing_by_month")
    before = latest_version(spark, mart)
    clean = publishing.read_clean_table(spark, tables)
    publish(clean.drop("ReleaseMonth", "ReleaseSeason"), publishing.clean_table_path(spark, tables))
    with pytest.raises(ValueError, match="ReleaseMonth.*ReleaseSeason|ReleaseSeason.*ReleaseMonth"):
        jobs.build_pricing_marts(spark, tables)
    assert latest_version(spark, mart) == before


def test_a_mart_of_many_files_comes_back_in_order(spark, tables):
    names = [(f"{i:04d}" * (1 + i % 9),) for i in range(400)]
    ordered = spark.createDataFrame(names, "Name string").repartitionByRange(9, "Name").sortWithinPartitions("Name")
    found = publishing.publish_mart(spark, tables, "many_files", ordered).collect()
    assert [r.Name for r in found] == sorted(n for n, in names)


def test_two_huge_review_counts_do_not_stop_the_catalogue(spark, tables):
    rows, feeds = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("listing_rows", "feed_files"))
    huge = rows.limit(50).withColumns({c: F.lit("9000000000000000000") for c in ("positive", "negative")})
    assert {r.TotalReviews for r in cleaned_listings(huge, feeds).select("TotalReviews").collect()} <= {None, 0}
