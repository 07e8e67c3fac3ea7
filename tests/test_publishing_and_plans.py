"""Publishing keeps the previous output on failure; plans keep the work on the JVM and prune scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ludex import jobs
from ludex.sources.publish import latest_version, publish, read_published


def test_failed_write_keeps_previous_version(spark, tmp_path):
    target = str(tmp_path / "mart")
    publish(spark.range(3), target, "parquet")
    first = latest_version(spark, target)
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish(bad, target, "parquet")
    assert latest_version(spark, target) == first
    assert read_published(spark, target).count() == 3


def test_export_round_trip(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    from ludex.plans.cleaning import catalogue_order

    back = jobs.export_clean_csv(spark, tables_dir).collect()
    clean = jobs.clean_catalog_plan(spark, tables_dir).orderBy(*catalogue_order()).collect()
    assert len(back) == len(clean)
    # One file, read back in file order: the catalogue order.
    assert [r["Name"] for r in back] == [r["Name"] for r in clean]
    want = {r["Name"]: r for r in clean}
    for r in back:
        w = want[r["Name"]]
        for c in r.asDict():
            expected = w[c] if w[c] is not None or c not in {"ReleaseSeason", "ReleaseDate"} else ""
            assert r[c] == expected, c


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_stays_on_the_jvm_and_prunes_descriptions(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    from ludex.plans import cleaning
    from ludex.sources import tables

    clean = cleaning.clean_catalog(tables.listing_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))
    plan = _plan(clean)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    scans = [line for line in plan.splitlines() if "listing_rows" in line]
    assert scans and all("about" not in line for line in scans)


@pytest.mark.parametrize(
    "name",
    [
        "price_change_history",
        "free_to_play_conversions",
        "feed_snapshot_diff",
        "source_price_comparison",
        "source_coverage",
        "publisher_price_changes",
        "catalog_freshness_by_source",
    ],
)
def test_listing_history_does_not_read_descriptions(spark, data_root, name):
    frame = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("about" not in line for line in schemas)
