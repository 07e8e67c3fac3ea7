"""Streaming jobs: arrival order, several micro-batches, stop and restart."""

from __future__ import annotations

import os
import random

import duckdb
import pyarrow.parquet as pq

from compare import diff
from ludex.plans import adhoc, cleaning
from ludex.sources import tables
from ludex.streaming.arrivals import run_arrival_counts
from ludex.streaming.incremental import run_incremental_clean


def _split_rows(tables_dir, out_dir, parts, seed):
    """Write listing_rows as ``parts`` files in a shuffled arrival order."""
    table = pq.read_table(os.path.join(tables_dir, "listing_rows.parquet"))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(out_dir, exist_ok=True)
    size = (len(idx) + parts - 1) // parts
    files = []
    for p in range(parts):
        chunk = table.take(sorted(idx[p * size:(p + 1) * size]))
        path = os.path.join(out_dir, f"part-{p:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_incremental_clean_equals_batch_after_restart(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    files = _split_rows(tables_dir, staged, 4, seed=7)
    os.makedirs(landing)
    ff = tables.feed_files(spark, tables_dir)
    state = str(tmp_path / "state")
    # First run sees two files, then stops; the restart sees the rest.
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    run_incremental_clean(spark, landing, ff, state, files_per_batch=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    got = run_incremental_clean(spark, landing, ff, state, files_per_batch=1)
    want = cleaning.clean_catalog(tables.listing_rows(spark, tables_dir), ff)
    cols = [*cleaning.CLEAN_COLUMNS, *cleaning.LINEAGE_COLUMNS]
    a, b, na, nb = diff([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in want.select(*cols).collect()])
    assert (na, nb) == (0, 0), (a, b)
    assert tuple(adhoc.free_vs_paid(got).collect()[0]) == tuple(adhoc.free_vs_paid(want).collect()[0])


def test_arrival_counts_do_not_depend_on_order(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    _split_rows(tables_dir, landing, 3, seed=11)
    ff = tables.feed_files(spark, tables_dir)
    got = run_arrival_counts(spark, landing, ff, str(tmp_path / "state"), files_per_batch=1)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(
        f"""SELECT f.source, CAST(f.delivered_at AT TIME ZONE 'UTC' AS DATE) AS day,
              count(*) FILTER (WHERE epoch_us(r.loaded_at) <= epoch_us(date_trunc('day', f.delivered_at AT TIME ZONE 'UTC')) + 86400000000 + 172800000000),
              count(*) FILTER (WHERE epoch_us(r.loaded_at) > epoch_us(date_trunc('day', f.delivered_at AT TIME ZONE 'UTC')) + 86400000000 + 172800000000)
            FROM read_parquet('{tables_dir}/listing_rows.parquet') r JOIN read_parquet('{tables_dir}/feed_files.parquet') f USING (feed_id)
            GROUP BY 1, 2"""
    ).fetchall()
    a, b, na, nb = diff([tuple(r) for r in got.collect()], want)
    assert (na, nb) == (0, 0), (a, b)
    # Each day is emitted at most once, when the stream's clock passes its
    # allowance; with this shuffled arrival order, older rows can still come
    # later, so emitted counts never exceed the final ones.
    emitted = spark.read.parquet(str(tmp_path / "state" / "emitted")).collect()
    keys = [(r["source"], r["day"]) for r in emitted]
    assert len(keys) == len(set(keys))
    final = {(r[0], r[1]): (r[2], r[3]) for r in want}
    for r in emitted:
        on_time, late = final[(r["source"], r["day"])]
        assert r["on_time_rows"] <= on_time and r["late_rows"] <= late


def test_records_that_land_before_their_feeds_row_are_merged_once_it_comes(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    tables_dir = os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    staged = _split_rows(tables_dir, str(tmp_path / "staged"), 2, seed=3)
    os.makedirs(landing)
    feeds = tables.feed_files(spark, tables_dir)
    cols = [*cleaning.CLEAN_COLUMNS, *cleaning.LINEAGE_COLUMNS]
    # A third of the feeds is known at first, two thirds in the second run, all in a third run without new records.
    for known, file in ((feeds.where("feed_id % 3 = 0"), staged[0]), (feeds.where("feed_id % 3 < 2"), staged[1]), (feeds, None)):
        if file:
            os.rename(file, os.path.join(landing, os.path.basename(file)))
        got = run_incremental_clean(spark, landing, known, f"{state}/clean")
        counts = run_arrival_counts(spark, landing, known, f"{state}/arrivals")
    want = cleaning.clean_catalog(tables.listing_rows(spark, tables_dir), feeds)
    a, b, na, nb = diff([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in want.select(*cols).collect()])
    assert (na, nb) == (0, 0), (a, b)
    matched = tables.listing_rows(spark, tables_dir).join(feeds.select("feed_id"), "feed_id").count()
    assert counts.agg(F.sum(F.col("on_time_rows") + F.col("late_rows"))).first()[0] == matched


def test_feed_by_feed_merges_equal_the_batch_results(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from ludex import jobs
    from ludex.plans import history, stored_history

    tables_dir = os.path.join(data_root, "sf0.01")
    listings = jobs.listings_plan(spark, tables_dir)
    feeds = sorted(r[0] for r in listings.select("feed_id").distinct().collect())
    # Merge a later half first, then everything: the late feeds come earlier in delivery order.
    late_first = listings.where(F.col("feed_id").isin(feeds[len(feeds) // 2:]))
    current = str(tmp_path / "current")
    versions = str(tmp_path / "history")
    stored_history.merge_current_catalog(spark, late_first, current)
    stored_history.merge_version_history(spark, late_first, versions)
    got_current = stored_history.merge_current_catalog(spark, listings, current)
    got_versions = stored_history.merge_version_history(spark, listings, versions)
    for got, want in (
        (got_current, history.current_catalog_latest(listings)),
        (got_versions, history.catalog_history_scd2(listings)),
    ):
        a, b, na, nb = diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()])
        assert (na, nb) == (0, 0), (a, b)
