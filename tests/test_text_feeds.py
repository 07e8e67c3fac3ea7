"""The tolerant CSV scan of text feeds, against hand-derived answers and Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import duckdb

from ludex.sources.tables import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA

HEADER10 = "AppID,Name,Release date,Estimated owners,Price,About the game,Genres,Publisher,Positive,Negative"


def _lines(spark, feeds):
    rows = []
    for feed_id, text in feeds.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((feed_id, i, line))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def _feed_files(spark, ids):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, "s", f"s/{i}.csv", "text", None, t, None) for i in ids], FEED_FILES_SCHEMA)


def python_scan(lines_by_feed):
    """Independent reading of the same rules with Python's csv module."""
    out = {}
    for feed_id, lines in lines_by_feed.items():
        text = "".join(l + "\n" for l in lines)
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        header, records = rows[0], rows[1:]
        h = len(header)
        skip = max(len(records[0]) - h, 0) if records else 0
        kept = []
        for r in records:
            r = r[skip:]
            if len(r) > h:
                continue
            r = r + [""] * (10 - len(r))
            kept.append(tuple(r[:10]))
        out[feed_id] = kept
    return out


def test_scan_matches_python_csv_on_delivered_feeds(spark, data_root, tmp_path):
    from ludex import jobs

    tables_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT l.feed_id, l.line_no, l.line FROM read_parquet('{tables_dir}/feed_lines.parquet') l "
        f"JOIN read_parquet('{tables_dir}/feed_files.parquet') f USING (feed_id) WHERE f.format = 'text' ORDER BY 1, 2"
    ).fetchall()
    by_feed = {}
    for feed_id, _, line in rows:
        by_feed.setdefault(feed_id, []).append(line)
    want = python_scan(by_feed)
    got = {}
    for r in jobs.scan_text_feeds(spark, tables_dir).orderBy("feed_id", "record_no").collect():
        got.setdefault(r["feed_id"], []).append(tuple(r[2:]))
    assert set(got) == set(want)
    for feed_id in want:
        assert got[feed_id] == want[feed_id]


def test_catalogue_of_all_feeds_matches_sql_overpython_scan(spark, data_root):
    import pandas as pd

    from compare import diff
    from ludex import jobs
    from ludex.plans.duckdb_sql import CLEAN_CATALOG_SQL

    tables_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lines = con.execute(
        f"SELECT DISTINCT l.feed_id, l.line_no, l.line FROM read_parquet('{tables_dir}/feed_lines.parquet') l "
        f"JOIN read_parquet('{tables_dir}/feed_files.parquet') f USING (feed_id) WHERE f.format = 'text' ORDER BY 1, 2"
    ).fetchall()
    by_feed = {}
    for feed_id, _, line in lines:
        by_feed.setdefault(feed_id, []).append(line)
    scanned = python_scan(by_feed)
    cols = ["app_id", "name", "release_date", "estimated_owners", "price", "about", "genres", "publisher", "positive", "negative"]
    text_rows = pd.DataFrame(
        [(f, i + 1, *rec) for f, recs in scanned.items() for i, rec in enumerate(recs)], columns=["feed_id", "row_no", *cols]
    )
    con.register("text_rows", text_rows)
    con.execute(f"CREATE VIEW raw_files AS SELECT * FROM read_parquet('{tables_dir}/feed_files.parquet')")
    con.execute(
        "CREATE VIEW feed_files AS SELECT feed_id, source, file_name, 'fields' AS format, "
        "CASE WHEN format = 'text' THEN (SELECT any_value(line) FROM read_parquet('" + tables_dir + "/feed_lines.parquet') l "
        "WHERE l.feed_id = raw_files.feed_id AND l.line_no = 0) ELSE header END AS header, delivered_at, declared_rows FROM raw_files"
    )
    con.execute(
        f"CREATE VIEW listing_rows AS SELECT * FROM read_parquet('{tables_dir}/listing_rows.parquet') UNION ALL "
        f"SELECT t.feed_id, t.row_no, {', '.join('t.' + c for c in cols)}, f.delivered_at AS loaded_at "
        "FROM text_rows t JOIN raw_files f USING (feed_id)"
    )
    want = con.execute(CLEAN_CATALOG_SQL).fetchall()
    got = [tuple(r) for r in jobs.clean_catalog_all_feeds(spark, tables_dir).collect()]
    only_spark, only_sql, n_spark, n_sql = diff(got, want)
    assert (n_spark, n_sql) == (0, 0), (only_spark, only_sql)


def test_row_count_check_counts_kept_text_records(spark, data_root):
    from ludex import jobs

    tables_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT DISTINCT l.feed_id, l.line_no, l.line FROM read_parquet('{tables_dir}/feed_lines.parquet') l "
        f"JOIN read_parquet('{tables_dir}/feed_files.parquet') f USING (feed_id) WHERE f.format = 'text' ORDER BY 1, 2"
    ).fetchall()
    by_feed = {}
    for feed_id, _, line in lines:
        by_feed.setdefault(feed_id, []).append(line)
    text_counts = {f: len(r) for f, r in python_scan(by_feed).items()}
    field_counts = dict(
        con.execute(
            f"SELECT feed_id, count(DISTINCT row_no) FROM read_parquet('{tables_dir}/listing_rows.parquet') GROUP BY 1"
        ).fetchall()
    )
    for r in jobs.feed_row_count_check(spark, tables_dir).collect():
        expected = text_counts.get(r["feed_id"], 0) if r["format"] == "text" else field_counts.get(r["feed_id"], 0)
        assert r["received"] == expected
        if r["declared_rows"] is None:
            assert r["status"] == "undeclared" and r["difference"] is None
        else:
            assert r["difference"] == expected - r["declared_rows"]
            assert r["status"] == ("match" if expected == r["declared_rows"] else "mismatch")
